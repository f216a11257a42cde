"""Models trained on the tables. Spark aggregates and scores the data; only fixed-size summaries are collected."""
