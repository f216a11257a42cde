"""Streaming queries that update their results incrementally as files arrive in a table's folder.

Each query processes the input added since its last run, updates its output table under ``out``, and returns
the current result. Rerun it with the same ``out`` to resume, including after a crash. Late data is always
accepted, so no query sets a watermark.
"""
