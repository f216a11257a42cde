"""Writers for CSV folders, Markdown reports and versioned Parquet tables."""
