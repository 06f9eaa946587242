"""Jobs: each reads a folder of parquet tables and returns a result table."""
