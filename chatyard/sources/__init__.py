"""Chat data sources: the history API, its landed responses and Parquet extracts."""
