"""Table readers and writers for Parquet folders, CSV drop folders and databases."""
