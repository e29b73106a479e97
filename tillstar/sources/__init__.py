"""Data sources and sinks: Parquet extracts, the warehouse, CSV files and databases."""
