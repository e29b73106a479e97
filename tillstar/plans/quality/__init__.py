"""Data quality checks for incoming feeds and stored tables."""
