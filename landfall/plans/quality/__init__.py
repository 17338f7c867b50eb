"""Data quality checks for the data lake, the cleaning rules and the raw source data."""
