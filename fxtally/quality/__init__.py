"""Data quality checks for invalid, conflicting, missing or anomalous data."""
