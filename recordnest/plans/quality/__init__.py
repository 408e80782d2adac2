"""Data quality checks that span multiple feeds and tables."""
