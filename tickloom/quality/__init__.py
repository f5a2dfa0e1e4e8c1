"""Data-quality checks for the feeds."""
