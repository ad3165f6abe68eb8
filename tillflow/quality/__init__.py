"""Data quality checks for source files, raw records and cleaned orders."""
