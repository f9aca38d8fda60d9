"""Data quality checks for delivered files and staged tables."""
