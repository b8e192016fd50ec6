"""Data quality checks for source table issues that would silently change labels."""
