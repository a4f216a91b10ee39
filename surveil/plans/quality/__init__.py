"""Data quality reporting: issues found, their sources and the cleaning actions applied."""
