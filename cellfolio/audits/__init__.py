"""Data quality checks for records that the reports skip, drop or double-count."""
