"""Data quality checks for invalid source data and for records that the reports silently drop."""
