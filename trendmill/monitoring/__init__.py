"""Reports on job health and data quality."""
