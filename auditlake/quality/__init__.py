"""Feed monitoring and data quality checks on the stored tables."""
