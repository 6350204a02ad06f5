"""Data quality checks for log completeness and timeliness."""
