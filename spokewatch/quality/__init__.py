"""Data quality checks for source feeds, data lost during cleaning and the reporting table."""
