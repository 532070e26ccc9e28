"""Data quality checks for the feeds, silver tables and star schema."""
