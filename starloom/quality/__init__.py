"""Data quality checks to run on files and feeds before loading."""
