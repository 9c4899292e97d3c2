"""The star schema and the jobs that load its five dimension tables and three fact tables."""
