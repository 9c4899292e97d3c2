"""Load each feed's raw files into a single staged Parquet table."""
