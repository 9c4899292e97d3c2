"""Sessions, shared storage and concurrent Spark jobs."""
