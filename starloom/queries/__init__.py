"""Built-in jobs that run on an archive directory, each a function of `(spark, data_dir)`.

Staging and load jobs start from empty tables in a new directory under `spark.checkpoint.dir`
and return the data they wrote. `sql/` holds DuckDB reference queries for testing most jobs.
"""
