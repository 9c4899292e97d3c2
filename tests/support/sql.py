"""Run the jobs' SQL definitions in DuckDB."""

from pathlib import Path

import duckdb

from starloom.queries.definitions import with_shared_views


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a self-contained query against an archive's tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).fetchall()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may use the shared views."""
    return run_sql(data_dir, with_shared_views(query))
