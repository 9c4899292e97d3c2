"""Materialize intermediate results to shared storage so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import ConfigurationError
from starloom.runtime.session import is_local_mode
from starloom.runtime.storage import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Paths written by `materialize` within the innermost `materialize_and_clean_up` call.
_materialized_paths: ContextVar[list[str]] = ContextVar("steps")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory for intermediate results.

    It must be configured except in local mode, which falls back to the system temp directory.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise ConfigurationError(
        f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
    )


@functools.cache
def _get_session_dir(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).make_temporary("starloom")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is deleted on application exit."""
    return (
        f"{_get_session_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to the shared directory and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, compression=compression)
    _materialized_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediates it materialized."""
    intermediate_paths: list[str] = []
    token = _materialized_paths.set(intermediate_paths)
    try:
        df = compute(*args)
    finally:
        _materialized_paths.reset(token)
    result = materialize(df)
    for path in intermediate_paths:
        Folder(df.sparkSession, path).remove()
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
