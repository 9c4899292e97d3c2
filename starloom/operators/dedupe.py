"""Reduce repeated rows and keys to one row each.

These are aggregations rather than windows: each task keeps one candidate per key before the
shuffle, so a key that fills a third of the table costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import SOURCE_ORDER, feed_columns


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    pick: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    deduplicated = rows.groupBy(*keys).agg(
        pick(F.struct(*order, *value_columns)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(*rows.columns)


def keep_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Keep the entire last row per key, including null values. Null keys compare equal."""
    return _one_per_key(rows, keys, order, F.max)


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Keep the entire first row per key, including null values. Null keys compare equal."""
    return _one_per_key(rows, keys, order, F.min)


def get_latest_values(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return each non-null key with the `columns` from its last row in source order."""
    keyed = rows.filter(F.col(key).isNotNull()).select(key, *columns, *SOURCE_ORDER)
    return keep_last_per_key(keyed, [key]).select(key, *columns)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on all feed columns, recording the occurrence count and first source position."""
    columns = feed_columns(rows)
    deduplicated = rows.groupBy(*columns).agg(
        F.count("*").alias("copies"), F.min(F.struct(*SOURCE_ORDER)).alias("_first")
    )
    return deduplicated.select(*columns, "copies", "_first.*")
