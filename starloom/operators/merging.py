"""Set-based upsert and insert-or-ignore operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.dedupe import keep_first_per_key, keep_last_per_key
from starloom.operators.joins import join_null_safe


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace whole rows matching on `key` and insert new ones. `updates` must have unique keys."""
    return (
        target.join(updates, key, "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )


def find_new_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Return the first `batch` row for each key missing from `target`, using null-safe equality."""
    candidates = keep_first_per_key(batch, keys, order)
    return join_null_safe(
        candidates, target.select(*keys).distinct(), keys, "left_anti"
    )


def with_existing_rows(updates: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Attach the matching `target` row, if any, to each update as the struct `replaced`.

    The target is first semi-joined to the updated keys. Adaptive query execution can then
    broadcast a small batch's keys, which it cannot do for the outer side of the left join itself.
    """
    matched = target.join(updates.select(key), key, "left_semi")
    return updates.join(
        matched.select(key, F.struct("*").alias("replaced")), key, "left"
    )


def find_upsert_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the latest `batch` row per key if the key is new or the `target` row is older.

    The result includes the `replaced` struct added by `with_existing_rows`.
    """
    existing_position = F.struct(*(f"replaced.{name}" for name in SOURCE_ORDER))
    is_newer = F.isnull("replaced") | (F.struct(*SOURCE_ORDER) > existing_position)
    return with_existing_rows(keep_last_per_key(batch, [key]), target, key).filter(
        is_newer
    )


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return keys present in both table versions whose rows differ. Null values compare equal."""
    old = before.select(key, F.struct(*before.columns).alias("old"))
    new = after.select(key, F.struct(*before.columns).alias("new"))
    return old.join(new, key).filter(F.col("old") != F.col("new")).select(key)
