"""Column expressions and join helpers shared by the corpus operators."""

import itertools
import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast narrow tables of up to this many rows to avoid shuffling the texts.
BROADCAST_ROWS = 1_000_000
ARROW_BATCH_BYTES = 2 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_key() -> Column:
    """Tell documents apart even if ids are null or repeat. Only repeated rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def uniform(*values: Column | str) -> Column:
    """Hash the values to a uniform number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`, even inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    top_bit = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step)


def limit_arrow_batch_size(rows: DataFrame) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Executors never reclaim the off-heap memory allocated for large batches.
    """
    conf = rows.sparkSession.conf
    if conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with existing columns."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name for i in itertools.count() if (name := f"_{prefix}{i}") not in existing
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once and add each of its fields as a column."""
    temp_col = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_joined_columns(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` and add the `columns` derived from the matching row.

    `key` is matched against the first column of `lookup_df`, which must be unique.
    """
    key_col = unique_column_name(rows, "key")
    lookup_col = unique_column_name(rows, "finding")
    # Nesting the join key in a struct forces a separate shuffle, where AQE can split skewed keys.
    struct_df = lookup_df.select(F.struct(*lookup_df.columns).alias(lookup_col))
    join_condition = F.col(key_col) == F.col(lookup_col)[lookup_df.columns[0]]
    joined_df = rows.withColumn(key_col, key).join(struct_df, join_condition, "left")
    return joined_df.withColumns(dict(columns(F.col(lookup_col)))).drop(
        key_col, lookup_col
    )


def fits_broadcast(count: int) -> bool:
    """Return whether a narrow table with `count` rows is small enough to broadcast."""
    return count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if `count` (default: `rows.count()`) is small."""
    count = rows.count() if count is None else count
    return F.broadcast(rows) if fits_broadcast(count) else rows
