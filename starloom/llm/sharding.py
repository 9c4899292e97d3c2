"""Range-partition documents into shards of nearly equal byte size, using sampled boundaries.

Each document gets a hash-based position that keeps identical texts adjacent. A size-weighted
sample of positions gives quantile boundaries, the resulting ranges are measured exactly, and
oversized ranges are resampled and split again. A shard is a contiguous sequence of ranges.
"""

import itertools
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from starloom.errors import ConfigurationError
from starloom.functions.literals import array_literal
from starloom.llm.columns import count_below, uniform, unique_column_name
from starloom.runtime.scratch import materialize

RECORD_OVERHEAD_BYTES = 8
TASK_BYTES = 256 << 20
# These cap the sample at about two million positions, regardless of corpus size.
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 40
# The low bits of a position break ties between duplicate texts, so a boundary can separate them.
_COPY_BITS = 24


class _RangeStats(NamedTuple):
    """Min and max position, byte size and record count of each non-empty range, in order."""

    first: np.ndarray
    last: np.ndarray
    sizes: np.ndarray
    records: np.ndarray


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Add each document's `size`, `shard` and `slot` (zero-based row number within the shard).

    `size` is the UTF-8 byte length of the text (0 for null) plus 8. A shard's total deviates from
    the mean by at most `tolerance` times the mean or one document, whichever is larger; a document
    larger than a shard can leave a shard empty. Identical texts share a shard unless they exceed
    the range size limit. Null ids and duplicate rows get slots like any other row. The output is
    range-partitioned and sorted.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ConfigurationError("shards and tolerance must be positive")
    position_col, row_id_col, partition_col = (
        unique_column_name(docs, name) for name in ("position", "copy", "part")
    )
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )
    docs = docs.withColumn("size", size)

    positioned_docs = docs.withColumn(position_col, _position("doc_id"))
    ranges, max_bytes = _split(
        positioned_docs.select(position_col, "size"), tolerance / num_shards
    )
    if np.any((ranges.sizes > max_bytes) & (ranges.records > 1)):
        # Only a materialized row id distinguishes duplicate rows deterministically across retries.
        docs_with_ids = materialize(
            docs.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        positioned_docs = docs_with_ids.withColumn(
            position_col, _position(row_id_col)
        ).drop(row_id_col)
        ranges, _ = _split(
            positioned_docs.select(position_col, "size"), tolerance / num_shards
        )

    upper_bounds, shard_ids, slot_offsets = _coalesce_ranges(ranges, num_shards)
    partition_window = Window.partitionBy(partition_col).orderBy(
        position_col, "doc_id", "text"
    )
    slot = (
        F.get(_long_array_literal(slot_offsets), F.col(partition_col))
        + F.row_number().over(partition_window)
        - 1
    )
    return (
        positioned_docs.withColumn(
            partition_col,
            count_below(_long_array_literal(upper_bounds), F.col(position_col)),
        )
        .repartitionById(max(1, len(upper_bounds)), partition_col)
        .withColumn(
            "shard",
            F.get(_long_array_literal(shard_ids), F.col(partition_col)).cast("int"),
        )
        .withColumn("slot", slot)
        .drop(position_col, partition_col)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Write `assign_shards` output to a new directory, partitioned by shard, and read it back."""
    sharded_docs = assign_shards(docs, num_shards, tolerance)
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _position(tiebreaker_col: str) -> Column:
    text_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("text"), _COPY_BITS + 2), _COPY_BITS
    )
    return text_bits + F.pmod(F.xxhash64(tiebreaker_col), F.lit(1 << _COPY_BITS))


def _long_array_literal(values: np.ndarray) -> Column:
    return array_literal(values.tolist(), LongType())


def _split(records: DataFrame, target_fraction: float) -> tuple[_RangeStats, float]:
    """Split ranges until each fits a byte limit or holds one position; return ranges and limit.

    The limit is `target_fraction` of the total bytes, subject to `TASK_BYTES` and `MAX_RANGES`.
    """
    weights = materialize(
        records.toDF("position", "size")
        .groupBy("position")
        .agg(F.sum("size").alias("size"), F.count("*").alias("records"))
    )
    ranges = _collect_range_stats(weights, np.array([], np.int64))
    total_bytes = int(ranges.sizes.sum())
    max_bytes = max(
        min(total_bytes * target_fraction, TASK_BYTES), total_bytes / MAX_RANGES
    )
    for attempt in itertools.count():
        is_oversized = (ranges.sizes > max_bytes) & (ranges.first < ranges.last)
        if not is_oversized.any():
            return ranges, max_bytes
        range_index = count_below(_long_array_literal(ranges.last), F.col("position"))
        oversized_weights = weights.filter(
            F.get(array_literal(is_oversized.tolist(), BooleanType()), range_index)
        )
        # Also bisect each oversized range to guarantee progress regardless of the sample.
        midpoints = (ranges.first + ranges.last)[is_oversized] // 2
        upper_bounds = np.concatenate(
            [
                ranges.last,
                midpoints,
                _estimate_range_bounds(oversized_weights, max_bytes, attempt),
            ]
        )
        ranges = _collect_range_stats(weights, np.unique(upper_bounds))


def _estimate_range_bounds(
    weights: DataFrame, max_bytes: float, seed: int
) -> np.ndarray:
    """Estimate range upper bounds spaced `max_bytes` / 2 apart, using a size-weighted sample."""
    bytes_per_sample = max_bytes / SAMPLES_PER_RANGE
    sample_df = weights.filter(
        uniform("position", F.lit(seed)) * bytes_per_sample < F.col("size")
    )
    sample = np.array(sorted(sample_df.select("position", "size").collect()), np.int64)
    positions, sizes = sample.reshape(-1, 2).T
    sample_weights = np.maximum(sizes, bytes_per_sample)
    split_indices = np.flatnonzero(
        np.diff(np.cumsum(sample_weights) // (max_bytes / 2), prepend=0)
    )

    text_hashes, text_indices = np.unique(positions >> _COPY_BITS, return_inverse=True)
    fits_in_range = (
        np.bincount(text_indices, sample_weights, len(text_hashes))[text_indices]
        <= max_bytes
    )
    upper_bounds = np.where(
        fits_in_range, positions | (2**_COPY_BITS - 1), positions
    )[split_indices]
    return np.concatenate([upper_bounds, positions[sizes > max_bytes / 2] - 1])


def _collect_range_stats(weights: DataFrame, upper_bounds: np.ndarray) -> _RangeStats:
    """Collect one row of stats per non-empty range, including the range after the last bound."""
    by_range = weights.groupBy(
        count_below(_long_array_literal(upper_bounds), F.col("position")).alias(
            "number"
        )
    )
    stats = by_range.agg(
        F.min("position"), F.max("position"), F.sum("size"), F.sum("records")
    )
    return _RangeStats(
        *np.array(sorted(stats.drop("number").collect()), np.int64).reshape(-1, 4).T
    )


def _coalesce_ranges(
    ranges: _RangeStats, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coalesce adjacent ranges within each shard into task-sized partitions.

    Returns the upper bound, shard id and first slot of each partition.
    """
    byte_midpoints = np.cumsum(ranges.sizes) - ranges.sizes / 2
    shard_ids = (byte_midpoints * num_shards // max(1, ranges.sizes.sum())).astype(
        np.int64
    )
    row_offsets = np.cumsum(ranges.records) - ranges.records
    slot_offsets = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    partition_keys = shard_ids + byte_midpoints // TASK_BYTES
    _, first_indices, counts = np.unique(
        partition_keys, return_index=True, return_counts=True
    )
    return (
        ranges.last[first_indices + counts - 1],
        shard_ids[first_indices],
        slot_offsets[first_indices],
    )
