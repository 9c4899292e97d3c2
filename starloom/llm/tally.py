"""Count hashes across a corpus and report the recurring hashes of each text block.

A corpus has about as many shingles as words, and nearly all occur once. One Spark row per shingle
would be several times the size of the corpus, so hashes are shuffled as eight-byte entries, packed
into one message per block and bucket:

1. Each block sends count requests for its distinct hashes to the buckets. Duplicates within a
   block are pre-aggregated, so even a hot key sends its bucket at most one entry per block.
2. Each bucket sums the counts and responds only for the hashes that occur more than once.
3. The responses are regrouped by block.
"""

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    to_binary_array,
    flatten,
    serialize_table,
    run_offsets,
    iter_text_blocks,
    deserialize_table,
)
from starloom.llm.columns import limit_arrow_batch_size

BLOCK_BYTES = 4 << 20
HASHES_PER_BUCKET = 1_000_000

# The high bits of a hash select its bucket. An entry stores the remaining bits and uses the freed
# ones for a tag: the index of the item with that hash, or `_COUNTED_FLAG` plus the item count.
_TAG_BITS = 20
_KEY_BITS = 64 - _TAG_BITS
_COUNTED_FLAG = 1 << (_TAG_BITS - 1)
_MESSAGE_SCHEMA = (
    "block long, bucket long, entries binary, totals binary, held binary, notes binary"
)


class HashedBlock(NamedTuple):
    """A block's hashes, the item index of each hash, and a pass-through metadata table."""

    hashes: np.ndarray
    items: np.ndarray
    notes: pa.Table


class RecurringHashes(NamedTuple):
    """The keys of a block's recurring hashes, with their item indices and corpus-wide counts."""

    keys: np.ndarray
    items: np.ndarray
    totals: np.ndarray
    notes: pa.Table


def count_hashes(
    rows: DataFrame,
    extract: Callable[[pa.Table], HashedBlock],
    report: Callable[[RecurringHashes], pa.Table],
    schema: str,
    expected_hashes: int,
) -> DataFrame:
    """Run `extract` on blocks of `rows`, count hashes globally, and run `report` for each block.

    `expected_hashes` is only used to choose the bucket count. Rows are sorted within partitions
    first, so a retried task builds the same blocks.
    """
    limit_arrow_batch_size(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    buckets = min(
        1 << _TAG_BITS, max(parallelism, math.ceil(expected_hashes / HASHES_PER_BUCKET))
    )
    build_requests = functools.partial(
        _build_count_requests, extract=extract, buckets=buckets, block_bytes=BLOCK_BYTES
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        rows.sortWithinPartitions(*rows.columns)
        .mapInArrow(build_requests, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_bucket, _MESSAGE_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            lambda parcels: report(_merge_count_responses(parcels)).cast(arrow_schema),
            schema,
        )
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch],
    extract: Callable[[pa.Table], HashedBlock],
    buckets: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for block_index, texts in enumerate(iter_text_blocks(batches, block_bytes)):
        hashes, items, metadata = extract(texts)
        bucket_ids = (hashes >> _KEY_BITS) * buckets >> _TAG_BITS
        keys = bucket_ids << _KEY_BITS | hashes & (2**_KEY_BITS - 1)
        order = np.argsort(keys)
        keys, items = keys[order], items[order]

        runs = run_offsets(keys)
        distinct_keys = keys[runs[:-1]]
        first_items = items[runs[:-1]]
        counts = np.diff(runs)
        is_inline = (counts == 1) & (first_items < _COUNTED_FLAG)
        tags = np.where(
            is_inline,
            first_items,
            _COUNTED_FLAG + np.minimum(counts, _COUNTED_FLAG - 1),
        )
        entries = distinct_keys << _TAG_BITS | tags.astype(np.uint64)
        bucket_offsets = run_offsets(distinct_keys >> _KEY_BITS)
        block_id = partition_id << 32 | block_index
        target_buckets = distinct_keys[bucket_offsets[:-1]] >> _KEY_BITS
        yield _build_messages(
            block_id, target_buckets, entries=to_binary_array(entries, bucket_offsets)
        )

        is_counted = np.repeat(~is_inline, counts)
        counted_items = pa.table(
            {"key": keys[is_counted], "item": items[is_counted].astype(np.uint32)}
        )
        metadata_bucket = np.array([hash((partition_id, block_index)) % buckets])
        yield _build_messages(
            block_id,
            metadata_bucket,
            held=[serialize_table(counted_items)],
            notes=[serialize_table(metadata)],
        )


def _build_messages(
    block: int, buckets: np.ndarray, **payload_columns: pa.Array | list
) -> pa.RecordBatch:
    key_columns = {
        "block": np.full(len(buckets), block),
        "bucket": buckets.astype(np.int64),
    }
    nulls = pa.nulls(len(buckets), pa.binary())
    defaults = dict.fromkeys(("entries", "totals", "held", "notes"), nulls)
    return pa.record_batch(key_columns | defaults | payload_columns)


def _count_bucket(parcels: pa.Table) -> pa.Table:
    entries, offsets = flatten(parcels["entries"], np.uint64)
    order = np.argsort(entries)
    sorted_entries = entries[order]
    runs = run_offsets(sorted_entries >> _TAG_BITS)
    key_counts = np.add.reduceat(
        np.where(
            sorted_entries & _COUNTED_FLAG, sorted_entries & (_COUNTED_FLAG - 1), 1
        ),
        runs[:-1],
    )
    totals = np.empty(len(entries), np.uint32)
    totals[order] = np.repeat(np.minimum(key_counts, 2**32 - 1), np.diff(runs))

    recurring = np.flatnonzero(totals > 1)
    response_offsets = np.searchsorted(recurring, offsets)
    responses = (
        parcels.drop_columns(["entries", "totals"])
        .append_column("entries", to_binary_array(entries[recurring], response_offsets))
        .append_column("totals", to_binary_array(totals[recurring], response_offsets))
    )
    return responses.filter(
        (np.diff(response_offsets) > 0) | parcels["notes"].is_valid().to_numpy()
    )


def _merge_count_responses(parcels: pa.Table) -> RecurringHashes:
    parcels = parcels.sort_by("bucket")
    entries, offsets = flatten(parcels["entries"], np.uint64)
    totals, _ = flatten(parcels["totals"], np.uint32)
    bucket_ids = np.repeat(
        parcels["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    keys = bucket_ids << _KEY_BITS | entries >> _TAG_BITS
    inline_indices = np.flatnonzero(entries & _COUNTED_FLAG == 0)

    counted_items, metadata = (
        deserialize_table(parcels[name].drop_null()[0]).read_all()
        for name in ("held", "notes")
    )
    counted_keys = counted_items["key"].to_numpy()
    positions = np.searchsorted(keys, counted_keys)
    is_match = positions < np.searchsorted(keys, counted_keys, "right")
    entry_indices = np.concatenate([inline_indices, positions[is_match]])
    items = np.concatenate(
        [
            entries[inline_indices] & (_COUNTED_FLAG - 1),
            counted_items["item"].to_numpy()[is_match],
        ]
    )
    return RecurringHashes(
        keys[entry_indices], items.astype(np.int64), totals[entry_indices], metadata
    )
