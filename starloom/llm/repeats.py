"""Exact substring deduplication: remove long substrings that occur more than once in the corpus.

Text is processed as UTF-8 bytes, with null treated as empty. A substring of `length` bytes is a
repeat if it starts at two or more positions, within or across documents; overlapping occurrences
and duplicate rows count. Substrings never span documents, and every occurrence is removed. Results
are exact: hashes are only used for partitioning.

Passages are packed into shards (see `anchors`). Repeats within a shard are found with its suffix
and LCP arrays. For each substring that may also occur in other shards, the shard emits one suffix
with its rank, and these sorted runs are merged using binary search.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.llm.anchors import PIECE_WINDOWS, RUN_DTYPE, route_passages
from starloom.llm.arrays import (
    to_binary_array,
    flatten,
    hash_spans,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    iter_text_blocks,
)
from starloom.llm.columns import (
    bind,
    broadcast_if_small,
    document_key,
    unique_column_name,
    with_joined_columns,
)
from starloom.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from starloom.runtime.scratch import materialize_and_clean_up, materialize

REPEAT_BYTES = 200
SHARD_BYTES = 512 << 10
# Anchors with more runs than this are salted by window hash across multiple merge tasks.
RUNS_PER_MERGE = 4000

_ABSENT = -1
_EXCERPT_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "shard": pa.int64(),
        "text": pa.binary(),
        "ranks": pa.binary(),
    }
)


def find_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Add `removed_spans` (maximal byte ranges to remove) and `kept_bytes` (the remaining bytes).

    Spans are zero-based, half-open [`start`, `stop`) ranges and may split a multi-byte character.
    Rows with null or duplicate ids are processed like any other row.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(match["spans"], F.array())
        return {
            "removed_spans": spans,
            "kept_bytes": _remove_spans(spans).cast("binary"),
        }

    return with_joined_columns(
        docs, document_key(), _spans_by_document(docs, length), build_columns
    )


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove repeated substrings from `text`, including any partially covered characters.

    Documents left with only whitespace are dropped. Documents without repeats are unchanged,
    even if null or blank.
    """
    modified_col = unique_column_name(docs, "touched")

    def build_columns(match: Column) -> dict[str, Column]:
        remaining_text = F.when(
            match.isNotNull(), _remove_spans(match["spans"], whole_characters=True)
        )
        return {
            "text": F.coalesce(remaining_text, "text"),
            modified_col: match.isNotNull(),
        }

    deduplicated = with_joined_columns(
        docs, document_key(), _spans_by_document(docs, length), build_columns
    )
    return deduplicated.filter(~F.col(modified_col) | F.col("text").rlike(r"\S")).drop(
        modified_col
    )


def _spans_by_document(docs: DataFrame, length: int) -> DataFrame:
    spans = materialize_and_clean_up(_maximal_spans, docs, length)
    return broadcast_if_small(spans, spans.agg(F.sum(F.size("spans"))).first()[0] or 0)


def _maximal_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return the sorted, merged `spans` of each `document` that contains repeats."""
    if not 8 <= length <= PIECE_WINDOWS:
        raise ConfigurationError(
            f"the repeat length must be from 8 to {PIECE_WINDOWS} bytes"
        )
    passages = route_passages(docs, length, SHARD_BYTES)
    span_schema = f"{passages.select('document').schema.toDDL()}, start long, stop long"
    size_kwargs = {"length": length, "block_bytes": SHARD_BYTES}
    search = functools.partial(
        _search_shards, runs_per_merge=RUNS_PER_MERGE, **size_kwargs
    )
    # A total ordering keeps shard contents deterministic across task retries.
    shard_results = materialize(
        passages.repartition("route")
        .sortWithinPartitions("route", "document", "offset")
        .mapInArrow(
            search, f"{span_schema}, route long, shard long, text binary, ranks binary"
        )
    )
    local_spans = shard_results.filter("route IS NULL").select(
        "document", "start", "stop"
    )
    cross_shard_spans = (
        shard_results.filter("route IS NOT NULL")
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(functools.partial(_merge_shards, **size_kwargs), span_schema)
    )
    distinct_spans = F.collect_set(F.struct("start", "stop"))
    sorted_bounds = (
        F.sort_array(distinct_spans[bound]).alias(f"{bound}s")
        for bound in ("start", "stop")
    )
    # With starts and stops sorted independently, a start greater than the previous stop marks a gap.
    starts = F.filter("starts", lambda pos, i: (i == 0) | (pos > F.get("stops", i - 1)))
    stops = F.filter(
        "stops", lambda pos, i: F.coalesce(F.get("starts", i + 1) > pos, F.lit(True))
    )
    merged_spans = F.zip_with(
        starts, stops, lambda a, b: F.struct(a.alias("start"), b.alias("stop"))
    )
    by_document = (
        local_spans.union(cross_shard_spans).groupBy("document").agg(*sorted_bounds)
    )
    return by_document.select("document", merged_spans.alias("spans"))


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    length: int,
    block_bytes: int,
    runs_per_merge: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's local repeats (null `route`) and excerpts to merge (non-null `route`)."""
    partition_id = TaskContext.get().partitionId()
    for block_index, passages in enumerate(iter_text_blocks(batches, block_bytes)):
        data, offsets = flatten(passages["text"])
        runs, _ = flatten(passages["runs"], RUN_DTYPE)
        windows = expand_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        run_ids = np.full(len(data), _ABSENT, np.int32)
        run_ids[windows] = np.repeat(np.arange(len(runs)), runs["windows"])

        suffixes = suffix_array(data, length)
        substring_ids = np.cumsum(lcp_array(data, suffixes, length) < length)
        is_window = run_ids[suffixes] != _ABSENT
        suffixes = suffixes[is_window]
        group_offsets = run_offsets(substring_ids[is_window])
        counts = np.diff(group_offsets)
        repeated = np.sort(suffixes[np.repeat(counts > 1, counts)])
        spans = _windows_to_spans(
            passages["document"], passages["offset"], offsets, repeated, length
        )
        for field in _EXCERPT_SCHEMA:
            spans = spans.append_column(field, pa.nulls(len(spans), field.type))
        yield from spans.to_batches()

        _, anchor_indices, local_counts = np.unique(
            runs["anchor"], return_inverse=True, return_counts=True
        )
        is_cross_shard = local_counts[anchor_indices] != runs["total"]
        distinct_windows = suffixes[group_offsets[:-1]]
        outgoing = distinct_windows[is_cross_shard[run_ids[distinct_windows]]]
        excerpts = _pack_excerpts(
            passages, outgoing, run_ids[outgoing], runs, length, runs_per_merge
        )
        shard_ids = pa.repeat(partition_id << 32 | block_index, len(excerpts))
        yield from excerpts.append_column("shard", shard_ids).select(
            spans.column_names
        ).to_batches()


def _pack_excerpts(
    passages: pa.Table,
    windows: np.ndarray,
    run_ids: np.ndarray,
    runs: np.ndarray,
    length: int,
    runs_per_merge: int,
) -> pa.Table:
    """Pack windows, given in suffix order, into one row per run and merge task.

    Each row holds the bytes covered by its windows and the rank of the window at each position.
    """
    data, offsets = flatten(passages["text"])
    task_counts = runs["total"][run_ids].astype(np.uint64) // runs_per_merge + 1
    salts = np.zeros(len(windows), np.uint64)
    is_hot = task_counts > 1
    salts[is_hot] = hash_spans(data, windows[is_hot], length) % task_counts[is_hot]
    row_keys = run_ids.astype(np.uint64) << 32 | salts
    ranks = np.lexsort((windows, row_keys))
    windows = windows[ranks].astype(np.int64)
    bounds = run_offsets(row_keys[ranks])

    first_windows = windows[bounds[:-1]]
    first_ranks = ranks[bounds[:-1]]
    slot_counts = windows[bounds[1:] - 1] - first_windows + 1
    slots = lengths_to_offsets(slot_counts)
    packed_ranks = np.full(slots[-1], _ABSENT, np.int32)
    packed_ranks[windows + np.repeat(slots[:-1] - first_windows, np.diff(bounds))] = (
        ranks
    )
    passage_indices = np.searchsorted(offsets, first_windows, "right") - 1
    sizes = slot_counts + length - 1
    starts = (
        passages["offset"].to_numpy()[passage_indices]
        + first_windows
        - offsets[passage_indices]
    )
    return pa.table(
        {
            "document": passages["document"].take(passage_indices),
            "start": starts,
            "stop": starts + sizes,
            "route": mix64(
                runs["anchor"][run_ids[first_ranks]] + salts[first_ranks]
            ).view(np.int64),
            "text": to_binary_array(
                data[expand_ranges(first_windows, sizes)], lengths_to_offsets(sizes)
            ),
            "ranks": to_binary_array(packed_ranks, slots),
        }
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that occur in more than one shard.

    A route that spans several blocks is merged incrementally. Only its distinct windows carry
    over, as an additional sorted run, so memory does not grow with the number of shards.
    """
    carryover = []
    for block in iter_text_blocks(batches, block_bytes):
        excerpts = pa.concat_tables([*carryover, block])
        data, offsets = flatten(excerpts["text"])
        ranks, slots = flatten(excerpts["ranks"], np.int32)
        _, shard_indices = np.unique(excerpts["shard"].to_numpy(), return_inverse=True)
        valid_indices = np.flatnonzero(ranks != _ABSENT)
        positions = expand_ranges(offsets[:-1], np.diff(slots))
        shard_indices = np.repeat(shard_indices, np.diff(slots))[valid_indices]
        order = np.argsort(shard_indices << 32 | ranks[valid_indices])
        runs = np.split(
            positions[valid_indices[order]], run_offsets(shard_indices[order])[1:-1]
        )
        merged, repeated = merge_runs(data, runs, length)
        spans = _windows_to_spans(
            excerpts["document"], excerpts["start"], offsets, repeated, length
        )
        yield from spans.to_batches()

        merged_ranks = np.full(len(data), _ABSENT, np.int32)
        merged_ranks[merged] = np.arange(len(merged))
        carryover = [_compact_last_route(excerpts, merged_ranks[positions], slots)]


def _compact_last_route(
    excerpts: pa.Table, ranks: np.ndarray, slots: np.ndarray
) -> pa.Table:
    """Return the last route's excerpts with updated ranks, dropping any with no windows left."""
    columns = dict(zip(excerpts.column_names, excerpts.columns, strict=True))
    columns |= {
        "shard": pa.repeat(_ABSENT, len(excerpts)),
        "ranks": to_binary_array(ranks, slots),
    }
    routes = excerpts["route"].to_numpy()
    has_window = np.maximum.reduceat(ranks, slots[:-1]) != _ABSENT
    return pa.table(columns, excerpts.schema).filter(
        has_window & (routes == routes[-1])
    )


def _windows_to_spans(
    documents: pa.ChunkedArray,
    doc_offsets: pa.ChunkedArray,
    offsets: np.ndarray,
    windows: np.ndarray,
    length: int,
) -> pa.Table:
    """Convert a block's sorted window positions into document-relative byte ranges."""
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = np.diff(windows) >= length
    bounds = np.flatnonzero(is_boundary)
    first_windows = windows[bounds[:-1]]
    last_windows = windows[bounds[1:] - 1]
    row_indices = np.searchsorted(offsets, first_windows, "right") - 1
    shifts = doc_offsets.to_numpy()[row_indices] - offsets[row_indices]
    starts = first_windows + shifts
    stops = last_windows + shifts + length
    return pa.table(
        {"document": documents.take(row_indices), "start": starts, "stop": stops}
    )


def _remove_spans(spans: Column, whole_characters: bool = False) -> Column:
    """Concatenate the bytes of `text` outside `spans`, without validating their encoding."""

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _align_to_char_boundary(data, start, +1)
                stop = _align_to_char_boundary(data, stop, -1)
            return F.substring(data, start + 1, stop - start).cast("string")

        starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
        stops = F.array_append(spans["start"].cast("array<int>"), F.length(data))
        return F.array_join(F.zip_with(starts, stops, extract_segment), "")

    return bind(F.coalesce("text", F.lit("")).cast("binary"), concat_segments)


def _align_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Align a byte position to the nearest UTF-8 character boundary in the given direction."""
    aligned = position + 3 * direction
    for steps in (2, 1, 0):
        candidate = position + steps * direction
        is_continuation = F.substring(data, candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        aligned = F.when(is_continuation, aligned).otherwise(candidate)
    return aligned
