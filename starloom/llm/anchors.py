"""Partition text across suffix array shards to avoid comparing every pair of shards.

A *window* is any substring of the repeat length. Its *anchor* is the half-length substring that
starts at its minimizer (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Equal windows have equal
anchors, and consecutive windows usually share one, forming a *run*. Global anchor counts determine:

- which windows have a unique anchor, so cannot be duplicates and need no suffix array;
- how to route the remaining passages so that most duplicates share a shard;
- whether a shard contains all runs of an anchor or must be merged with other shards on that anchor.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    flatten,
    hash_spans,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    iter_text_blocks,
)
from starloom.llm.columns import document_key, total_text_bytes
from starloom.llm.tally import HashedBlock, RecurringHashes, count_hashes

# Long texts are split into overlapping pieces of this many windows.
PIECE_WINDOWS = 1 << 15
# Per run: its anchor, the corpus-wide count of runs with that anchor, and its window count.
RUN_DTYPE = np.dtype([("anchor", "<u8"), ("total", "<u4"), ("windows", "<i4")])

_ROUTING_SCHEMA = "runs binary, anchor long, total long, place long"
_CACHE_BLOCK_BYTES = 256 << 10
# An odd multiplier, 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def route_passages(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Extract passages covering every potentially duplicated window of `length` bytes.

    Each passage has a `document`, `offset`, binary `text`, packed `runs` and a `route` key. Similar
    passages share a route, which is salted if their estimated total size exceeds `shard_bytes`.
    """
    texts = docs.select(document_key().alias("document"), F.col("text").cast("binary"))
    offsets = F.sequence(F.lit(0), F.length("text") - length, F.lit(PIECE_WINDOWS))
    pieces = (
        texts.filter(F.length("text") >= length)
        .select("document", F.explode(offsets).alias("offset"), "text")
        .withColumn(
            "text", F.substring("text", F.col("offset") + 1, PIECE_WINDOWS + length - 1)
        )
    )
    passages = count_hashes(
        pieces,
        functools.partial(_extract_anchors, length=length),
        functools.partial(_build_passages, length=length),
        f"{pieces.schema.toNullable().toDDL()}, {_ROUTING_SCHEMA}",
        4 * total_text_bytes(docs) // length,
    )
    num_shards = F.ceil(F.col("total") * F.length("text") / shard_bytes)
    # Duplicate rows differ only by their position in the block, so include it in the salt.
    salt = F.pmod(F.xxhash64("document", "offset", "place"), num_shards)
    return passages.select(
        *pieces.columns, "runs", F.xxhash64("anchor", salt).alias("route")
    )


def _compute_anchor_runs(
    texts: pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash and window count of each run, and the run count of each text."""
    data, offsets = flatten(texts)
    anchor_bytes = max(8, length // 2)
    num_candidates = length - anchor_bytes + 1
    # Store the position in the low 32 bits so that hash ties resolve to the leftmost candidate.
    minimizers = (sliding_uint64_view(data) * _GOLDEN_RATIO_64) >> 32 << 32 | np.arange(
        len(data) + 1, dtype=np.uint64
    )
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    window_ends = offsets[1:] - length + 1
    is_full_window = starts < window_ends[text_ids]
    starts = starts[is_full_window]
    text_ids = text_ids[is_full_window]
    anchors = hash_spans(
        data, (minimizers[starts] & (2**32 - 1)).astype(np.int64), anchor_bytes
    )

    # Periodic text yields many consecutive runs of one anchor. Two are enough to detect a repeat.
    is_repeat = np.concatenate(
        [[False], (anchors[1:] == anchors[:-1]) & (np.diff(text_ids) == 0)]
    )
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))
    starts = starts[keep_mask]
    text_ids = text_ids[keep_mask]
    anchors = anchors[keep_mask]
    stops = np.minimum(np.append(starts[1:], len(data)), window_ends[text_ids])
    return anchors, (stops - starts).astype(np.uint16), np.bincount(text_ids)


def _extract_anchors(pieces: pa.Table, length: int) -> HashedBlock:
    blocks = iter_text_blocks(pieces.to_batches(), _CACHE_BLOCK_BYTES)
    run_arrays = zip(
        *(_compute_anchor_runs(block["text"], length) for block in blocks), strict=True
    )
    anchors, window_counts, run_counts = map(np.concatenate, run_arrays)
    payload = pieces.append_column(
        "windows", to_binary_array(window_counts, lengths_to_offsets(run_counts))
    )
    return HashedBlock(anchors, np.arange(len(anchors)), payload)


def _build_passages(recurring: RecurringHashes, length: int) -> pa.Table:
    """Merge adjacent runs with recurring anchors into passages, keyed by their minimum anchor."""
    pieces = recurring.notes
    order = np.argsort(recurring.items)
    data, offsets = flatten(pieces["text"])
    window_counts, piece_run_offsets = flatten(pieces["windows"], np.uint16)
    run_ids = recurring.items[order]
    window_offsets = lengths_to_offsets(window_counts)
    runs = np.empty(len(run_ids), RUN_DTYPE)
    runs["anchor"], runs["total"] = (
        mix64(recurring.keys[order]),
        recurring.totals[order],
    )
    runs["windows"] = window_counts[run_ids]

    piece_ids = np.searchsorted(piece_run_offsets, run_ids, "right") - 1
    first_runs = np.flatnonzero(np.diff(run_ids + piece_ids, prepend=-2) > 1)
    bounds = np.append(first_runs, len(runs))
    piece_ids = piece_ids[first_runs]
    starts = (
        window_offsets[run_ids[first_runs]]
        - window_offsets[piece_run_offsets[piece_ids]]
    )
    sizes = np.add.reduceat(runs["windows"], first_runs) + length - 1
    min_runs = runs[
        np.lexsort((runs["anchor"], np.repeat(first_runs, np.diff(bounds))))[first_runs]
    ]
    positions = offsets[piece_ids] + starts
    return pa.table(
        {
            "document": pieces["document"].take(piece_ids),
            "offset": (pieces["offset"].to_numpy()[piece_ids] + starts).astype(
                np.int32
            ),
            "text": to_binary_array(
                data[expand_ranges(positions, sizes)], lengths_to_offsets(sizes)
            ),
            "runs": to_binary_array(runs, bounds),
            "anchor": min_runs["anchor"].astype(np.int64),
            "total": min_runs["total"].astype(np.int64),
            "place": positions,
        }
    )
