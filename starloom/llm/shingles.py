"""Convert texts into sets of hashed word shingles, sorted by ascending document frequency."""

import functools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    flatten,
    hash_spans,
    to_list_array,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    iter_text_blocks,
)
from starloom.llm.tally import HashedBlock, RecurringHashes, count_hashes

SKETCH_LONGS = 8

_BYTES_PER_WORD = 6
# Hashing is fastest when its arrays fit in the CPU cache.
_CACHE_BLOCK_BYTES = 256 << 10
# An odd multiplier, 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, total_bytes: int
) -> DataFrame:
    """Compute the shingle set `size` and `shared` shingles for each (`digest`, `text`) row.

    Shared shingles also occur in another text and are sorted by exact frequency, rarest first.
    Other shingles cannot appear in an intersection, so they are only counted. `shared` is empty if
    it would cover less than `threshold` of the set, since such a text cannot match any other. Each
    shingle in `shared` flips one bit of `sketch`, so the Hamming distance between two sketches is
    a lower bound on the size of the symmetric difference of their lists.
    """
    return count_hashes(
        texts.select("digest", "text"),
        functools.partial(_extract_shingles, width=width),
        functools.partial(_summarize_shared_shingles, threshold=threshold),
        "digest binary, size long, shared array<long>, sketch array<long>",
        total_bytes // _BYTES_PER_WORD,
    )


def distinct_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in order, and the count per text."""
    data, offsets = flatten(pc.binary_join_element_wise(pc.ascii_lower(texts), "", " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[expand_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, starts, stops - starts
    )
    rolling_hashes = padded_hashes[: padded_offsets[-1]]
    for step in range(1, width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_RATIO_64
            + padded_hashes[step : padded_offsets[-1] + step]
        )

    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = mix64(rolling_hashes[expand_ranges(padded_offsets[:-1], counts)])
    bounds = lengths_to_offsets(counts)
    for text_shingles in np.split(hashes, bounds[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, bounds))


def _extract_shingles(block: pa.Table, width: int) -> HashedBlock:
    chunks = iter_text_blocks(block.to_batches(), _CACHE_BLOCK_BYTES)
    chunk_results = zip(
        *(distinct_shingles(chunk["text"], width) for chunk in chunks), strict=True
    )
    hashes, sizes = map(np.concatenate, chunk_results)
    metadata = pa.table({"digest": block["digest"], "size": sizes})
    return HashedBlock(
        hashes, np.repeat(np.arange(len(block), dtype=np.int32), sizes), metadata
    )


def _summarize_shared_shingles(
    recurring: RecurringHashes, threshold: Fraction
) -> pa.Table:
    hashes, text_indices, frequencies, metadata = recurring
    shared_counts = np.bincount(text_indices, minlength=len(metadata))
    can_match = (
        shared_counts * threshold.denominator
        >= metadata["size"].to_numpy() * threshold.numerator
    )
    hashes, frequencies, text_indices = (
        column[can_match[text_indices]]
        for column in (hashes, frequencies, text_indices)
    )
    sorted_hashes = hashes[np.lexsort((hashes, frequencies, text_indices))].view(
        np.int64
    )
    sketches = np.zeros((len(metadata), SKETCH_LONGS), np.uint64)
    np.bitwise_xor.at(
        sketches,
        (text_indices, (hashes >> 6) % SKETCH_LONGS),
        np.uint64(1) << hashes % 64,
    )
    sketch = to_list_array(
        sketches[can_match].view(np.int64).ravel(),
        lengths_to_offsets(can_match * SKETCH_LONGS),
    )
    shared = to_list_array(sorted_hashes, lengths_to_offsets(shared_counts * can_match))
    return metadata.append_column("shared", shared).append_column("sketch", sketch)
