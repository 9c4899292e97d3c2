"""Build per-shard suffix arrays and LCP arrays, and merge sorted suffixes across shards.

Finding repeats of a fixed length only requires comparing suffixes up to that length, `depth`.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np

from starloom.llm.arrays import sliding_uint64_view

# Two ranks and a position are packed into one sort key, which limits the shard size.
_BITS = 20
MAX_SHARD_BYTES = 2**_BITS - 1
_INITIAL_DEPTH = 5
_LANE_BYTES = 64


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort all suffixes by their first `depth` bytes (at least five), breaking ties by position.

    Uses the prefix doubling of Larsson and Sadakane (2007). A suffix's rank is the start index of
    its tie group. Each pass sorts only the groups that are still tied, by the rank of the suffix
    that follows their known common prefix, which doubles the sorted prefix length.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    indices = np.arange(size)
    order = np.empty(size, np.int32)
    ranks = np.zeros(size + depth, np.int32)
    # Including the length sorts a shorter suffix before one that continues with zero bytes.
    prefixes = (
        sliding_uint64_view(data, ">")[:size] >> (64 - 8 * _INITIAL_DEPTH)
    ).view(np.int64)
    keys = (
        prefixes << 3 | np.minimum(size - indices, _INITIAL_DEPTH)
    ) << _BITS | indices
    sorted_depth = _INITIAL_DEPTH
    while len(keys):
        keys.sort()
        suffixes = keys & MAX_SHARD_BYTES
        order[indices] = suffixes
        if sorted_depth >= depth:
            break
        keys >>= _BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(indices * is_group_start[:-1]) + 1
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        indices, suffixes = indices[tied], suffixes[tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = (group_ranks[tied] << _BITS | ranks[step:][suffixes]) << _BITS | suffixes
        sorted_depth += step
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `order`, up to `depth`.

    Uses the algorithm of Kasai et al. (2001): in text order the LCP shrinks by at most one, so
    each comparison resumes from there. The scan is vectorised over many starting points (lanes).
    """
    size = len(data)
    chunks = sliding_uint64_view(data)
    predecessors = np.full(size + 1, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    lcp_by_position = np.empty(size, np.int32)
    positions = np.arange(0, size, _LANE_BYTES)
    match_lengths = np.zeros_like(positions)
    for _ in range(min(size, _LANE_BYTES)):
        if positions[-1] == size:
            positions = positions[:-1]
            match_lengths = match_lengths[:-1]
        prev_positions = predecessors[positions]
        limits = np.minimum(depth, size - np.maximum(positions, prev_positions))
        lanes = np.arange(len(positions))
        while len(lanes):
            offsets = match_lengths[lanes]
            diff_bits = (
                chunks[positions[lanes] + offsets]
                ^ chunks[prev_positions[lanes] + offsets]
            )
            offsets += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            match_lengths[lanes] = offsets
            lanes = lanes[(diff_bits == 0) & (offsets < limits[lanes])]
        lcp_by_position[positions] = match_lengths = np.minimum(match_lengths, limits)
        positions = positions + 1
        # Suffixes tied at full depth may swap order at the next byte, invalidating the lower bound.
        can_resume = (match_lengths < depth) | (
            predecessors[positions] == prev_positions + 1
        )
        match_lengths = np.maximum(match_lengths - 1, 0) * can_resume
    return lcp_by_position[order]


def merge_runs(
    data: np.ndarray, runs: Iterable[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted suffix runs and list the suffixes whose `depth`-byte prefix is in several runs.

    Each run must be non-empty and free of duplicate prefixes. Runs are merged pairwise, using
    binary search on the prefix bytes to find each suffix's insertion point in the other run.
    """
    prefixes = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))
    is_repeated = np.zeros(len(data), bool)
    queue = deque(runs)
    while len(queue) > 1:
        short_run, long_run = sorted((queue.popleft(), queue.popleft()), key=len)
        search_keys = prefixes[short_run]
        insertion_points = np.searchsorted(prefixes[long_run], search_keys)
        candidates = long_run[np.minimum(insertion_points, len(long_run) - 1)]
        is_match = prefixes[candidates] == search_keys
        is_repeated[short_run[is_match]] = is_repeated[candidates[is_match]] = True
        queue.append(
            np.insert(long_run, insertion_points[~is_match], short_run[~is_match])
        )
    return queue[0], np.flatnonzero(is_repeated)
