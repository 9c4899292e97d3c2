"""Find strings within edit distance 2 without an all-pairs comparison of large blocks.

Each string is split into segments. Two edits affect at most two of them, so the other segments
also appear in a similar string at a small offset (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
Those segments are hashed into a signature, and comparing only strings that share a signature
misses no pairs. When many strings share one, for example due to a long common prefix, the shared
part is removed and the two remaining segments are split recursively.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.literals import array_literal
from starloom.operators.joins import (
    join_many_to_many,
    lookup,
    count_rows_per_key,
    union_all,
)
from starloom.runtime.scratch import materialize
from starloom.runtime.session import get_shuffle_partitions

MAX_EDITS = 2
SEGMENTS = 8
# Up to this size, a block has fewer pairs to compare than it would have signatures to hash.
SMALL_BLOCK_THRESHOLD = 100

_LAYOUT_SCHEMA = "first int, second int, longer_by int, shift int"
# Feasible combinations of length difference and offset of the substring between the two edits.
_DISPLACEMENTS = [
    (length_diff, shift)
    for length_diff in range(MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]


def similar_pairs(
    df: DataFrame, key: str, text_col: str, block_keys: Sequence[str]
) -> DataFrame:
    """Return row pairs with equal `block_keys` and `text_col` values within `MAX_EDITS` edits.

    `key` must be unique. Rows with a null in any of these columns are excluded. Each pair appears
    once, as `<key>_a`, the greater `<key>_b` and their edit `distance`.
    """
    records = df.select(
        *block_keys, F.col(key).alias("id"), F.col(text_col).alias("text")
    ).dropna()
    block_sizes = records.groupBy(*block_keys).agg(F.count("*").alias("block_size"))
    records = materialize(
        lookup(records, block_sizes.filter("block_size > 1"), *block_keys, how="inner")
    )

    # Deduplicate first so that each distinct string is compared only once.
    texts = records.groupBy(*block_keys, "block_size", "text").agg(
        F.count("*").alias("copies")
    )
    exact_matches = texts.filter("copies > 1").selectExpr(
        *block_keys, "text", "text AS other", "0 AS distance"
    )
    distance = F.levenshtein("text", "other", MAX_EDITS)
    fuzzy_matches = (
        candidate_pairs(texts, block_keys)
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )
    matches = materialize(fuzzy_matches.distinct().unionByName(exact_matches))

    pairs = join_many_to_many(
        lookup(records, matches, *block_keys, "text", how="inner"),
        records.selectExpr(*block_keys, "text AS other", "id AS other_id"),
        [*block_keys, "other"],
    )
    return pairs.filter("distance > 0 OR id < other_id").select(
        F.least("id", "other_id").alias(f"{key}_a"),
        F.greatest("id", "other_id").alias(f"{key}_b"),
        "distance",
    )


def candidate_pairs(texts: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Generate candidate (`text`, `other`) pairs from the distinct strings in each block.

    Each pair appears in one order only, but may be duplicated. `texts` must include `block_size`.
    """
    initial_columns = {"rest": F.col("text"), "signature": F.lit(0).cast("long")}
    shorter = longer = texts.select(*block_keys, "block_size", "text").withColumns(
        initial_columns
    )
    is_small = F.col("block_size") <= SMALL_BLOCK_THRESHOLD
    pairs = [
        _join_on_signature(
            shorter.filter(is_small), longer.filter(is_small), block_keys
        )
    ]
    shorter, longer = shorter.filter(~is_small), longer.filter(~is_small)
    while not shorter.isEmpty():
        shorter, longer = _explode_signatures(
            shorter, block_keys, [(0, 0)]
        ), _explode_signatures(longer, block_keys, _DISPLACEMENTS)
        join_keys = [*block_keys, "signature"]
        key_counts = count_rows_per_key(
            [*join_keys, "rest_length"], left_rows=shorter, right_rows=longer
        )
        key_counts = materialize(key_counts.filter("left_rows > 0 AND right_rows > 1"))
        # With at most MAX_EDITS characters left to differ, the strings match without another split.
        is_large = F.least("left_rows", "right_rows") > SMALL_BLOCK_THRESHOLD
        hot_keys = key_counts.filter(
            is_large & (F.col("rest_length") > MAX_EDITS)
        ).select(*join_keys)
        ready_to_join = (
            lookup(side, hot_keys, *join_keys, how="left_anti")
            for side in (shorter, longer)
        )
        pairs.append(_join_on_signature(*ready_to_join, block_keys, key_counts))
        shorter, longer = (
            materialize(lookup(side, hot_keys, *join_keys, how="left_semi"))
            for side in (shorter, longer)
        )
    return union_all(pairs)


def _join_on_signature(
    shorter: DataFrame,
    longer: DataFrame,
    block_keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join strings on block and signature. Without `key_counts`, groups are assumed to be small."""
    join_keys = [*block_keys, "signature"]
    left = shorter.select(*join_keys, "text")
    right = longer.select(*join_keys, F.col("text").alias("other"))
    if key_counts is None:
        pairs = left.join(right, join_keys)
    else:
        pairs = join_many_to_many(
            left, right, join_keys, key_counts, may_broadcast=False
        )
    is_ordered = F.struct(F.length("text"), "text") < F.struct(
        F.length("other"), "other"
    )
    return pairs.filter(is_ordered).drop("signature")


def _explode_signatures(
    texts: DataFrame, block_keys: Sequence[str], displacements: list[tuple]
) -> DataFrame:
    """Explode each string into one row per displacement and pair of segments of `rest`.

    The two segments become the new `rest`, and the others are hashed into `signature`. Segment
    boundaries are based on the shorter string of a pair.
    """
    layouts = [
        {"first": first, "second": second, "longer_by": length_diff, "shift": shift}
        for first, second in itertools.combinations(range(SEGMENTS), 2)
        for length_diff, shift in displacements
    ]
    first, second, shift, length_diff = map(
        F.col, ("first", "second", "shift", "longer_by")
    )
    length = F.length("rest") - length_diff
    bounds = [
        (length * n / SEGMENTS).cast("int")
        for n in (first, first + 1, second, second + 1)
    ]
    shifted_bounds = [
        bound + offset
        for bound, offset in zip(bounds, (0, shift, shift, length_diff), strict=True)
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        F.substr("rest", start + 1, stop - start)
        for start, stop in itertools.pairwise(
            [F.lit(0), *shifted_bounds, F.length("rest")]
        )
    )
    # Repartition explicitly: AQE would size tasks by the small input, not by the exploded output.
    texts = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), *block_keys, "text"
    )
    return texts.select(
        "*", F.inline(array_literal(layouts, StructType.fromDDL(_LAYOUT_SCHEMA)))
    ).select(
        *block_keys,
        "text",
        F.xxhash64("signature", length, first, second, prefix, middle, suffix).alias(
            "signature"
        ),
        F.concat(first_segment, second_segment).alias("rest"),
        (bounds[1] - bounds[0] + bounds[3] - bounds[2]).alias("rest_length"),
    )
