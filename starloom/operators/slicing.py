"""Range-partition an ordered table, or its hot keys, into slices that each fit in one task.

A window over a whole table, or over a heavily skewed key, runs in a single task. Adding the
slice to the window's partition keys parallelizes it; `ordering` then propagates the small amount
of state that each slice needs from the preceding ones.

Slice boundaries are sampled, then embedded in the plan as literals. A row's slice is therefore
a pure function of the row, and recomputing a partition is deterministic. Sampling affects only
how balanced the slices are, never the result.
"""

import itertools
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.literals import array_literal

# A task may hold several copies of its slice: for a sort, a window, and both sides of a join.
ROWS_PER_SLICE = 500_000
# A key is considered hot once it reaches about half of one core's share of the rows.
KEYED_SLICES_PER_CORE = 4
# These limit the sample to about 400,000 sort keys, regardless of table size.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20
MIN_SAMPLES = 2_000

SLICE_COLUMN = "_slice"
# A boundary sorts before, within or after the rows of its key.
_POSITION_COLUMN = "_place"
_BEFORE_KEY, _INSIDE_KEY, _AFTER_KEY = range(3)


@dataclass(frozen=True)
class SlicedTable:
    """Rows with `SLICE_COLUMN`; `continued` lists slices that continue the previous slice's key."""

    rows: DataFrame
    count: int
    continued: tuple[int, ...]


def slice_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedTable | None:
    """Slice the keys that exceed one task's share of `df`, or return None if there are none.

    If `keys` is empty, the whole table is sliced. Columns sort ascending with nulls first and
    may be strings, integers, decimals, booleans or dates.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if keys:
        bounds = _sample_boundaries(
            df, [*keys, *order_by], num_cores * KEYED_SLICES_PER_CORE
        )
        bounds = _hot_key_boundaries(bounds, keys)
        sort_key = F.struct(
            *keys, F.lit(_INSIDE_KEY).alias(_POSITION_COLUMN), *order_by
        )
    else:
        bounds = _sample_boundaries(df, order_by, max(num_cores, 2))
        sort_key = F.struct(*_distinguishing_columns(bounds, order_by))
    if not bounds:
        return None
    is_inside_key = [
        bound.get(_POSITION_COLUMN, _INSIDE_KEY) == _INSIDE_KEY for bound in bounds
    ]
    return SlicedTable(
        rows=assign_slice_by_boundaries(df, sort_key, bounds),
        count=len(bounds) + 1,
        continued=tuple(itertools.compress(itertools.count(1), is_inside_key)),
    )


def slice_table(df: DataFrame, order_by: Sequence[str]) -> SlicedTable:
    """Slice a whole table, returning a single slice if it is too small to split."""
    return slice_skewed_keys(df, (), order_by) or SlicedTable(
        df.withColumn(SLICE_COLUMN, F.lit(0)), 1, ()
    )


def _sample_boundaries(
    df: DataFrame, columns: Sequence[str], min_slices: int
) -> list[dict]:
    """Sample sorted boundary values of `columns` that split `df` into roughly equal ranges."""
    row_count = df.count()
    if row_count == 0:
        return []
    num_slices = min(MAX_SLICES, max(min_slices, math.ceil(row_count / ROWS_PER_SLICE)))
    fraction = min(1.0, max(MIN_SAMPLES, num_slices * SAMPLES_PER_SLICE) / row_count)
    sorted_keys = F.sort_array(F.collect_list(F.struct(*columns))).alias("in_order")
    sample = df.sample(fraction, seed=0).agg(sorted_keys, F.count("*").alias("size"))

    def is_slice_start(_: Column, index: Column) -> Column:
        return (index > 0) & (
            index.cast("bigint") * num_slices % F.col("size") < num_slices
        )

    bounds_json = sample.select(
        F.to_json(F.filter("in_order", is_slice_start))
    ).first()[0]
    return json.loads(bounds_json, parse_float=str)


def _hot_key_boundaries(bounds: list[dict], keys: Sequence[str]) -> list[dict]:
    """Keep the boundaries of keys that span a full slice, and add outer ones to isolate each."""
    hot_key_bounds = []
    for key, group in itertools.groupby(
        bounds, lambda bound: {name: bound.get(name) for name in keys}
    ):
        inner_bounds = [{**bound, _POSITION_COLUMN: _INSIDE_KEY} for bound in group]
        if len(inner_bounds) > 1:
            hot_key_bounds += [
                {**key, _POSITION_COLUMN: _BEFORE_KEY},
                *inner_bounds,
                {**key, _POSITION_COLUMN: _AFTER_KEY},
            ]
    return hot_key_bounds


def _distinguishing_columns(
    bounds: list[dict], order_by: Sequence[str]
) -> Sequence[str]:
    """Return the shortest `order_by` prefix that is unique per boundary, to read fewer columns."""
    for length in range(1, len(order_by)):
        if len({tuple(map(bound.get, order_by[:length])) for bound in bounds}) == len(
            bounds
        ):
            return order_by[:length]
    return order_by


def assign_slice_by_boundaries(
    df: DataFrame, sort_key: Column, bounds: list
) -> DataFrame:
    """Set `SLICE_COLUMN` to the number of boundaries at or before each row's sort key.

    This is a binary search with one projection per bit of the result, which Spark compiles; a
    search inside a higher-order function would be interpreted and several times slower.
    """
    df = df.withColumn("_position", sort_key)
    sort_key_type = df.schema["_position"].dataType
    leading_bits = F.lit(0)
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], sort_key_type)
        next_bit = F.when(
            F.get(pivots, leading_bits) <= F.col("_position"), 1
        ).otherwise(0)
        df = df.withColumn(SLICE_COLUMN, leading_bits * 2 + next_bit)
        leading_bits = F.col(SLICE_COLUMN)
    return df.drop("_position")
