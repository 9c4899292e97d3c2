"""Compute row numbers, running totals, lags and ranks without a single-task bottleneck.

Each operator works over the whole table or is partitioned by `keys`. `order` must uniquely order
the rows within a key; it sorts ascending with nulls first. The operators evaluate their input
while building the plan, so cache or materialize an input that is expensive to compute.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from starloom.functions.literals import array_literal
from starloom.operators.slicing import (
    SLICE_COLUMN,
    SlicedTable,
    slice_skewed_keys,
    slice_table,
)


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total per entry in `amounts`. Values must be non-null integers."""
    sliced = slice_skewed_keys(df, keys, order)
    if sliced is None:
        return df.withColumns(_cumulative_sums(amounts, order, keys))
    return _totals_by_slice(sliced, amounts, order, keys)[0].drop(SLICE_COLUMN)


def number_rows_in_slices(
    df: DataFrame, name: str, order: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Return rows numbered from 0 and partitioned by `SLICE_COLUMN`, plus each slice's offset."""
    numbered, offsets = _totals_by_slice(
        slice_table(df, order), {name: F.lit(1)}, order, ()
    )
    return numbered.withColumn(name, F.col(name) - 1), offsets[name]


def with_preceding_weight(
    sliced: SlicedTable, name: str, order: Sequence[str], weights: DataFrame, key: str
) -> DataFrame:
    """Add the total weight of all preceding rows, looking up weights by the non-null `key`.

    `weights` has one row per `key` and `SLICE_COLUMN`, with the row count (`rows`) and per-row
    `weight`. Rows without a matching weight are dropped. The weights are co-partitioned with the
    rows by slice, so the lookup needs no extra shuffle of the rows.
    """
    offsets = _collect_slice_offsets(
        replace(sliced, rows=weights), {name: F.expr("rows * weight")}
    )[name]
    weights = weights.select(SLICE_COLUMN, key, F.col("weight").alias(name))
    df, weights = (
        table.repartitionById(sliced.count, SLICE_COLUMN)
        for table in (sliced.rows, weights)
    )
    weighted = df.join(weights.hint("shuffle_hash"), [SLICE_COLUMN, key])
    local_sum = _cumulative_sums({name: F.col(name)}, order, [SLICE_COLUMN])[
        name
    ] - F.col(name)
    slice_offset = F.get(array_literal(offsets, LongType()), F.col(SLICE_COLUMN))
    return weighted.withColumn(name, slice_offset + local_sum).drop(SLICE_COLUMN)


def _cumulative_sums(
    amounts: Mapping[str, Column], order: Sequence[str], partition_keys: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_keys).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {name: F.sum(amount).over(window) for name, amount in amounts.items()}


def _totals_by_slice(
    sliced: SlicedTable,
    amounts: Mapping[str, Column],
    order: Sequence[str],
    keys: Sequence[str],
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Return the sliced rows with running totals added, plus each slice's starting offsets."""
    offsets = _collect_slice_offsets(sliced, amounts)
    totals = {
        name: F.get(array_literal(offsets[name], LongType()), F.col(SLICE_COLUMN))
        + local_sum
        for name, local_sum in _cumulative_sums(
            amounts, order, [*keys, SLICE_COLUMN]
        ).items()
    }
    # Whole-table slices are few and large, so hash partitioning would load the tasks unevenly.
    partitioned = (
        sliced.rows if keys else sliced.rows.repartitionById(sliced.count, SLICE_COLUMN)
    )
    return partitioned.withColumns(totals), offsets


def _collect_slice_offsets(
    sliced: SlicedTable, amounts: Mapping[str, Column]
) -> dict[str, list[int]]:
    """For each slice, sum its key's preceding slices. Collects one row per slice to the driver."""
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    slice_totals = {
        row[SLICE_COLUMN]: row
        for row in sliced.rows.groupBy(SLICE_COLUMN).agg(*sums).collect()
    }
    offsets_by_name = {name: [0] * sliced.count for name in amounts}
    for name, offsets in offsets_by_name.items():
        for slice_id in sliced.continued:
            previous = slice_totals.get(slice_id - 1)
            offsets[slice_id] = offsets[slice_id - 1] + (
                previous[name] if previous else 0
            )
    return offsets_by_name


def with_row_number(
    df: DataFrame,
    name: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`."""
    numbered = with_running_totals(df, {name: F.lit(1)}, order, keys)
    return numbered.withColumn(name, F.col(name) + (start - 1))


def with_previous_value(
    df: DataFrame, name: str, value: Column, order: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add `value` lagged by one row within each key; the key's first row gets null."""
    sliced = slice_skewed_keys(df, keys, order)
    if sliced is None:
        return df.withColumn(
            name, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))
        )

    skewed_ids = {*sliced.continued, *(slice_id - 1 for slice_id in sliced.continued)}
    skewed_id_arrays = [
        [slice_id] if slice_id in skewed_ids else [] for slice_id in range(sliced.count)
    ]
    # Drop non-skewed slices by exploding an empty array. A filter would be pushed down into every
    # step of the slice search.
    skewed_slice = F.explode(
        F.get(
            array_literal(skewed_id_arrays, ArrayType(IntegerType())),
            F.col(SLICE_COLUMN),
        )
    )
    boundary_values = (
        sliced.rows.withColumn(SLICE_COLUMN, skewed_slice)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.max_by(value, F.struct(*order)).alias("_last"))
        .select(
            SLICE_COLUMN,
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
            .alias(name),
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    is_first_in_slice = F.row_number().over(slice_window) == 1
    previous = F.when(is_first_in_slice, F.col(name)).otherwise(
        F.lag(value).over(slice_window)
    )
    # Safe to broadcast: there is one boundary value per slice, and the slice count is bounded.
    joined = sliced.rows.join(F.broadcast(boundary_values), SLICE_COLUMN, "left")
    return joined.withColumn(name, previous).drop(SLICE_COLUMN)
