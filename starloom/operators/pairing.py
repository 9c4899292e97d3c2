"""Positional joins for tables that share no row identifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.joins import union_all
from starloom.operators.ordering import (
    number_rows_in_slices,
    with_row_number,
    with_running_totals,
)
from starloom.operators.slicing import SLICE_COLUMN, assign_slice_by_boundaries
from starloom.runtime.concurrency import map_concurrently


def pair_by_position(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort both tables by `key` (nulls last), then source order, and join on row number.

    The two keys are never compared, so one missing row shifts every later pair. `ordinal` is the
    0-based pair index. Conflicting right column names, including the key, get the suffix `_other`.
    """

    def add_row_numbers(df: DataFrame) -> tuple[DataFrame, list[int]]:
        flagged = df.withColumn("_no_key", F.isnull(key))
        numbered, offsets = number_rows_in_slices(
            flagged, "ordinal", ["_no_key", key, *SOURCE_ORDER]
        )
        return numbered.drop("_no_key"), offsets

    # Without this filter, all excess right rows would go to the last slice and could skew it.
    is_in_range = (
        F.col("ordinal") < left.count() if how in ("inner", "left") else F.lit(True)
    )
    (left, offsets), (right, _) = map_concurrently(
        left.sparkSession, add_row_numbers, [left, right]
    )
    # Co-partition the right side with the left side's slices to avoid reshuffling the left.
    right = right.filter(is_in_range).withColumn(SLICE_COLUMN, F.lit(0))
    right = assign_slice_by_boundaries(right, F.col("ordinal"), offsets[1:])
    right = right.repartitionById(len(offsets), SLICE_COLUMN)
    return _join_numbered(left, right, ["ordinal", SLICE_COLUMN], how).drop(
        SLICE_COLUMN
    )


def pair_within_key(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a string key and the source-order row number within it. Null keys compare equal.

    Conflicting right column names get the suffix `_other`.
    """
    if how == "full":
        return _full_join_by_occurrence(left, right, key)

    # Numbering and joining by the same two non-null columns lets both share one shuffle.
    null_safe_keys = [key, "_no_key"]

    def add_row_numbers(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_no_key", F.isnull(key)).fillna("", key)
        return with_row_number(keyed, "_nth", SOURCE_ORDER, null_safe_keys)

    left, right = map_concurrently(left.sparkSession, add_row_numbers, [left, right])
    joined = _join_numbered(left, right, [*null_safe_keys, "_nth"], how)
    return joined.withColumn(key, F.when(~F.col("_no_key"), F.col(key))).drop(
        "_no_key", "_nth"
    )


def _full_join_by_occurrence(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Number both tables in one shuffle, then merge by key and row number without reshuffling.

    A full join cannot be broadcast, and by default Spark would shuffle both sides again for it.
    """
    sides = {"_left": left, "_right": right}
    sort_columns = [key, *SOURCE_ORDER]
    nested_dfs = [
        df.select(*sort_columns, F.struct(*df.drop(*sort_columns).columns).alias(side))
        for side, df in sides.items()
    ]
    indicators = {f"{side}_rows": F.isnotnull(side).cast("int") for side in sides}
    numbered = with_running_totals(
        union_all(nested_dfs), indicators, SOURCE_ORDER, [key]
    )
    row_number = F.when(F.isnull("_left"), F.col("_right_rows")).otherwise(
        F.col("_left_rows")
    )

    def aggregate_side(side: str) -> Column:
        row = F.when(F.isnotnull(side), F.struct(f"{side}.*", *SOURCE_ORDER))
        return F.any_value(row, ignoreNulls=True).alias(side)

    merged = numbered.groupBy(key, row_number).agg(*map(aggregate_side, sides))
    fields = [
        F.col(side)[name] for side, df in sides.items() for name in df.drop(key).columns
    ]
    output_columns = (
        left.drop(key).columns
        + _rename_conflicting_columns(right, left, [key]).drop(key).columns
    )
    return merged.select(key, *fields).toDF(key, *output_columns)


def _join_numbered(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    return left.join(_rename_conflicting_columns(right, left, on), on, how)


def _rename_conflicting_columns(
    right: DataFrame, left: DataFrame, on: list[str]
) -> DataFrame:
    conflicts = [
        name for name in right.columns if name in left.columns and name not in on
    ]
    return right.withColumnsRenamed({name: f"{name}_other" for name in conflicts})
