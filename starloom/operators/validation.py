"""Validate rows against a table's schema, primary key and foreign keys without dropping any.

Checks can be chained: each adds one internal flag column per error. `filter_accepted_rows` and
`rejected_rows` then split the validated rows, or `mark_rejections` keeps them together so that a
table can write both in one pass.
"""

import functools
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from starloom.functions.casting import try_cast_value
from starloom.operators.columns import (
    SOURCE_ORDER,
    exact_column,
    feed_columns,
    normalize_nulls,
)
from starloom.operators.joins import broadcast_if_small, lookup, count_rows_per_key

Cleaner = Callable[[Column], Column]

# Null for a valid row, otherwise a struct with the row's source and rejection reasons.
REJECTION_COLUMN = "_rejection"
_ERROR_PREFIX = "_fault_"
_RAW_PREFIX = "_raw_"


def _get_error_flags(validated: DataFrame) -> dict[str, Column]:
    flag_columns = sorted(
        name for name in validated.columns if name.startswith(_ERROR_PREFIX)
    )
    return {name.removeprefix(_ERROR_PREFIX): F.col(name) for name in flag_columns}


def is_accepted(validated: DataFrame) -> Column:
    """Return a predicate that is true for rows with no validation errors."""
    return ~functools.reduce(
        operator.or_, _get_error_flags(validated).values(), F.lit(False)
    )


def flag_errors(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Add an error flag for each named condition. Conditions must never evaluate to null."""
    return rows.withColumns(
        {_ERROR_PREFIX + name: condition for name, condition in conditions.items()}
    )


def flag_null_key(rows: DataFrame, key: str) -> DataFrame:
    """Flag rows whose primary key is null as `null_key`."""
    return flag_errors(rows, null_key=F.col(key).isNull())


def flag_orphans(
    rows: DataFrame, parent: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Flag `unknown_<key>` where a non-null foreign key is not among the parent's unique keys.

    `keys_from` is a table that is cheap to read and contains every key in `rows`. If given, the
    orphan keys are computed up front, `rows` is shuffled only if there are many of them, and the
    parent may have duplicate keys.
    """
    if keys_from is not None:
        key_counts = count_rows_per_key([key], _children=keys_from, _parents=parent)
        orphan_keys = key_counts.filter("_parents = 0").select(key)
        joined = lookup(
            rows,
            broadcast_if_small(orphan_keys).withColumn("_orphan", F.lit(True)),
            key,
        )
        return flag_errors(joined, **{f"unknown_{key}": F.isnotnull("_orphan")}).drop(
            "_orphan"
        )
    joined = lookup(rows, parent.select(key, F.lit(True).alias("_known")), key)
    is_orphan = F.col(key).isNotNull() & F.col("_known").isNull()
    return flag_errors(joined, **{f"unknown_{key}": is_orphan}).drop("_known")


def cast_to_schema(
    rows: DataFrame, schema: StructType, cleaners: Mapping[str, Cleaner] | None = None
) -> DataFrame:
    """Cast the columns in `schema` to their target types and flag values that fail to cast.

    A column's cleaner runs first and may set a value to null without flagging an error; NaN is
    always treated this way. Any remaining value that cannot be cast is flagged `<column>_range`
    if the target type is numeric and `<column>_format` otherwise.
    """
    cleaners = {
        name: cleaner
        for name, cleaner in (cleaners or {}).items()
        if name in rows.columns
    }
    target_types = {
        field.name: field.dataType
        for field in schema
        if field.name in rows.columns
        and (
            field.name in cleaners or rows.schema[field.name].dataType != field.dataType
        )
    }
    with_raw = rows.withColumns(
        {_RAW_PREFIX + name: F.col(name) for name in target_types}
    )
    cleaned = normalize_nulls(with_raw).withColumns(
        {name: cleaner(F.col(name)) for name, cleaner in cleaners.items()}
    )
    cast_columns, error_flags = {}, {}
    for name, target_type in target_types.items():
        source_type = cleaned.schema[name].dataType
        if source_type != target_type:
            cast_columns[name] = try_cast_value(F.col(name), source_type, target_type)
            error_kind = "range" if isinstance(target_type, NumericType) else "format"
            error_flags[f"{name}_{error_kind}"] = (
                F.col(name).isNotNull() & cast_columns[name].isNull()
            )
    return flag_errors(cleaned, **error_flags).withColumns(cast_columns)


def _get_internal_columns(validated: DataFrame) -> list[str]:
    return [
        name
        for name in validated.columns
        if name.startswith((_ERROR_PREFIX, _RAW_PREFIX))
    ]


def mark_rejections(validated: DataFrame) -> DataFrame:
    """Replace the internal validation columns with rejection details in `REJECTION_COLUMN`.

    Rows read from quarantine already have that column, so only their reasons are updated.
    """
    reasons = F.concat_ws(
        ",", *(F.when(flag, name) for name, flag in _get_error_flags(validated).items())
    )
    if REJECTION_COLUMN in validated.columns:
        rejection = F.col(REJECTION_COLUMN).withField("reasons", reasons)
    else:
        raw_values, raw_types = [], []
        for name in (
            name for name in feed_columns(validated) if not name.startswith("_")
        ):
            raw_col = exact_column(
                _RAW_PREFIX + name if _RAW_PREFIX + name in validated.columns else name
            )
            raw_values += [F.lit(name), raw_col.cast("string")]
            raw_types += [F.lit(name), F.typeof(raw_col)]
        rejection = F.struct(
            *SOURCE_ORDER,
            reasons.alias("reasons"),
            F.create_map(*raw_values).alias("raw_values"),
            F.create_map(*raw_types).alias("raw_types"),
        )
    marked = validated.withColumn(
        REJECTION_COLUMN, F.when(~is_accepted(validated), rejection)
    )
    return marked.drop(*_get_internal_columns(validated))


def filter_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(is_accepted(validated)).drop(
        *_get_internal_columns(validated)
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return `REJECTION_COLUMN` for the rows that failed validation."""
    return mark_rejections(validated.filter(~is_accepted(validated))).select(
        REJECTION_COLUMN
    )


def has_validation_checks(validated: DataFrame) -> bool:
    """Return whether the DataFrame has any error flag columns."""
    return bool(_get_error_flags(validated))
