"""Strict casting to a table's column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from starloom.functions.dates import parse_timestamp


def is_floating(data_type: DataType) -> bool:
    """Return whether this is a floating-point type, which can hold NaN."""
    return isinstance(data_type, FloatType | DoubleType)


def try_cast_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value as a database would on insert, returning null instead of raising an error.

    Fractions round half away from zero, casts to date drop the time, and whole numbers cast to
    strings have no decimal places or exponent.
    """
    if source_type == target_type:
        return value
    if isinstance(target_type, TimestampNTZType | DateType):
        return parse_timestamp(value).cast(target_type)
    if isinstance(target_type, IntegralType) and not isinstance(
        source_type, IntegralType
    ):
        return value.try_cast("decimal(38,0)").try_cast(target_type)
    if isinstance(target_type, StringType) and is_floating(source_type):
        rounded = value.try_cast("decimal(38,0)")
        return F.when(rounded == value, rounded.cast(target_type)).otherwise(
            value.cast(target_type)
        )
    return value.try_cast(target_type)
