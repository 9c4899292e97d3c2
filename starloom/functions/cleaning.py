"""Lenient parsers for the free-text counts, discounts and flags in source feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(38,2)"

_UNSIGNED_DECIMAL = r"([0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_NUMBER = rf"^\s*[+-]?{_UNSIGNED_DECIMAL}([eE][+-]?[0-9]+)?\s*\z"


def _has_type(value: Column, type_name: str) -> Column:
    """Check a column's type. The result is constant, so Catalyst prunes the unused branches."""
    return F.typeof(value) == type_name


def strip_non_digits(text: Column) -> Column:
    """Keep only ASCII digits, removing signs, decimal points and units."""
    return F.regexp_replace(text, "[^0-9]+", "")


def parse_count(value: Column) -> Column:
    """Parse a count such as `7pcs` as a bigint, or null if it has no digits or overflows.

    Numeric columns need no cleaning and keep their sign.
    """
    parsed = strip_non_digits(value.cast("string")).try_cast("bigint")
    return F.when(_has_type(value, "string"), parsed).otherwise(
        value.try_cast("bigint")
    )


def parse_number(text: Column) -> Column:
    """Parse decimal notation as a double. Words such as `Infinity` return null."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def discount_number(value: Column) -> Column:
    """Extract the numeric part of a discount such as `12.5pct`, or null if there is none.

    Returns a string so that a later cast can distinguish out-of-range values from missing ones.
    """
    numeric_text = F.regexp_replace(value.cast("string"), "[^0-9.]+", "")
    return F.when(numeric_text.rlike(rf"^{_UNSIGNED_DECIMAL}\z"), numeric_text)


def to_cents(price: Column) -> Column:
    """Round a price to two decimals, half away from zero; null if it is NaN or overflows `MONEY`."""
    return price.try_cast(MONEY)


def nan_to_null(value: Column) -> Column:
    """Replace NaN, which exports use for a missing number, with null."""
    return F.when(~F.isnan(value), value)


def to_boolean(value: Column) -> Column:
    """Convert a flag to a boolean based on its truthiness.

    Numbers are true unless they equal 0, so a null number is true. Strings are true unless empty
    or null. A null boolean is false.
    """
    return (
        F.when(_has_type(value, "boolean"), value.try_cast("boolean").eqNullSafe(True))
        .when(_has_type(value, "string"), (value.cast("string") != "").eqNullSafe(True))
        .otherwise(~value.try_cast("double").eqNullSafe(0))
    )
