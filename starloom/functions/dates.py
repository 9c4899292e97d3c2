"""Date parsing and arithmetic for source feeds, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError

MIN_DATE = "0001-01-01"
MAX_DATE = "9999-12-31"

# Default formats: yyyy-MM-dd and MM/dd/yyyy, each with an optional HH:mm:ss.
_YEAR = "(?!0000)[0-9]{4}"
_TIME = "([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_YEAR_FIRST = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}{_TIME}\z"
_MONTH_FIRST = rf"^[0-9]{{2}}/[0-9]{{2}}/{_YEAR}{_TIME}\z"

# Opt-in formats: each has a regex and a replacement that puts its groups in ISO order.
_LENIENT_TIME = r"((?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?)\z"
_DASHED = rf"^({_YEAR})-([0-9]{{1,2}})-([0-9]{{1,2}}){_LENIENT_TIME}"
_SLASHED = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}){_LENIENT_TIME}"
DATE_FORMATS = {
    "year_first": (_DASHED, "$1-$2-$3$4"),
    "month_first": (_SLASHED, "$3-$1-$2$4"),
    "day_first": (_SLASHED, "$3-$2-$1$4"),
}


def parse_with_format(value: Column, format_name: str) -> Column:
    """Parse a string using one of `DATE_FORMATS`: `2021-3-4`, `3/4/2021` or `31/12/2021`.

    An optional time may follow a space or T: HH:mm, or HH:mm:ss with up to nine fractional digits,
    truncated to microseconds. Non-matching strings and invalid dates return null.
    """
    if format_name not in DATE_FORMATS:
        raise ConfigurationError(
            f"{format_name!r} is none of the date notations {', '.join(DATE_FORMATS)}"
        )
    text, (pattern, iso_replacement) = (
        F.trim(value.cast("string")),
        DATE_FORMATS[format_name],
    )
    iso_text = F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, iso_replacement)
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_timestamp(value: Column, notations: Sequence[str] = ()) -> Column:
    """Parse a date string as `timestamp_ntz`; non-matching strings and invalid dates return null.

    `notations` overrides the default formats. The first format that parses successfully is used.
    """
    text = F.trim(value.cast("string"))
    if notations:
        typed = F.when(
            F.typeof(value).rlike("^(timestamp|date)"), text.try_cast("timestamp_ntz")
        )
        return F.coalesce(
            typed, *(parse_with_format(value, name) for name in notations)
        )
    iso_text = F.regexp_replace(text, "^(..)/(..)/(....)", "$3-$1-$2")
    return (
        F.when(F.typeof(value).startswith("timestamp") | text.rlike(_YEAR_FIRST), text)
        .when(text.rlike(_MONTH_FIRST), iso_text)
        .try_cast("timestamp_ntz")
    )


def parse_date(value: Column, notations: Sequence[str] = ()) -> Column:
    """Parse a string as a date, dropping any time component."""
    return parse_timestamp(value, notations).cast("date")


def add_days(timestamp: Column, days: Column) -> Column:
    """Add whole days to a timestamp, returning null if the result is outside years 1 to 9999."""
    in_range = days.between(
        *(F.datediff(F.lit(bound), timestamp) for bound in (MIN_DATE, MAX_DATE))
    )
    return F.when(in_range, timestamp + F.make_dt_interval(days.try_cast("int")))


def month_index(date: Column) -> Column:
    """Return a sequential calendar month index, for computing differences in months."""
    return F.year(date) * 12 + F.month(date) - 1
