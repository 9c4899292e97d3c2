"""Configuration options for warehouse loads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Maps feed columns to their names in fact_orders. Values are not converted.
ORDER_COLUMN_ALIASES = {
    "order_date": "transaction_date",
    "delay_minutes": "delay_in_days",
}


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how rows are parsed, validated and loaded.

    Attributes:
        strict: Fail before writing a table if any row is rejected, instead of quarantining
            the row. The campaign dimension always quarantines.
        dated_orders: Populate each order's customer, timestamp and ETA from the order feed.
        pair_lines: Match product and price lines by position within each order. Otherwise
            they are cross joined within the order, which inflates totals.
        spelled_flags: Parse `availed` from boolean strings such as `true`, `no` and `1` and
            reject other text, instead of using its truthiness.
        date_notations: Date formats to try, in order, for customers and campaign offers:
            `year_first`, `month_first` or `day_first`. Each accepts single-digit months and
            days, and times with omitted or fractional seconds.
        order_aliases: Feed columns to rename before loading orders.
        dedupe_on: Deduplication key columns for each append-only table. Only the first row for
            each key is appended, and keys already in the table are skipped.
    """

    strict: bool = False
    dated_orders: bool = False
    pair_lines: bool = False
    spelled_flags: bool = False
    date_notations: Sequence[str] = ()
    order_aliases: Mapping[str, str] = field(default_factory=ORDER_COLUMN_ALIASES.copy)
    dedupe_on: Mapping[str, Sequence[str]] = field(default_factory=dict)
