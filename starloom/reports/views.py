"""Shared views over the feeds that keep metrics consistent across reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import MONEY_TOTAL, parse_count, to_cents
from starloom.functions.dates import parse_date
from starloom.operators.dedupe import get_latest_values
from starloom.operators.pairing import pair_within_key
from starloom.sources.feeds import FeedRows, select_feed


def get_latest_orders(feeds: FeedRows, *columns: str) -> DataFrame:
    """Return the latest row per order, with any of `user_id`, `order_date`, `promised_days`."""
    parsers = {
        "order_date": lambda: parse_date(F.col("transaction_date")),
        "promised_days": lambda: parse_count(F.col("estimated_arrival")),
    }
    derived = {name: parse() for name, parse in parsers.items() if name in columns}
    return get_latest_values(
        feeds["order_data"].withColumns(derived), "order_id", *columns
    )


def get_latest_assignments(feeds: FeedRows, *columns: str) -> DataFrame:
    """Return the latest assignment per order, with any of `merchant_id` and `staff_id`."""
    return get_latest_values(feeds["order_with_merchant_data"], "order_id", *columns)


def get_latest_delays(feeds: FeedRows) -> DataFrame:
    """Return the latest `delay_in_days` for each order that has a delay record."""
    delays = feeds["order_delays"].withColumnRenamed("delay_minutes", "delay_in_days")
    return get_latest_values(delays, "order_id", "delay_in_days")


def with_amount(price_lines: DataFrame) -> DataFrame:
    """Add `units` and `amount` columns; both are null unless price and quantity are valid."""
    price = to_cents(F.col("price"))
    units = F.when(price.isNotNull(), parse_count(F.col("quantity")).try_cast("int"))
    amount = (price * F.col("units")).cast(MONEY_TOTAL)
    return price_lines.withColumn("units", units).withColumn("amount", amount)


def compute_order_totals(price_lines: DataFrame) -> DataFrame:
    """Aggregate price lines by order. `units` and `revenue` are null if no line has an amount."""
    return (
        with_amount(price_lines.dropna(subset="order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("revenue"),
        )
    )


def build_order_lines(feeds: FeedRows, *price_columns: str) -> DataFrame:
    """Join product lines to price lines by position within each order, adding `price_columns`."""
    products = select_feed(feeds, "line_item_data_products", "order_id", "product_id")
    prices = select_feed(feeds, "line_item_data_prices", "order_id", *price_columns)
    products, prices = (lines.dropna(subset="order_id") for lines in (products, prices))
    paired = pair_within_key(products, prices, "order_id")
    return paired.select("order_id", "product_id", *price_columns)


def get_ordered_products(feeds: FeedRows) -> DataFrame:
    """Return one row per order and product, with its `line_count`."""
    return (
        feeds["line_item_data_products"]
        .dropna(subset=["order_id", "product_id"])
        .groupBy("order_id", "product_id")
        .agg(F.count("*").alias("line_count"))
    )
