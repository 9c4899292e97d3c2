"""Pricing reports: list price history and charged versus list prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import to_cents
from starloom.operators.dedupe import keep_last_per_key
from starloom.operators.joins import lookup
from starloom.reports import views
from starloom.sources.feeds import FeedRows, select_feed


def build_price_history(feeds: FeedRows) -> DataFrame:
    """Build the SCD Type 2 history of list prices; `valid_to` is exclusive.

    Rows are first deduplicated by product and day, so window size is bounded by the number of days.
    """
    prices = select_feed(feeds, "product_list", "product_id", "delivered_on", "price")
    valid_prices = prices.withColumn("price", to_cents(F.col("price"))).dropna()
    window = Window.partitionBy("product_id").orderBy("delivered_on")
    return (
        keep_last_per_key(valid_prices, ["product_id", "delivered_on"])
        .withColumn("previous_price", F.lag("price").over(window))
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
        .select(
            "product_id",
            F.col("delivered_on").alias("valid_from"),
            F.lead("delivered_on").over(window).alias("valid_to"),
            "price",
        )
    )


def charged_versus_list_price(feeds: FeedRows) -> DataFrame:
    """Count lines per product charged below, at and above the list price as of `delivered_on`."""
    charges = (
        views.build_order_lines(feeds, "price", "delivered_on")
        .select("product_id", "delivered_on", to_cents(F.col("price")).alias("charged"))
        .dropna()
        .groupBy("product_id", "delivered_on", "charged")
        .agg(F.count("*").alias("lines"))
    )
    in_period = F.expr(
        "valid_from <= delivered_on AND coalesce(delivered_on < valid_to, true)"
    )
    joined = lookup(charges, build_price_history(feeds), "product_id", where=in_period)
    charged_price = F.col("charged")
    list_price = F.col("price")
    conditions = {
        "lines_below": charged_price < list_price,
        "lines_equal": charged_price == list_price,
        "lines_above": charged_price > list_price,
        "lines_unlisted": list_price.isNull(),
    }
    return joined.groupBy("product_id").agg(
        *(
            F.sum(F.when(cond, F.col("lines")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        )
    )
