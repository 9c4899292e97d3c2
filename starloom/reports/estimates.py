"""Approximate metrics from mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, union_all
from starloom.reports import views
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows

# 2**14 HyperLogLog registers give a standard error of 0.8%; a small sketch stays sparse.
BUYER_SKETCH_BITS = 14
# The maximum rank error of a quantile is the order count divided by this value.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has an error below 0.1% of the row count.
MAX_TRACKED_IDS = 8_192
# Allows for sketch error: ids with a 1% share are always reported, and ids with 0.5% never are.
DOMINANT_SHARE_THRESHOLD = 0.0075

# The id column to check for skew in each feed.
_ID_COLUMNS = {
    "line_item_data_products": "product_id",
    "order_with_merchant_data": "merchant_id",
    "order_data": "user_id",
    "transactional_campaign_data": "campaign_id",
}


def buyers_per_product(feeds: FeedRows) -> DataFrame:
    """Count each product's lines with a known buyer and estimate its distinct buyers."""
    lines = feeds["line_item_data_products"].select("order_id", "product_id").dropna()
    purchases = lookup(
        lines,
        views.get_latest_orders(feeds, "user_id").dropna(),
        "order_id",
        how="inner",
    )
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), BUYER_SKETCH_BITS)
    return purchases.groupBy("product_id").agg(
        F.count("*").alias("line_count"), F.hll_sketch_estimate(sketch).alias("buyers")
    )


def estimate_order_value_quantiles(feeds: FeedRows) -> DataFrame:
    """Count orders with non-null revenue per month and estimate p50, p90 and p99 order value.

    The sketch stores doubles, so each estimate is mapped back to its exact decimal order value.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_values = materialize(
        views.get_latest_orders(feeds, "order_date")
        .join(views.compute_order_totals(feeds["line_item_data_prices"]), "order_id")
        .select(F.trunc("order_date", "month").alias("order_month"), "revenue")
        .dropna()
    )
    revenue_double = F.col("revenue").cast("double")
    sketch = F.percentile_approx(
        revenue_double, list(quantiles.values()), QUANTILE_ACCURACY
    )
    estimates = order_values.groupBy("order_month").agg(sketch.alias("estimates"))
    exact_values = (
        F.min(
            F.when(revenue_double == F.col("estimates")[index], F.col("revenue"))
        ).alias(name)
        for index, name in enumerate(quantiles)
    )
    by_month = lookup(order_values, materialize(estimates), "order_month").groupBy(
        "order_month"
    )
    return by_month.agg(F.count("*").alias("order_count"), *exact_values)


def find_dominant_ids(feeds: FeedRows) -> DataFrame:
    """Find hot keys that account for about 1% or more of a feed. Only sketches are shuffled."""
    top_k = int(1 / DOMINANT_SHARE_THRESHOLD) + 1
    sketches = [
        feeds[feed_name]
        .dropna(subset=column)
        .agg(
            F.lit(feed_name).alias("table_name"),
            F.expr(f"approx_top_k({column}, {top_k}, {MAX_TRACKED_IDS})").alias("top"),
            F.count("*").alias("total_rows"),
        )
        for feed_name, column in _ID_COLUMNS.items()
    ]
    return (
        union_all(sketches)
        .select(
            "table_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.col("estimated_rows") >= DOMINANT_SHARE_THRESHOLD * F.col("total_rows")
        )
    )
