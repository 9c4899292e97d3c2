"""Revenue by order, month, product and campaign."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import MONEY_TOTAL, to_boolean
from starloom.operators.dedupe import get_latest_values, keep_last_per_key
from starloom.operators.joins import join_left_chain, lookup
from starloom.operators.validation import filter_accepted_rows
from starloom.reports import views
from starloom.sources.feeds import FeedRows, select_feed
from starloom.warehouse.dimensions import validate_campaigns


def order_summary(feeds: FeedRows) -> DataFrame:
    """Return one row per order with its customer, merchant, delay, revenue and campaign usage."""
    campaign_usage = (
        feeds["transactional_campaign_data"]
        .groupBy("order_id")
        .agg(F.bool_or(to_boolean(F.col("availed"))).alias("campaign_availed"))
    )
    order_details = [
        views.get_latest_assignments(feeds, "merchant_id"),
        views.get_latest_delays(feeds),
        views.compute_order_totals(feeds["line_item_data_prices"]),
        campaign_usage,
    ]
    orders = join_left_chain(
        views.get_latest_orders(feeds, "user_id", "order_date"),
        order_details,
        "order_id",
    )
    countries = get_latest_values(feeds["user_data"], "user_id", "country")
    return lookup(orders, countries, "user_id").select(
        "order_id",
        "user_id",
        "order_date",
        "country",
        "merchant_id",
        "delay_in_days",
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("revenue").alias("revenue"),
        F.col("campaign_availed").eqNullSafe(True).alias("campaign_availed"),
    )


def _get_sales_lines(feeds: FeedRows) -> DataFrame:
    lines = views.with_amount(views.build_order_lines(feeds, "price", "quantity"))
    return lines.dropna(subset="amount").select(
        "order_id",
        "product_id",
        F.lit(1).alias("line_count"),
        "units",
        F.col("amount").alias("revenue"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def monthly_revenue(feeds: FeedRows) -> DataFrame:
    """Roll up lines, units and revenue by month and product type, by month, and overall.

    `grain` identifies the rollup level, since a null can also mean an unknown month or type.
    """
    measures = _sum_columns("line_count", "units", "revenue")
    product_sales = (
        lookup(
            _get_sales_lines(feeds),
            views.get_latest_orders(feeds, "order_date"),
            "order_id",
        )
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "product_id")
        .agg(*measures)
    )
    product_types = get_latest_values(
        feeds["product_list"], "product_id", "product_type"
    )
    grain = (
        F.when(F.grouping("order_month") == 1, "total")
        .when(F.grouping("product_type") == 1, "month")
        .otherwise("type")
    )
    return (
        lookup(product_sales, product_types, "product_id")
        .rollup("order_month", "product_type")
        .agg(grain.alias("grain"), *measures)
        .select(
            "grain", "order_month", "product_type", "line_count", "units", "revenue"
        )
    )


def rank_top_products(feeds: FeedRows, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products of each type by revenue, breaking ties by lowest product id."""
    sales = (
        _get_sales_lines(feeds)
        .groupBy("product_id")
        .agg(*_sum_columns("units", "revenue"))
    )
    catalogue = get_latest_values(
        feeds["product_list"], "product_id", "product_type", "product_name"
    )
    # Spark also applies the rank limit before the shuffle, so large types do not cause skew.
    window = Window.partitionBy("product_type").orderBy(F.desc("revenue"), "product_id")
    return (
        sales.join(catalogue.dropna(subset="product_type"), "product_id")
        .withColumn("product_rank", F.row_number().over(window))
        .filter(F.col("product_rank") <= top_n)
        .select(
            "product_type",
            "product_rank",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def campaign_results(feeds: FeedRows) -> DataFrame:
    """Compute each campaign's uptake, revenue from orders that used it, and discount cost."""
    offer_keys = ["order_id", "campaign_id"]
    offers = select_feed(feeds, "transactional_campaign_data", *offer_keys, "availed")
    is_availed = to_boolean(F.col("availed"))
    uptake = (
        lookup(
            keep_last_per_key(offers.dropna(subset=offer_keys), offer_keys),
            views.compute_order_totals(feeds["line_item_data_prices"]),
            "order_id",
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("orders_offered"),
            F.count_if(is_availed).alias("orders_availed"),
            F.sum(F.when(is_availed, F.col("revenue"))).alias("availed_revenue"),
        )
    )
    campaigns = filter_accepted_rows(validate_campaigns(feeds["campaign_data"]))
    discount_cost = F.expr("availed_revenue * (discount * 0.01)").cast(MONEY_TOTAL)
    return (
        get_latest_values(campaigns, "campaign_id", "discount")
        .join(uptake, "campaign_id", "left")
        .fillna(0, ["orders_offered", "orders_availed", "availed_revenue"])
        .withColumn("discount_cost", discount_cost)
    )
