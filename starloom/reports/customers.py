"""Customer lifetime value, segmentation and cohort retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.operators.dedupe import get_latest_values
from starloom.operators.joins import join_left_chain
from starloom.operators.ranking import rank_descending
from starloom.reports import views
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows


def customer_value(feeds: FeedRows) -> DataFrame:
    """Rank customers by lifetime revenue, with their order count and first and last order dates."""
    lifetime_metrics_df = (
        views.get_latest_orders(feeds, "user_id", "order_date")
        .join(
            views.compute_order_totals(feeds["line_item_data_prices"]),
            "order_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("revenue").alias("revenue"),
        )
    )
    customers_df = feeds["user_data"].select("user_id").dropna().distinct()
    customer_value_df = customers_df.join(
        lifetime_metrics_df, "user_id", "left"
    ).fillna(0, ["order_count", "revenue"])
    return rank_descending(materialize(customer_value_df), "revenue_rank", "revenue")


def build_segment_cube(feeds: FeedRows) -> DataFrame:
    """Count customers, buyers and orders over a cube of country, account type and job level.

    `rolled_up` is the grouping ID bitmask (country = 4, account type = 2, job level = 1), which
    distinguishes subtotal nulls from nulls in the data.
    """
    customers_df = join_left_chain(
        get_latest_values(feeds["user_data"], "user_id", "country", "user_type"),
        [
            get_latest_values(feeds["user_job"], "user_id", "job_level"),
            views.get_latest_orders(feeds, "user_id")
            .groupBy("user_id")
            .agg(F.count("*").alias("orders")),
        ],
        "user_id",
    )
    cube_df = customers_df.cube("country", "user_type", "job_level").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("customer_count"),
        F.count("orders").alias("buyer_count"),
        F.sum(F.zeroifnull("orders")).alias("order_count"),
    )
    return cube_df.select("rolled_up", *cube_df.drop("rolled_up").columns)


def compute_cohort_retention(feeds: FeedRows) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first order month.

    Each buyer's `collect_set` and each cohort's window partition are bounded by the number of
    calendar months, not by data volume.
    """
    active_months_df = (
        views.get_latest_orders(feeds, "user_id", "order_date")
        .dropna()
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    return (
        active_months_df.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
