"""Fulfilment reports: merchant delays, staff workload and orders in transit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import MAX_DATE
from starloom.operators.ordering import with_running_totals
from starloom.operators.ranking import rank_descending
from starloom.reports import views
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows


def build_merchant_scorecard(feeds: FeedRows) -> DataFrame:
    """Compute each merchant's share of delayed orders and its mean and p90 delay.

    The exact 90th percentile is computed from a histogram, so the window processes one row per
    distinct delay regardless of the merchant's order count.
    """
    delay_days = F.col("days")
    order_count = F.col("orders")
    histogram = (
        views.get_latest_assignments(feeds, "merchant_id")
        .dropna()
        .join(
            views.get_latest_delays(feeds).filter("delay_in_days > 0"),
            "order_id",
            "left",
        )
        .groupBy("merchant_id", F.col("delay_in_days").alias("days"))
        .agg(F.count("*").alias("orders"), F.count("delay_in_days").alias("delayed"))
    )
    window = Window.partitionBy("merchant_id")
    delayed_count = F.sum("delayed")
    covers_p90 = (
        delayed_count.over(window.orderBy("days")) * 10
        >= delayed_count.over(window) * 9
    )
    return (
        histogram.withColumn("covers_p90", covers_p90)
        .groupBy("merchant_id")
        .agg(
            F.sum(order_count).alias("order_count"),
            delayed_count.alias("delayed_orders"),
            (delayed_count / F.sum(order_count)).alias("delayed_share"),
            F.try_divide(
                F.sum(delay_days.cast("double") * order_count), delayed_count
            ).alias("mean_delay"),
            F.min(F.when(F.col("covers_p90"), delay_days)).alias("p90_delay"),
        )
    )


def staff_workload(feeds: FeedRows, staff: DataFrame) -> DataFrame:
    """Count orders and merchants per staff member, and rank by order count within job level."""
    workload = (
        views.get_latest_assignments(feeds, "staff_id", "merchant_id")
        .groupBy("staff_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("merchant_id").alias("merchant_count"),
        )
    )
    staff_workload = staff.select("staff_id", "name", "job_level").join(
        workload, "staff_id", "left"
    )
    staff_workload = materialize(staff_workload.fillna(0))
    return rank_descending(staff_workload, "level_rank", "order_count", ["job_level"])


def orders_in_transit(feeds: FeedRows) -> DataFrame:
    """Count placed, in-transit and overdue orders for each day on which orders were placed.

    To avoid a range join, each order is unpivoted into three events: placed, due and arrived.
    The counts are derived from running totals of the daily events.
    """
    placed_on = F.unix_date("order_date").cast("bigint")
    due_on = placed_on + F.col("promised_days")
    order_timelines = (
        views.get_latest_orders(feeds, "order_date", "promised_days")
        .filter(F.col("promised_days") <= F.datediff(F.lit(MAX_DATE), "order_date"))
        .join(views.get_latest_delays(feeds), "order_id", "left")
        .select(
            placed_on.alias("placed_on"),
            due_on.alias("due_on"),
            (due_on + F.greatest("delay_in_days", F.lit(0))).alias("arrives_on"),
        )
    )
    event = F.col("event")
    daily_counts = (
        order_timelines.unpivot([], order_timelines.columns, "event", "day")
        .groupBy("day")
        .agg(
            F.count_if(event == "placed_on").alias("placed"),
            F.count_if(event == "due_on").alias("due"),
            F.count_if(event == "arrives_on").alias("arrived"),
        )
    )
    deltas = {
        "in_transit": F.expr("placed - arrived"),
        "overdue": F.expr("due - arrived"),
    }
    return (
        with_running_totals(materialize(daily_counts), deltas, ["day"])
        .filter("placed > 0")
        .select(F.expr("date_from_unix_date(day) AS report_date"), "placed", *deltas)
    )
