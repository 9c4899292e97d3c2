"""Fit a linear monthly demand trend for each product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.operators.joins import lookup
from starloom.reports import views
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows

EPSILON = 1e-9


def forecast_demand(feeds: FeedRows) -> DataFrame:
    """Return each product's least-squares trend in monthly orders and its next-month forecast.

    Months without demand count as 0 but contribute nothing to the two sums that the fit needs, so
    there is no need to cross join products and months.
    """
    dated_orders = views.get_latest_orders(feeds, "order_date").dropna()
    orders = materialize(
        dated_orders.select("order_id", month_index(F.col("order_date")).alias("month"))
    )
    first_month, last_month = (
        month or 0 for month in orders.agg(F.min("month"), F.max("month")).first()
    )
    num_months = last_month - first_month + 1

    # Twice a month's offset from the midpoint of the range is an integer, so this sum is exact.
    centred_month_sum = F.sum(2 * F.col("month") - (first_month + last_month))
    product_sums = (
        lookup(views.get_ordered_products(feeds), orders, "order_id", how="inner")
        .groupBy("product_id")
        .agg(F.count("*").alias("demand"), centred_month_sum.alias("tilt"))
    )
    slope = (
        F.col("tilt") * 6.0 / (num_months**3 - num_months)
        if num_months > 1
        else F.lit(0.0)
    )
    forecast = F.col("demand") / num_months + slope * (num_months + 1) / 2
    year, month = divmod(last_month + 1, 12)
    return product_sums.select(
        "product_id",
        F.make_date(F.lit(year), F.lit(month + 1), F.lit(1)).alias("forecast_month"),
        _snap_to_zero(slope).alias("slope"),
        F.greatest(_snap_to_zero(forecast), F.lit(0.0)).alias("forecast"),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) > EPSILON, value).otherwise(0.0)
