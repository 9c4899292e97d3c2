"""Train models on older archived rows and score the newer ones."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.models import demand, outcomes, product_types, recommendations, segments
from starloom.sources.archive import Archive

NEW_ORDERS_START_DATE = datetime.date(2023, 7, 1)
NEW_PRODUCTS_START_DATE = datetime.date(2023, 1, 1)


def predict_order_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new order is delayed."""
    return outcomes.predict_delays(Archive(spark, data_dir), NEW_ORDERS_START_DATE)


def predict_campaign_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new campaign offer is redeemed."""
    return outcomes.predict_offer_uptake(
        Archive(spark, data_dir), NEW_ORDERS_START_DATE
    )


def fill_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product type from the name for products that are new or missing a type."""
    return product_types.predict_types(
        Archive(spark, data_dir), NEW_PRODUCTS_START_DATE
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.buyer_segments(Archive(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    return recommendations.recommend(Archive(spark, data_dir), NEW_ORDERS_START_DATE)


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly demand trend for every product and forecast the next month."""
    return demand.forecast_demand(Archive(spark, data_dir))
