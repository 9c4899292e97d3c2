"""Stage the feeds from their raw files."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.literals import create_literal_df
from starloom.plans.extract import extract
from starloom.queries.support import create_temp_staging
from starloom.sources.archive import Archive
from starloom.sources.feeds import FEEDS, Feed
from starloom.staging import order_products


def _stage_and_read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    staging = create_temp_staging(spark)
    staging.stage(feed, Archive(spark, data_dir).delivery())
    return staging.table(feed.staged_table).read().drop("delivered_on")


def stage_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product catalogue files, which may be in mixed formats."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["product_list"])


def stage_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the credit card files, preserving leading zeros and spaces in card numbers."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["user_credit_card"])


def stage_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer account files, keeping dates as raw strings."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["user_data"])


def stage_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer job files."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["user_job"])


def stage_order_merchant_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the files that assign orders to merchants and staff."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["order_with_merchant_data"])


def stage_merchant_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the merchant files, converting numeric phone numbers to digit strings."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["merchant_data"])


def stage_staff_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the staff files."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["staff_data"])


def stage_campaign_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the campaign files, handling CSVs that mix tab and comma delimiters."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["campaign_data"])


def stage_campaign_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the campaign transaction files, which link campaign offers to orders."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["transactional_campaign_data"])


def stage_line_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the line item price files, parsing quantities as integers."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["line_item_data_prices"])


def stage_line_item_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the line item product files."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["line_item_data_products"])


def stage_order_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order files, stripping non-digit characters from the estimated arrival."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["order_data"])


def stage_order_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order delay files."""
    return _stage_and_read_feed(spark, data_dir, FEEDS["order_delays"])


def stage_feed_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the line item price files using schema inference."""
    feed = Feed(
        "unknown", FEEDS["line_item_data_prices"].pattern, "inferred", columns=()
    )
    return _stage_and_read_feed(spark, data_dir, feed)


def stage_order_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two line item feeds by row position and aggregate by order, product and price."""
    staging = create_temp_staging(spark)
    order_products.stage_order_product_list(staging, Archive(spark, data_dir))
    return staging.table(order_products.ORDER_PRODUCT_LIST).read()


def order_product_list_within_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join line items by position within each order and aggregate by order, product and price."""
    return order_products.order_product_list(
        Archive(spark, data_dir), within_order=True
    )


def extract_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all feeds from the five departments and return file and row counts per table."""
    reports = extract(create_temp_staging(spark), Archive(spark, data_dir).delivery())
    return create_literal_df(
        spark,
        [vars(report) for report in reports],
        "table_name string, department string, files_read bigint, files_skipped bigint,"
        " row_count bigint",
    )
