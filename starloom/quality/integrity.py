"""Find feed rows that the warehouse's key and type constraints would reject or merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import check_foreign_key, check_primary_key
from starloom.operators.joins import union_all
from starloom.operators.validation import cast_to_schema, flag_null_key, mark_rejections
from starloom.runtime.concurrency import map_concurrently
from starloom.sinks.table import Table
from starloom.sources.feeds import FeedRows
from starloom.warehouse.dimensions import validate_campaigns
from starloom.warehouse.line_items import validate_lines
from starloom.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_MERCHANT,
    DIM_PRODUCT,
    DIM_STAFF,
    FACT_ORDERS,
)
from starloom.warehouse.store import Warehouse

# Primary key of each feed that loads into a keyed table.
PRIMARY_KEYS = {
    "product_list": "product_id",
    "user_data": "user_id",
    "campaign_data": "campaign_id",
    "order_with_merchant_data": "order_id",
}

# (feed, column) pairs that reference one of those primary keys.
FOREIGN_KEYS = (
    ("line_item_data_products", "order_id"),
    ("line_item_data_products", "product_id"),
    ("line_item_data_prices", "order_id"),
    ("transactional_campaign_data", "order_id"),
    ("transactional_campaign_data", "campaign_id"),
    ("order_delays", "order_id"),
    ("order_data", "user_id"),
)


def find_primary_key_violations(feeds: FeedRows) -> DataFrame:
    """List null and duplicate keys. A key with one version has only harmless exact duplicates."""
    return union_all(
        [
            check_primary_key(feeds[name], key).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name, key in PRIMARY_KEYS.items()
        ]
    )


def find_foreign_key_violations(feeds: FeedRows) -> DataFrame:
    """List referenced order, product, campaign and user ids missing from their parent feeds."""
    parent_by_key = {key: name for name, key in PRIMARY_KEYS.items()}
    return union_all(
        [
            check_foreign_key(feeds[child], feeds[parent_by_key[key]], key).select(
                F.lit(child).alias("child_table"), F.lit(key).alias("child_column"), "*"
            )
            for child, key in FOREIGN_KEYS
        ]
    )


def find_missing_order_dimensions(warehouse: Warehouse) -> DataFrame:
    """List merchant, staff and customer ids in loaded orders that have no dimension row.

    The order fact does not enforce these foreign keys, so such orders drop out of joined reports.
    """
    orders = warehouse.read(FACT_ORDERS)
    return union_all(
        [
            check_foreign_key(orders, warehouse.read(spec), spec.key).select(
                F.lit(spec.name).alias("dimension_table"),
                "key_value",
                F.col("row_count").alias("order_count"),
            )
            for spec in (DIM_MERCHANT, DIM_STAFF, DIM_CUSTOMER)
        ]
    )


def quarantine_feeds(spark: SparkSession, feeds: FeedRows, root: str) -> DataFrame:
    """Validate the feeds without loading the warehouse, and return rejected rows with reasons.

    Each feed is written to a table under `root`. Valid rows are cast to their target types, and
    invalid rows keep their raw values in the table's rejections.
    """
    validated = {
        "product_list": cast_to_schema(feeds["product_list"], DIM_PRODUCT.schema),
        "user_data": feeds["user_data"],
        "campaign_data": validate_campaigns(feeds["campaign_data"]),
        "order_with_merchant_data": feeds["order_with_merchant_data"],
        "line_item_data_prices": validate_lines(feeds["line_item_data_prices"]),
    }
    for name, key in PRIMARY_KEYS.items():
        validated[name] = flag_null_key(validated[name], key)

    def quarantine_feed(name: str) -> DataFrame:
        table = Table(spark, f"{root}/{name}")
        table.replace(mark_rejections(validated[name]))
        return table.rejected().select(F.lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, quarantine_feed, validated))
