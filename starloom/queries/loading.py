"""Load individual tables into an empty warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.load import load_tables
from starloom.queries.support import ArchivedFeeds, create_temp_warehouse
from starloom.warehouse import schema
from starloom.warehouse.schema import TableSpec


def _load_and_read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, **options: bool
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, **options)
    load_tables(warehouse, ArchivedFeeds(spark, data_dir), [*spec.parents, spec])
    return warehouse.read(spec)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension, keeping the last valid row for each product."""
    return _load_and_read_table(spark, data_dir, schema.DIM_PRODUCT)


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from the account, credit card and job feeds."""
    return _load_and_read_table(spark, data_dir, schema.DIM_CUSTOMER)


def load_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the merchant feed and load the merchant dimension."""
    return _load_and_read_table(spark, data_dir, schema.DIM_MERCHANT)


def load_dim_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the staff feed and load the staff dimension."""
    return _load_and_read_table(spark, data_dir, schema.DIM_STAFF)


def load_dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the campaign dimension, parsing its free-text discounts."""
    return _load_and_read_table(spark, data_dir, schema.DIM_CAMPAIGN)


def load_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact table from merchant and staff assignments and order delays."""
    return _load_and_read_table(spark, data_dir, schema.FACT_ORDERS)


def load_fact_orders_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact table, enriched with customer, order time and estimated arrival."""
    return _load_and_read_table(spark, data_dir, schema.FACT_ORDERS, dated_orders=True)


def load_fact_campaign_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and campaigns, then append the offers with valid foreign keys to both."""
    return _load_and_read_table(spark, data_dir, schema.FACT_CAMPAIGN_TRANSACTIONS)


def load_fact_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and products, then append the two line item feeds joined on order ID."""
    return _load_and_read_table(spark, data_dir, schema.FACT_LINE_ITEMS)


def load_fact_line_items_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line item fact table, matching product rows to price rows one-to-one."""
    return _load_and_read_table(
        spark, data_dir, schema.FACT_LINE_ITEMS, pair_lines=True
    )


def load_fact_line_items_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the line item fact table twice, skipping existing rows so the second load adds none.

    Both load reports are attached to the result as column metadata on `line_item_id`.
    """
    spec = schema.FACT_LINE_ITEMS
    feeds = ArchivedFeeds(spark, data_dir)
    dedupe_columns = [name for name in spec.columns if name != spec.serial]
    warehouse = create_temp_warehouse(spark, dedupe_on={spec.name: dedupe_columns})
    load_tables(warehouse, feeds, spec.parents)
    reports = load_tables(warehouse, feeds, [spec]) + load_tables(
        warehouse, feeds, [spec]
    )
    return warehouse.read(spec).withMetadata(
        spec.serial, {"loads": list(map(vars, reports))}
    )
