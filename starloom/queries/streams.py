"""Stream archived tables until all available data is processed, and return the sink tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.load import load_tables
from starloom.queries.support import create_temp_table, create_temp_warehouse
from starloom.sources.archive import FILES_TABLE, Archive
from starloom.sources.delivery import TableDelivery
from starloom.sources.feeds import FEEDS
from starloom.streaming import daily_orders, ingest, upserts
from starloom.warehouse.schema import DIM_PRODUCT, FACT_CAMPAIGN_TRANSACTIONS


def stream_stage_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order files as they arrive, reading each one once."""
    feed = FEEDS["order_data"]
    files_df = TableDelivery(Archive(spark, data_dir).stream(FILES_TABLE)).files(
        feed.pattern
    )
    table = create_temp_table(spark, feed.staged_table)
    ingest.stage_arriving_files(
        files_df, feed, table, allow_pickle=True
    ).awaitTermination()
    return table.read().drop("delivered_on")


def stream_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of catalogue rows into the product dimension."""
    products_df = Archive(spark, data_dir).stream("product_list")
    table = create_temp_table(spark, "dim_product")
    upserts.maintain_dimension(products_df, DIM_PRODUCT, table).awaitTermination()
    return table.read()


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order assignment and delay streams into the order fact table."""
    archive = Archive(spark, data_dir)
    table = create_temp_table(spark, "fact_orders")
    streams = archive.stream("order_with_merchant_data"), archive.stream("order_delays")
    upserts.maintain_orders(*streams, table).awaitTermination()
    return table.read()


def stream_campaign_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate campaign offers against the stored orders and campaigns, and append each once."""
    archive = Archive(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    load_tables(warehouse, archive, FACT_CAMPAIGN_TRANSACTIONS.parents)
    parent_tables = {
        spec.key: warehouse.table(spec) for spec in FACT_CAMPAIGN_TRANSACTIONS.parents
    }
    offers_df = archive.stream("transactional_campaign_data")
    table = create_temp_table(spark, "offers")
    ingest.append_offers(offers_df, parent_tables, table).awaitTermination()
    return table.read()


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running line count, unit count and total value for each order."""
    line_items_df = Archive(spark, data_dir).stream("line_item_data_prices")
    table = create_temp_table(spark, "order_totals")
    upserts.maintain_order_totals(line_items_df, table).awaitTermination()
    return table.read()


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily order and buyer counts, handling corrections that change an order's date."""
    orders_df = Archive(spark, data_dir).stream("order_data")
    table = create_temp_table(spark, "daily_orders")
    daily_orders.maintain_daily_orders(orders_df, table).awaitTermination()
    return daily_orders.read_daily_orders(table)
