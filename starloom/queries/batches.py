"""Load a feed incrementally, either in two batches split by delivery date or file by file."""

import dataclasses
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType

from starloom.functions.cleaning import to_boolean
from starloom.operators.validation import cast_to_schema
from starloom.plans.batches import (
    insert_new_rows,
    upsert_valid_files,
    upsert_with_outcomes,
)
from starloom.plans.load import load_tables
from starloom.queries.support import create_temp_warehouse
from starloom.sources.archive import Archive
from starloom.warehouse.facts import retry_campaign_transactions
from starloom.warehouse.schema import FACT_CAMPAIGN_TRANSACTIONS, TEXT, TableSpec

SECOND_BATCH_START_DATE = datetime.date(2023, 7, 1)

_ASSIGNMENT_COLUMNS = {"order_id": TEXT, "merchant_id": TEXT, "staff_id": TEXT}
_OFFER_COLUMNS = {"order_id": TEXT, "campaign_id": TEXT, "availed": BooleanType()}
_BATCH_COLUMNS = {"batch_number": IntegerType()}
_SOURCE_COLUMNS = {"source_file": TEXT, "source_row": LongType()}


def _split_into_batches(rows: DataFrame) -> list[DataFrame]:
    is_second_batch = F.col("delivered_on") >= SECOND_BATCH_START_DATE
    return [
        rows.filter(condition).withColumn("batch_number", F.lit(batch_number))
        for batch_number, condition in enumerate([~is_second_batch, is_second_batch], 1)
    ]


def _read_offer_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    offers_df = Archive(spark, data_dir)["transactional_campaign_data"]
    return _split_into_batches(
        offers_df.withColumn("availed", to_boolean(F.col("availed")))
    )


def upsert_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the second batch of order assignments over the first; return each order's outcome."""
    spec = TableSpec("order_assignments", _ASSIGNMENT_COLUMNS, key="order_id")
    first_batch_df, second_batch_df = _split_into_batches(
        Archive(spark, data_dir)["order_with_merchant_data"]
    )
    warehouse = create_temp_warehouse(spark)
    warehouse.upsert(spec, cast_to_schema(first_batch_df, spec.schema))
    return upsert_with_outcomes(warehouse, spec, second_batch_df)


def append_campaign_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append campaign offers in two batches, continuing the ID sequence across batches."""
    columns = {
        "transaction_id": LongType(),
        **_BATCH_COLUMNS,
        **_OFFER_COLUMNS,
        **_SOURCE_COLUMNS,
    }
    spec = TableSpec("campaign_offers", columns, serial="transaction_id")
    warehouse = create_temp_warehouse(spark)
    for batch_df in _read_offer_batches(spark, data_dir):
        warehouse.append(spec, cast_to_schema(batch_df, spec.schema))
    return warehouse.read(spec)


def insert_unseen_campaign_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one offer per order and campaign, replaying the second batch to show idempotency."""
    spec = TableSpec(
        "campaign_offers", {**_OFFER_COLUMNS, **_BATCH_COLUMNS, **_SOURCE_COLUMNS}
    )
    first_batch_df, second_batch_df = _read_offer_batches(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for batch_df in (first_batch_df, second_batch_df, second_batch_df):
        insert_new_rows(warehouse, spec, batch_df, ["order_id", "campaign_id"])
    return warehouse.read(spec)


def retry_quarantined_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches, then retry quarantined offers whose order or campaign arrived late."""
    archive = Archive(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    spec = FACT_CAMPAIGN_TRANSACTIONS
    table = warehouse.create(
        dataclasses.replace(spec, columns={**spec.columns, **_SOURCE_COLUMNS})
    )
    parent_feeds = "campaign_data", "order_with_merchant_data", "order_delays"
    feed_names = *parent_feeds, "transactional_campaign_data"
    for batch_dfs in zip(
        *(_split_into_batches(archive[name]) for name in feed_names), strict=True
    ):
        load_tables(
            warehouse,
            dict(zip(feed_names, batch_dfs, strict=True)),
            [*spec.parents, spec],
        )
    is_recovered = F.col(spec.serial) > table.row_count()
    retry_campaign_transactions(warehouse)

    outcome = F.when(is_recovered, "recovered").otherwise("loaded").alias("outcome")
    stored_df = table.read().select(
        *_SOURCE_COLUMNS, "order_id", "campaign_id", outcome, spec.serial
    )
    raw_id_columns = "raw_values.order_id", "raw_values.campaign_id"
    return stored_df.union(
        table.rejected().select(
            *_SOURCE_COLUMNS, *raw_id_columns, F.lit("quarantined"), F.lit(None)
        )
    )


def strict_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order assignment files in name order, rejecting a whole file if any row is invalid."""
    spec = TableSpec(
        "order_assignments",
        {**_ASSIGNMENT_COLUMNS, "source_file": TEXT},
        key="order_id",
    )
    warehouse = create_temp_warehouse(spark)
    upsert_valid_files(
        warehouse, spec, Archive(spark, data_dir)["order_with_merchant_data"]
    )
    return warehouse.read(spec)
