"""Run end-to-end pipelines and report their row counts."""

import contextlib
import dataclasses
from concurrent.futures import CancelledError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.literals import create_literal_df
from starloom.plans import build, load
from starloom.queries.support import (
    ArchivedFeeds,
    create_temp_staging,
    create_temp_warehouse,
)
from starloom.sources.archive import Archive
from starloom.warehouse import schema
from starloom.warehouse.summary import load_summary

# Merchants and staff are only available as raw files; all other tables have archived rows.
_ARCHIVED_TABLES = (
    schema.DIM_PRODUCT,
    schema.DIM_CUSTOMER,
    schema.DIM_CAMPAIGN,
    *schema.FACTS,
)
_FACTS_AND_PARENTS = (schema.DIM_PRODUCT, schema.DIM_CAMPAIGN, *schema.FACTS)
_ROW_COUNT_COLUMNS = ("table_name", "input_rows", "rejected_rows", "stored_rows")


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five dimensions and return input, rejected and stored row counts for each."""
    warehouse = create_temp_warehouse(spark)
    reports = load.load_dimensions(warehouse, ArchivedFeeds(spark, data_dir))
    return load_summary(warehouse, reports).select(*_ROW_COUNT_COLUMNS)


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three fact tables and return input, rejected and stored row counts for each."""
    warehouse = create_temp_warehouse(spark)
    reports = load.load_tables(warehouse, Archive(spark, data_dir), _FACTS_AND_PARENTS)
    return load_summary(warehouse, reports[-len(schema.FACTS) :]).select(
        *_ROW_COUNT_COLUMNS
    )


def resume_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel the fact load before its last commit; count visible rows before and after resuming."""
    archive = Archive(spark, data_dir)
    warehouse = dataclasses.replace(create_temp_warehouse(spark), run_id="first-load")

    def cancel_line_items_commit(table_name: str) -> None:
        if table_name == schema.FACT_LINE_ITEMS.name:
            raise CancelledError

    with contextlib.suppress(CancelledError):
        failing_warehouse = dataclasses.replace(
            warehouse, before_commit=cancel_line_items_commit
        )
        load.load_tables(failing_warehouse, archive, _FACTS_AND_PARENTS)
    row_count_exprs = [
        F.when(F.col("table_name") == spec.name, warehouse.read(spec).count())
        for spec in schema.FACTS
    ]
    rows_at_stop = F.coalesce(*row_count_exprs).cast("bigint").alias("rows_at_stop")

    summary_df = load_summary(warehouse, load.load_facts(warehouse, archive))
    return summary_df.select("table_name", rows_at_stop, "stored_rows", "last_id")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the raw files; count each table's rows, rejections and nulls."""
    warehouse = create_temp_warehouse(spark)
    build_result = build.build(
        Archive(spark, data_dir).delivery(), create_temp_staging(spark), warehouse
    )
    summary_df = load_summary(warehouse, build_result.loaded)
    return summary_df.select("table_name", "stored_rows", "rejected_rows", "null_cells")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the warehouse from archived rows, refresh it from the raw files and report changes."""
    archive = Archive(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    load.load_tables(warehouse, archive, _ARCHIVED_TABLES)
    reports = build.refresh(archive.delivery(), create_temp_staging(spark), warehouse)
    return create_literal_df(
        spark,
        [vars(report) for report in reports],
        "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint,"
        " rejected_rows bigint",
    )
