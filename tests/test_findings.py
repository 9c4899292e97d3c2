"""Test that data quality reports match the results of actual loads."""

import pytest
from pyspark.sql import functions as F

from starloom.plans.load import load_tables
from starloom.queries import quality
from starloom.queries.support import create_temp_warehouse
from starloom.sources.archive import Archive
from starloom.sources.feeds import FEEDS
from starloom.warehouse.schema import (
    DIM_CAMPAIGN,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
)
from tests.support.frames import to_multiset
from tests.support.row_by_row import read_archived_rows


@pytest.fixture(scope="module")
def audit(spark, messy_dir):
    return quality.load_audit(spark, messy_dir)


def test_late_overwrites_match_diff_between_full_and_incremental_loads(
    spark, messy_dir
):
    archive = Archive(spark, messy_dir)
    tables = [DIM_PRODUCT, DIM_CUSTOMER, DIM_CAMPAIGN, FACT_ORDERS]
    full = create_temp_warehouse(spark)
    incremental = create_temp_warehouse(spark)
    load_tables(full, archive, tables)
    days = {
        row["delivered_on"]
        for rows in read_archived_rows(messy_dir).values()
        for row in rows
    }
    for day in sorted(days):
        load_tables(
            incremental,
            {n: archive[n].filter(F.col("delivered_on") == day) for n in FEEDS},
            tables,
        )

    expected = []
    for spec in tables:
        snapshots = (
            sorted(warehouse.read(spec).collect()) for warehouse in (full, incremental)
        )
        for full_row, incremental_row in zip(*snapshots, strict=True):
            if changed_columns := [
                c for c in spec.columns if full_row[c] != incremental_row[c]
            ]:
                expected.append(
                    (spec.name, full_row[spec.key], ",".join(changed_columns))
                )
    assert {name for name, *_ in expected} == {spec.name for spec in tables}
    assert to_multiset(
        row[:3] for row in quality.late_file_overwrites(spark, messy_dir).collect()
    ) == to_multiset(expected)


def test_join_inflation_total_matches_audit(spark, messy_dir, audit):
    (joined_count,) = (
        quality.line_join_inflation(spark, messy_dir).agg(F.sum("joined_rows")).first()
    )
    assert (
        joined_count
        == audit.filter("table_name = 'fact_line_items'").first().joined_rows
    )


def test_audit_metadata_lists_joined_columns(audit):
    columns = audit.schema["table_name"].metadata["joined_columns"]
    assert columns["fact_orders"] == [
        "order_id",
        "merchant_id",
        "staff_id",
        "delay_minutes",
    ]
    assert {"name", "name_1", "name_2"} < set(columns["dim_customer"]) and len(
        columns
    ) == 6
