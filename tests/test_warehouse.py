"""Tests for warehouse loader validation, quarantine, reruns and load options."""

import dataclasses
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.errors import ConcurrentWriteError, MissingInputError, RejectedRowsError
from starloom.plans.batches import upsert_valid_files
from starloom.plans.load import load_tables
from starloom.quality.integrity import quarantine_feeds
from starloom.sinks.table import Table
from starloom.sources.archive import Archive
from starloom.warehouse import dimensions, facts, line_items
from starloom.warehouse.options import LoadOptions
from starloom.warehouse.schema import (
    DIM_CAMPAIGN,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CAMPAIGN_TRANSACTIONS,
    FACT_LINE_ITEMS,
    FACT_ORDERS,
)
from starloom.warehouse.store import LoadReport, Warehouse
from tests.support.frames import to_multiset, feed

PRODUCT_SCHEMA = (
    "product_id string, product_name string, product_type string, price double"
)
CAMPAIGN_SCHEMA = "campaign_id string, campaign_name string, campaign_description string, discount string"
PARENT_TABLES = [DIM_PRODUCT, DIM_CAMPAIGN, FACT_ORDERS]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def feeds(spark):
    return {
        "product_list": feed(
            spark, PRODUCT_SCHEMA, [("P", "pen", None, 1.0), ("Q", "quill", None, 1e9)]
        ),
        "campaign_data": feed(
            spark, CAMPAIGN_SCHEMA, [("C", "", "", "5%"), (None, "", "", "1000%")]
        ),
        "order_with_merchant_data": feed(spark, "order_id string", [["A"]]),
        "order_delays": feed(spark, "order_id string, delay_minutes int", [("A", 90)]),
        "transactional_campaign_data": feed(
            spark,
            "order_id string, campaign_id string, availed string",
            [("A", "C", "no"), ("B", "D", "yes"), (None, None, "maybe")],
        ),
        "line_item_data_products": feed(
            spark,
            "order_id string, product_id string",
            [("A", "P"), ("A", "Q"), ("A", "P")],
        ),
        "line_item_data_prices": feed(
            spark,
            "order_id string, price double, quantity string",
            [("A", 1.0, "2pcs"), ("A", 1.0, "3000000000 pcs")],
        ),
    }


def with_options(warehouse, **options):
    return dataclasses.replace(warehouse, options=LoadOptions(**options))


def reasons(warehouse, spec):
    return sorted(row.reasons for row in warehouse.table(spec).rejected().collect())


def test_incremental_load_upserts_full_rows_without_deleting(spark, warehouse):
    first_batch = [("P", "pen", "office", 1.0), ("Q", "quill", "office", 2.0)]
    second_batch = [
        ("P", "new pen", None, 3.0),
        ("P", None, None, None),
        ("R", "rope", None, 4.0),
    ]
    for rows in (first_batch, second_batch, second_batch):
        dimensions.load_products(
            warehouse, {"product_list": feed(spark, PRODUCT_SCHEMA, rows)}
        )
    assert to_multiset(warehouse.read(DIM_PRODUCT)) == to_multiset(
        [("P", None, None, None), ("Q", "quill", "office", 2), ("R", "rope", None, 4)]
    )


def test_rejected_row_retains_lineage_reason_and_raw_values(warehouse, feeds):
    assert dimensions.load_products(warehouse, feeds) == LoadReport(
        "dim_product", 2, 1, 1
    )
    (rejected_row,) = warehouse.table(DIM_PRODUCT).rejected().collect()
    assert rejected_row[:3] == ("a.csv", 1, "price_range")
    assert rejected_row.raw_values["product_id"] == "Q"
    assert float(rejected_row.raw_values["price"]) == 1e9


def test_missing_required_column_raises(warehouse, feeds):
    with pytest.raises(
        MissingInputError, match="product_list lacks required columns: price"
    ):
        dimensions.load_products(
            warehouse, {"product_list": feeds["product_list"].drop("price")}
        )


def test_missing_input_or_parent_table_raises(spark, warehouse, feeds, tmp_path):
    with pytest.raises(MissingInputError, match="product_list"):
        dimensions.load_products(warehouse, Archive(spark, str(tmp_path)))
    for loader in (facts.load_campaign_transactions, line_items.load_line_items):
        with pytest.raises(MissingInputError, match="fact_orders"):
            loader(warehouse, feeds)


def test_strict_mode_aborts_on_rejected_rows_except_for_campaigns(warehouse, feeds):
    strict_warehouse = with_options(warehouse, strict=True)
    with pytest.raises(
        RejectedRowsError, match="row 1 of a.csv is rejected for price_range"
    ):
        load_tables(strict_warehouse, feeds, [DIM_CAMPAIGN, DIM_PRODUCT, FACT_ORDERS])
    assert reasons(warehouse, DIM_CAMPAIGN) == ["discount_range,null_key"]
    assert not warehouse.table(DIM_PRODUCT).exists()
    assert not warehouse.table(FACT_ORDERS).exists()


@pytest.mark.parametrize("spec", [FACT_CAMPAIGN_TRANSACTIONS, FACT_LINE_ITEMS])
def test_strict_mode_failure_writes_no_fact_rows(warehouse, feeds, spec):
    load_tables(warehouse, feeds, spec.parents)
    with pytest.raises(RejectedRowsError):
        load_tables(with_options(warehouse, strict=True), feeds, [spec])
    assert warehouse.read(spec).isEmpty()
    assert not warehouse.table(spec).unused_folders()


def test_customers_require_only_user_id_and_take_name_from_user_data(spark, warehouse):
    feeds = {
        "user_data": feed(spark, "user_id string, name string", [("U", None)]),
        "user_credit_card": feed(
            spark, "user_id string, name string", [("U", "HOLDER")]
        ),
        "user_job": feed(
            spark, "user_id string, job_level string", [("U", "a"), ("U", "b")]
        ),
    }
    dimensions.load_customers(warehouse, feeds)
    customer = warehouse.read(DIM_CUSTOMER).first().asDict()
    assert customer == dict.fromkeys(DIM_CUSTOMER.columns) | {
        "user_id": "U",
        "job_level": "b",
    }


def test_orders_accept_column_aliases(spark, warehouse, feeds):
    orders_df = feed(
        spark,
        "order_id string, order_date string",
        [("A", "03/04/2021"), ("B", "soon")],
    )
    facts.load_orders(warehouse, feeds | {"order_with_merchant_data": orders_df})
    loaded_df = warehouse.read(FACT_ORDERS).select(
        "order_id", "transaction_date", "delay_in_days"
    )
    assert to_multiset(loaded_df) == to_multiset([("A", datetime(2021, 3, 4), 90)])
    assert reasons(warehouse, FACT_ORDERS) == ["transaction_date_format"]


def test_availed_defaults_to_true_when_column_is_missing(spark, warehouse, feeds):
    feed_overrides = {
        "transactional_campaign_data": feed(spark, "order_id string", [["A"]])
    }
    load_tables(
        warehouse, feeds | feed_overrides, [*PARENT_TABLES, FACT_CAMPAIGN_TRANSACTIONS]
    )
    loaded_df = warehouse.read(FACT_CAMPAIGN_TRANSACTIONS)
    assert to_multiset(loaded_df) == to_multiset([(1, "A", None, None, None, True)])


def test_spelled_flags_option_parses_boolean_strings(warehouse, feeds):
    spec = FACT_CAMPAIGN_TRANSACTIONS
    load_tables(
        with_options(warehouse, spelled_flags=True), feeds, [*PARENT_TABLES, spec]
    )
    assert to_multiset(
        warehouse.read(spec).select("order_id", "availed")
    ) == to_multiset([("A", False)])
    assert reasons(warehouse, spec) == [
        "availed_format",
        "unknown_campaign_id,unknown_order_id",
    ]


@pytest.mark.parametrize("spec", [FACT_CAMPAIGN_TRANSACTIONS, FACT_LINE_ITEMS])
def test_reload_continues_surrogate_key_sequence_unless_deduplicated(
    warehouse, feeds, spec
):
    dedupe_warehouse = with_options(warehouse, dedupe_on={spec.name: ["order_id"]})
    load_tables(warehouse, feeds, [*spec.parents, spec])
    load_tables(dedupe_warehouse, feeds, [spec])
    load_tables(warehouse, feeds, [spec])
    assert to_multiset(warehouse.read(spec).select(spec.serial)) == to_multiset(
        [[1], [2], [3], [4]]
    )


def test_date_formats_are_configurable(spark, warehouse, feeds):
    dates = [["4/3/2021 05:06"], ["2021-03-04"]]
    feed_overrides = {
        name: feed(spark, "user_id string", [])
        for name in ("user_credit_card", "user_job")
    }
    feed_overrides["user_data"] = feed(
        spark, "user_id string, creation_date string", [row * 2 for row in dates]
    )
    feed_overrides["transactional_campaign_data"] = feed(
        spark, "transaction_date string", dates
    )
    specs_by_column = {
        "creation_date": DIM_CUSTOMER,
        "transaction_date": FACT_CAMPAIGN_TRANSACTIONS,
    }
    day_first_warehouse = with_options(warehouse, date_notations=["day_first"])
    load_tables(
        day_first_warehouse,
        feeds | feed_overrides,
        [*PARENT_TABLES, *specs_by_column.values()],
    )
    for column, spec in specs_by_column.items():
        assert to_multiset(warehouse.read(spec).select(column)) == to_multiset(
            [[datetime(2021, 3, 4, 5, 6)], [None]]
        )


def test_interrupted_retry_does_not_lose_or_duplicate_campaign_transactions(
    spark, warehouse, feeds
):
    def fail_commit(table_name):
        raise ConnectionError

    spec = FACT_CAMPAIGN_TRANSACTIONS
    load_tables(warehouse, feeds, [*spec.parents, spec])
    for dtype, flags in {
        "boolean": [False, None],
        "int": [0, None],
        "string": ["0", ""],
    }.items():
        transactions_df = feed(
            spark,
            f"order_id string, availed {dtype}",
            [("B", flag) for flag in flags],
            dtype,
        )
        facts.load_campaign_transactions(
            warehouse, {"transactional_campaign_data": transactions_df}
        )
    late_order_feeds = {
        "order_with_merchant_data": feed(spark, "order_id string", [["B"]])
    }
    facts.load_orders(warehouse, feeds | late_order_feeds)

    with pytest.raises(ConnectionError):
        facts.retry_campaign_transactions(
            dataclasses.replace(warehouse, before_commit=fail_commit)
        )
    reports = [facts.retry_campaign_transactions(warehouse) for _ in range(2)]

    assert reports == [LoadReport(spec.name, 7, 1, 6), LoadReport(spec.name, 1, 1, 0)]
    recovered_df = (
        warehouse.read(spec).filter("order_id = 'B'").select(spec.serial, "availed")
    )
    assert to_multiset(recovered_df) == to_multiset(
        enumerate([False, False, False, True, True, False], 3)
    )
    (rejected_row,) = warehouse.table(spec).rejected().collect()
    assert (rejected_row.reasons, rejected_row.raw_values["availed"]) == (
        "unknown_campaign_id",
        "yes",
    )


def test_line_item_ids_stay_sequential_with_skewed_join_key(spark, warehouse, feeds):
    order_ids = [["A", None, "B"][i % 3] if i < 9 else "A" for i in range(5006)]
    price_rows = [
        (order_id, 1e9 if i % 7 == 0 else 1.0, str(i))
        for i, order_id in enumerate(order_ids)
    ]
    feed_overrides = {
        "order_with_merchant_data": feed(spark, "order_id string", [["A"], ["B"]]),
        "line_item_data_prices": feed(
            spark, "order_id string, price double, quantity string", price_rows
        ),
        "line_item_data_products": feed(
            spark,
            "order_id string, product_id string",
            [(order_id, "P") for order_id in order_ids[:11]],
        ),
    }
    load_tables(
        warehouse, feeds | feed_overrides, [*FACT_LINE_ITEMS.parents, FACT_LINE_ITEMS]
    )
    expected_rows = [
        (key, int(qty))
        for key in order_ids[:11]
        for price_key, price, qty in price_rows
        if (price_key, price) == (key, 1)
    ]
    loaded_df = warehouse.read(FACT_LINE_ITEMS).select(
        "line_item_id", "order_id", "quantity"
    )
    assert to_multiset(loaded_df) == to_multiset(
        (item_id, *row) for item_id, row in enumerate(expected_rows, 1)
    )


def test_surrogate_keys_continue_after_migrated_rows(spark, warehouse, feeds):
    with warehouse.create(FACT_LINE_ITEMS).transaction() as transaction:
        transaction.append(feed(spark, "line_item_id int", [[7], [40]]))
    load_tables(warehouse, feeds, [*PARENT_TABLES, FACT_LINE_ITEMS])
    ids_df = warehouse.read(FACT_LINE_ITEMS).select("line_item_id")
    assert to_multiset(ids_df) == to_multiset([[7], [40], [41], [42]])


def test_same_run_cannot_commit_to_table_twice(warehouse, feeds):
    run_warehouse = dataclasses.replace(warehouse, run_id="night")
    dimensions.load_products(run_warehouse, feeds)
    with pytest.raises(ConcurrentWriteError):
        dimensions.load_products(run_warehouse, feeds)


def test_rejected_line_item_combines_reasons_from_product_and_price_rows(
    warehouse, feeds
):
    *_, report = load_tables(warehouse, feeds, [*PARENT_TABLES, FACT_LINE_ITEMS])
    assert report == LoadReport("fact_line_items", 6, 4, 2)
    rejected_df = warehouse.table(FACT_LINE_ITEMS).rejected()
    (rejected_row,) = rejected_df.filter(
        F.col("reasons") == "quantity_range,unknown_product_id"
    ).collect()
    assert (rejected_row.source_row, rejected_row.raw_values["price_source_row"]) == (
        1,
        "1",
    )
    assert rejected_row.raw_values["quantity"] == "3000000000 pcs"


def test_pair_lines_option_rejects_unmatched_lines(warehouse, feeds):
    load_tables(
        with_options(warehouse, pair_lines=True),
        feeds,
        [*PARENT_TABLES, FACT_LINE_ITEMS],
    )
    assert to_multiset(warehouse.read(FACT_LINE_ITEMS)) == to_multiset(
        [(1, "A", "P", Decimal(1), 2)]
    )
    expected = ["quantity_range,unknown_product_id", "unpaired_product_line"]
    assert reasons(warehouse, FACT_LINE_ITEMS) == expected


def test_restarted_run_loads_only_uncommitted_tables(spark, warehouse, feeds):
    def fail_line_items_commit(table_name):
        if table_name == FACT_LINE_ITEMS.name:
            raise ConnectionError

    specs = [*PARENT_TABLES, FACT_CAMPAIGN_TRANSACTIONS, FACT_LINE_ITEMS]
    failing_warehouse = Warehouse(
        spark, warehouse.root, run_id="night", before_commit=fail_line_items_commit
    )
    with pytest.raises(ConnectionError):
        load_tables(failing_warehouse, feeds, specs)
    assert warehouse.table(FACT_LINE_ITEMS).unused_folders()
    assert warehouse.read(FACT_LINE_ITEMS).isEmpty()

    restarted_warehouse = Warehouse(spark, warehouse.root, run_id="night")
    line_item_feeds = {
        name: df for name, df in feeds.items() if name.startswith("line_item")
    }
    reports = load_tables(restarted_warehouse, line_item_feeds, specs)
    assert load_tables(restarted_warehouse, {}, specs) == reports
    for spec, report in zip(specs[3:], reports[3:], strict=True):
        assert warehouse.table(spec).rejected().count() == report.rejected_rows
        assert warehouse.read(spec).count() == report.input_rows - report.rejected_rows


def test_rejected_file_is_reported_once(spark, warehouse):
    valid_df = feed(spark, PRODUCT_SCHEMA, [("P", "pen", None, 1.0)], "1.csv")
    invalid_df = feed(
        spark,
        PRODUCT_SCHEMA,
        [("P", "", "", 2.0), ("Q", "", "", 1e9), (None, "", "", 1)],
        "2.csv",
    )
    assert upsert_valid_files(warehouse, DIM_PRODUCT, valid_df.union(invalid_df)) == 1
    assert to_multiset(warehouse.read(DIM_PRODUCT)) == to_multiset(
        [("P", "pen", None, 1)]
    )
    rejected_df = (
        warehouse.table(DIM_PRODUCT).rejected().drop("raw_values", "raw_types")
    )
    assert to_multiset(rejected_df) == to_multiset([("2.csv", 1, "price_range")])


def test_quarantine_accounts_for_every_input_row(spark, messy_dir, tmp_path):
    archive = Archive(spark, messy_dir)
    quarantine_feeds(spark, archive, str(tmp_path))
    for folder in tmp_path.iterdir():
        table = Table(spark, str(folder))
        lineage_columns = ["source_file", "source_row"]
        combined_df = (
            table.read()
            .select(lineage_columns)
            .union(table.rejected().select(lineage_columns))
        )
        assert to_multiset(combined_df) == to_multiset(
            archive[folder.name].select(lineage_columns)
        )
