"""Test that line item loads are correct across options and avoid needless shuffles and sorts."""

import dataclasses
import random

import pytest

from starloom.operators import dedupe
from starloom.operators.validation import flag_orphans, is_accepted
from starloom.plans.load import load_tables
from starloom.runtime.scratch import materialize
from starloom.warehouse.options import LoadOptions
from starloom.warehouse.schema import FACT_LINE_ITEMS
from starloom.warehouse.store import LoadReport, Warehouse
from tests.support.frames import (
    to_multiset,
    feed,
    get_final_plan,
    count_scanned_rows,
    settings,
    count_shuffled_rows,
)

VALUE_COLUMNS = ["order_id", "product_id", "price", "quantity"]
ORDER_IDS = ["A", "A ", "", "=", "big", "late"]


@pytest.fixture
def parents(spark):
    return {
        "product_list": feed(
            spark,
            "product_id string, product_name string, product_type string, price double",
            [(product_id, None, None, 1.0) for product_id in "PQR"],
        ),
        "order_with_merchant_data": feed(
            spark, "order_id string", [[order_id] for order_id in ORDER_IDS]
        ),
        "order_delays": feed(spark, "order_id string, delay_minutes int", []),
    }


@pytest.fixture
def warehouse(spark, tmp_path, parents):
    warehouse = Warehouse(spark, str(tmp_path))
    load_tables(warehouse, parents, FACT_LINE_ITEMS.parents)
    return warehouse


def make_line_item_feeds(spark, products, prices):
    return {
        "line_item_data_products": feed(
            spark, "order_id string, product_id string", products
        ),
        "line_item_data_prices": feed(
            spark, "order_id string, price double, quantity int", prices
        ),
    }


def load_line_items(warehouse, products, prices, dedupe_keys=None):
    if dedupe_keys:
        options = LoadOptions(dedupe_on={FACT_LINE_ITEMS.name: dedupe_keys})
        warehouse = dataclasses.replace(warehouse, options=options)
    feeds = make_line_item_feeds(warehouse.spark, products, prices)
    return load_tables(warehouse, feeds, [FACT_LINE_ITEMS])[0]


@pytest.mark.parametrize(
    "identity", [VALUE_COLUMNS, ["product_id", "quantity"]], ids=",".join
)
def test_overlapping_loads_keep_first_row_per_dedupe_key(
    warehouse, monkeypatch, identity
):
    monkeypatch.setattr("starloom.operators.joins.TILE_ROWS", 5)
    rng, expected = random.Random(1), {}
    for late_order_ids in ([], ["late"] * 3):
        order_ids = (
            ["A", "A ", "", "=", None, "unknown"] * 4 + ["big"] * 30 + late_order_ids
        )
        products = [
            (order_id, rng.choice([*"PQRX", None]))
            for order_id in rng.sample(order_ids, len(order_ids))
        ]
        prices = [
            (
                order_id,
                rng.choice([1.0, 2.0, None, 1e9]),
                rng.choice([1, None, len(late_order_ids)]),
            )
            for order_id in rng.sample(order_ids, len(order_ids))
        ]
        joined_rows = [
            (*line, *price)
            for line in products
            for order_id, *price in prices
            if order_id == line[0]
        ]
        valid_rows = [row for row in joined_rows if not {"unknown", "X", 1e9} & {*row}]
        previous_count = len(expected)
        for row in valid_rows:
            expected.setdefault(
                tuple(row[VALUE_COLUMNS.index(name)] for name in identity), row
            )

        assert load_line_items(warehouse, products, prices, identity) == LoadReport(
            FACT_LINE_ITEMS.name,
            len(joined_rows),
            len(joined_rows) - len(valid_rows),
            len(expected) - previous_count,
        )
    assert to_multiset(warehouse.read(FACT_LINE_ITEMS)) == to_multiset(
        (surrogate_key, *row) for surrogate_key, row in enumerate(expected.values(), 1)
    )


def test_deduplicates_before_join_fan_out(warehouse, monkeypatch):
    original_dedupe = dedupe._one_per_key
    input_counts = []

    def dedupe_spy(df, *args):
        input_counts.append(df.count())
        return original_dedupe(df, *args)

    monkeypatch.setattr(dedupe, "_one_per_key", dedupe_spy)
    report = load_line_items(
        warehouse, [("A", "P")] * 20, [("A", 1.0, 1)] * 20, VALUE_COLUMNS
    )
    assert report == LoadReport(FACT_LINE_ITEMS.name, 400, 0, 1)
    assert max(input_counts) == 20


def test_aborted_load_and_retry_write_few_bytes_per_row(warehouse, tmp_path):
    def fail_before_commit(table_name):
        raise ConnectionError

    products = [("A", "PQR"[i % 3]) for i in range(400)]
    prices = [("A", i / 4, i) for i in range(400)]
    with pytest.raises(ConnectionError):
        load_line_items(
            dataclasses.replace(warehouse, before_commit=fail_before_commit),
            products,
            prices,
        )
    assert load_line_items(warehouse, products, prices).written_rows == 160_000
    files = (tmp_path / FACT_LINE_ITEMS.name).rglob("*.parquet")
    assert sum(file.stat().st_size for file in files) / (2 * 160_000) < 3


def test_incremental_load_separates_rejected_rows_without_partitioned_write(warehouse):
    for _ in range(2):
        load_line_items(
            warehouse, [("A", "P"), ("A", "X")], [("A", 1.0, 1), ("A", 1e9, 1)]
        )
    table = warehouse.table(FACT_LINE_ITEMS)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "A", "P", 1, 1), (2, "A", "P", 1, 1)]
    )
    assert table.rejected().count() == 6
    assert not any("=" in part.folder for part in table.last_commit().parts)


@pytest.mark.parametrize("most_broadcast, is_shuffled", [(2, False), (0, True)])
def test_flag_orphans_shuffles_only_when_orphan_keys_exceed_broadcast_limit(
    spark, parents, monkeypatch, most_broadcast, is_shuffled
):
    monkeypatch.setattr("starloom.operators.joins.MAX_BROADCAST_KEYS", most_broadcast)
    lines_df = feed(spark, "product_id string", [["P"], ["X"], [None], ["X"], ["P"]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_df = flag_orphans(
            lines_df, parents["product_list"], "product_id", keys_from=lines_df
        )
        assert ("hashpartitioning" in get_final_plan(flagged_df)) == is_shuffled
    assert to_multiset(
        flagged_df.select("source_row", is_accepted(flagged_df))
    ) == to_multiset(enumerate([True, False, True, False, True]))


def test_accepted_rows_are_written_without_rejection_columns(spark, warehouse):
    load_line_items(
        warehouse, [("", "P"), (None, "Q"), ("", "X")], [(None, 2.0, 2), ("", 1.0, 1)]
    )
    written_df = spark.read.parquet(*warehouse.table(FACT_LINE_ITEMS).folders())
    assert written_df.columns == list(FACT_LINE_ITEMS.columns)
    assert to_multiset(written_df) == to_multiset(
        [(1, "", "P", 1, 1), (2, None, "Q", 2, 2)]
    )


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_surrogate_keys_follow_source_order_for_interleaved_orders(
    warehouse, monkeypatch, most_broadcast
):
    monkeypatch.setattr("starloom.operators.joins.MAX_BROADCAST_KEYS", most_broadcast)
    monkeypatch.setattr("starloom.operators.joins.TILE_ROWS", 20)
    rng = random.Random(2)
    interleaved_ids = ["A ", "", "=", None, "unknown"] * 9 + ["big"] * 50
    order_ids = ["A", "A", *rng.sample(interleaved_ids, len(interleaved_ids)), "late"]
    products = [(order_id, rng.choice([*"PQRX", None])) for order_id in order_ids]
    prices = [
        (order_id, rng.choice([1.0, 2.0, None, 1e9]), n)
        for n, order_id in enumerate(order_ids[::-1])
    ]
    joined_rows = [
        (*line, *price)
        for line in products
        for order_id, *price in prices
        if order_id == line[0]
    ]
    valid_rows = [row for row in joined_rows if not {"unknown", "X", 1e9} & {*row}]

    with settings(warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = load_line_items(warehouse, products, prices)
    assert report == LoadReport(
        FACT_LINE_ITEMS.name,
        len(joined_rows),
        len(joined_rows) - len(valid_rows),
        len(valid_rows),
    )
    assert to_multiset(warehouse.read(FACT_LINE_ITEMS)) == to_multiset(
        (surrogate_key, *row) for surrogate_key, row in enumerate(valid_rows, 1)
    )


def test_product_lines_are_shuffled_only_for_numbering_and_join(
    spark, warehouse, parents, monkeypatch
):
    orders = [[f"order {i}"] for i in range(200)]
    parents["order_with_merchant_data"] = feed(spark, "order_id string", orders[1:])
    load_tables(warehouse, parents, FACT_LINE_ITEMS.parents)
    products = [(*order, "P") for order in orders for _ in range(50)]
    prices = [(*order, 1.0, 1) for order in orders]

    monkeypatch.setattr("starloom.operators.joins.MAX_BROADCAST_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_count = count_shuffled_rows(
            spark, lambda: load_line_items(warehouse, products, prices)
        )
    assert warehouse.read(FACT_LINE_ITEMS).count() == 199 * 50
    assert shuffled_count < 3 * len(products)


def test_repeated_load_shuffles_input_once(spark, warehouse):
    products = [(order_id, "P") for order_id in ORDER_IDS]
    prices = [
        (order_id, 1.0, quantity) for order_id in ORDER_IDS for quantity in range(400)
    ]
    assert load_line_items(
        warehouse, products, prices, VALUE_COLUMNS
    ).written_rows == len(prices)

    shuffled_count = count_shuffled_rows(
        spark, lambda: load_line_items(warehouse, products, prices, VALUE_COLUMNS)
    )
    stored_count = warehouse.read(FACT_LINE_ITEMS).count()
    assert stored_count == len(prices)
    assert shuffled_count - stored_count < 1.5 * len(prices)


@pytest.mark.parametrize(
    "identity", [VALUE_COLUMNS, ["order_id", "quantity"]], ids=",".join
)
def test_incremental_load_deduplicates_repeated_and_null_lines(warehouse, identity):
    first_batch = [(None, None), ("", "P")], [(None, None, None), ("", 1.0, 1)]
    second_batch = (
        [
            (None, "Q"),
            (None, None),
            ("", "Q"),
            (None, "Q"),
            ("", "P"),
            ("A", "P"),
            ("=", "P"),
        ],
        [
            (None, 2.0, 2),
            (None, None, None),
            ("", 1.0, 1),
            (None, 1.0, 2),
            *[("A", 1.0, 1)] * 2,
        ],
    )
    expected = {}
    for products, prices in (first_batch, second_batch, ([], [])):
        joined_rows = [
            (*line, *price)
            for line in products
            for order_id, *price in prices
            if order_id == line[0]
        ]
        for row in joined_rows:
            expected.setdefault(
                tuple(row[VALUE_COLUMNS.index(name)] for name in identity), row
            )
        load_line_items(warehouse, products, prices, identity)
    assert to_multiset(warehouse.read(FACT_LINE_ITEMS)) == to_multiset(
        (surrogate_key, *row) for surrogate_key, row in enumerate(expected.values(), 1)
    )


def test_interleaved_orders_are_counted_without_extra_scan(spark, warehouse):
    order_ids = [*ORDER_IDS, None, "unknown"]
    products = [(order_id, "P") for _ in range(400) for order_id in order_ids]
    feeds = make_line_item_feeds(
        spark, products, [(order_id, 1.0, 1) for order_id in order_ids]
    )
    feeds = {name: materialize(df) for name, df in feeds.items()}

    scanned_count = count_scanned_rows(
        spark, lambda: load_tables(warehouse, feeds, [FACT_LINE_ITEMS])
    )
    valid_lines = [line for line in products if "unknown" not in line]
    assert to_multiset(warehouse.read(FACT_LINE_ITEMS)) == to_multiset(
        (surrogate_key, *line, 1, 1)
        for surrogate_key, line in enumerate(valid_lines, 1)
    )
    assert scanned_count < 6.5 * len(products)
