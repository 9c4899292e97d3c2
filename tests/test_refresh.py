"""Tests for incremental refresh, which reports exact changes without rewriting unchanged rows."""

import pytest
from starloom.warehouse.schema import FACT_ORDERS
from starloom.warehouse.store import Warehouse
from tests.support.frames import (
    to_multiset,
    feed,
    get_final_plan,
    settings,
    count_shuffled_rows,
)

STORED_ROW_COUNT = 3000
DELIVERED_ROWS = [("0", "M"), ("1", None), ("2", "other"), ("new", "M"), (None, "M")]


def upsert(warehouse, rows):
    orders_df = feed(warehouse.spark, "order_id string, merchant_id string", rows)
    return warehouse.upsert(FACT_ORDERS, orders_df)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    upsert(warehouse, [(str(i), "M") for i in range(STORED_ROW_COUNT)])
    return warehouse


def test_keys_of_pending_batches_are_read_without_join(warehouse):
    upsert(warehouse, DELIVERED_ROWS)
    keys_df = warehouse.keys(FACT_ORDERS)
    assert set(to_multiset(keys_df)) == set(
        to_multiset(warehouse.read(FACT_ORDERS).select("order_id"))
    )
    assert "Join" not in get_final_plan(keys_df)
