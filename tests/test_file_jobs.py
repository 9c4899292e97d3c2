"""Test jobs that read raw files against the row-by-row reference implementation."""

from collections import Counter, defaultdict
from copy import deepcopy

import pytest
from starloom.queries import staging
from starloom.sources.decoders import DECODERS
from starloom.sources.feeds import FEEDS
from tests.support.frames import to_multiset
from tests.support.row_by_row import (
    ReferenceWarehouse,
    read_archived_rows,
    read_raw_files,
    build_staged_rows,
)

FEED_BY_JOB = {
    "stage_product_list": "product_list",
    "stage_credit_card": "user_credit_card",
    "stage_user_data": "user_data",
    "stage_user_job": "user_job",
    "stage_order_merchant_data": "order_with_merchant_data",
    "stage_merchant_data": "merchant_data",
    "stage_staff_data": "staff_data",
    "stage_campaign_data": "campaign_data",
    "stage_campaign_transactions": "transactional_campaign_data",
    "stage_line_item_prices": "line_item_data_prices",
    "stage_line_item_products": "line_item_data_products",
    "stage_order_data": "order_data",
    "stage_order_delays": "order_delays",
    "stream_stage_order_files": "order_data",
}


@pytest.fixture(scope="module")
def files(data_dir):
    return read_raw_files(data_dir)


@pytest.fixture(scope="module")
def staged(files):
    return build_staged_rows(files)


@pytest.fixture(scope="module")
def built(staged):
    warehouse = ReferenceWarehouse()
    return warehouse.tables, warehouse.load(staged)


def values(rows):
    return to_multiset(row.values() for row in rows)


@pytest.mark.jobs(*FEED_BY_JOB)
def test_staged_rows(job, result, staged):
    assert result == values(staged[FEED_BY_JOB[job]])


@pytest.mark.jobs(*(f"read_{file_format}_files" for file_format in DECODERS))
def test_decoded_cells_per_format(job, result, files):
    file_format = job.split("_")[1]
    expected = [
        (
            file.path,
            i,
            header,
            *((cell, None) if isinstance(cell, str) else (None, float(cell))),
        )
        for file in files
        if file.format == file_format
        for i, row in enumerate(file.rows)
        for header, cell in row.items()
    ]
    has_numbers = file_format not in ("csv", "html")
    assert result == to_multiset(
        cell if has_numbers else cell[:-1] for cell in expected
    )


@pytest.mark.jobs("feed_file_manifest")
def test_manifest(result, files):
    expected, files_read = [], Counter()
    for file in files:
        status = file.status if file.feed else "unmatched"
        files_read[file.feed] += status == "ok"
        counts = (
            (len(file.rows), files_read[file.feed]) if status == "ok" else (None, None)
        )
        prefix = file.feed and file.feed.pattern[:-1]
        expected.append(
            (file.path, prefix, file.format, status, len(file.content), *counts)
        )
    assert result == to_multiset(expected)


@pytest.mark.jobs("feed_schema_drift")
def test_schema_drift(result, files):
    expected = []
    for feed in FEEDS.values():
        readable_files = [
            file for file in files if file.feed is feed and file.status == "ok"
        ]
        for header in {header for file in readable_files for header in file.headers}:
            matching_files = [file for file in readable_files if header in file.headers]
            type_counts = Counter(
                type(row.get(header)) for file in matching_files for row in file.rows
            )
            cell_counts = (
                type_counts[str],
                type_counts[int] + type_counts[float],
                type_counts[type(None)],
            )
            missing_count = len(readable_files) - len(matching_files)
            expected.append(
                (
                    feed.pattern[:-1],
                    header,
                    len(matching_files),
                    missing_count,
                    *cell_counts,
                )
            )
    assert result == to_multiset(expected)


@pytest.mark.jobs("repeated_feed_files")
def test_duplicate_files(result, files):
    originals, expected = {}, []
    for file in filter(lambda file: file.feed and file.status == "ok", files):
        original_path = originals.setdefault((file.feed, file.content), file.path)
        if original_path != file.path:
            expected.append(
                (file.feed.pattern[:-1], file.path, original_path, len(file.rows))
            )
    assert expected
    assert result == to_multiset(expected)


def test_feed_without_schema_keeps_every_row(spark, data_dir, staged):
    result_df = staging.stage_feed_without_schema(spark, data_dir)
    columns = ["source_file", "source_row", "order_id"]
    expected = [
        [row[name] for name in columns] for row in staged["line_item_data_prices"]
    ]
    assert dict(result_df.dtypes)["quantity"] == "string"
    assert to_multiset(result_df.select(columns)) == to_multiset(expected)


@pytest.mark.jobs("extract_departments")
def test_extract_flow(result, files, staged):
    prices, products = (
        sorted(
            staged[name],
            key=lambda row: (row["order_id"] is None, row["order_id"] or ""),
        )
        for name in ("line_item_data_prices", "line_item_data_products")
    )
    group_keys = {
        (
            price["order_id"],
            price["price"],
            product["product_id"],
            product["product_name"],
        )
        for price, product in zip(prices, products, strict=False)
    }
    non_null_key_count = sum(None not in key for key in group_keys)
    expected = [("order_product_list", "operations", None, None, non_null_key_count)]
    for feed in FEEDS.values():
        readable_counts = Counter(
            file.status == "ok" for file in files if file.feed is feed
        )
        counts = readable_counts[True], readable_counts[False], len(staged[feed.name])
        expected.append((feed.staged_table, feed.department, *counts))
    assert result == to_multiset(expected)


@pytest.mark.jobs("load_dim_merchant", "load_dim_staff")
def test_merchant_and_staff_dimensions(job, result, built):
    assert result == values(built[0][job.removeprefix("load_")].values())


@pytest.mark.jobs("load_dimensions")
def test_dimension_flow(result, data_dir, staged):
    feeds = read_archived_rows(data_dir) | {
        n: staged[n] for n in ("merchant_data", "staff_data")
    }
    warehouse = ReferenceWarehouse()
    rejected_counts = warehouse.load(feeds)
    main_feed_by_table = {
        "dim_product": "product_list",
        "dim_customer": "user_data",
        "dim_merchant": "merchant_data",
        "dim_staff": "staff_data",
        "dim_campaign": "campaign_data",
    }
    assert result == to_multiset(
        (table, len(feeds[feed]), rejected_counts[table], len(warehouse.tables[table]))
        for table, feed in main_feed_by_table.items()
    )


@pytest.mark.jobs("build_warehouse")
def test_build_summary(result, built):
    tables, rejected_counts = built
    expected = []
    for name, rows in tables.items():
        null_count = sum(
            value is None for row in rows.values() for value in row.values()
        )
        expected.append((name, len(rows), rejected_counts[name], null_count))
    assert result == to_multiset(expected)


@pytest.mark.jobs("check_order_dimensions")
def test_missing_order_dimensions(result, data_dir, staged):
    warehouse = ReferenceWarehouse()
    warehouse.load(
        read_archived_rows(data_dir)
        | {n: staged[n] for n in ("merchant_data", "staff_data")}
    )
    foreign_keys = {
        "dim_merchant": "merchant_id",
        "dim_staff": "staff_id",
        "dim_customer": "user_id",
    }
    buyers = {
        row["order_id"]: row["user_id"]
        for row in read_archived_rows(data_dir)["order_data"]
    }
    orders = [
        row | {"user_id": buyers.get(i)}
        for i, row in warehouse.tables["fact_orders"].items()
    ]
    orphan_counts = Counter(
        (table, order[key])
        for order in orders
        for table, key in foreign_keys.items()
        if order[key] is not None and order[key] not in warehouse.tables[table]
    )
    assert result == to_multiset(
        (*reference, count) for reference, count in orphan_counts.items()
    )


@pytest.mark.jobs("refresh_warehouse")
def test_refresh_summary(result, data_dir, staged):
    warehouse = ReferenceWarehouse()
    warehouse.load(read_archived_rows(data_dir))
    before = deepcopy(warehouse.tables)
    rejected_counts = warehouse.load(staged)
    expected = []
    for name, rows in warehouse.tables.items():
        changed_count = sum(
            rows[key] != old_row for key, old_row in before[name].items()
        )
        expected.append(
            (name, len(before[name]), len(rows), changed_count, rejected_counts[name])
        )
    assert result == to_multiset(expected)


@pytest.mark.jobs("staff_workload")
def test_staff_workload(result, data_dir, built):
    orders = {
        row["order_id"]: row
        for row in read_archived_rows(data_dir)["order_with_merchant_data"]
    }
    orders.pop(None, None)
    merchants_by_staff = defaultdict(list)
    for order in orders.values():
        merchants_by_staff[order["staff_id"]].append(order["merchant_id"])
    staff, expected = built[0]["dim_staff"], []
    for staff_id, member in staff.items():
        peers = [
            other for other in staff if staff[other]["job_level"] == member["job_level"]
        ]
        rank = 1 + sum(
            len(merchants_by_staff[peer]) > len(merchants_by_staff[staff_id])
            for peer in peers
        )
        counts = len(merchants_by_staff[staff_id]), len(
            set(merchants_by_staff[staff_id]) - {None}
        )
        expected.append((staff_id, member["name"], member["job_level"], *counts, rank))
    assert result == to_multiset(expected)
