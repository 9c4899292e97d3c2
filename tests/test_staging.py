"""Tests for staging source files from a folder."""

import dataclasses
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.errors import MissingInputError, SkippedFilesError
from starloom.sources.delivery import FolderDelivery
from starloom.sources.feeds import FEEDS, Feed
from starloom.staging.area import StagingArea, StagingOptions
from tests.support.exports import WRITERS, as_csv, as_json, as_parquet, write_files
from tests.support.frames import to_multiset, feed

PRICES_FEED = FEEDS["line_item_data_prices"]
PATH_PREFIX = "operations/line_item_data_prices"
HEADERS = ["order_id", "price", "quantity"]


@pytest.fixture
def deliver(spark, tmp_path):
    return lambda files: FolderDelivery(spark, write_files(tmp_path / "source", files))


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(
        spark, str(tmp_path / "staging"), StagingOptions(allow_pickle=True)
    )


def test_all_six_formats_produce_identical_rows(staging, deliver):
    rows = [("O1", 1.005, "2pcs"), (None, None, "none")]
    delivery = deliver(
        {
            f"{PATH_PREFIX}.{ext}": writer(HEADERS, rows)
            for ext, writer in WRITERS.items()
        }
    )

    report = staging.stage(PRICES_FEED, delivery)

    assert (report.files_read, report.files_skipped, report.row_count) == (6, 0, 12)
    staged_df = staging[PRICES_FEED.name].select("source_row", *HEADERS)
    assert to_multiset(staged_df) == to_multiset(
        [(0, "O1", 1.005, 2), (1, None, None, None)] * 6
    )


def test_columns_align_by_header_and_numeric_values_skip_cleaning(staging, deliver):
    files = {
        f"{PATH_PREFIX}1.csv": as_csv(["", "quantity", "order_id"], [(0, "-3", "007")]),
        f"{PATH_PREFIX}2.parquet": as_parquet(
            ["order_id", "Price", "quantity"], [(2**62, 1.0, -3.0)]
        ),
        f"{PATH_PREFIX}3.json": as_json(HEADERS, [(1005550123.0, "1.5", 1.5)]),
    }
    staging.stage(PRICES_FEED, deliver(files))
    expected = [("007", None, 3), (str(2**62), None, -3), ("1005550123", 1.5, None)]
    assert to_multiset(staging[PRICES_FEED.name].select(HEADERS)) == to_multiset(
        expected
    )


def test_integer_column_accepts_only_in_range_whole_numbers(staging, deliver):
    raw_values = ["3.0", "-2", 4.0, "2.5", 2.5, "soon", 2**31, "Infinity"]
    content = as_json(["delay_minutes"], [[value] for value in raw_values])
    staging.stage(
        FEEDS["order_delays"], deliver({"operations/order_delays.json": content})
    )
    staged_rows = staging["order_delays"].orderBy("source_row").collect()
    assert [row.delay_minutes for row in staged_rows] == [
        3,
        -2,
        4,
        None,
        None,
        None,
        None,
        None,
    ]


def test_custom_pattern_stages_only_matching_files(staging, deliver):
    files = {
        f"{PATH_PREFIX}.{ext}": writer(HEADERS, [("O1", 1, 1)])
        for ext, writer in WRITERS.items()
    }
    staging.stage(
        dataclasses.replace(PRICES_FEED, pattern=f"{PATH_PREFIX}*.parquet"),
        deliver(files),
    )
    assert to_multiset(staging[PRICES_FEED.name].select("source_file")) == to_multiset(
        [[f"{PATH_PREFIX}.parquet"]]
    )


def test_feed_without_files_raises_with_feed_name(staging, deliver):
    with pytest.raises(MissingInputError, match=PRICES_FEED.name):
        staging.stage(PRICES_FEED, deliver({"operations/other.csv": b"a\n"}))


def test_missing_source_folder_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        FolderDelivery(spark, str(tmp_path / "absent"))


def test_skipped_files_are_reported_or_raise_in_strict_mode(staging, deliver):
    files = {
        f"{PATH_PREFIX}.csv": as_csv(HEADERS, [("O1", 1, 1)]),
        f"{PATH_PREFIX}.CSV": b"a",
    }
    delivery = deliver(
        files | {f"{PATH_PREFIX}.pkl": b"never loaded", f"{PATH_PREFIX}.json": b"[{"}
    )
    lenient_staging = dataclasses.replace(staging, options=StagingOptions())
    strict_staging = dataclasses.replace(staging, options=StagingOptions(strict=True))

    assert lenient_staging.stage(PRICES_FEED, delivery).files_skipped == 3
    table = staging.table(PRICES_FEED.staged_table)
    assert to_multiset(table.rejected().select("status")) == to_multiset(
        [["unsupported"], ["untrusted"], ["unreadable"]]
    )

    previous_commit = table.last_commit()
    with pytest.raises(SkippedFilesError, match="CSV is unsupported"):
        strict_staging.stage(PRICES_FEED, delivery)
    assert table.last_commit() == previous_commit


def test_zero_byte_file_is_unreadable_and_raises_in_strict_mode(staging, deliver):
    delivery = deliver({f"{PATH_PREFIX}2.parquet": b""})
    assert staging.stage(PRICES_FEED, delivery).files_skipped == 1
    assert (
        pq.read_table(
            f"{staging.root}/{PRICES_FEED.staged_table}", columns=HEADERS
        ).num_rows
        == 0
    )
    with pytest.raises(SkippedFilesError, match="2.parquet is unreadable"):
        dataclasses.replace(staging, options=StagingOptions(strict=True)).stage(
            PRICES_FEED, delivery
        )


def test_restaging_overwrites_table_and_preserves_source_files(
    staging, deliver, tmp_path
):
    relative_path = "marketing/campaign_data.csv"
    content = b"campaign_id\tdiscount\nC1\t5%\n"
    delivery = deliver({relative_path: content})
    for _ in range(2):
        staging.stage(FEEDS["campaign_data"], delivery)
    assert to_multiset(
        staging["campaign_data"].select("campaign_id", "discount")
    ) == to_multiset([("C1", "5%")])
    assert pq.read_table(f"{staging.root}/campaign_data")[
        "campaign_id"
    ].to_pylist() == ["C1"]
    assert Path(tmp_path, "source", relative_path).read_bytes() == content


def test_types_are_inferred_and_widened(staging, deliver):
    headers = ["Unnamed: 0", "whole", "wider", "mixed", "card", "a.b", "source_row"]
    files = {
        "new/1.csv": as_csv(headers, [(0, "-1", "2", "3", "007", "NA", "9")]),
        "new/2.parquet": as_parquet(
            ["wider", "whole", "mixed", "Whole"], [(2.5, 4.0, "4x", "5")]
        ),
    }
    staging.stage(Feed("new", "new/*", "new", columns=()), deliver(files))

    staged_df = (
        staging.table("new").read().drop("source_file", "source_row", "delivered_on")
    )
    assert staged_df.dtypes == [
        *[
            ("whole", "bigint"),
            ("wider", "double"),
            ("mixed", "string"),
            ("card", "string"),
        ],
        *[("a.b", "string"), ("source_row_", "bigint"), ("Whole_", "string")],
    ]
    assert to_multiset(staged_df) == to_multiset(
        [(-1, 2.0, "3", "007", None, 9, None), (4, 2.5, "4x", None, None, None, "5")]
    )
