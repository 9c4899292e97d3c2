"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from starloom.operators.pairing import pair_by_position, pair_within_key
from starloom.operators.validation import flag_null_key, rejected_rows
from starloom.reports import customers, estimates, fulfilment, pricing, sales, views
from starloom.sources.archive import Archive
from tests.support.frames import settings


@pytest.fixture(scope="module")
def archive(spark, sample_dir):
    return Archive(spark, sample_dir)


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "report",
    [
        sales.order_summary,
        sales.monthly_revenue,
        sales.campaign_results,
        pricing.charged_versus_list_price,
        customers.customer_value,
        fulfilment.orders_in_transit,
        estimates.buyers_per_product,
    ],
)
def test_reports_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    archive, plan_of, report
):
    plan = plan_of(report(archive))
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_monthly_revenue_prunes_product_name_column(archive, plan_of):
    assert "product_name" not in plan_of(sales.monthly_revenue(archive))


def test_rejected_rows_filter_is_pushed_down(archive, plan_of):
    flagged_df = flag_null_key(archive["order_with_merchant_data"], "order_id")
    assert "PushedFilters: [IsNull(order_id)]" in plan_of(rejected_rows(flagged_df))


def test_dedupe_and_join_shuffles_each_feed_once(archive, plan_of):
    orders_df = views.get_latest_assignments(archive, "merchant_id").join(
        views.get_latest_delays(archive), "order_id"
    )
    assert count_shuffles(plan_of(orders_df)) == 2


def test_pair_within_key_shuffles_each_feed_once(archive, plan_of):
    line_item_dfs = archive["line_item_data_prices"], archive["line_item_data_products"]
    assert count_shuffles(plan_of(pair_within_key(*line_item_dfs, "order_id"))) == 2


def test_pair_by_position_does_not_reshuffle_numbered_prices(archive, plan_of):
    line_item_dfs = archive["line_item_data_prices"], archive["line_item_data_products"]
    assert count_shuffles(plan_of(pair_by_position(*line_item_dfs, "order_id"))) == 3


def test_top_products_applies_window_group_limit_before_shuffle(archive, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(sales.rank_top_products(archive))
    )


def test_pair_by_position_scales_partition_count_with_input_size(spark, plan_of):
    expected_partitions = spark.sparkContext.defaultParallelism + 1
    ids_df = spark.range(expected_partitions * 500_000)
    lines_df = ids_df.selectExpr("id AS key", "'' AS source_file", "id AS source_row")
    plan = plan_of(pair_by_position(lines_df, lines_df, "key"))
    partition_counts = re.findall(r"shufflepartitionidpassthrough\(.*, (\d+)\)", plan)
    assert partition_counts == [str(expected_partitions)] * 3
