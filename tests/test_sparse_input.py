"""Test that iterative, sampling and model-fitting jobs handle empty and single-row input."""

import pyarrow.parquet as pq
import pytest

from starloom.queries.catalog import discover_jobs
from starloom.queries.definitions import load_sql_definitions
from starloom.sources.feeds import FEEDS
from tests.support.frames import to_multiset
from tests.support.sql import run_sql


@pytest.fixture(scope="module", params=[0, 1], ids=["no rows", "one row"])
def row_count(request):
    return request.param


@pytest.fixture(scope="module")
def sparse_dir(row_count, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("sparse")
    for name in FEEDS.keys() - {"merchant_data", "staff_data"}:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(table[:row_count], output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "customer_value",
        "forecast_product_demand",
        "frequent_product_sets",
        "linked_customer_accounts",
        "load_audit",
        "monthly_revenue_rollup",
        "resume_fact_load",
        "stage_order_product_list",
    ],
)
def test_jobs_match_sql_definitions_on_sparse_input(spark, sparse_dir, name):
    assert to_multiset(discover_jobs()[name](spark, sparse_dir)) == to_multiset(
        run_sql(sparse_dir, load_sql_definitions()[name])
    )


def test_clustering_and_recommendation_jobs_handle_sparse_input(
    spark, sparse_dir, row_count
):
    assert discover_jobs()["cluster_customers"](spark, sparse_dir).count() == row_count
    assert discover_jobs()["recommend_products"](spark, sparse_dir).isEmpty()
