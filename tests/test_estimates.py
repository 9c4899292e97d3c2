"""Test that approximate aggregates stay within their error bounds of the exact values."""

import bisect
from decimal import Decimal

import pytest

from starloom.queries import reports
from starloom.reports.estimates import estimate_order_value_quantiles
from tests.support.frames import feed
from tests.support.sql import select


@pytest.fixture(params=["messy", "large"])
def data_dir(request, messy_dir, data_root):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.1")


def test_buyers_per_product(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT product_id, count(*), count(DISTINCT user_id)
        FROM line_item_data_products JOIN last_orders USING (order_id)
        WHERE product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[0]: row
        for row in reports.approx_buyers_per_product(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for product_id, line_count, buyer_count in exact:
        assert estimates[product_id].line_count == line_count
        assert estimates[product_id].buyers == pytest.approx(buyer_count, rel=0.03)


def test_order_value_quantiles(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT date_trunc('month', day)::DATE, list(revenue ORDER BY revenue)
        FROM last_orders JOIN order_values USING (order_id)
        WHERE day IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[0]: row
        for row in reports.approx_order_value_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for month, values in exact:
        assert estimates[month].order_count == len(values)
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), estimates[month][2:], strict=True
        ):
            ranks = range(
                bisect.bisect_left(values, estimate), bisect.bisect(values, estimate)
            )
            rank_errors = [abs(rank + 1 - quantile * len(values)) for rank in ranks]
            assert rank_errors and min(rank_errors) <= 0.001 * len(values) + 1


def test_quantiles_preserve_precision_for_large_order_values(spark):
    line_item_schema = "order_id string, price double, quantity string"
    feeds = {
        "order_data": feed(
            spark, "order_id string, transaction_date string", [("A", "2023-01-05")]
        ),
        "line_item_data_prices": feed(
            spark, line_item_schema, [("A", 99999999.99, "2000000001")]
        ),
    }
    assert (
        estimate_order_value_quantiles(feeds).first()[2:]
        == (Decimal("200000000079999999.99"),) * 3
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("line_item_data_products", "product_id"),
        ("order_with_merchant_data", "merchant_id"),
        ("order_data", "user_id"),
        ("transactional_campaign_data", "campaign_id"),
    ],
)
def test_dominant_ids(spark, data_dir, table, column):
    exact = dict(
        select(data_dir, f"SELECT {column}, count({column}) FROM {table} GROUP BY ALL")
    )
    total = sum(exact.values())
    estimates = (
        reports.approx_dominant_ids(spark, data_dir)
        .filter(f"table_name = '{table}'")
        .collect()
    )
    assert {key for key in exact if exact[key] >= 0.01 * total} <= {
        row.key_value for row in estimates
    }
    for row in estimates:
        assert row.total_rows == total
        assert exact[row.key_value] >= 0.005 * total
        assert row.estimated_rows == pytest.approx(
            exact[row.key_value], abs=0.001 * total
        )
