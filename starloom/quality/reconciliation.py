"""Reconcile feeds to detect join fan-out, dropped rows and misaligned line items."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import nan_to_null
from starloom.operators.columns import PROVENANCE_COLUMNS
from starloom.operators.joins import join_left_chain, count_rows_per_key, union_all
from starloom.operators.ordering import with_running_totals
from starloom.operators.pairing import pair_by_position
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows

logger = logging.getLogger(__name__)


class _LoaderInput(NamedTuple):
    """A table's main feed, and the feeds that are joined to it on `key`."""

    main: str
    key: str | None = None
    others: tuple[str, ...] = ()
    keeps_unmatched: bool = True


_LOADER_INPUTS = {
    "dim_product": _LoaderInput("product_list"),
    "dim_customer": _LoaderInput(
        "user_data", "user_id", ("user_credit_card", "user_job")
    ),
    "dim_campaign": _LoaderInput("campaign_data"),
    "fact_orders": _LoaderInput(
        "order_with_merchant_data", "order_id", ("order_delays",)
    ),
    "fact_campaign_transactions": _LoaderInput("transactional_campaign_data"),
    "fact_line_items": _LoaderInput(
        "line_item_data_products",
        "order_id",
        ("line_item_data_prices",),
        keeps_unmatched=False,
    ),
}

# Feeds that contain order ids, keyed by their flag column in the coverage report.
_ORDER_FEEDS = {
    "in_orders": "order_data",
    "in_merchants": "order_with_merchant_data",
    "in_prices": "line_item_data_prices",
    "in_products": "line_item_data_products",
    "in_delays": "order_delays",
    "in_campaigns": "transactional_campaign_data",
}


def joined_columns(feeds: FeedRows) -> dict[str, list[str]]:
    """Return the column names that result from joining each table's raw feeds."""
    columns = {}
    for table_name, source in _LOADER_INPUTS.items():
        main_df, *other_dfs = (
            feeds[name].drop(*PROVENANCE_COLUMNS)
            for name in (source.main, *source.others)
        )
        columns[table_name] = join_left_chain(main_df, other_dfs, source.key).columns
    return columns


def load_audit(feeds: FeedRows) -> DataFrame:
    """Return each table's input row count before and after joining its raw feeds.

    The joins are never executed: cardinality is the product of row counts, summed over keys. The
    columns from `joined_columns` are logged and attached as metadata on `table_name`.
    """
    columns = joined_columns(feeds)
    for table_name, names in columns.items():
        logger.info(
            "The joined input of %s has the columns %s", table_name, ", ".join(names)
        )
    audits = [
        _audit_table(feeds, table_name, source)
        for table_name, source in _LOADER_INPUTS.items()
    ]
    return union_all(audits).withMetadata("table_name", {"joined_columns": columns})


def _audit_table(feeds: FeedRows, table_name: str, source: _LoaderInput) -> DataFrame:
    inputs = {name: feeds[name] for name in (source.main, *source.others)}
    main_df, *other_dfs = inputs.values()
    if other_dfs:
        joined_count = F.col(source.main)
        for name in source.others:
            joined_count *= F.greatest(name, F.lit(int(source.keeps_unmatched)))
        totals = count_rows_per_key([source.key], **inputs).agg(
            F.sum(source.main), F.sum(joined_count)
        )
    else:
        totals = main_df.agg(F.count("*"), F.count("*"))
    counts = totals.toDF("feed_rows", "joined_rows").fillna(0)
    return counts.select(F.lit(table_name).alias("table_name"), "*")


def compute_order_feed_coverage(feeds: FeedRows) -> DataFrame:
    """Count order ids by which of the six order feeds contain them, with an example per group."""
    counts = count_rows_per_key(
        ["order_id"], **{flag: feeds[name] for flag, name in _ORDER_FEEDS.items()}
    )
    return (
        counts.dropna(subset="order_id")
        .groupBy(*((F.col(flag) > 0).alias(flag) for flag in _ORDER_FEEDS))
        .agg(
            F.count("*").alias("order_count"), F.min("order_id").alias("first_order_id")
        )
    )


def compare_lines_by_position(feeds: FeedRows) -> DataFrame:
    """Join price lines to product lines by position and flag whether their order ids match."""
    prices = feeds["line_item_data_prices"]
    products = feeds["line_item_data_products"]
    has_match = F.col("source_row_other").isNotNull()
    is_same_order = F.col("order_id").eqNullSafe(F.col("order_id_other"))
    return pair_by_position(prices, products, "order_id", "left").select(
        "ordinal",
        F.col("order_id").alias("order_id_caller"),
        nan_to_null(F.col("price")).alias("price"),
        "quantity",
        "order_id_other",
        "product_id",
        "product_name",
        (has_match & is_same_order).alias("same_order"),
    )


def find_line_count_mismatches(feeds: FeedRows) -> DataFrame:
    """List orders whose price and product line counts differ, or that earlier mismatches shift."""
    counts = count_rows_per_key(
        ["order_id"],
        price_lines=feeds["line_item_data_prices"],
        product_lines=feeds["line_item_data_products"],
    )
    count_diff = F.col("price_lines") - F.col("product_lines")
    counts = materialize(counts.dropna(subset="order_id"))
    return (
        with_running_totals(counts, {"_shift": count_diff}, ["order_id"])
        .select(*counts.columns, (F.col("_shift") - count_diff).alias("shift_before"))
        .filter((count_diff != 0) | (F.col("shift_before") != 0))
    )
