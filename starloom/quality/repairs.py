"""Diagnostics that suggest a specific fix to the feeds or the load options."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import MONEY_TOTAL
from starloom.operators.columns import PROVENANCE_COLUMNS
from starloom.operators.dedupe import keep_last_per_key
from starloom.operators.joins import join_null_safe, lookup, union_all
from starloom.operators.validation import cast_to_schema
from starloom.quality.integrity import PRIMARY_KEYS, find_foreign_key_violations
from starloom.reports.views import with_amount
from starloom.sources.feeds import FeedRows
from starloom.warehouse.dimensions import validate_campaigns, validate_customers
from starloom.warehouse.facts import validate_orders
from starloom.warehouse.options import LoadOptions
from starloom.warehouse.schema import (
    DIM_CAMPAIGN,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    TableSpec,
)
from starloom.warehouse.store import resolve_upsert_rows


def suggest_id_corrections(feeds: FeedRows) -> DataFrame:
    """Suggest a parent id for each orphan id with a unique match after trimming and lowercasing."""
    normalized_key = F.lower(F.trim("key_value")).alias("folded")
    parent_keys = union_all(
        [
            feeds[name].select(
                F.lit(key).alias("child_column"), F.col(key).alias("key_value")
            )
            for name, key in PRIMARY_KEYS.items()
        ]
    )
    unambiguous_keys = (
        parent_keys.groupBy("child_column", normalized_key)
        .agg(
            F.min("key_value").alias("suggested_value"),
            F.max("key_value").alias("rival"),
        )
        .filter("suggested_value = rival")
    )
    orphan_keys = find_foreign_key_violations(feeds).select("*", normalized_key)
    suggestions = lookup(
        orphan_keys, unambiguous_keys, "child_column", "folded", how="inner"
    )
    return suggestions.drop("folded", "rival")


def find_late_overwrites(
    feeds: FeedRows, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Find keys for which daily incremental loads and a full reload produce different rows.

    This happens when a file that is earlier in source order arrives later, or when an account or
    order arrives on a different day than its card, job or delay. Rows are compared as the loaders
    would store them. The result lists the `differing_columns` and the source of the main-feed row
    that each strategy retains.
    """

    def find_conflicts(spec: TableSpec, inputs: list[DataFrame]) -> DataFrame:
        full_reload = resolve_upsert_rows(spec, inputs)
        daily_upserts = resolve_upsert_rows(spec, inputs, per=["delivered_on"])
        incremental = keep_last_per_key(daily_upserts, [spec.key], ["delivered_on"])
        differences = (
            F.when(~F.col(f"late.{name}").eqNullSafe(F.col(f"reloaded.{name}")), name)
            for name in spec.columns
            if name in full_reload.columns
        )
        joined = full_reload.alias("reloaded").join(incremental.alias("late"), spec.key)
        return joined.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("key_value"),
            F.concat_ws(",", *differences).alias("differing_columns"),
            F.col("reloaded.source_file").alias("newest_source_file"),
            *(
                F.col(f"late.{column}").alias(f"late_{column}")
                for column in PROVENANCE_COLUMNS
            ),
        ).filter("differing_columns != ''")

    return union_all(
        [
            find_conflicts(
                DIM_PRODUCT, [cast_to_schema(feeds["product_list"], DIM_PRODUCT.schema)]
            ),
            find_conflicts(DIM_CUSTOMER, validate_customers(feeds, options)),
            find_conflicts(DIM_CAMPAIGN, [validate_campaigns(feeds["campaign_data"])]),
            find_conflicts(FACT_ORDERS, validate_orders(feeds, options)),
        ]
    )


def compute_line_join_inflation(feeds: FeedRows) -> DataFrame:
    """Report, by order size, how much joining the line feeds on order id alone overstates revenue.

    That join fans out each price line once per product line; the `pair_lines` option avoids this.
    Lines with a null order id count as one order, as they do in the load.
    """
    order_sizes = feeds["line_item_data_products"].groupBy("order_id").count()
    prices_by_order = with_amount(feeds["line_item_data_prices"]).groupBy("order_id")
    totals = prices_by_order.agg(
        F.count("*").alias("line_count"), F.sum("amount").alias("revenue")
    )
    order_size = F.col("product_lines")
    revenue = F.zeroifnull("revenue")
    return (
        join_null_safe(
            totals,
            order_sizes.withColumnRenamed("count", "product_lines"),
            ["order_id"],
        )
        .groupBy(order_size)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("line_count").alias("price_lines"),
            (F.sum("line_count") * order_size).alias("joined_rows"),
            F.sum(revenue).alias("revenue"),
            (F.sum(revenue) * order_size).cast(MONEY_TOTAL).alias("joined_revenue"),
        )
    )
