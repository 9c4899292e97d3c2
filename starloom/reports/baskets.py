"""Market basket analysis. A basket is the set of products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.itemsets import frequent_pairs, frequent_sets, item_counts
from starloom.operators.joins import lookup
from starloom.reports import views
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows


def _get_basket_items(feeds: FeedRows) -> DataFrame:
    order_products_df = views.get_ordered_products(feeds).select(
        "order_id", "product_id"
    )
    return materialize(order_products_df.toDF("basket", "item"))


def _count_baskets(basket_items_df: DataFrame) -> DataFrame:
    return basket_items_df.agg(F.count_distinct("basket"))


def compute_pair_affinity(feeds: FeedRows, min_orders: int = 3) -> DataFrame:
    """Compute `lift` for product pairs in at least `min_orders` baskets; 1 means independence."""
    basket_items_df = _get_basket_items(feeds)
    pairs_df = frequent_pairs(basket_items_df, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    counts_df = item_counts(basket_items_df, min_orders)
    for side in "ab":
        pairs_df = lookup(
            pairs_df,
            counts_df.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    lift_numerator = (
        F.col("pair_orders").cast("double") * _count_baskets(basket_items_df).scalar()
    )
    return pairs_df.withColumn(
        "lift", lift_numerator / F.expr("double(orders_a) * orders_b")
    )


def frequent_product_sets(
    feeds: FeedRows, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more products that meet both `min_orders` and `min_support`."""
    basket_items_df = _get_basket_items(feeds)
    threshold = max(
        min_orders, math.ceil(min_support * _count_baskets(basket_items_df).first()[0])
    )
    return frequent_sets(basket_items_df, threshold).select(
        F.array_join("items", ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )
