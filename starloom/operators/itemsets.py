"""Mine frequent itemsets from baskets with exact support counts.

Both operators take `basket_items`: distinct, non-null pairs of `basket` and `item`. They read it
several times, so it should be materialized. `min_count` is the minimum support count, in baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import join_many_to_many, lookup, union_all
from starloom.runtime.scratch import materialize

# Above this many items, enumerating a basket's pairs costs more than looking up candidate pairs.
LARGE_BASKET_THRESHOLD = 500

_APPEND_NEXT_ITEM_EXPR = "concat(items, array(next)) AS items"


def item_counts(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return each `item` in at least `min_count` baskets, with its support count (`baskets`)."""
    counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_count)


def frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return pairs (`item_a` < `item_b`) whose support count (`baskets`) is at least `min_count`.

    A frequent pair's smallest basket cannot be among either item's `min_count - 1` largest.
    Each item is therefore pruned from its largest baskets during candidate generation, so a huge
    basket generates no pairs. The candidates are then looked up in the pruned baskets to complete
    their counts.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = sizes.filter(F.col("size") > LARGE_BASKET_THRESHOLD)
    basket_items = _filter_frequent_items(basket_items, min_count)
    if large_baskets.isEmpty():
        cooccurrences = _small_basket_cooccurrences(basket_items)
    else:
        large_basket_items = materialize(
            lookup(basket_items, large_baskets, "basket", how="inner")
        )
        pruned = materialize(_largest_baskets(large_basket_items, min_count - 1))
        candidates = _small_basket_cooccurrences(
            lookup(basket_items, large_baskets, "basket", how="left_anti")
        ).union(
            _large_basket_cooccurrences(
                large_basket_items.join(pruned, ["basket", "item"], "left_anti")
            )
        )
        candidates = materialize(_sum_cooccurrences(candidates))
        cooccurrences = candidates.union(
            _pruned_cooccurrences(candidates, pruned, large_basket_items)
        )
    return _sum_cooccurrences(cooccurrences).filter(F.col("baskets") >= min_count)


def _filter_frequent_items(basket_items: DataFrame, min_count: int) -> DataFrame:
    return lookup(
        basket_items, item_counts(basket_items, min_count), "item", how="left_semi"
    )


def _distinct_baskets(basket_items: DataFrame) -> DataFrame:
    """Count the `baskets` per distinct sorted `items` array. Basket sizes must be bounded."""
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return (
        baskets.filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("baskets"))
    )


def _largest_baskets(basket_items: DataFrame, limit: int) -> DataFrame:
    """Keep each item's largest baskets. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    return (
        basket_items.withColumn("nth", rank)
        .filter(F.col("nth") <= limit)
        .select("basket", "item")
    )


def _small_basket_cooccurrences(basket_items: DataFrame) -> DataFrame:
    return (
        _distinct_baskets(basket_items)
        .select("*", F.posexplode("items").alias("at", "item_a"))
        .selectExpr(
            "item_a", "explode(slice(items, at + 2, size(items))) AS item_b", "baskets"
        )
    )


def _large_basket_cooccurrences(basket_items: DataFrame) -> DataFrame:
    left, right = (
        basket_items.selectExpr("basket", f"item AS item_{side}") for side in "ab"
    )
    pairs = join_many_to_many(left, right, ["basket"]).filter("item_a < item_b")
    return pairs.select("item_a", "item_b", F.lit(1).alias("baskets"))


def _sum_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )


def _pruned_cooccurrences(
    pairs: DataFrame, pruned: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row for each occurrence of a pair in a basket where either item was pruned."""
    # Each item is pruned from fewer than `min_count` baskets, which bounds these arrays.
    pruned_by_item = pruned.groupBy("item").agg(F.collect_list("basket"))
    for item_column in ("item_a", "item_b"):
        pairs = lookup(
            pairs,
            pruned_by_item.toDF(item_column, f"{item_column}_spared"),
            item_column,
        )
    basket_ids = F.flatten(F.array_compact(F.array("item_a_spared", "item_b_spared")))
    candidates = pairs.select(
        "item_a", "item_b", F.explode(F.array_distinct(basket_ids)).alias("basket")
    )
    for item_column in ("item_a", "item_b"):
        occurrences = basket_items.select("basket", F.col("item").alias(item_column))
        candidates = lookup(
            candidates, occurrences, "basket", item_column, how="left_semi"
        )
    return candidates.select("item_a", "item_b", F.lit(1).alias("baskets"))


def frequent_sets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return sorted arrays of two or more `items` with support (`baskets`) of at least `min_count`.

    Each iteration extends only the frequent itemsets by one item (pattern growth over projected
    baskets). `min_count` should scale with the total basket count: at relative support s, at most
    (mean basket size) / s items are frequent, which bounds every array here even for huge baskets.
    """
    # Each row holds a prefix (`items`), its candidate extensions (`rest`) and a count (`baskets`).
    projected = _distinct_baskets(
        _filter_frequent_items(basket_items, min_count)
    ).selectExpr("slice(items, 1, 0) AS items", "items AS rest", "baskets")
    itemsets_by_level = []
    while not itemsets_by_level or not itemsets_by_level[-1].isEmpty():
        projected = materialize(_extend_itemsets(projected))
        frequent = materialize(
            projected.select("items", F.explode("rest").alias("next"), "baskets")
            .groupBy("items", "next")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
        )
        itemsets_by_level.append(frequent.selectExpr(_APPEND_NEXT_ITEM_EXPR, "baskets"))
        extensions = frequent.groupBy("items").agg(
            F.collect_list("next").alias("useful")
        )
        projected = lookup(projected, extensions, "items", how="inner")
        projected = projected.withColumn("rest", F.array_intersect("rest", "useful"))
    return union_all(itemsets_by_level)


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Extend `items` with each item in `rest` except the last, summing counts of duplicates."""
    next_items = F.slice("rest", 1, F.greatest(F.size("rest") - 1, F.lit(0)))
    return (
        projected.select("*", F.posexplode(next_items).alias("at", "next"))
        .selectExpr(
            _APPEND_NEXT_ITEM_EXPR, "slice(rest, at + 2, size(rest)) AS rest", "baskets"
        )
        .groupBy("items", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )
