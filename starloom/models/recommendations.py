"""Recommend products that are popular among customers with similar purchase histories."""

import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.models.clustering import assign_clusters
from starloom.operators.joins import lookup
from starloom.operators.ordering import with_row_number
from starloom.reports import views
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows

NUM_CLUSTERS = 32
# Purchases are hashed to this many features, which bounds the feature vector and model sizes.
NUM_HASH_FEATURES = 2**14
MAX_ITERATIONS = 8
_RANKS_PER_CHUNK = 10_000


def recommend(
    feeds: FeedRows, cutoff_date: datetime.date, top_k: int = 10
) -> DataFrame:
    """Return each customer's top products, excluding those they bought before `cutoff_date`.

    Customers are clustered by their purchases, and all products are ranked within each cluster.
    For a customer who has bought n products, the best unpurchased ones are in the cluster's top
    n + `top_k`, so the result is exact without scoring every product for every customer.
    """
    orders = views.get_latest_orders(feeds, "user_id", "order_date").dropna()
    prior_orders = orders.filter(F.col("order_date") < cutoff_date)
    line_items = (
        feeds["line_item_data_products"].select("order_id", "product_id").dropna()
    )
    prior_line_items = lookup(line_items, prior_orders, "order_id", how="inner")
    purchases = materialize(prior_line_items.select("user_id", "product_id").distinct())
    customers = materialize(_cluster_customers(purchases))

    candidate_ranks = _explode_ranks(customers, F.col("products") + top_k)
    rank_window = Window.partitionBy("user_id").orderBy("place")
    return (
        lookup(
            candidate_ranks,
            _rank_products(purchases, customers),
            "taste",
            "place",
            how="inner",
        )
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= top_k)
        .select("user_id", "product_rank", "product_id", "score")
    )


def _cluster_customers(purchases: DataFrame) -> DataFrame:
    """Return each customer's cluster ID (`taste`) and purchased product count (`products`)."""
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(NUM_HASH_FEATURES * 4))
    customers = purchases.groupBy("user_id").agg(
        F.count("*").alias("products"), F.collect_set(bucket).alias("buckets")
    )
    hasher = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="buckets",
        outputCol="features",
    )
    vectors = hasher.transform(materialize(customers))
    params = {"k": NUM_CLUSTERS, "distanceMeasure": "cosine", "maxIter": MAX_ITERATIONS}
    return assign_clusters(vectors, "taste", **params).select(
        "user_id", "products", "taste"
    )


def _rank_products(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute every product's `score` and 1-based rank (`place`) within each cluster.

    The score is the product's buyer count in the cluster, plus a fractional tiebreaker that
    increases with its overall buyer count.
    """
    buyer_counts = [
        F.count_if(F.col("taste") == cluster_id) for cluster_id in range(NUM_CLUSTERS)
    ]
    products = materialize(
        lookup(purchases, customers, "user_id")
        .groupBy("product_id")
        .agg(F.array(*buyer_counts).alias("by_taste"), F.count("*").alias("everyone"))
    )
    scored = products.select(
        "*", F.posexplode("by_taste").alias("taste", "peers")
    ).selectExpr(
        "taste",
        "product_id",
        "-peers AS fewer_peers",
        "-everyone AS fewer_buyers",
        "peers + log2(everyone) / 64 AS score",
    )
    order = ["fewer_peers", "fewer_buyers", "product_id"]
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return with_row_number(scored, "place", order, ["taste"], start=1).hint("merge")


def _explode_ranks(customers: DataFrame, max_rank: Column) -> DataFrame:
    """Emit ranks 1 to `max_rank` for each customer, exploding in chunks to keep arrays small."""
    chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_CHUNK))
    ranks = F.sequence(
        "start", F.least(F.col("start") + (_RANKS_PER_CHUNK - 1), max_rank)
    )
    chunks = customers.withColumn("start", F.explode(chunk_starts))
    return chunks.select("user_id", "taste", F.explode(ranks).alias("place"))
