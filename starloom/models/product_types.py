"""Predict product types from the words in product names."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedupe import get_latest_values
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows

# Pseudocount added to each word's total count to down-weight rare words.
SMOOTHING_COUNT = 2


def predict_types(feeds: FeedRows, cutoff_date: datetime.date) -> DataFrame:
    """Predict the type of each product that lacks one or was delivered on or after `cutoff_date`.

    Uses a weighted vote of the words in the product name, falling back to the most frequent type
    if no word is known. The model stays in a DataFrame, so there is no limit on vocabulary size or
    the number of types.
    """
    listed_type = F.nullif(F.lower(F.trim("product_type")), F.lit(""))
    catalogue = get_latest_values(
        feeds["product_list"],
        "product_id",
        "product_name",
        "product_type",
        "delivered_on",
    )
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    products = materialize(
        catalogue.select(
            "product_id",
            listed_type.alias("listed_type"),
            F.array_distinct(words).alias("words"),
            (listed_type.isNotNull() & (F.col("delivered_on") < cutoff_date)).alias(
                "is_known"
            ),
        )
    )
    training_df = products.filter("is_known").withColumnRenamed("listed_type", "type")
    scoring_df = products.filter("NOT is_known")

    votes = lookup(
        _explode_words(scoring_df, "product_id"),
        _compute_word_weights(training_df),
        "word",
        how="inner",
    )
    scores = votes.groupBy("product_id", "type").agg(F.sum("vote").alias("score"))
    predictions = scores.groupBy("product_id").agg(_best_type().alias("guess"))
    most_frequent_type = (
        training_df.groupBy("type")
        .agg(F.count("*").alias("score"))
        .agg(_best_type())
        .scalar()
    )
    return scoring_df.join(predictions, "product_id", "left").select(
        "product_id",
        "listed_type",
        F.coalesce("guess", most_frequent_type).alias("predicted_type"),
    )


def _explode_words(products: DataFrame, column: str) -> DataFrame:
    return products.select(column, F.explode("words").alias("word"))


def _compute_word_weights(training_df: DataFrame) -> DataFrame:
    """Weight each (word, type) pair by the squared, smoothed share of the word's occurrences.

    Squaring makes one discriminative noun outweigh several brands and adjectives that occur across
    types. Weights are decimals, so their sums do not depend on summation order.
    """
    pair_counts = (
        _explode_words(training_df, "type")
        .groupBy("word", "type")
        .agg(F.count("*").alias("uses"))
    )
    word_counts = pair_counts.groupBy("word").agg(F.sum("uses").alias("all_uses"))
    weight = F.pow(F.col("uses") / (F.col("all_uses") + SMOOTHING_COUNT), 2).cast(
        "decimal(13,12)"
    )
    return lookup(pair_counts, word_counts, "word").select(
        "word", "type", weight.alias("vote")
    )


def _best_type() -> Column:
    return F.min(F.struct(-F.col("score"), "type"))["type"]
