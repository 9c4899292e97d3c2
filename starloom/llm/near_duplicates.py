"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Words are split on ASCII whitespace, with A to Z lowercased. A document's shingle set contains its
distinct n-grams of `width` words, or its whole word sequence if that is shorter. Two documents
match if their Jaccard similarity is at least `threshold`, and groups are the connected components
of those matches. There are no false negatives; shingles are compared by hash. Null and blank texts
have an empty set and never match, even when identical.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.llm.columns import (
    broadcast_if_small,
    fits_broadcast,
    unique_column_name,
    with_joined_columns,
)
from starloom.llm.prefix_join import cluster_similar_sets
from starloom.llm.shingles import shingle_sets
from starloom.operators.joins import lookup
from starloom.runtime.scratch import materialize_and_clean_up, materialize


def group_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add each document's `n_shingles` and `component_id`, the minimum `doc_id` in its group.

    Rows are grouped by text only, so a duplicate id may appear in several groups. A group whose
    ids are all null has a null `component_id`.
    """

    def build_columns(group: Column) -> dict[str, Column]:
        component_id = F.when(group["size"] == 0, F.col("doc_id")).otherwise(
            group["keeper"].doc_id
        )
        return {"n_shingles": group["size"], "component_id": component_id}

    return with_joined_columns(
        docs, _text_digest(), _group_texts(docs, width, threshold), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id, nulls last."""
    duplicate_groups = materialize_and_clean_up(
        lambda: _group_texts(docs, width, threshold).filter("has_company")
    )
    temp_col = unique_column_name(docs, "keeper")

    def build_keep_flag(group: Column) -> dict[str, Column]:
        canonical = group["keeper"]
        is_canonical = (
            canonical.digest == group["digest"]
        ) & canonical.doc_id.eqNullSafe(F.col("doc_id"))
        return {temp_col: group.isNull() | (is_canonical & ~canonical.is_repeated)}

    canonical_lookup = broadcast_if_small(duplicate_groups.select("digest", "keeper"))
    deduped = (
        with_joined_columns(docs, _text_digest(), canonical_lookup, build_keep_flag)
        .filter(F.col(temp_col))
        .drop(temp_col)
    )

    # A filter cannot distinguish rows with the same id and text, so deduplicating needs a shuffle.
    duplicate_keys = duplicate_groups.filter(
        "digest = keeper.digest AND keeper.is_repeated"
    )
    if not (num_keys := duplicate_keys.count()):
        return deduped
    duplicate_keys = duplicate_keys.select(
        F.struct("keeper.doc_id", "digest").alias(temp_col)
    )
    keyed = docs.withColumn(
        temp_col, F.struct("doc_id", _text_digest().alias("digest"))
    )
    duplicates = keyed.join(
        broadcast_if_small(duplicate_keys, num_keys), temp_col, "left_semi"
    )
    return deduped.unionByName(duplicates.dropDuplicates([temp_col]).drop(temp_col))


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _group_texts(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return one row per distinct text with its `digest` and shingle set `size`.

    `keeper` is the group's canonical row, and `has_company` is true if the group has multiple rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ConfigurationError(
            "width must be positive, and threshold above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_nameless"),
        "doc_id",
        "digest",
        (F.col("copies") > 1).alias("is_repeated"),
    )
    text_stats = materialize(
        docs.groupBy(_text_digest().alias("digest"), "doc_id")
        .agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("bytes"))
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first_row"),
            F.sum("copies").alias("copies"),
            F.max("bytes").alias("bytes"),
        )
    )
    total_bytes, num_duplicated = text_stats.agg(
        F.sum("bytes"), F.count_if(F.col("copies") > 1)
    ).first()
    distinct_texts = _deduplicate_texts(
        docs, text_stats.filter("copies > 1").select("digest"), num_duplicated
    )
    shingles = materialize(
        shingle_sets(distinct_texts, width, threshold_ratio, total_bytes or 0)
    )

    labels = cluster_similar_sets(shingles, threshold_ratio).withColumnRenamed(
        "node", "digest"
    )
    members = labels.join(text_stats, "digest")
    canonical_rows = members.groupBy("component").agg(
        F.min("first_row").alias("keeper")
    )
    has_exact_duplicates = (F.col("copies") > 1) & (F.col("size") > 0)
    return (
        text_stats.join(shingles.select("digest", "size"), "digest")
        .join(lookup(labels, canonical_rows, "component"), "digest", "left")
        .select(
            "digest",
            "size",
            F.coalesce("keeper", "first_row").alias("keeper"),
            (has_exact_duplicates | F.col("component").isNotNull()).alias(
                "has_company"
            ),
        )
    )


def _deduplicate_texts(
    docs: DataFrame, duplicate_digests: DataFrame, num_digests: int
) -> DataFrame:
    """Return each distinct `text` with its `digest`.

    `duplicate_digests` holds the `num_digests` digests that occur more than once. If it is small
    enough to broadcast, only duplicated texts are shuffled; otherwise all texts are shuffled once.
    """
    texts = docs.select(_text_digest().alias("digest"), "text")
    if not fits_broadcast(num_digests):
        return texts.dropDuplicates(["digest"])
    deduped = texts.join(
        F.broadcast(duplicate_digests), "digest", "left_semi"
    ).dropDuplicates(["digest"])
    return texts.join(F.broadcast(duplicate_digests), "digest", "left_anti").union(
        deduped
    )
