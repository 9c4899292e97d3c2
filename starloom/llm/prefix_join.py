"""Cluster similar sets with a grouped prefix join (Bouros, Ge and Mamoulis, VLDB 2012).

With tokens sorted by ascending frequency, two similar sets share a token within a short prefix of
each. Sets with the same size and prefix form a *group*. Groups are joined on prefix tokens and
filtered by size, position and bit sketch (Sandes, Teodoro and Melo, Information Systems 2020).
Only the remaining candidates are expanded into member pairs and verified.

A cluster of a million near duplicates has half a trillion edges, but a million are enough to
connect it. Each iteration therefore compares only a sample of a hot token's sets, the *hubs*, with
the rest, and later iterations skip pairs that are already connected. A token stays active until
all of its pairs that could merge two components have been verified, so the components are exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.literals import create_literal_df
from starloom.llm.columns import broadcast_if_small, uniform
from starloom.llm.components import label_components
from starloom.llm.shingles import SKETCH_LONGS
from starloom.operators.joins import join_null_safe, lookup
from starloom.runtime.scratch import materialize

# These trade iteration count against candidate pair count and do not affect the result.
FIRST_HUBS = 6
HUB_GROWTH = 128


def cluster_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected `component` of each `node` that is similar to at least one other.

    `sets` is the materialized output of `shingle_sets`; its digests are the node ids.
    """
    sets = sets.filter(F.size("shared") > 0)
    members, groups = _group_by_prefix(sets, threshold)
    labels = create_literal_df(sets.sparkSession, [], "node binary, component binary")
    num_hubs = FIRST_HUBS
    while True:
        component_ids = labels.select(
            F.col("node").alias("digest"), F.xxhash64("component").alias("family")
        )
        labeled_members = members.join(component_ids, "digest", "left")
        postings = materialize(
            _active_postings(groups, labeled_members, num_hubs, threshold)
        )
        pairs = materialize(
            _expand_group_pairs(
                _candidate_group_pairs(postings, threshold), labeled_members, threshold
            )
        )
        new_edges = _verify(pairs, sets, threshold)
        if new_edges is None:
            # No components were merged, so growing the sample slowly would save no later work.
            num_hubs *= HUB_GROWTH**2
        else:
            # The current labels preserve the connectivity of all earlier edges.
            labels = label_components(new_edges.union(labels))
            num_hubs *= HUB_GROWTH

        pending_postings = postings.filter("hub_share < 1")
        if pending_postings.isEmpty():
            return labels
        groups = pending_postings.groupBy("group", "size").agg(
            F.collect_set(F.struct("token", "rest")).alias("prefix")
        )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap.cast("long") * threshold.denominator
        >= (size_sum - overlap) * threshold.numerator
    )


def _passes_sketch_filter(threshold: Fraction) -> Column:
    """Reject pairs whose `sketch` and `hub_sketch` differ in too many bits. Null sketches pass."""
    left, right = F.col("sketch"), F.col("hub_sketch")
    hamming_distance = sum(
        F.bit_count(left.bits[i].bitwiseXOR(right.bits[i])) for i in range(SKETCH_LONGS)
    )
    max_overlap = F.shiftright(left["shared"] + right["shared"] - hamming_distance, 1)
    return F.coalesce(
        _meets_threshold(max_overlap, left["size"] + right["size"], threshold),
        F.lit(True),
    )


def _group_by_prefix(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Group sets by size and prefix, returning the members and the distinct groups.

    Each prefix token carries `rest`, the number of tokens from its position onward.
    """
    scaled_size = F.col("size") * threshold.numerator - 1
    suffix_length = F.call_function("div", scaled_size, F.lit(threshold.denominator))
    prefix = F.transform(
        F.slice("shared", 1, (F.size("shared") - suffix_length).cast("int")),
        lambda token, index: F.struct(
            token.alias("token"), (F.size("shared") - index).alias("rest")
        ),
    )
    sketch = F.struct(
        "size", F.size("shared").alias("shared"), F.col("sketch").alias("bits")
    )
    prefixed = sets.select(
        "digest", "size", prefix.alias("prefix"), sketch.alias("sketch")
    )
    grouped = materialize(prefixed.withColumn("group", F.xxhash64("size", "prefix")))
    members = grouped.select(
        "digest", "group", "sketch", uniform("digest").alias("lot")
    )
    return members, grouped.drop("digest", "sketch").distinct()


def _active_postings(
    groups: DataFrame, members: DataFrame, num_hubs: int, threshold: Fraction
) -> DataFrame:
    """Build group postings for the tokens that can still merge components, and flag the hubs.

    A group has one posting per known component (`family`) of its members, and one with a null
    `family` for unlabeled members. In any pair that can merge components, one set is outside the
    token's largest component, and one is `central`: the token occurs early enough in it to match a
    set of the same size. Hubs are sampled from the smaller of these two populations; `hub_share`
    is the sampling fraction.
    """
    member_stats = members.groupBy("group", "family").agg(
        F.count("*").alias("members"),
        F.min("lot").alias("lot"),
        F.when(F.count("*") == 1, F.first("sketch")).alias("sketch"),
    )
    postings = member_stats.join(groups, "group").select(
        *member_stats.columns, "size", F.inline("prefix")
    )
    is_central = _meets_threshold(F.col("rest"), 2 * F.col("size"), threshold)
    labeled_count = F.when(F.col("family").isNotNull(), F.col("members")).otherwise(0)
    token_stats = (
        postings.withColumn(
            "central", F.when(is_central, F.col("members")).otherwise(0)
        )
        .groupBy("token", "family")
        .agg(F.sum("members").alias("members"), F.sum("central").alias("central"))
        .groupBy("token")
        .agg(
            F.sum("members").alias("total"),
            F.sum("central").alias("central"),
            (F.sum("members") - F.max(labeled_count)).alias("outside"),
            F.max(F.struct(labeled_count, "family"))["family"].alias("largest"),
        )
        .filter("total > 1 AND central > 0 AND outside > 0")
    )
    is_outside = F.coalesce(F.col("family") != F.col("largest"), F.lit(True))
    is_eligible = F.when(F.col("central") < F.col("outside"), is_central).otherwise(
        is_outside
    )
    hub_fraction = F.least(float(num_hubs) / F.least("central", "outside"), F.lit(1.0))
    is_hub = (is_eligible & (F.col("lot") < hub_fraction)).alias("is_hub")
    # For tokens with few sets, storing sketches costs more than checking the extra pairs.
    sketch = F.when(F.col("total") > FIRST_HUBS, F.col("sketch")).alias("sketch")
    return lookup(postings, token_stats, "token", how="inner").select(
        "token",
        "group",
        "family",
        "size",
        "rest",
        sketch,
        hub_fraction.alias("hub_share"),
        is_hub,
    )


def _with_hub_prefix(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"hub_{name}" for name in names})


def _candidate_group_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Join hubs to groups on token, keeping pairs that pass the size, position and sketch filters."""
    hubs = _with_hub_prefix(
        postings.filter("is_hub"), "group", "family", "size", "rest", "sketch"
    )
    is_unconnected = F.coalesce(F.col("family") != F.col("hub_family"), F.lit(True))
    can_match = _meets_threshold(
        F.least("rest", "hub_rest"), F.col("size") + F.col("hub_size"), threshold
    )
    return (
        postings.drop("is_hub", "hub_share")
        .join(hubs, "token")
        .filter(is_unconnected & can_match & _passes_sketch_filter(threshold))
        .groupBy("hub_group", "hub_family", "group", "family")
        .agg(F.max("hub_share").alias("hub_share"))
    )


def _expand_group_pairs(
    group_pairs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair the sampled members of each hub group with all members of its candidate groups."""
    sampled_hubs = join_null_safe(
        group_pairs,
        _with_hub_prefix(members, "digest", "group", "family", "sketch"),
        ["hub_group", "hub_family"],
        where=F.col("lot") < F.col("hub_share"),
    )
    digest_columns = "digest", "hub_digest"
    return (
        join_null_safe(members.drop("lot"), sampled_hubs, ["group", "family"])
        .filter(
            (F.col("digest") != F.col("hub_digest")) & _passes_sketch_filter(threshold)
        )
        .select(
            F.least(*digest_columns).alias("a"), F.greatest(*digest_columns).alias("b")
        )
        .distinct()
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame | None:
    """Materialize the pairs whose exact similarity meets `threshold`, or return None if none do."""
    num_pairs = pairs.count()
    if not num_pairs:
        return None
    left, right = (
        sets.drop("sketch").toDF(side, f"size_{side}", f"shared_{side}")
        for side in "ab"
    )
    left = left.join(broadcast_if_small(pairs, num_pairs), "a")
    right = right.join(
        broadcast_if_small(pairs.select("b"), num_pairs), "b", "left_semi"
    )
    overlap = F.size(F.array_intersect("shared_a", "shared_b"))
    is_similar = _meets_threshold(overlap, F.col("size_a") + F.col("size_b"), threshold)
    similar_pairs = lookup(
        left, right.hint("merge"), "b", how="inner", where=is_similar
    )
    edges = materialize(similar_pairs.select("a", "b"))
    return None if edges.isEmpty() else edges
