"""Tests for join correctness and skew handling."""

import itertools

import pytest
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.operators.dedupe import keep_last_per_key
from tests.support.frames import to_multiset, get_final_plan, create_df, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_does_not_match_null_or_padded_keys(spark):
    df = create_df(spark, "key string", [["a"], ["a "], [""], [None]])
    lookup_df = create_df(
        spark, "key string, found int", [("a", 1), ("", 2), (None, 3)]
    )
    expected = [("a", 1), ("a ", None), ("", 2), (None, None)]
    assert to_multiset(joins.lookup(df, lookup_df, "key")) == to_multiset(expected)


def test_lookup_uses_aqe_skew_join_for_hot_key(spark):
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id"))
        .cast("string")
        .alias("key")
    )
    df = spark.range(60_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string"))
    )
    lookup_df = keep_last_per_key(spark.range(9000).select(key, "id"), ["key"], ["id"])
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        assert "skew=true" in get_final_plan(joins.lookup(df, lookup_df, "key"))


def test_join_left_chain_suffixes_duplicate_column_names(spark):
    base_df = create_df(spark, "id int, name string", [(1, "account"), (2, "alone")])
    other_dfs = [
        create_df(spark, "id int, name string", [(1, name)]) for name in ("card", "job")
    ]
    joined_df = joins.join_left_chain(base_df, other_dfs, "id")
    assert joined_df.columns == ["id", "name", "name_1", "name_2"]
    assert to_multiset(joined_df) == to_multiset(
        [(1, "account", "card", "job"), (2, "alone", None, None)]
    )


def test_tiled_join_returns_each_pair_once(spark):
    left_rows = list(
        enumerate(["hot"] * 1100 + [None] * 600 + ["cold", "left only", ""])
    )
    right_rows = list(
        enumerate(["hot"] * 3 + [None] * 2 + ["cold"] * 700 + ["right only"])
    )
    joined_df = joins.join_many_to_many(
        create_df(spark, "a int, key string", left_rows),
        create_df(spark, "b int, key string", right_rows),
        ["key"],
    )
    pairs = itertools.product(left_rows, right_rows)
    assert to_multiset(joined_df) == to_multiset(
        (a, left_key, b)
        for (a, left_key), (b, right_key) in pairs
        if left_key == right_key
    )


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(4000).toDF(name).withColumn("key", F.lit("hot")) for name in "ab"
    )
    joined_df = joins.join_many_to_many(left_df, right_df, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000**2
    assert max(partition_sizes) < 4000**2 / 3


@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
def test_selective_key_join_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    keys = [None, " ", "", "a ", "a", *map(str, range(500))]
    key_filter = joins.SelectiveKeyFilter(
        create_df(spark, "key string", zip(keys[::2])), "key"
    )
    assert to_multiset(
        key_filter.join(create_df(spark, "key string", zip(keys * 2)))
    ) == to_multiset(zip(keys[::2] * 2))
