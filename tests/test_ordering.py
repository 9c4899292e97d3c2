"""Test row numbers, running totals, lags and ranks against sequential reference implementations."""

import itertools
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.ordering import (
    with_previous_value,
    with_row_number,
    with_running_totals,
)
from starloom.operators.pairing import pair_by_position, pair_within_key
from starloom.operators.ranking import rank_descending
from starloom.operators.slicing import MAX_SLICES, SLICE_COLUMN, slice_skewed_keys
from tests.support import frames
from tests.support.frames import to_multiset, feed, get_final_plan, create_df

SCHEMA = "key string, step bigint, amount bigint"


def make_skewed_rows(count):
    """Generate rows where a third have the key `hot`, a sixth a null key and the rest rare keys."""
    rng = random.Random(count)
    keys = ["hot", "hot", None, 0, 0, 0]
    return [
        (f"k{rng.randrange(count)}" if key == 0 else key, step, rng.randint(-5, 9))
        for step, key in zip(rng.sample(range(count), count), itertools.cycle(keys))
    ]


def group_by_key(rows):
    groups = {}
    for row in sorted(rows, key=lambda row: row[1]):
        groups.setdefault(row[0], []).append(row)
    return groups.values()


@pytest.mark.parametrize("count", [0, 1, 50, 6000])
@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole", "by key"])
def test_running_totals(spark, count, keys):
    rows = make_skewed_rows(count)
    groups = group_by_key(rows) if keys else [sorted(rows, key=lambda row: row[1])]
    expected = [
        (*row, total)
        for group in groups
        for row, total in zip(
            group, itertools.accumulate(row[2] for row in group), strict=True
        )
    ]
    df = create_df(spark, SCHEMA, rows).repartition(5)
    assert to_multiset(
        with_running_totals(df, {"total": F.col("amount")}, ["step"], keys)
    ) == to_multiset(expected)


@pytest.mark.parametrize("count", [0, 50, 6000])
def test_previous_value_crosses_slice_boundaries(spark, count):
    rows = [
        (key, step, amount or None) for key, step, amount in make_skewed_rows(count)
    ]
    expected = [
        (*row, prev_row and prev_row[2])
        for group in group_by_key(rows)
        for prev_row, row in itertools.pairwise([None, *group])
    ]
    result_df = with_previous_value(
        create_df(spark, SCHEMA, rows), "was", F.col("amount"), ["step"], ["key"]
    )
    assert to_multiset(result_df) == to_multiset(expected)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(texts=st.sets(st.none() | st.text(max_size=3), max_size=40))
def test_row_number_orders_strings_by_code_point(spark, texts):
    sorted_texts = sorted(texts, key=lambda text: (text is not None, text))
    numbered_df = with_row_number(
        create_df(spark, "text string", [[text] for text in texts]), "n", ["text"]
    )
    assert to_multiset(numbered_df) == to_multiset(zip(sorted_texts, itertools.count()))


def test_hot_key_is_split_across_slices(spark):
    sliced = slice_skewed_keys(
        create_df(spark, SCHEMA, make_skewed_rows(6000)), ["key"], ["step"]
    )
    max_slice_size = (
        sliced.rows.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 6000 / spark.sparkContext.defaultParallelism


def test_row_number_is_correct_at_max_slices(spark, monkeypatch):
    monkeypatch.setattr("starloom.operators.slicing.ROWS_PER_SLICE", 1)
    df = spark.range(MAX_SLICES * 10).select((F.col("id") % 2).alias("key"), "id")
    numbered_df = with_row_number(df, "n", ["id"], ["key"])
    assert numbered_df.filter("n = id div 2").count() == MAX_SLICES * 10


def test_non_skewed_keys_are_not_sliced(spark):
    df = spark.range(20_000).select((F.col("id") % 5000).alias("key"), "id")
    assert slice_skewed_keys(df, ["key"], ["id"]) is None


def test_global_row_number_avoids_single_partition(spark):
    plan = get_final_plan(
        with_row_number(create_df(spark, SCHEMA, make_skewed_rows(500)), "n", ["step"])
    )
    assert "SinglePartition" not in plan


def test_tied_scores_share_a_rank(spark):
    scores = [Decimal(10**20 + n * n % 7) / 100 for n in range(60)]
    rows = list(zip(itertools.cycle(["a", None, "a"]), scores))
    expected = [
        (
            key,
            score,
            1
            + sum(
                other_key == key and other_score > score
                for other_key, other_score in rows
            ),
        )
        for key, score in rows
    ]
    df = create_df(spark, "key string, score decimal(38,2)", rows)
    assert to_multiset(rank_descending(df, "rank", "score", ["key"])) == to_multiset(
        expected
    )


def test_missing_row_shifts_positional_pairs_but_not_within_key_pairs(spark):
    left_df = feed(
        spark, "key string, left int", [(None, 4), ("B", 3), ("A", 1), ("A", 2)]
    )
    right_df = feed(spark, "key string, right int", [("B", 3), (None, 4), ("A", 1)])
    by_position_df = pair_by_position(left_df, right_df, "key", "left").select(
        "key", "left", "right"
    )
    within_key_df = pair_within_key(left_df, right_df, "key", "left").select(
        "key", "left", "right"
    )
    assert to_multiset(by_position_df) == to_multiset(
        [("A", 1, 1), ("A", 2, 3), ("B", 3, 4), (None, 4, None)]
    )
    assert to_multiset(within_key_df) == to_multiset(
        [("A", 1, 1), ("A", 2, None), ("B", 3, 3), (None, 4, 4)]
    )


def test_slice_size_is_bounded_for_large_table(spark):
    sliced = slice_skewed_keys(spark.range(16_000_000), [], ["id"])
    assert (
        sliced.rows.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 1_000_000
    )


@pytest.mark.parametrize("count", [0, 30, 3000])
def test_full_outer_pairing_shuffles_both_inputs_together(spark, count):
    left_rows = make_skewed_rows(count)
    right_rows = make_skewed_rows(count // 2 + 1)
    expected = []
    for key in {row[0] for row in left_rows + right_rows}:
        steps = (
            [row[1] for row in rows if row[0] == key]
            for rows in (left_rows, right_rows)
        )
        expected += [(key, *pair) for pair in itertools.zip_longest(*steps)]
    left_df, right_df = (feed(spark, SCHEMA, rows) for rows in (left_rows, right_rows))
    with frames.settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "true"}
    ):
        paired_df = pair_within_key(left_df, right_df, "key", "full").select(
            "key", "step", "step_other"
        )
        # Hot keys are numbered per slice, so co-locating matching rows takes one extra shuffle.
        assert get_final_plan(paired_df).count("Exchange hashpartitioning") <= 2
    assert to_multiset(paired_df) == to_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_pair_by_position_does_not_reshuffle_unmatched_rows(spark, how):
    left_df, right_df = (
        feed(spark, "key int", zip(range(count))) for count in (50, 5000)
    )
    paired_df = pair_by_position(left_df, right_df, "key", how).select(
        "ordinal", "key", "key_other"
    )
    with frames.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert frames.count_shuffled_rows(spark, paired_df.collect) == 50 + 5000 + 50
    assert to_multiset(paired_df) == to_multiset((n, n, n) for n in range(50))
