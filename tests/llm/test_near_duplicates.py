"""Test the grouped prefix join against brute-force all-pairs near-duplicate detection."""

import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import columns, components, prefix_join, queries, tally
from starloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from starloom.llm.shingles import distinct_shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    with_conflicting_columns,
    random_words,
)
from tests.support.frames import to_multiset, create_df
from tests.support.sql import run_sql


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(rows, width=5, threshold=Fraction(4, 5)):
    sets = [shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        (
            doc_id,
            len(doc_shingles),
            min({rows[member][0] for member in cluster} - {None}, default=None),
        )
        for (doc_id, _), doc_shingles, cluster in zip(rows, sets, clusters, strict=True)
    ]


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.random()}"
    return edited


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAÉé\0 \n\x0b\xa0"), min_size=1), st.integers(1, 5)
)
def test_distinct_shingle_counts_match_reference(texts, width):
    _, sizes = distinct_shingles(pa.chunked_array([texts], pa.string()), width)
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


def test_grouping_handles_transitive_matches_boilerplate_and_threshold_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 5000)
    rng = random.Random(2)
    long_doc, chain, footer, boundary_doc = (
        random_words(rng, count) for count in (60_000, 200, 40, 104)
    )
    texts = [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        ["Short", "one"],
        ["short", "ONE"],
        ["short"],
    ]
    texts += [chain[start : start + 60] for start in range(0, 140, 5)]
    texts += [random_words(rng, rng.randint(0, 12)) + footer for _ in range(60)]
    # Sharing 80 of 100 shingles meets the Jaccard threshold; sharing 79 does not.
    texts += [boundary_doc, boundary_doc[:84], boundary_doc[21:]]
    rows = [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "component_id", "digest", "size", "_key0"
    )
    actual = group_near_duplicates(docs_df).collect()
    assert to_multiset(
        (r.doc_id, r.n_shingles, r.component_id) for r in actual
    ) == to_multiset(brute_force_clusters(rows))
    assert_passed_through(actual, "digest", "size", "_key0")


def test_grouping_matches_brute_force_with_hot_tokens_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_join, "FIRST_HUBS", 1)
    monkeypatch.setattr(prefix_join, "HUB_GROWTH", 8)
    monkeypatch.setattr(columns, "BROADCAST_ROWS", -1)
    rng = random.Random(3)
    texts = (
        " ".join(map(str, rng.sample(range(22), rng.randint(4, 9)))) for _ in range(400)
    )
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows, 1, Fraction(13, 20))
    assert 50 < len({component for *_, component in expected}) < 350
    grouped_df = group_near_duplicates(
        make_documents(spark, rows), width=1, threshold=0.65
    )
    assert to_multiset(grouped_df.drop("text")) == to_multiset(expected)


def test_deduplicates_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = prefix_join._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(prefix_join, "_verify", verify_spy)
    rng = random.Random(4)
    base_words = random_words(rng, 120)
    cluster = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, 1)))
        for doc_id in range(1500)
    ]
    rows = [*cluster, cluster[0], (None, cluster[1][1]), *EDGE_CASE_ROWS]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows), "digest", "_digest0")
    )
    assert deduped_df.columns == ["doc_id", "text", "digest", "_digest0", "a.b"]
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        {cluster[0], *EDGE_CASE_ROWS}
    )
    assert sum(pair_counts) < 40 * len(cluster)


@pytest.mark.parametrize("broadcast_rows", [-1, 100])
def test_keeps_one_copy_of_duplicated_representative_row(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(columns, "BROADCAST_ROWS", broadcast_rows)
    expected = [(1, "a b"), (None, "c d"), (3, "e f"), (5, "g"), (6, " "), (6, " ")]
    duplicates = [
        (1, "a b"),
        (2, "A B"),
        (None, "c d"),
        (4, "e f"),
        (4, "e f"),
        (None, "e f"),
    ]
    assert to_multiset(
        drop_near_duplicates(make_documents(spark, expected + duplicates))
    ) == to_multiset(expected)


@pytest.mark.parametrize("operator", [group_near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("block_links", "tasks"), [(2, 1), (2, 3), (100, 1), (100, 3)])
def test_components_are_independent_of_block_size_and_partitioning(
    spark, monkeypatch, block_links, tasks
):
    monkeypatch.setattr(components, "BLOCK_LINKS", block_links)
    edges = [(bytes([a]), bytes([b])) for a, b in [b"da", b"bd", b"cb", b"xy", b"yx"]]
    edges_df = create_df(spark, "a binary, b binary", edges).repartition(tasks)
    labels = dict(components.label_components(edges_df).collect())
    groups = {
        b"".join(sorted(node for node in labels if labels[node] == label))
        for label in labels.values()
    }
    assert groups == {b"abcd", b"xy"}


def test_near_duplicate_groups_matches_sql_definition(spark, sample_dir):
    expected = run_sql(sample_dir, queries.sql_definition("near_duplicate_groups"))
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )
