"""Test connected components, fuzzy matching and frequent itemsets against brute-force results."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators import itemsets
from starloom.operators.components import connected_components
from starloom.operators.similarity import candidate_pairs, similar_pairs
from tests.support.frames import to_multiset, create_df


def test_connected_components_handles_chains_stars_and_loops(spark):
    nodes = [f"n{number:04}" for number in range(900)]
    random.Random(1).shuffle(nodes)
    sorted_chain = sorted(nodes[:300])
    shuffled_chain = nodes[300:600]
    star = nodes[600:]
    edges = [*itertools.pairwise(sorted_chain), *itertools.pairwise(shuffled_chain)]
    edges += [(star[0], leaf) for leaf in star] + [
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]

    labelled_nodes = connected_components(
        create_df(spark, "a string, b string", edges)
    ).collect()

    nodes_by_component = {}
    for node, component in labelled_nodes:
        nodes_by_component.setdefault(component, []).append(node)
    expected = [sorted_chain, shuffled_chain, star, ["x", "y"]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(create_df(spark, "a string, b string", [])).isEmpty()


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def test_similar_pairs_matches_brute_force_for_large_and_small_blocks(spark):
    rng, alphabet = random.Random(2), "abcé😀 "

    def add_typos(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 26), 60]
    ]
    texts = [add_typos(text) for text in originals for _ in range(14)]
    rows = [
        (f"{i:03}", "small" if i % 9 == 0 else "crowded", text)
        for i, text in enumerate(texts)
    ]
    expected = [
        (a[0], b[0], distance)
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1]
        and abs(len(a[2]) - len(b[2])) <= 2
        and (distance := edit_distance(a[2], b[2])) <= 2
    ]
    rows += [
        ("no text", "crowded", None),
        ("no block", None, "a"),
        ("none either", None, "a"),
    ]
    df = create_df(spark, "key string, block string, name string", rows)
    assert to_multiset(similar_pairs(df, "key", "name", ["block"])) == to_multiset(
        expected
    )


def test_candidate_pairs_stay_selective_with_long_common_prefix(spark):
    rng = random.Random(5)
    suffixes = {"".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(1000)}
    names_df = create_df(
        spark, "text string", [[f"the same long part{suffix}"] for suffix in suffixes]
    )
    blocked_df = names_df.selectExpr("1 AS block", "1000 AS block_size", "text")
    candidates_df = candidate_pairs(blocked_df, ["block"]).drop("block")
    assert candidates_df.count() < len(suffixes) ** 2 / 50

    is_similar = F.levenshtein("text", "other") <= 2
    all_pairs_df = names_df.crossJoin(names_df.toDF("other")).filter("text < other")
    assert to_multiset(candidates_df.filter(is_similar).distinct()) == to_multiset(
        all_pairs_df.filter(is_similar)
    )


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, "basket int, item int", rows)


def count_itemsets(baskets, size):
    return Counter(
        itemset
        for basket in baskets
        for itemset in itertools.combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_counts_are_exact_with_large_baskets(spark, min_baskets):
    rng = random.Random(3)
    baskets = [rng.sample(range(40), rng.randint(1, 6)) for _ in range(150)]
    baskets += [
        rng.sample(range(900), itemsets.LARGE_BASKET_THRESHOLD + extra)
        for extra in (1, 1, 2, 9)
    ]
    expected = [
        (*pair, support)
        for pair, support in count_itemsets(baskets, 2).items()
        if support >= min_baskets
    ]
    assert to_multiset(
        itemsets.frequent_pairs(create_basket_items_df(spark, baskets), min_baskets)
    ) == to_multiset(expected)


def test_frequent_pairs_avoids_enumerating_all_pairs_of_huge_basket(spark):
    items_df = spark.range(100_000).toDF("item")
    basket_ids = F.array(F.lit(-1), F.expr("item div 2"), F.expr("item div 2 + 100000"))
    pairs_df = itemsets.frequent_pairs(
        items_df.select(F.explode(basket_ids).alias("basket"), "item"), 3
    )
    assert to_multiset(pairs_df) == to_multiset(
        (item, item + 1, 3) for item in range(0, 100_000, 2)
    )


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(4)
    baskets = [rng.sample(range(12), rng.randint(1, 7)) for _ in range(120)]
    baskets += [range(12), *[range(6)] * 4]
    actual = itemsets.frequent_sets(create_basket_items_df(spark, baskets), 5).collect()
    expected = sum((count_itemsets(baskets, size) for size in range(2, 13)), Counter())
    assert to_multiset(
        (tuple(items), support) for items, support in actual
    ) == to_multiset(
        (items, support) for items, support in expected.items() if support >= 5
    )
