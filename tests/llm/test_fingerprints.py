"""Tests that signature similarity matches the Order MinHash collision probability."""

import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm.fingerprints import (
    CHARACTER_PATTERN,
    signature_similarity,
    order_minhash,
    signature_to_hex,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    uses_python_udf,
    with_conflicting_columns,
    random_words,
)
from tests.support.frames import create_df


def compute_similarities(spark, pairs, **options):
    signatures = (order_minhash(F.col(name), **options) for name in "ab")
    df = create_df(spark, "a string, b string", pairs).select(
        signature_similarity(*signatures)
    )
    return [similarity for (similarity,) in df.collect()]


def reference_similarity(left_text, right_text, trials=1500):
    """Estimate how often the two lowest-ranked bigrams, in text order, match under random ranks."""

    def enumerate_kmers(text):
        occurrences = Counter()
        for kmer in zip(text.split(), text.split()[1:], strict=False):
            occurrences[kmer] += 1
            yield kmer, occurrences[kmer]

    rng = random.Random(0)
    kmer_lists = [[*enumerate_kmers(left_text)], [*enumerate_kmers(right_text)]]
    collisions = 0
    for _ in range(trials):
        ranks = {kmer: rng.random() for kmers in kmer_lists for kmer in kmers}
        left_sketch, right_sketch = (
            sorted(sorted(kmers, key=ranks.get)[:2], key=kmers.index)
            for kmers in kmer_lists
        )
        collisions += left_sketch == right_sketch
    return collisions / trials


TEXT_MUTATIONS = {
    "end replaced": lambda original, other: original[:150] + other[:50],
    "halves swapped": lambda original, other: original[100:] + original[:100],
    "said twice": lambda original, other: original + original,
    "unrelated": lambda original, other: other,
    "same": lambda original, other: original,
}


@pytest.mark.parametrize("change", TEXT_MUTATIONS.values(), ids=TEXT_MUTATIONS)
def test_similarity_estimates_collision_probability(spark, change):
    rng, pairs = random.Random(6), []
    for _ in range(40):
        original = random_words(rng, 200)
        pairs.append(
            (" ".join(original), " ".join(change(original, random_words(rng, 200))))
        )
    expected = reference_similarity(*pairs[0])
    assert statistics.mean(compute_similarities(spark, pairs)) == pytest.approx(
        expected, abs=0.05
    )


def test_repeated_kmers_affect_similarity_in_long_texts(spark):
    (similarity,) = compute_similarities(
        spark, [("la " * 100_000, "la " * 50_000)], slots=512
    )
    assert similarity == pytest.approx(0.25, abs=0.08)


def test_character_tokens_detect_partial_word_similarity(spark):
    pair = ["antidisestablishmentarianism", "antidisestablishmentarianist"]
    assert compute_similarities(spark, [pair]) == [0]
    assert (
        0.5
        < compute_similarities(spark, [pair], token=CHARACTER_PATTERN, kmer_length=3)[0]
        < 1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_only_identical_or_blank_texts_share_a_fingerprint(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows), "x", "bound")
    fingerprints = docs.select("text", signature_to_hex(order_minhash(F.col("text"))))
    pairs = {
        ((text or "").strip(), fingerprint)
        for text, fingerprint in fingerprints.collect()
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert all(re.fullmatch("[0-9a-f]{512}", fingerprint) for _, fingerprint in pairs)
    assert not uses_python_udf(fingerprints)
