"""Tests for index-based decontamination against a sliding window reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from starloom.llm import columns, queries
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    reference_tokenize,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support.frames import to_multiset, create_df

ITEMS_SCHEMA = "item_id long, text string"


def sliding_window_reference(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        yield doc_id, len(tokens), len(hit_positions), tuple(sorted(matched_ids)), bool(
            hit_positions
        )


@pytest.fixture(scope="module")
def leaky():
    rng = random.Random(11)
    question = random_words(rng, 30)
    filler = " ".join(random_words(rng, 50_000))
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:20])),
        (9, "Ünï, ÇÖDÉ"),
        (2, "中文"),
    ]
    items += [
        (3, "la " * 12),
        (3, "la " * 12),
        (4, None),
        (5, "?!"),
        (None, "sent TWICE over"),
    ]
    texts = [
        " ".join(question[:9]),
        "-".join(question[3:17]),
        f"{filler} {' '.join(question)}",
    ]
    texts += [
        "la " * 9,
        "La " * 300,
        " ".join([*question[:6], "x", *question[6:10]]),
        "Ünï ÇÖdÉ",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[1]), (0, texts[1])], items


@pytest.mark.parametrize(("slop", "broadcast_rows"), [(0, -1), (2, 10_000)])
def test_hit_counts_and_item_ids_match_reference(
    spark, leaky, monkeypatch, slop, broadcast_rows
):
    monkeypatch.setattr(columns, "BROADCAST_ROWS", broadcast_rows)
    rows, items = leaky
    docs = with_conflicting_columns(
        make_documents(spark, rows), "n_hit", "document", "term", "position"
    )
    result = find_contamination(
        docs,
        with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items), "terms"),
        slop=slop,
    )
    actual = result.collect()
    summaries = (
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in actual
    )
    assert to_multiset(summaries) == to_multiset(sliding_window_reference(rows, items))
    assert [row.n_near for row in actual if row.doc_id == 5] == [bool(slop)]
    assert_passed_through(actual, "document", "term", "position")
    assert not uses_python_udf(result)


def test_drops_only_contaminated_documents(spark, leaky):
    rows, items = leaky
    docs = with_conflicting_columns(make_documents(spark, rows), "_document0")
    expected = [
        row
        for row, summary in zip(
            rows, sliding_window_reference(rows, items), strict=True
        )
        if not summary[-1]
    ]
    assert to_multiset(
        drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, items))["doc_id", "text"]
    ) == to_multiset(expected)


def test_proximity_search_on_persisted_index(spark, tmp_path):
    rng = random.Random(12)
    texts = [rng.choices("abcdefg", range(1, 8), k=90) for _ in range(10)]
    phrases = [rng.choices("abcdefg", k=size) for size in (1, 2, 3, 4, 4, 6)] + [
        ["a", "z"],
        [],
    ]
    word_counts = Counter(word for text in texts for word in text)
    expected = []
    for phrase_id, phrase in enumerate(filter(None, phrases)):
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: word_counts[phrase[offset]]
        )
        for doc_id, text in enumerate(texts):
            positions = {
                word: [pos for pos, token in enumerate(text) if token == word]
                for word in phrase
            }
            for start in (
                pos - rarest_offset for pos in positions[phrase[rarest_offset]]
            ):
                distance = max(
                    min(
                        (abs(pos - start - offset) for pos in positions[word]),
                        default=9,
                    )
                    for offset, word in enumerate(phrase)
                )
                expected += [(doc_id, phrase_id, start, distance)] * (distance <= 2)

    PositionalIndex.build(
        make_documents(spark, enumerate(map(" ".join, texts))), str(tmp_path)
    )
    phrases_df = create_df(spark, "phrase int, terms array<string>", enumerate(phrases))
    matches = PositionalIndex.open(spark, str(tmp_path)).search(phrases_df, slop=2)
    assert to_multiset(
        matches.select("document.doc_id", "phrase", "start", "distance")
    ) == to_multiset(expected)


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a")]), create_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_benchmark_overlap_job_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, item_ids, is_contaminated in sliding_window_reference(
            rows, items
        )
    ]
    assert to_multiset(
        queries.benchmark_overlap(spark, sample_dir).drop("n_near")
    ) == to_multiset(expected)
