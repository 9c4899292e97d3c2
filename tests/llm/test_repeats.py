"""Test suffix-array substring deduplication against brute-force sliding-window counts."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import anchors, columns, queries, repeats, tally
from starloom.llm.repeats import find_repeats, remove_repeats
from starloom.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support.frames import to_multiset

fragments = st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 30])
repetitive_bytes = st.lists(fragments).map(b"".join)


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and retained byte segments for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_starts = [range(len(data) - length + 1) for data in encoded]
    counts = Counter(
        data[i : i + length]
        for data, starts in zip(encoded, window_starts)
        for i in starts
    )
    for data, starts in zip(encoded, window_starts):
        mask = bytearray(len(data))
        for i in starts:
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        retained = [data[slice(*run.span())] for run in re.finditer(b"\0+", mask)]
        yield tuple(run.span() for run in re.finditer(b"x+", mask)), retained


@settings(deadline=None, max_examples=200)
@given(repetitive_bytes, st.integers(5, 50))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i : i + depth])
    adjacent_pairs = itertools.pairwise([b"", *(text[i : i + depth] for i in order)])
    expected = [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]
    assert lcp_array(data, order, depth).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        repetitive_bytes.map(lambda text: text + b"\0a\0\0"), min_size=1, max_size=6
    )
)
def test_merge_runs_finds_substrings_shared_across_runs(shards):
    text, runs = b"".join(shards), []
    for start, stop in itertools.pairwise(
        itertools.accumulate(map(len, shards), initial=0)
    ):
        runs.append(
            sorted({text[i : i + 4]: i for i in range(start, stop - 3)}.items())
        )
    counts = Counter(substring for run in runs for substring, _ in run)
    expected = sorted(
        i for run in runs for substring, i in run if counts[substring] > 1
    )
    positions = [np.array([i for _, i in run]) for run in runs]
    merged, repeated = merge_runs(np.frombuffer(text, np.uint8), positions, 4)
    assert [text[i : i + 4] for i in merged] == sorted(
        counts
    ) and repeated.tolist() == expected


def make_rows_with_repeats(length):
    rng = random.Random(length)

    def make_text(num_words):
        return " ".join(random_words(rng, num_words))

    source = make_text(12 * length)
    footer = make_text(length)
    passage = make_text(length)
    exact, too_short = (
        f"{rng.getrandbits(999)}"[:size] for size in (length, length - 1)
    )
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{too_short}>",
        f"[{too_short}]",
        exact[:5],
        exact[5:],
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "xü" * 40_000,
        passage + make_text(9000) + passage,
    ]
    for _ in range(60):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(length // 2, 3 * length)]
        texts.append(
            make_text(rng.randint(0, 50))
            + excerpt
            + make_text(20)
            + footer * rng.randint(0, 1)
        )
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, make_text(length))] * 2,
        (0, make_text(length)),
    ]


@pytest.mark.parametrize("length", [12, 200])
def test_finds_repeats_within_and_across_small_shards(spark, monkeypatch, length):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(anchors, "PIECE_WINDOWS", 3000)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 10 * length)
    monkeypatch.setattr(repeats, "RUNS_PER_MERGE", 10)
    monkeypatch.setattr(columns, "BROADCAST_ROWS", -1)
    rows = make_rows_with_repeats(length)
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "kept_bytes", "document", "spans", "offset"
    )
    actual = find_repeats(docs_df, length).collect()
    expected = zip(
        rows,
        brute_force_remove_repeats([text for _, text in rows], length),
        strict=True,
    )
    assert to_multiset(
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.kept_bytes) for r in actual
    ) == to_multiset(
        (doc_id, spans, b"".join(retained))
        for (doc_id, _), (spans, retained) in expected
    )
    assert_passed_through(actual, "document", "spans", "offset")


def test_remove_repeats_respects_utf8_boundaries_and_keeps_clean_documents(spark):
    # The characters on each side share UTF-8 bytes across rows, so the repeat splits them.
    shared = "0123456789"
    rows = [
        (1, f"aé{shared}😀b"),
        (2, f"c©{shared}😁d"),
        (3, f" {shared}\n"),
        *EDGE_CASE_ROWS,
    ]
    actual = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows), "_touched0"), 10
    ).collect()
    null_id_rows = {(None, "has no id at all")}
    unchanged_rows = {
        row for row in EDGE_CASE_ROWS if not (row[1] or "").startswith("a row")
    }
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        {(1, "ab"), (2, "cd")} | null_id_rows | unchanged_rows
    )
    assert_passed_through(actual, "_touched0")


@pytest.mark.parametrize(
    "rows", [[], [(1, f"{3**999}")]], ids=["no rows", "no repeats"]
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert to_multiset(remove_repeats(make_documents(spark, rows))) == to_multiset(rows)


def test_repeated_passages_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids, texts = zip(
        *read_sample_rows(data_dir, "documents", "doc_id", "text"), strict=True
    )
    expected = []
    for doc_id, text, (spans, retained) in zip(
        ids, texts, brute_force_remove_repeats(texts, 200), strict=True
    ):
        removed_bytes = sum(end - start for start, end in spans)
        digest = hashlib.sha256(b"".join(retained)).hexdigest()
        expected.append((doc_id, len(text.encode()), removed_bytes, len(spans), digest))
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )
