"""Test text block splitting, span hashing and corpus-wide hash counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import tally
from starloom.llm.arrays import flatten, hash_spans, mix64, iter_text_blocks
from tests.llm.corpus import make_documents
from tests.support.frames import to_multiset


@settings(deadline=None)
@given(st.lists(st.none() | st.text(max_size=200)), st.integers(1, 9))
def test_blocks_are_independent_of_batch_size(texts, batch_size):
    table = pa.table({"text": pa.array(texts, pa.string())})
    unbatched, batched = (
        [
            block["text"].to_pylist()
            for block in iter_text_blocks(table.to_batches(max_rows), 100)
        ]
        for max_rows in (None, batch_size)
    )
    assert unbatched == batched and sum(unbatched, []) == texts
    assert all(
        len(block) == 1 or len("".join(filter(None, block))) <= 100
        for block in unbatched
    )


def test_span_hashes_match_iff_spans_are_equal():
    spans = [
        byte * length for byte in (b"a", b"\0") for length in (1, 7, 8, 9, 16, 256, 257)
    ] * 2
    data, offsets = flatten(pa.array(spans))
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets)).tolist()
    assert (
        len(set(hashes)) == len(set(zip(hashes, spans, strict=True))) == len(set(spans))
    )


def test_count_hashes_returns_exact_counts_for_duplicates(spark, monkeypatch):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 100)
    texts = [
        "aab",
        "c",
        "",
        "zzzzzz",
        "a" * 90,
        "bd",
        "y" * 90,
        "xe",
        "f" + "a" * 90,
        "e",
    ]
    # Item IDs this large do not fit in an entry, which exercises the fallback path.
    scale = 5100

    def extract_hashes(block):
        text_bytes, _ = flatten(block["text"])
        return tally.HashedBlock(
            mix64(text_bytes.astype(np.uint64)), text_bytes.astype(int) * scale, block
        )

    def build_report(duplicates):
        return pa.table({"item": duplicates.items, "total": duplicates.totals})

    docs_df = make_documents(spark, enumerate(texts))
    counts = Counter("".join(texts).encode())
    expected = [
        (byte * scale, counts[byte]) for byte in counts.elements() if counts[byte] > 1
    ]
    assert to_multiset(
        tally.count_hashes(
            docs_df, extract_hashes, build_report, "item long, total long", 1
        )
    ) == to_multiset(expected)
