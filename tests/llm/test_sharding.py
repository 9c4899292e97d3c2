"""Test that shards are complete, balanced and contiguously numbered, even with skewed input."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from starloom.errors import ConfigurationError
from starloom.llm import queries, sharding
from starloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset


def assert_balanced_and_contiguous(rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_size = sum(row.size for row in rows) / num_shards
    tolerance = max(mean_size / 100, *(row.size for row in rows))
    assert set(rows_by_shard) <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert (
            abs(sum(row.size for row in rows_by_shard[shard]) - mean_size) <= tolerance
        )


def make_variable_length_rows(count):
    rng = random.Random(1)
    return [(i, f"{i // 2} " * (i // 2 % 13 + 1)) for i in range(count)] + [
        (count + i, "é" * rng.randint(500, 900)) for i in range(3)
    ]


@pytest.mark.parametrize(
    "ids", [range(-2000, 0), [7] * 2000], ids=["copies", "repeated rows"]
)
def test_splits_heavily_duplicated_text_across_shards(spark, monkeypatch, ids):
    monkeypatch.setattr(sharding, "TASK_BYTES", 20_000)
    rows = (
        make_variable_length_rows(4000)
        + EDGE_CASE_ROWS
        + [(doc_id, "the same text " * 3) for doc_id in ids]
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "SIZE", "slot", "_position0", "position"
    )
    sharded_df = assign_shards(docs_df, 7)
    assigned = sharded_df.collect()
    assert to_multiset((row.doc_id, row.text) for row in assigned) == to_multiset(rows)
    assert_balanced_and_contiguous(assigned, 7)
    assert_passed_through(assigned, "_position0", "position")
    assert not uses_python_udf(sharded_df)


def test_assignment_colocates_duplicates_and_is_independent_of_row_order(spark):
    rows = make_variable_length_rows(3000)
    assigned = assign_shards(make_documents(spark, rows), 3, tolerance=0.05).collect()
    assert set(
        Counter(text for text, _ in {(r.text, r.shard) for r in assigned}).values()
    ) == {1}
    assert to_multiset(assigned) == to_multiset(
        assign_shards(make_documents(spark, rows[::-1], 1), 3, tolerance=0.05)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "x" * 2_000_000), (2, None)]], ids=["none", "two"]
)
def test_handles_fewer_documents_than_shards(spark, tmp_path, rows):
    written_df = write_shards(make_documents(spark, rows), str(tmp_path / "shards"), 5)
    assert to_multiset(written_df.select("doc_id", "text", "slot")) == to_multiset(
        (*row, 0) for row in rows
    )


def test_shard_count_must_be_positive(spark):
    with pytest.raises(ConfigurationError):
        assign_shards(make_documents(spark, []), 0)


def test_balanced_shards_writes_every_sample_document(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert_balanced_and_contiguous(rows, 24)
