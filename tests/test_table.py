"""Tests for atomic table commits, upserts and compaction."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import ConcurrentWriteError, MissingInputError
from starloom.operators.validation import flag_null_key, mark_rejections
from starloom.runtime.storage import escape_glob
from starloom.sinks.table import MAX_UNCOMPACTED_PARTS, Table
from tests.support.frames import to_multiset, feed, create_df

SCHEMA = "key string, value int"


def create_keyed_table(spark, folder):
    return Table(spark, f"{folder}/[a] table").create(StructType.fromDDL(SCHEMA), "key")


def upsert(table, rows):
    with table.transaction() as transaction:
        transaction.upsert(create_df(table.spark, SCHEMA, rows))


@pytest.fixture
def table(spark, tmp_path):
    return create_keyed_table(spark, tmp_path)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        Table(spark, str(tmp_path)).read()


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert table.read().count() == table.row_count() == table.rejected().count() == 0


def test_create_is_noop_when_table_exists(table):
    upsert(table, [("a", 1)])
    table.create(StructType.fromDDL("other double"))
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_writes_are_not_visible_until_commit(spark, table):
    with table.transaction() as transaction:
        transaction.upsert(create_df(spark, SCHEMA, [("a", 1)]))
        assert table.read().isEmpty()
    assert table.row_count() == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    upsert(table, [("a", 1)])
    failing_expr = F.when(F.col("id") < 99, 2).otherwise(F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"), table.transaction() as transaction:
        transaction.upsert(create_df(spark, SCHEMA, [("b", 2)]))
        transaction.upsert(
            spark.range(100).select(F.hex("id"), failing_expr).toDF("key", "value")
        )
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    assert table.unused_folders()


def test_reader_keeps_snapshot_when_table_is_replaced(table):
    upsert(table, [("a", 1)])
    snapshot_df = table.read()
    table.replace(snapshot_df.select("value", F.upper("key").alias("renamed")))
    assert to_multiset(snapshot_df) == to_multiset([("a", 1)])
    assert to_multiset(table.read()) == to_multiset([(1, "A")])


def test_second_concurrent_commit_raises(spark, table):
    with pytest.raises(ConcurrentWriteError), table.transaction() as slower_transaction:
        slower_transaction.upsert(create_df(spark, SCHEMA, [("slower", 1)]))
        upsert(table, [("faster", 2)])
    assert to_multiset(table.read()) == to_multiset([("faster", 2)])


def test_small_upserts_do_not_rewrite_large_base_until_compaction(spark, table):
    expected = {str(i): 0 for i in range(1000)}
    upsert(table, expected.items())
    base_folder = table.folders()[0]
    for batch_id in range(MAX_UNCOMPACTED_PARTS + 2):
        batch = {"7": batch_id, str(batch_id + 100): None, f"new {batch_id}": batch_id}
        upsert(table, batch.items())
        expected |= batch

    assert table.folders()[0] == base_folder
    assert len(table.folders()) <= MAX_UNCOMPACTED_PARTS
    assert to_multiset(table.read()) == to_multiset(expected.items())
    assert table.row_count() == len(expected)

    table.compact()
    (compacted_folder,) = table.folders()
    assert to_multiset(
        spark.read.parquet(escape_glob(compacted_folder))
    ) == to_multiset(expected.items())
    assert base_folder in table.unused_folders()


def test_small_appends_are_auto_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starloom.sinks.table.MAX_SMALL_PARTS", 2)
    table = Table(spark, str(tmp_path)).create(StructType.fromDDL(SCHEMA))
    for i in range(4):
        batch_df = feed(spark, SCHEMA, [("a", i), (None, i)], file=f"{i}.csv")
        with table.transaction() as transaction:
            transaction.append(mark_rejections(flag_null_key(batch_df, "key")))

    commit = table.last_commit()
    assert len(commit.parts) == len(commit.rejected_parts) == 2
    assert to_multiset(table.read()) == to_multiset(("a", i) for i in range(4))
    assert to_multiset(table.rejected().select("source_file")) == to_multiset(
        [f"{i}.csv"] for i in range(4)
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    batches=st.lists(
        st.dictionaries(
            st.sampled_from(["a", "a ", "A", ""]), st.none() | st.integers(0, 3)
        ),
        max_size=4,
    )
)
def test_upserts_behave_like_dictionary_updates(spark, tmp_path_factory, batches):
    table = create_keyed_table(spark, tmp_path_factory.mktemp("upserts"))
    expected = {}
    for batch in batches:
        upsert(table, batch.items())
        expected |= batch
    assert to_multiset(table.read()) == to_multiset(expected.items())
