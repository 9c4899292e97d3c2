"""Test that any Parquet reader sees a `PlainTable`'s current rows at the table path."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.runtime.storage import Folder
from starloom.sinks.plain import PlainTable


@pytest.fixture
def path(tmp_path):
    return tmp_path / "numbers"


@pytest.fixture
def table(spark, path):
    table = PlainTable(spark, str(path))
    table.replace(spark.range(3))
    return table


def read_ids(path):
    return sorted(pq.read_table(path)["id"].to_pylist())


def test_replaced_versions_are_hidden_and_safe_to_delete(spark, table, path):
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    with table.transaction() as transaction:
        transaction.append(spark.range(1))
    assert len(table.unused_folders()) == 3
    for unused_dir in table.unused_folders():
        shutil.rmtree(unused_dir.removeprefix("file:"))
    assert (
        read_ids(path)
        == sorted(row.id for row in table.read().collect())
        == [0, 10, 11, 12]
    )


def test_failed_write_preserves_existing_rows(spark, table, path):
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(1).select(F.raise_error("lost").cast("long").alias("id"))
        )
    assert read_ids(path) == [0, 1, 2]


def test_recovers_from_failure_between_renames(spark, table, path, monkeypatch):
    def fail_rename_to_table_path(
        folder, name, new_name, original_rename=Folder.rename
    ):
        if new_name == path.name:
            raise ConnectionError
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", fail_rename_to_table_path)
        table.replace(spark.range(1))
    assert table.read().count() == 1
    table.compact()
    assert read_ids(path) == [0]


def test_replace_refuses_to_move_unmanaged_files(spark, table, path):
    (path / "notes.txt").write_text("mine")
    with pytest.raises(ConfigurationError, match="notes.txt"):
        table.replace(spark.range(1))
    assert (path / "notes.txt").exists() and table.row_count() == 3
