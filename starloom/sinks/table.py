"""Parquet tables with atomic commits.

Spark writes each batch to a new directory under `data/`. The data becomes visible only when a
numbered JSON file under `commits/` lists that directory as part of the table. A job that fails
midway therefore leaves the table unchanged, and files in use by readers are never overwritten.
"""

import bisect
import dataclasses
import itertools
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import ConcurrentWriteError, MissingInputError
from starloom.functions.literals import create_literal_df
from starloom.operators.columns import conform_columns
from starloom.operators.dedupe import keep_last_per_key
from starloom.operators.joins import union_all
from starloom.operators.merging import upsert
from starloom.operators.validation import REJECTION_COLUMN
from starloom.runtime.metrics import observe_totals
from starloom.runtime.storage import Folder, escape_glob

# Upserts are stored as deltas and merged on read, so a small batch does not rewrite a large
# table. Deltas are compacted into the base once they reach this fraction of its row count.
COMPACTION_THRESHOLD_RATIO = 0.1
MAX_UNCOMPACTED_PARTS = 8
# Streams append many small batches. Consecutive ones are compacted to limit the directory count.
SMALL_PART_ROWS = 1_000_000
MAX_SMALL_PARTS = 32

# Partition column that separates the rejected rows of a write from the stored rows.
_REJECTED_FLAG_COLUMN = "_rejected"


class Part(NamedTuple):
    """A directory of data files, relative to the table root, and its row count."""

    folder: str
    rows: int


@dataclass
class Commit:
    """A table snapshot. `receipts` holds metadata about the last write of each run or stream."""

    number: int = 0
    schema: dict | None = None
    key: str | None = None
    parts: list[Part] = field(default_factory=list)
    rejection_schema: dict | None = None
    rejected_parts: list[Part] = field(default_factory=list)
    receipts: dict[str, dict] = field(default_factory=dict)

    def __post_init__(self):
        self.parts = [Part(*part) for part in self.parts]
        self.rejected_parts = [Part(*part) for part in self.rejected_parts]
        self.receipts = dict(self.receipts)


class Table:
    """A table stored under `path`, together with its rejected rows."""

    file_format = "parquet"
    file_options: dict[str, object] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.uri

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self._has_commit(1)

    def create(self, schema: StructType, key: str | None = None) -> "Table":
        """Create an empty table if it does not exist. Upserts require a `key`."""
        if not self.exists():
            self._publish(
                Commit(number=1, schema=schema.toNullable().jsonValue(), key=key)
            )
        return self

    def last_commit(self) -> Commit:
        """Return the latest commit, or an empty commit if the table does not exist."""
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        number = bisect.bisect(
            range(1, upper_bound), False, key=lambda n: not self._has_commit(n)
        )
        if number == 0:
            return Commit()
        return Commit(**json.loads(self._folder.read_text(_get_commit_path(number))))

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the snapshot at `commit` (default: latest). Later commits do not affect it."""
        commit = commit or self._existing_commit()
        if not commit.key or len(commit.parts) < 2:
            return self._scan(commit.parts, commit.schema)
        base, *deltas = (self._scan([part], commit.schema) for part in commit.parts)
        batches = union_all(
            [df.withColumn("_batch", F.lit(n)) for n, df in enumerate(deltas)]
        )
        changes = (
            keep_last_per_key(batches, [commit.key], ["_batch"])
            if deltas[1:]
            else batches
        )
        return upsert(base, changes.drop("_batch"), commit.key)

    def keys(self, key: str) -> DataFrame:
        """Return the values of `key`. The table key skips merge-on-read, so values may repeat."""
        commit = self._existing_commit()
        df = (
            self._scan(commit.parts, commit.schema)
            if key == commit.key
            else self.read(commit)
        )
        return df.select(key)

    def added_since(self, base_commit: Commit) -> DataFrame | None:
        """Return rows written since `base_commit`, or None if its parts have been rewritten."""
        commit = self._existing_commit()
        base_part_count = len(base_commit.parts)
        if commit.parts[:base_part_count] != base_commit.parts:
            return None
        return self.read(
            dataclasses.replace(commit, parts=commit.parts[base_part_count:])
        )

    def rejected(self, commit: Commit | None = None) -> DataFrame:
        """Return the rejected rows and their rejection reasons as of `commit`."""
        commit = commit or self._existing_commit()
        if commit.rejection_schema is None:
            return self.spark.range(0).select()
        return self._scan(commit.rejected_parts, commit.rejection_schema).select(
            f"{REJECTION_COLUMN}.*"
        )

    def row_count(self) -> int:
        """Count the rows from commit metadata, scanning only if there are uncompacted deltas."""
        commit = self._existing_commit()
        if commit.key and len(commit.parts) > 1:
            return self.read(commit).count()
        return _count_rows(commit.parts)

    def folders(self) -> list[str]:
        """List the data directories for external tools. Call `compact` first."""
        return [self._location(part) for part in self._existing_commit().parts]

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and aborted writes, for retention cleanup."""
        commit = self.last_commit()
        referenced = {
            part.folder.split("/")[1] for part in commit.parts + commit.rejected_parts
        }
        names = self._folder.names_in("data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the writes of a `with` block atomically, unless the block raises."""
        base = self.last_commit()
        transaction = Transaction(
            self, dataclasses.replace(base, number=base.number + 1)
        )
        yield transaction
        if not self._publish(transaction.commit):
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        with self.transaction() as transaction:
            transaction.replace(rows)

    def compact(self) -> None:
        """Rewrite the table as a single part whose files contain only the table's columns."""
        parts = self._existing_commit().parts
        if len(parts) != 1 or _REJECTED_FLAG_COLUMN in parts[0].folder:
            with self.transaction() as transaction:
                transaction.fold()

    def write_folder(self, rows: DataFrame, **options: str) -> tuple[Part, Part]:
        """Write rows in one pass without committing; return the stored and rejected parts."""
        folder = f"data/{uuid.uuid4().hex}"
        has_rejection_column = REJECTION_COLUMN in rows.columns
        is_rejected = (
            F.isnotnull(REJECTION_COLUMN) if has_rejection_column else F.lit(False)
        )
        rows, get_totals = observe_totals(
            rows, stored=~is_rejected, rejected=is_rejected
        )
        writer = rows.write
        if has_rejection_column:
            writer = rows.withColumn(
                _REJECTED_FLAG_COLUMN, is_rejected
            ).write.partitionBy(_REJECTED_FLAG_COLUMN)
        writer.save(
            f"{self.path}/{folder}", self.file_format, **(self.file_options | options)
        )

        counts = get_totals()
        stored_part = Part(
            (
                f"{folder}/{_REJECTED_FLAG_COLUMN}=false"
                if has_rejection_column
                else folder
            ),
            counts["stored"],
        )
        return stored_part, Part(
            f"{folder}/{_REJECTED_FLAG_COLUMN}=true", counts["rejected"]
        )

    def _location(self, part: Part) -> str:
        return f"{self.path}/{part.folder}"

    def _has_commit(self, number: int) -> bool:
        return self._folder.contains(_get_commit_path(number))

    def _existing_commit(self) -> Commit:
        commit = self.last_commit()
        if commit.number == 0:
            raise MissingInputError(f"there is no table at {self.path}")
        return commit

    def _publish(self, commit: Commit) -> bool:
        commit_json = json.dumps(dataclasses.asdict(commit))
        return self._folder.publish_text(_get_commit_path(commit.number), commit_json)

    def _scan(self, parts: list[Part], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not parts:
            return create_literal_df(self.spark, [], schema)
        paths = [escape_glob(self._location(part)) for part in parts]
        return self.spark.read.options(**self.file_options).load(
            paths, self.file_format, schema
        )


class Transaction:
    """Uncommitted writes to a table.

    Rows may include `REJECTION_COLUMN`. Where it is not null, its value is written to the table's
    rejections and the row is not stored. `stored_rows` and `rejected_rows` count each outcome.
    """

    def __init__(self, table: Table, commit: Commit):
        self.table = table
        self.commit = commit
        self.stored_rows = 0
        self.rejected_rows = 0

    def read(self) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return self.table.read(self.commit)

    def rejected(self) -> DataFrame:
        """Read the table's rejections, including this transaction's uncommitted writes."""
        return self.table.rejected(self.commit)

    def take_rejections(self) -> DataFrame:
        """Clear the table's rejections and return them as a single `REJECTION_COLUMN` struct."""
        rejections = self.rejected().select(F.struct("*").alias(REJECTION_COLUMN))
        self.commit.rejected_parts = []
        return rejections

    def appended_rows(self) -> int:
        """Count the rows of an unkeyed table, including this transaction's uncommitted writes."""
        return _count_rows(self.commit.parts)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data, schema and rejections with those of `rows`."""
        schema = rows.drop(REJECTION_COLUMN).schema.toNullable().jsonValue()
        self.commit = Commit(number=self.commit.number, schema=schema)
        self.append(rows)

    def append(self, rows: DataFrame, **options: str) -> None:
        """Append rows, dropping columns not in the schema and filling missing ones with null.

        `options` are passed to Spark's `DataFrameWriter`.
        """
        schema = StructType.fromJson(self.commit.schema)
        if REJECTION_COLUMN in rows.columns:
            schema.add(rows.schema[REJECTION_COLUMN])
            self.commit.rejection_schema = StructType(
                [schema[REJECTION_COLUMN]]
            ).jsonValue()
        stored_part, rejected_part = self.table.write_folder(
            conform_columns(rows, schema), **options
        )
        self.stored_rows += stored_part.rows
        self.rejected_rows += rejected_part.rows
        # An unpartitioned write creates a file even with no rows, keeping empty exports readable.
        if stored_part.rows or not (
            self.commit.parts or REJECTION_COLUMN in rows.columns
        ):
            self.commit.parts.append(stored_part)
        if rejected_part.rows:
            self.commit.rejected_parts.append(rejected_part)
        self._merge_small_parts()

    def upsert(self, rows: DataFrame) -> None:
        """Upsert whole rows by key. Keys in `rows` must be unique and non-null."""
        if not self.commit.key:
            raise ValueError(f"{self.table.path} has no key to upsert by")
        self.append(rows)
        base = self.commit.parts[:1]
        deltas = self.commit.parts[1:]
        if deltas and _count_rows(deltas) >= COMPACTION_THRESHOLD_RATIO * _count_rows(
            base
        ):
            self.fold()
        elif len(deltas) > MAX_UNCOMPACTED_PARTS:
            self.fold(first_part=1)

    def fold(self, first_part: int = 0) -> None:
        """Compact the parts from `first_part` onward into one, leaving the data unchanged."""
        tail = dataclasses.replace(self.commit, parts=self.commit.parts[first_part:])
        compacted_part, _ = self.table.write_folder(self.table.read(tail))
        self.commit.parts[first_part:] = [compacted_part]

    def _merge_small_parts(self) -> None:
        if small_parts := _select_parts_to_compact(self.commit.parts):
            self.fold(first_part=-len(small_parts))
        if small_parts := _select_parts_to_compact(self.commit.rejected_parts):
            rejections = self.table.rejected(
                dataclasses.replace(self.commit, rejected_parts=small_parts)
            )
            _, compacted_part = self.table.write_folder(
                rejections.select(F.struct("*").alias(REJECTION_COLUMN))
            )
            self.commit.rejected_parts[-len(small_parts) :] = [compacted_part]


def _select_parts_to_compact(parts: list[Part]) -> list[Part]:
    """Return the trailing small parts if they exceed `MAX_SMALL_PARTS`, else an empty list."""
    small_parts = list(
        itertools.takewhile(lambda part: part.rows < SMALL_PART_ROWS, reversed(parts))
    )
    return small_parts if len(small_parts) > MAX_SMALL_PARTS else []


def _get_commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"


def _count_rows(parts: list[Part]) -> int:
    return sum(part.rows for part in parts)
