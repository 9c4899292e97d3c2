"""The staging area and the job that stages a single feed."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import MissingInputError, SkippedFilesError
from starloom.runtime.metrics import observe_totals
from starloom.runtime.scratch import materialize
from starloom.sinks.plain import PlainTable
from starloom.sources.blocks import decode_files
from starloom.sources.delivery import Delivery
from starloom.sources.feeds import FEEDS, Feed
from starloom.sources.inference import MAX_COLUMNS, read_inferred_rows
from starloom.sources.rows import read_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingOptions:
    """Options for staging raw files.

    Attributes:
        strict: Fail on an unusable file instead of skipping and reporting it.
        allow_pickle: Read pickle files. They can execute code, so enable only for trusted sources.
        pair_within_order: Build the order product list by pairing lines within each order,
            instead of by their overall position in the feeds.
        max_inferred_columns: Fail if a feed without declared columns has more headers than this.
    """

    strict: bool = False
    allow_pickle: bool = False
    pair_within_order: bool = False
    max_inferred_columns: int = MAX_COLUMNS


@dataclass(frozen=True)
class StagingReport:
    """File and row counts for a staged table. Derived tables have no file counts."""

    table_name: str
    department: str
    files_read: int | None
    files_skipped: int | None
    row_count: int


@dataclass(frozen=True)
class StagingArea:
    """The staged tables under `root`. Index by feed name to read that feed's rows.

    Any Parquet reader can read a table's current rows from `<root>/<table name>`.
    """

    spark: SparkSession
    root: str
    options: StagingOptions = field(default_factory=StagingOptions)
    feeds: Mapping[str, Feed] = field(default_factory=FEEDS.copy)

    def table(self, name: str) -> PlainTable:
        """Return a staged table. Its rejections list the files that were skipped."""
        return PlainTable(self.spark, f"{self.root}/{name}")

    def __getitem__(self, feed_name: str) -> DataFrame:
        return self.table(self.feeds[feed_name].staged_table).read()

    def stage(self, feed: Feed, delivery: Delivery) -> StagingReport:
        """Overwrite a feed's staged table with the rows from its files, including duplicates.

        If the feed declares no columns, all source columns are staged with inferred types.
        """
        blocks = decode_files(
            delivery.files(feed.pattern), [feed], self.options.allow_pickle
        )
        blocks, get_totals = observe_totals(blocks, files=F.col("first_row") == 0)
        if feed.columns:
            df = read_rows(blocks, feed.columns)
        else:
            df = read_inferred_rows(
                materialize(blocks), self.options.max_inferred_columns
            )
        with self.table(feed.staged_table).transaction() as transaction:
            transaction.replace(df)
            file_count = get_totals()["files"]
            skipped_count = transaction.rejected_rows
            if file_count == 0:
                raise MissingInputError(
                    f"the feed {feed.name} has no file matching {feed.pattern}"
                )
            if skipped_count and self.options.strict:
                first = transaction.rejected().orderBy("file_path").first()
                raise SkippedFilesError(
                    f"the feed {feed.name} was not staged: {first.file_path} is {first.status}"
                    f" ({skipped_count} of {file_count} files cannot be used)"
                )
        if skipped_count:
            logger.warning(
                "Skipped %d of the %d files of %s", skipped_count, file_count, feed.name
            )
        return StagingReport(
            table_name=feed.staged_table,
            department=feed.department,
            files_read=file_count - skipped_count,
            files_skipped=skipped_count,
            row_count=transaction.stored_rows,
        )
