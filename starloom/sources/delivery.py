"""Read deliveries: sets of raw export files stored in a directory or as rows of a table."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import MissingInputError
from starloom.functions.literals import create_literal_df
from starloom.runtime.storage import Folder, escape_glob
from starloom.sources.feeds import Feed

FILE_SCHEMA = "file_path string, delivered_on date, file_bytes binary"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Maps case-sensitive file extensions to file formats.
FORMAT_BY_EXTENSION = {
    "csv": "csv",
    "html": "html",
    "json": "json",
    "parquet": "parquet",
    "pickle": "pickle",
    "pkl": "pickle",
    "xlsx": "xlsx",
}

# Files in these formats are split across tasks when they exceed the size threshold.
SPLITTABLE_FORMATS = ("csv", "parquet")
SPLIT_THRESHOLD_BYTES = 128 * 2**20
SPLIT_SIZE_BYTES = 16 * 2**20
MAX_RECORD_BYTES = 128 * 2**20

MAX_BATCH_BYTES = 256 * 2**30


def build_stream_options(overrides: Mapping[str, object]) -> dict[str, object]:
    """Merge `overrides` with the default options for a streaming file source.

    By default, Spark silently skips files more than a week older than the newest file it has seen,
    such as late-arriving files that keep their original timestamps. Micro-batch size is limited
    so that a failure while processing a backlog only requires retrying one bounded batch.
    """
    has_rate_limit = any(name.lower().endswith("pertrigger") for name in overrides)
    rate_limit = {} if has_rate_limit else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    return {"maxFileAge": "3650000d", **rate_limit, **overrides}


def infer_file_format() -> Column:
    """Infer the format from the extension of `file_path`, or return null if it is unsupported."""
    entries = ", ".join(
        f"'{suffix}', '{name}'" for suffix, name in FORMAT_BY_EXTENSION.items()
    )
    extension = F.regexp_extract("file_path", r"\.([^.]*)\z", 1)
    return F.try_element_at(F.expr(f"map({entries})"), extension)


def get_literal_prefix(pattern: str) -> str:
    """Return the part of a file pattern before its first wildcard."""
    return re.split(r"[*?]", pattern, maxsplit=1)[0]


def path_matches(pattern: str) -> Column:
    """Check whether `file_path` matches `pattern`, where `*` is any text and `?` one character."""
    path = F.col("file_path")
    prefix = get_literal_prefix(pattern)
    if pattern == f"{prefix}*":
        return path.startswith(prefix)
    like_pattern = (
        re.sub(r"([%_\\])", r"\\\1", pattern).replace("*", "%").replace("?", "_")
    )
    return path.startswith(prefix) & path.like(like_pattern)


def get_feed_prefix(feeds: Iterable[Feed]) -> Column:
    """Return the literal prefix of the first feed matching `file_path`, or null if none matches."""
    return F.coalesce(
        *(F.when(path_matches(f.pattern), get_literal_prefix(f.pattern)) for f in feeds)
    )


class Delivery(Protocol):
    """A source of raw files."""

    def files(self, pattern: str = "*") -> DataFrame:
        """Return one row per matching file, with the `FILE_SCHEMA` columns and `size_bytes`.

        Files that will be split across tasks have a `location` instead of their contents.
        """


class FolderDelivery:
    """A read-only delivery backed by the files under a directory.

    A file's delivery date is its last modification date. Spark's file listing ignores names that
    start with a dot or an underscore.

    Args:
        split_above_bytes: CSV and Parquet files above this size are split across tasks and read
            with PyArrow. Splitting does not affect the decoded values.
        piece_bytes: Approximate size of the split that each task decodes.
        max_record_bytes: Maximum bytes a CSV record may extend past its split, e.g. after an
            unclosed quote. Exceeding it marks the file unreadable to avoid exhausting task memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_above_bytes: int = SPLIT_THRESHOLD_BYTES,
        piece_bytes: int = SPLIT_SIZE_BYTES,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        folder = Folder(spark, path)
        if not folder.contains("."):
            raise MissingInputError(f"the source folder {path} does not exist")
        self._spark = spark
        self._root = folder.uri.rstrip("/") + "/"
        self._split_above_bytes = split_above_bytes
        self._limits = {
            "piece_bytes": piece_bytes,
            "max_record_bytes": max_record_bytes,
        }

    def files(self, pattern: str = "*") -> DataFrame:
        """Return the matching files."""
        try:
            scan_df = self._scan(pattern)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return TableDelivery(
                create_literal_df(self._spark, [], FILE_SCHEMA)
            ).files()

        # Only size filters are pushed down; other filters run after the whole file is read. Filter
        # large files by name at listing time so that only the unsplittable ones are loaded.
        is_large = F.col("length") > self._split_above_bytes
        scanned_count, large_count = scan_df.agg(
            F.count("*"), F.count_if(is_large)
        ).first()
        small_df = scan_df.filter(~is_large)
        if scanned_count < len(scan_df._jdf.inputFiles()):
            small_df = small_df.unionByName(
                _list_empty_files(scan_df), allowMissingColumns=True
            )
        if not large_count:
            return self._as_files(small_df, pattern).drop("location")

        suffixes = [
            suffix
            for suffix, name in FORMAT_BY_EXTENSION.items()
            if name not in SPLITTABLE_FORMATS
        ]
        unsplittable_df = self._scan(
            pattern, pathGlobFilter=f"*.{{{','.join(suffixes)}}}"
        )
        loaded_df = self._as_files(
            small_df.unionByName(unsplittable_df.filter(is_large)), pattern
        )
        unread_df = self._as_files(scan_df.filter(is_large), pattern).drop("file_bytes")
        unread_df = unread_df.filter(
            infer_file_format().isNull() | infer_file_format().isin(*SPLITTABLE_FORMATS)
        )
        return loaded_df.drop("location").unionByName(
            unread_df, allowMissingColumns=True
        )

    def arriving_files(self, pattern: str = "*", **options: object) -> DataFrame:
        """Stream the matching files without splitting, passing `options` to Spark's file source."""
        reader = self._spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, **build_stream_options(options)
        )
        return self._as_files(reader.load(self._glob(pattern)), pattern).drop(
            "location"
        )

    def _scan(self, pattern: str, **options: str) -> DataFrame:
        reader = self._spark.read.format("binaryFile").options(
            recursiveFileLookup=True, **options
        )
        return reader.load(self._glob(pattern))

    def _glob(self, pattern: str) -> str:
        """Build a prefix glob that covers all matching files without listing other feeds' files."""
        return escape_glob(self._root + get_literal_prefix(pattern)) + "*"

    def _as_files(self, scan_df: DataFrame, pattern: str) -> DataFrame:
        limits = (
            F.lit(size).cast("long").alias(name) for name, size in self._limits.items()
        )
        return scan_df.select(
            F.substr("path", F.lit(len(self._root) + 1)).alias("file_path"),
            F.to_date("modificationTime").alias("delivered_on"),
            F.col("content").alias("file_bytes"),
            F.col("length").alias("size_bytes"),
            F.struct("path", *limits).alias("location"),
        ).filter(path_matches(pattern))


def _list_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but omits from the scan."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    unescaped = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(unescaped, r"^(\w+):///", "$1:/").alias("path")
    unscanned_df = (
        DataFrame(listing.toDF(), spark).select(path).subtract(scan_df.select("path"))
    )
    return unscanned_df.withColumns({"length": F.lit(0), "content": F.lit(b"")})


@dataclass(frozen=True)
class TableDelivery:
    """A delivery backed by a table with one row per file and the `FILE_SCHEMA` columns."""

    table: DataFrame

    def files(self, pattern: str = "*") -> DataFrame:
        """Return the matching files."""
        size = F.length("file_bytes").cast("bigint").alias("size_bytes")
        matching_df = self.table.filter(path_matches(pattern))
        return matching_df.select("file_path", "delivered_on", "file_bytes", size)
