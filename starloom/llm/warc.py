"""Write web archives, make whole-file gzip archives splittable, and read them by their index.

An archive compressed as a single gzip stream can only be read sequentially, by one task.
`normalise_archives` does that once: it rewrites each record as a separate gzip member and stores
the member offsets in a sidecar index, giving any task random access to any record.

Tasks stream the files through PyArrow, so the folders must be on a file system accessible to both
PyArrow and Spark, such as a shared mount, HDFS or S3. Memory is bounded by the largest record.
Files are renamed into place only when complete, and a retried task writes to the same path.
"""

import datetime
import functools
import gzip
import hashlib
import io
import itertools
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.errors import ConfigurationError
from starloom.llm.columns import broadcast_if_small, with_joined_columns
from starloom.llm.warc_records import (
    MalformedRecordError,
    Record,
    serialize_page_record,
    read_records,
)
from starloom.runtime.scratch import materialize
from starloom.runtime.storage import Folder, escape_glob
from starloom.runtime.task_files import resolve_path

MIN_REVISIT_BYTES = 1000
INDEX_SUFFIX = ".index.jsonl"
# Approximate number of compressed bytes per read task.
SPLIT_BYTES = 32 << 20
MAX_TASKS = 200_000

_BUFFER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
# Errors from a missing or corrupt file. Others may be transient and are left to task retries.
_READ_ERRORS = (
    MalformedRecordError,
    EOFError,
    FileNotFoundError,
    gzip.BadGzipFile,
    zlib.error,
)
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_READ_FIELDS = _INDEXED_FIELDS | {
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "page-id",
}
_LOCATION_FIELDS = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    _LOCATION_FIELDS | dict.fromkeys(_INDEXED_FIELDS, pa.string())
)
_RECORD_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(_READ_FIELDS, pa.string())
    | {"payload": pa.binary()}
)
_REPORT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime.datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write a WARC record per row of `page_id`, `url` and `html`; return the `path` of each file.

    Each task writes one whole-file gzip stream, the most compact form, to a new or empty folder.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: rows with the largest id
    become response records, and the rest, including those with null ids, become revisit records.
    Null html becomes an empty payload, a null or empty URL becomes `about:blank`, and duplicate
    rows produce duplicate records. Other columns are ignored. Empty input produces no files.
    """
    folder = _require_empty_directory(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.unhex(F.sha1(payload)).alias("digest")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload"), digest)
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("page_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )

    def build_revisit_columns(original: Column) -> dict[str, Column]:
        return {"original_id": F.nullif(original["page_id"], F.col("page_id"))}

    annotated_pages = with_joined_columns(
        hashed_pages,
        F.col("digest"),
        broadcast_if_small(originals),
        build_revisit_columns,
    )
    date = (fetched_at or datetime.datetime.now()).astimezone(datetime.UTC)
    write = functools.partial(
        _write_partition, folder=folder, date=f"{date:%Y-%m-%dT%H:%M:%SZ}", level=level
    )
    return materialize(annotated_pages.mapInArrow(write, "path string"))


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` of each file in a folder or matching a glob."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Rewrite each `path` into a new or empty folder with one gzip member per record, and index it.

    An input file may be a single gzip stream, multi-member gzip with arbitrary boundaries, or
    uncompressed; it is decompressed once. Headers and blocks are preserved byte for byte. The
    result reports each path's new `archive`, its number of `records` and an `error` if it is
    missing or corrupt, in which case the complete records before the error are kept. Null paths,
    duplicate paths and other columns are ignored.
    """
    folder = _require_empty_directory(archives.sparkSession, folder)
    paths = archives.select("path").dropna().distinct()
    rewrite = functools.partial(_rewrite_archives, folder=folder, level=level)
    partitioned_paths = paths.repartition(max(1, min(MAX_TASKS, paths.count())))
    return materialize(
        partitioned_paths.mapInArrow(rewrite, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `archive`, `offset`, `length`, type, id and URL of every normalised record."""
    index_dir = Folder(spark, folder)
    schema = from_arrow_schema(_INDEX_SCHEMA)
    if not index_dir.contains(""):
        return spark.createDataFrame(_INDEX_SCHEMA.empty_table(), schema)
    entries = spark.read.json(
        escape_glob(index_dir.uri),
        schema,
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        mode="FAILFAST",
    )
    return entries.withColumn(
        "archive", F.concat(F.lit(f"{index_dir.uri}/"), "archive")
    )


def fetch_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`, returning their main header fields and `payload`.

    Filter the index first to read a subset. A revisit record has an empty payload, and `refers_to`
    holds the id of its response record. A large archive is split across many tasks.
    """
    locations = index.select(*_LOCATION_FIELDS).dropna()
    num_splits = math.ceil(
        (locations.agg(F.sum("length")).first()[0] or 0) / SPLIT_BYTES
    )
    num_tasks = min(
        MAX_TASKS,
        max(num_splits, 2 * index.sparkSession.sparkContext.defaultParallelism),
    )
    return (
        locations.repartition(
            num_tasks, "archive", F.floor(F.col("offset") / _BUFFER_BYTES)
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_fetch_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )


def _require_empty_directory(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.names_in(""):
        raise ConfigurationError(f"{path} is not empty")
    return folder.uri


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to `name` on success."""
    fs, root = resolve_path(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{root}/{name}")


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    records = (
        serialize_page_record(**page, date=date)
        for rows in slices
        for page in rows.to_pylist()
    )
    if (first_record := next(records, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with _atomic_write(folder, name) as archive:
        for record in itertools.chain([first_record], records):
            archive.write(compressor.compress(record))
        archive.write(compressor.flush())
    yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _rewrite_archives(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = [
            _rewrite_archive(path, folder, level) for path in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)


def _rewrite_archive(path: str, folder: str, level: int) -> dict:
    # The path hash prevents collisions between files with the same name in different folders.
    stem = re.sub(r"(\.warc)?(\.gz)?$", "", path.rpartition("/")[2])
    name = f"{hashlib.sha1(path.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    offset, count, error = 0, 0, None
    with _atomic_write(folder, name + INDEX_SUFFIX) as index, _atomic_write(
        folder, name
    ) as archive:
        try:
            for record in _read_archive(path):
                member = zlib.compress(record.to_bytes(), level, _GZIP_WBITS)
                archive.write(member)
                entry = {"archive": name, "offset": offset, "length": len(member)}
                index.write(
                    f"{json.dumps(entry | _extract_header_fields(record, _INDEXED_FIELDS))}\n".encode()
                )
                offset, count = offset + len(member), count + 1
        except _READ_ERRORS as exc:
            error = f"{type(exc).__name__}: {exc}"
    return {
        "path": path,
        "archive": f"{folder}/{name}",
        "records": count,
        "error": error,
    }


def _read_archive(path: str) -> Iterator[Record]:
    fs, fs_path = resolve_path(path)
    with fs.open_input_stream(fs_path, compression=None) as raw:
        stream = io.BufferedReader(raw, _BUFFER_BYTES)
        is_compressed = stream.peek(2).startswith(_GZIP_MAGIC)
        yield from read_records(
            gzip.GzipFile(fileobj=stream) if is_compressed else stream
        )


def _extract_header_fields(
    record: Record, columns: dict[str, str]
) -> dict[str, str | None]:
    return {column: record.fields.get(field) for column, field in columns.items()}


def _fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch records, using one range read for members starting in the same buffer-sized window."""
    locations = (location for batch in batches for location in batch.to_pylist())
    for (archive, _), group in itertools.groupby(
        locations,
        lambda location: (location["archive"], location["offset"] // _BUFFER_BYTES),
    ):
        window = list(group)
        start = window[0]["offset"]
        stop = window[-1]["offset"] + window[-1]["length"]
        fs, path = resolve_path(archive)
        with fs.open_input_file(path) as file:
            data = memoryview(file.read_at(stop - start, start))
        rows, buffered_bytes = [], 0
        for location in window:
            member = data[location["offset"] - start :][: location["length"]]
            (record,) = read_records(io.BytesIO(zlib.decompress(member, _GZIP_WBITS)))
            rows.append(
                location
                | _extract_header_fields(record, _READ_FIELDS)
                | {"payload": record.payload()}
            )
            buffered_bytes += len(record.block)
            if buffered_bytes > SPLIT_BYTES or location is window[-1]:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
