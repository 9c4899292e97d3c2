"""Read an archive of Parquet tables containing decoded feed rows and, optionally, raw files."""

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import MissingInputError
from starloom.runtime.storage import Folder, escape_glob
from starloom.sinks.plain import open_table
from starloom.sources.delivery import FILE_SCHEMA, TableDelivery, build_stream_options
from starloom.sources.feeds import FEEDS, ParseMode

FILES_TABLE = "feed_files"

# Archived rows are decoded but not cleaned, so columns with other parse modes are still strings.
_ARCHIVED_TYPES = {ParseMode.NUMBER: "double", ParseMode.INTEGER: "int"}


def get_declared_schema(name: str) -> str:
    """Return the expected schema of an archived table as a DDL string."""
    if name == FILES_TABLE:
        return FILE_SCHEMA
    columns = [
        f"{c.name} {_ARCHIVED_TYPES.get(c.reading, 'string')}"
        for c in FEEDS[name].columns
    ]
    return ", ".join(
        [*columns, "source_file string, source_row bigint, delivered_on date"]
    )


class Archive:
    """Reader for a directory with one `<feed name>.parquet` file or subdirectory per feed.

    The last columns of each feed are `source_file`, `source_row` and `delivered_on`. Raw files
    that have not been decoded yet may be stored in `feed_files.parquet`. A staging directory can
    also be read as an archive, so every report can run on the latest delivery.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if name in FEEDS and not self._folder.contains(f"{name}.parquet"):
            return open_table(
                self._spark, f"{self._folder.uri}/{FEEDS[name].staged_table}"
            ).read()
        return self._spark.read.parquet(
            f"{escape_glob(self._folder.uri)}/{self._file_name(name)}"
        )

    def _file_name(self, name: str) -> str:
        if not self._folder.contains(f"{name}.parquet"):
            raise MissingInputError(f"{self._folder.uri} has no table {name}")
        return f"{name}.parquet"

    def delivery(self) -> TableDelivery:
        """Return the archived raw files as a delivery."""
        return TableDelivery(self[FILES_TABLE])

    def stream(self, name: str, **options: object) -> DataFrame:
        """Read a table as a streaming DataFrame, passing `options` to Spark's file source."""
        # The file source requires a directory or a glob; braces turn a single file into a glob.
        glob = f"{escape_glob(self._folder.uri)}/{{{self._file_name(name)}}}"
        reader = self._spark.readStream.schema(get_declared_schema(name))
        return reader.options(**build_stream_options(options)).parquet(glob)
