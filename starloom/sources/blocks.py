"""Decode files in the six supported formats into a common schema, in parallel.

A *block* is a DataFrame row containing a batch of consecutive data rows from one file, so headers
are processed once per block rather than once per row. In addition to the file metadata, it has:

    file_format  one of the six formats, or null
    status       `ok`, or the skip reason: `unsupported`, `untrusted` or `unreadable`
    problem      the decoder's error message for an unreadable file
    file_rows    the number of data rows in the file
    first_row    the row offset of the block within the file; 0 for exactly one block per file
    block_rows   the number of rows in the block
    headers      the file's headers, in source order
    cells        one array of struct<value string, is_number boolean> per header; numbers are
                 losslessly encoded as strings, and missing cells have a null value
"""

from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import union_all
from starloom.runtime.concurrency import repartition_small_scan
from starloom.sources import decoders
from starloom.sources.delivery import infer_file_format, path_matches
from starloom.sources.feeds import Feed
from starloom.sources.large_files import decode_large_files

# Serialize the decoders with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoders)


def decode_files(
    files_df: DataFrame, feeds: Iterable[Feed] = (), allow_pickle: bool = False
) -> DataFrame:
    """Decode files into blocks. Every file produces at least one block, even if it is skipped.

    `feeds` determines which CSV files have their tabs replaced with commas. Unpickling can execute
    arbitrary code, so pickle contents never leave the JVM unless `allow_pickle` is set.
    """
    file_format = F.col("file_format")
    has_tabs = F.lit(False)
    for feed in feeds:
        if feed.tabs_are_commas:
            has_tabs |= path_matches(feed.pattern) & (file_format == "csv")
    skip_reason = F.when(file_format.isNull(), "unsupported")
    if not allow_pickle:
        skip_reason = skip_reason.when(file_format == "pickle", "untrusted")

    files_df = files_df.withColumn("file_format", infer_file_format())
    split_file_dfs = []
    if "location" in files_df.columns:
        is_split = F.isnotnull("location") & file_format.isNotNull()
        large_df = (
            files_df.filter(is_split)
            .drop("file_bytes")
            .withColumn("has_tabs", has_tabs)
        )
        split_file_dfs = [decode_large_files(large_df)]
        files_df = files_df.filter(~is_split).drop("location")

    content = F.col("file_bytes")
    repaired = F.replace(content.cast("string"), F.lit("\t"), F.lit(",")).cast("binary")
    payload = (
        F.when(skip_reason.isNotNull(), None)
        .when(has_tabs, repaired)
        .otherwise(content)
    )
    schema = f"{files_df.drop('file_bytes').schema.toNullable().toDDL()}, {decoders.BLOCK_COLUMNS}"
    whole_file_df = repartition_small_scan(
        files_df.withColumn("file_bytes", payload)
    ).mapInArrow(decoders.decode, schema)
    status = skip_reason.when(F.isnotnull("problem"), "unreadable").otherwise("ok")
    return union_all([whole_file_df, *split_file_dfs]).withColumn("status", status)


def is_named_header(header: Column) -> Column:
    """Return false for exported index columns, whose headers are empty or start with `Unnamed`."""
    return (header != "") & ~header.startswith("Unnamed")


def explode_block_columns(blocks_df: DataFrame) -> DataFrame:
    """Explode each block into one row per named column: `header`, `column_position` and `cells`.

    If a header is duplicated, only its first occurrence is kept.
    """
    metadata_columns = blocks_df.drop("headers", "cells").columns
    is_first = F.transform(
        "headers", lambda name, i: F.array_position("headers", name) == i + 1
    )
    columns = F.arrays_zip("headers", "cells", is_first.alias("is_first"))
    return (
        blocks_df.select(
            *metadata_columns, F.posexplode(columns).alias("column_position", "column")
        )
        .filter(is_named_header(F.col("column.headers")) & F.col("column.is_first"))
        .select(*metadata_columns, "column_position", "column.headers", "column.cells")
        .withColumnRenamed("headers", "header")
    )
