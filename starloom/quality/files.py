"""File-level reports for a delivery: manifest, schema drift and duplicate files."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.ordering import with_running_totals
from starloom.runtime.scratch import materialize
from starloom.sources.blocks import explode_block_columns, decode_files
from starloom.sources.delivery import Delivery, get_feed_prefix, infer_file_format
from starloom.sources.feeds import Feed
from starloom.sources.large_files import hash_large_files


def file_manifest(
    delivery: Delivery, feeds: Collection[Feed], allow_pickle: bool = False
) -> DataFrame:
    """List every file with its feed, format, size and status (`unmatched` if it has no feed).

    Readable files also get a row count and their position in the feed's read order.
    """
    files = delivery.files().withColumn("feed_prefix", get_feed_prefix(feeds))
    is_unmatched = F.isnull("feed_prefix")
    files = files.withColumn("file_bytes", F.when(~is_unmatched, F.col("file_bytes")))
    manifest = materialize(
        decode_files(files, feeds, allow_pickle)
        .filter("first_row = 0")
        .withColumn(
            "status", F.when(is_unmatched, "unmatched").otherwise(F.col("status"))
        )
        .select(
            "file_path",
            "feed_prefix",
            "file_format",
            "status",
            "size_bytes",
            "file_rows",
        )
    )
    is_ok = F.col("status") == "ok"
    with_read_order = with_running_totals(
        manifest, {"_read": is_ok.cast("int")}, ["file_path"], ["feed_prefix"]
    )
    return with_read_order.select(
        *manifest.drop("file_rows").columns,
        F.when(is_ok, F.col("file_rows")).alias("row_count"),
        F.when(is_ok, F.col("_read")).alias("read_order"),
    )


def schema_drift(
    delivery: Delivery, feeds: Collection[Feed], allow_pickle: bool = False
) -> DataFrame:
    """For each feed and header, count the readable files with and without it, and cells by type."""
    files = delivery.files().withColumn("feed_prefix", get_feed_prefix(feeds))
    blocks = decode_files(files.dropna(subset="feed_prefix"), feeds, allow_pickle)

    def count_cells(cells: Column) -> Column:
        non_null_cells = F.filter(cells, lambda cell: cell["value"].isNotNull())
        numeric_count = F.size(F.filter(non_null_cells, lambda cell: cell["is_number"]))
        return F.struct(
            F.size(non_null_cells).alias("present"), numeric_count.alias("numbers")
        )

    block_stats = materialize(
        blocks.filter("status = 'ok'").select(
            "feed_prefix",
            (F.col("first_row") == 0).alias("opens_file"),
            "block_rows",
            "headers",
            F.transform("cells", count_cells).alias("cells"),
        )
    )
    feed_stats = block_stats.groupBy("feed_prefix").agg(
        F.count_if("opens_file").alias("files")
    )
    non_null_count = F.zeroifnull("cells.present")
    numeric_count = F.zeroifnull("cells.numbers")
    header_stats = (
        explode_block_columns(block_stats)
        .groupBy("feed_prefix", "header")
        .agg(
            F.count_if("opens_file").alias("files_with"),
            F.sum(non_null_count - numeric_count).alias("text_cells"),
            F.sum(numeric_count).alias("number_cells"),
            F.sum(F.col("block_rows") - non_null_count).alias("missing_cells"),
        )
    )
    return lookup(header_stats, feed_stats, "feed_prefix").select(
        "feed_prefix",
        "header",
        "files_with",
        (F.col("files") - F.col("files_with")).alias("files_without"),
        "text_cells",
        "number_cells",
        "missing_cells",
    )


def repeated_files(
    delivery: Delivery, feeds: Collection[Feed], allow_pickle: bool = False
) -> DataFrame:
    """List duplicate staged files per feed, with the original (`copy_of`) and its `row_count`.

    Files skipped by staging are excluded. Only digests are shuffled, and only one file in each
    group of duplicates is decoded.
    """
    files = delivery.files().filter(
        get_feed_prefix(feeds).isNotNull() & infer_file_format().isNotNull()
    )
    digests = files.select("file_path", F.sha2("file_bytes", 256).alias("digest"))
    if "location" in files.columns:
        digests = digests.union(hash_large_files(files.dropna(subset="location")))
    content_key = F.struct(
        get_feed_prefix(feeds).alias("feed_prefix"), infer_file_format(), "digest"
    )
    digests = (
        materialize(digests).dropna().select("file_path", content_key.alias("content"))
    )

    groups = digests.groupBy("content").agg(
        F.min("file_path").alias("file_path"), F.count("*").alias("copies")
    )
    originals = materialize(groups.filter("copies > 1").drop("copies"))
    staged = (
        decode_files(files.join(originals, "file_path"), feeds, allow_pickle)
        .filter("first_row = 0 AND status = 'ok'")
        .selectExpr("content", "file_path AS copy_of", "file_rows AS row_count")
    )
    duplicates = lookup(digests, staged, "content", how="inner").filter(
        "file_path != copy_of"
    )
    return duplicates.select("content.feed_prefix", "file_path", "copy_of", "row_count")
