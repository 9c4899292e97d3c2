"""Process large files in parallel across tasks. Only split metadata is shuffled."""

from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import MAX_TASKS, lookup
from starloom.runtime.scratch import materialize
from starloom.sources import decoders, pieces

# Pickle the module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(pieces)

_SPLIT_COLUMNS = {
    **dict.fromkeys(("header_end", "start", "stop"), "long"),
    **dict.fromkeys(("end_states", "record_starts"), "array<long>"),
}


def decode_large_files(files: DataFrame) -> DataFrame:
    """Decode files into blocks, using their `location`, `file_format` and `has_tabs` columns.

    The decoded splits are materialized once, because row numbers depend on all preceding splits,
    and a single corrupt split makes the whole file unreadable.
    """
    splits = _plan_splits(files)
    schema = f"file_path string, start long, {decoders.BLOCK_COLUMNS}"
    decoded = materialize(
        _repartition_one_row_per_task(splits).mapInArrow(pieces.decode, schema)
    )

    file_window = Window.partitionBy("file_path")
    cumulative_rows = F.sum("file_rows").over(file_window.orderBy("start"))
    total_rows = F.sum("file_rows").over(file_window)
    file_error = F.min("problem").over(file_window)
    split_stats = decoded.filter("first_row = 0").select(
        "file_path",
        "start",
        file_error.alias("problem"),
        F.when(file_error.isNull(), total_rows).otherwise(0).alias("file_rows"),
        (cumulative_rows - F.col("file_rows")).alias("rows_before"),
        (F.col("start") == F.min("start").over(file_window)).alias("opens_file"),
    )
    file_metadata = files.drop("location", "has_tabs")
    split_stats = materialize(split_stats.join(file_metadata, "file_path"))

    has_rows = F.col("file_rows") > 0
    is_readable = F.isnull("problem")
    is_first_block = F.col("opens_file") & (F.col("first_row") == 0)
    return (
        lookup(decoded.drop("problem", "file_rows"), split_stats, "file_path", "start")
        .filter(F.when(has_rows, F.col("block_rows") > 0).otherwise(is_first_block))
        .select(
            *file_metadata.columns,
            "problem",
            "file_rows",
            (F.col("rows_before") + F.col("first_row")).alias("first_row"),
            F.when(has_rows, F.col("block_rows")).otherwise(0).alias("block_rows"),
            *(
                F.when(is_readable, F.col(name)).alias(name)
                for name in ("headers", "cells")
            ),
        )
    )


def hash_large_files(files: DataFrame) -> DataFrame:
    """Compute a `digest` for each `file_path` with a `location` by hashing its split digests."""
    offsets = F.sequence(
        F.lit(0), F.col("size_bytes") - 1, F.col("location.piece_bytes")
    )
    ranges = files.select("file_path", "location", F.explode(offsets).alias("start"))
    split_digests = _flat_map_rows(
        ranges.withColumn("digest", F.lit("")), pieces.digest
    )
    ordered_digests = F.sort_array(F.collect_list(F.struct("start", "digest")))[
        "digest"
    ]
    return split_digests.groupBy("file_path").agg(
        F.sha2(F.array_join(ordered_digests, ""), 256).alias("digest")
    )


def _plan_splits(files: DataFrame) -> DataFrame:
    """Plan splits from file headers and footers, then align CSV splits to record boundaries."""
    null_columns = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in _SPLIT_COLUMNS.items()
    )
    files = files.select(
        "file_path", "file_format", "has_tabs", "size_bytes", "location", *null_columns
    )
    splits = materialize(_flat_map_rows(files, pieces.plan))
    is_csv = F.col("file_format") == "csv"
    quote_states = _flat_map_rows(splits.filter(is_csv), pieces.trace_quotes)
    aligned = quote_states.groupBy("file_path").applyInArrow(
        pieces.align_to_records, splits.schema
    )
    return materialize(splits.filter(~is_csv).union(aligned))


def _flat_map_rows(df: DataFrame, func: Callable[[dict], Iterable[dict]]) -> DataFrame:
    return _repartition_one_row_per_task(df).mapInArrow(
        pieces.make_row_mapper(func), df.schema
    )


def _repartition_one_row_per_task(df: DataFrame) -> DataFrame:
    """Repartition by row count, since AQE cannot tell that these small rows are expensive."""
    return df.repartition(max(1, min(MAX_TASKS, df.count())))
