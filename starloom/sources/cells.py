"""Read files of a given format as one row per cell, without requiring a schema."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime.scratch import materialize
from starloom.sources.blocks import explode_block_columns, decode_files
from starloom.sources.delivery import Delivery, infer_file_format
from starloom.sources.feeds import Feed

logger = logging.getLogger(__name__)


class FileContents(NamedTuple):
    """The cells of successfully decoded files, and the skipped files with their skip reasons."""

    cells: DataFrame
    skipped: DataFrame


def read_format(
    delivery: Delivery,
    file_format: str,
    feeds: Iterable[Feed] = (),
    allow_pickle: bool = False,
) -> FileContents:
    """Read all files of one format in a delivery, regardless of feed, decoding each only once.

    Every skipped file is logged and listed in the result.
    """
    files_df = delivery.files().filter(infer_file_format() == file_format)
    blocks_df = materialize(decode_files(files_df, feeds, allow_pickle))
    skipped_df = blocks_df.filter("status != 'ok'").select(
        "file_path", "status", "problem"
    )
    if skipped_count := skipped_df.count():
        logger.warning("Skipped %d %s files", skipped_count, file_format)
        for file in skipped_df.toLocalIterator():
            logger.warning(
                "Skipped the %s file %s: %s", file.status, file.file_path, file.problem
            )
    return FileContents(read_cells(blocks_df), skipped_df)


def read_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its source position and text or numeric value."""
    cells_df = explode_block_columns(blocks_df).select(
        "*", F.posexplode("cells").alias("offset", "cell")
    )
    value = F.col("cell.value")
    is_number = F.col("cell.is_number")
    return cells_df.filter(value.isNotNull()).select(
        "file_path",
        (F.col("first_row") + F.col("offset")).alias("source_row"),
        "header",
        F.when(~is_number, value).alias("text_value"),
        F.when(is_number, value.try_cast("double")).alias("number_value"),
    )
