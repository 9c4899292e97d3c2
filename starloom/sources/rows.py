"""Align a feed's decoded files by header and cast their cells to the staged types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from starloom.functions.cleaning import parse_number, strip_non_digits
from starloom.operators.validation import REJECTION_COLUMN
from starloom.sources.feeds import FeedColumn, ParseMode

_STAGED_TYPES = {
    ParseMode.NUMBER: DoubleType(),
    ParseMode.INTEGER: IntegerType(),
    ParseMode.COUNT: LongType(),
}


def build_staged_schema(columns: Sequence[FeedColumn]) -> StructType:
    """Return the schema of the data rows produced by `read_rows`."""
    schema = StructType().add("source_file", StringType()).add("source_row", LongType())
    for column in columns:
        schema.add(column.name, _STAGED_TYPES.get(column.reading, StringType()))
    return schema.add("delivered_on", DateType())


def _parse_cell(cell: Column, mode: ParseMode) -> Column:
    """Parse a cell. Only text is cleaned, so numbers keep their sign in mixed-type columns."""
    text, is_number = cell["value"], cell["is_number"]
    if mode is ParseMode.TEXT:
        return text
    if mode in (ParseMode.DIGITS, ParseMode.COUNT):
        digits = F.when(is_number, text).otherwise(strip_non_digits(text))
        return digits if mode is ParseMode.DIGITS else digits.try_cast("bigint")
    number = F.when(is_number, text.try_cast("double")).otherwise(parse_number(text))
    return (
        number
        if mode is ParseMode.NUMBER
        else F.when(number % 1 == 0, number.try_cast("int"))
    )


def read_rows(blocks: DataFrame, columns: Sequence[FeedColumn]) -> DataFrame:
    """Explode blocks into data rows with their source order, `columns` and `delivered_on`.

    A skipped file produces one row with `REJECTION_COLUMN` set instead, so a single pass over
    the files can write both the data and the rejection report.
    """
    cell_aliases = [f"cell_{index}" for index in range(len(columns))]
    cells = [
        _get_cells_by_header(column.header or column.name).alias(alias)
        for alias, column in zip(cell_aliases, columns, strict=True)
    ]
    positions = F.expr(
        "if(status = 'ok', sequence(first_row, first_row + block_rows - 1), NULL)"
    )
    exploded = blocks.filter("block_rows > 0 OR status != 'ok'").select(
        F.col("file_path").alias("source_file"),
        "delivered_on",
        F.expr("if(status = 'ok', NULL, struct(file_path, status, problem))").alias(
            REJECTION_COLUMN
        ),
        F.inline_outer(F.arrays_zip(positions.alias("source_row"), *cells)),
    )
    values = [
        _parse_cell(F.col(alias), column.reading).alias(column.name)
        for alias, column in zip(cell_aliases, columns, strict=True)
    ]
    return exploded.select(
        "source_file", "source_row", *values, "delivered_on", REJECTION_COLUMN
    )


def _get_cells_by_header(header: str) -> Column:
    """Return the block's first column matching `header`, or an empty array if it is missing."""
    index = F.array_position("headers", header).cast("int") - 1
    return F.coalesce(F.get("cells", index), F.array())
