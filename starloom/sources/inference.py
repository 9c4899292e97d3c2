"""Infer column names and types for feeds without a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.functions.cleaning import parse_number
from starloom.operators.columns import PROVENANCE_COLUMNS, exact_column
from starloom.operators.validation import REJECTION_COLUMN
from starloom.sources.blocks import explode_block_columns
from starloom.sources.feeds import FeedColumn
from starloom.sources.rows import read_rows

MAX_COLUMNS = 2_000
# Ordered from narrowest to widest: each type can hold the values of those before it.
WIDENING_TYPES = ("bigint", "double", "string")
# These formats store every cell as text, so numbers must be detected by parsing.
_UNTYPED_FORMATS = ("csv", "html")


def _infer_narrowest_type(value: Column, is_number: Column) -> Column:
    """Return the `WIDENING_TYPES` index of a cell's narrowest type, or null for a missing cell.

    Values with a leading zero or plus sign, or with more digits than a double can represent
    exactly, are treated as identifiers (e.g. card or phone numbers) and remain strings.
    """
    is_identifier = value.rlike(r"^\s*(\+|-?0[0-9]|-?[0-9]{16,}\s*\z)")
    is_untyped = F.col("file_format").isin(*_UNTYPED_FORMATS)
    is_numeric = ~is_identifier & (
        is_number | (is_untyped & parse_number(value).isNotNull())
    )
    return (
        F.when(
            is_numeric & value.rlike(r"^\s*-?[0-9]+\s*\z"),
            WIDENING_TYPES.index("bigint"),
        )
        .when(is_numeric, WIDENING_TYPES.index("double"))
        .when(value.isNotNull(), WIDENING_TYPES.index("string"))
    )


def infer_types(blocks_df: DataFrame, max_columns: int = MAX_COLUMNS) -> dict[str, str]:
    """Map each named header, in order of first appearance, to a type that fits all its values."""
    cells_df = explode_block_columns(blocks_df).select(
        "*", F.explode_outer("cells").alias("cell")
    )
    type_index = _infer_narrowest_type(F.col("cell.value"), F.col("cell.is_number"))
    headers = (
        cells_df.groupBy("header")
        .agg(
            F.max(type_index).alias("width"),
            F.min(F.struct("file_path", "column_position")).alias("first_seen"),
        )
        .fillna(WIDENING_TYPES.index("string"), "width")
        .orderBy("first_seen")
        .take(max_columns + 1)
    )
    if len(headers) > max_columns:
        raise ConfigurationError(
            f"the files have over {max_columns} headers; declare the columns"
        )
    return {row.header: WIDENING_TYPES[row.width] for row in headers}


def read_inferred_rows(
    blocks_df: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Like `read_rows`, but infer the schema from all named columns. Scans `blocks_df` twice.

    Spark column names are case-insensitive, so underscores are appended to resolve collisions.
    """
    used_names = {*PROVENANCE_COLUMNS, REJECTION_COLUMN}
    columns, cast_exprs = [], {}
    for header, data_type in infer_types(blocks_df, max_columns).items():
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(FeedColumn(name, header=header))
        cast_exprs[name] = exact_column(name).cast(data_type)
    return read_rows(blocks_df, columns).withColumns(cast_exprs)
