"""Validate and conform DataFrame columns to the schema that a job expects."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.errors import MissingInputError
from starloom.functions.casting import is_floating
from starloom.functions.cleaning import nan_to_null

# Spark rows are unordered, so each row records its source file and its position in that file.
SOURCE_ORDER = ("source_file", "source_row")
PROVENANCE_COLUMNS = (*SOURCE_ORDER, "delivered_on")


def exact_column(name: str) -> Column:
    """Return a quoted reference to a column whose name may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def feed_columns(df: DataFrame) -> list[str]:
    """Return the feed's column names, excluding provenance columns."""
    return [name for name in df.columns if name not in PROVENANCE_COLUMNS]


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return `df`, or raise `MissingInputError` naming the input and its missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingInputError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def with_default_column(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add a constant column if it is missing. Nulls in an existing column are not filled."""
    return df if name in df.columns else df.withColumn(name, F.lit(value))


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with nulls.

    A value that cannot be cast raises an error; use `cast_to_schema` to handle those first.
    """
    existing_columns = set(df.columns)
    projected = df.select(
        *(
            (
                exact_column(field.name)
                if field.name in existing_columns
                else _null_column(field)
            )
            for field in schema
        )
    )
    types_match = projected.schema.simpleString() == schema.simpleString()
    return projected if types_match else projected.to(schema)


def _null_column(field: StructField) -> Column:
    return F.lit(None).cast(field.dataType).alias(field.name)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [field.name for field in df.schema if is_floating(field.dataType)]
    return df.withColumns(
        {name: nan_to_null(exact_column(name)) for name in float_columns}
    )
