"""Embed small Python lists in a query plan as one literal, without starting Python workers."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal from JSON-serializable values, with mappings representing structs."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records. Missing fields are null; extra fields are ignored."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.range(1, numPartitions=1).select(
        F.inline(array_literal(records, struct_type))
    )
    # limit(0) lets Catalyst optimize away joins and unions with the empty DataFrame.
    return df if records else df.limit(0)
