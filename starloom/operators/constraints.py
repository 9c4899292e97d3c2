"""Report primary key and foreign key violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import feed_columns


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys, with their row counts and distinct version counts."""
    key_value = F.col(key)
    return (
        df.groupBy(*feed_columns(df))
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .filter(key_value.isNull() | (F.col("row_count") > 1))
        .select(
            key_value.alias("key_value"),
            F.when(key_value.isNull(), "null").otherwise("repeated").alias("problem"),
            "row_count",
            "versions",
        )
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys in `child` that are missing from `parent`, with their row counts."""
    counts = (
        child.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    orphans = counts.join(parent.select(key).distinct(), key, "left_anti")
    return orphans.withColumnRenamed(key, "key_value")
