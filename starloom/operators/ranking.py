"""Competition ranks (SQL `RANK`) computed from a histogram of the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_null_safe
from starloom.operators.ordering import with_running_totals


def rank_descending(
    df: DataFrame, name: str, score: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank: 1 plus the count of rows in its key with a greater, non-null `score`.

    Ties are aggregated before sorting, so heavily skewed scores remain cheap to rank.
    The input is read several times; materialize it if it is expensive to compute.
    """
    score_counts = df.groupBy(*keys, score).agg(F.count("*").alias("_tied"))
    cumulative = with_running_totals(
        score_counts.withColumn("_falling", -F.col(score)),
        {"_reached": F.col("_tied")},
        ["_falling"],
        keys,
    )
    ranks = cumulative.select(
        *keys, score, (F.col("_reached") - F.col("_tied") + 1).alias(name)
    )
    return join_null_safe(df, ranks, [*keys, score], "left")
