"""Profile feed values and report those that are lost or overwritten during loading."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import parse_count
from starloom.functions.dates import parse_timestamp
from starloom.functions.literals import create_literal_df
from starloom.operators.columns import SOURCE_ORDER, feed_columns
from starloom.operators.joins import union_all
from starloom.operators.ordering import with_previous_value
from starloom.sources.feeds import FeedRows

# Columns that the loaders parse leniently, keyed by feed.
_COUNT_COLUMNS = {
    "line_item_data_prices": ["quantity"],
    "order_data": ["estimated_arrival"],
}
_DATE_COLUMNS = {
    "user_data": ["creation_date", "birthdate"],
    "order_data": ["transaction_date"],
    "transactional_campaign_data": ["transaction_date", "estimated_arrival"],
}


def _value_counts(feeds: FeedRows, columns_by_feed: dict[str, list[str]]) -> DataFrame:
    """Count rows per distinct value of the given feed columns, cast to string, including nulls."""
    unpivoted_dfs = [
        feeds[feed]
        .select(
            F.lit(feed).alias("table_name"), *(F.col(c).cast("string") for c in columns)
        )
        .unpivot("table_name", columns, "column_name", "raw_value")
        for feed, columns in columns_by_feed.items()
    ]
    grouped = union_all(unpivoted_dfs).groupBy("table_name", "column_name", "raw_value")
    return grouped.agg(F.count("*").alias("row_count"))


def _classify_count_loss(text: Column) -> Column:
    is_distorted = text.rlike("-|[0-9][^0-9]++[0-9]")
    return F.when(parse_count(text).isNull(), "nulled").when(is_distorted, "distorted")


def _classify_date_loss(text: Column) -> Column:
    return F.when(parse_timestamp(text).isNull(), "nulled")


def find_cleaning_losses(feeds: FeedRows) -> DataFrame:
    """Find the raw counts and dates that cleaning converts to null or to a different number."""

    def find_losses(
        columns: dict[str, list[str]], classify: Callable[[Column], Column]
    ) -> DataFrame:
        classified_df = _value_counts(feeds, columns).withColumn(
            "effect", classify(F.col("raw_value"))
        )
        return classified_df.dropna(subset=["raw_value", "effect"])

    losses_df = find_losses(_COUNT_COLUMNS, _classify_count_loss).union(
        find_losses(_DATE_COLUMNS, _classify_date_loss)
    )
    return losses_df.select(
        "table_name", "column_name", "raw_value", "effect", "row_count"
    )


def profile_columns(feeds: FeedRows, feed_names: Sequence[str]) -> DataFrame:
    """Profile each feed column: null, blank and distinct counts, maximum length and mode."""
    columns_by_feed = {feed: feed_columns(feeds[feed]) for feed in feed_names}
    counts_df = _value_counts(feeds, columns_by_feed)
    # Add a zero-count null row per column so that empty feeds still appear in the profile.
    placeholders = [
        {"table_name": feed, "column_name": column, "row_count": 0}
        for feed in columns_by_feed
        for column in columns_by_feed[feed]
    ]
    counts_df = counts_df.union(
        create_literal_df(counts_df.sparkSession, placeholders, counts_df.schema)
    )

    value = F.col("raw_value")
    row_count = F.col("row_count")
    frequency_sort_key = F.when(
        value.isNotNull(), F.struct((-row_count).alias("rarity"), value)
    )
    return counts_df.groupBy("table_name", "column_name").agg(
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.trim(value) == "", row_count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        F.min(frequency_sort_key)["raw_value"].alias("top_value"),
        F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
    )


def build_overwrite_log(df: DataFrame, key: str) -> DataFrame:
    """Return the attribute changes between consecutive rows of each key, in source order."""
    attributes = [name for name in feed_columns(df) if name != key]
    values = F.array(*(F.col(name).cast("string") for name in attributes))
    versions_df = df.dropna(subset=key).select(key, *SOURCE_ORDER, values.alias("new"))
    lagged_df = with_previous_value(
        versions_df, "old", F.col("new"), SOURCE_ORDER, [key]
    )
    changes = F.arrays_zip(
        F.lit(attributes).alias("column_name"),
        F.col("old").alias("old_value"),
        F.col("new").alias("new_value"),
    )
    return (
        lagged_df.filter(F.col("old") != F.col("new"))
        .select(key, *SOURCE_ORDER, F.inline(changes))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
