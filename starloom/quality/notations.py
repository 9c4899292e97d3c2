"""Preview how a list of date formats would parse the feeds before using it in a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.functions.dates import parse_with_format
from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.joins import union_all
from starloom.sources.feeds import FeedRows

_DATE_COLUMNS = {
    "user_data": ["creation_date", "birthdate"],
    "order_data": ["transaction_date"],
    "transactional_campaign_data": ["transaction_date", "estimated_arrival"],
}


def parse_date_columns(feeds: FeedRows, notations: Sequence[str]) -> DataFrame:
    """Return the first matching format (`notation`) and `parsed_at` for each non-null date."""
    if not notations:
        raise ConfigurationError("name at least one date notation")
    id_columns = ["table_name", *SOURCE_ORDER]
    unpivoted_feeds = [
        feeds[name]
        .withColumn("table_name", F.lit(name))
        .unpivot(id_columns, columns, "column_name", "text")
        for name, columns in _DATE_COLUMNS.items()
    ]
    parsed_by_format = {
        name: parse_with_format(F.col("text"), name) for name in notations
    }
    matched_format = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in parsed_by_format)
    )
    return (
        union_all(unpivoted_feeds)
        .dropna(subset="text")
        .withColumns(parsed_by_format)
        .withColumns(
            {"notation": matched_format, "parsed_at": F.coalesce(*parsed_by_format)}
        )
        .drop("text", *parsed_by_format)
    )
