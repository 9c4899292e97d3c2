"""Entity resolution: find duplicate or linked customer accounts with different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date
from starloom.operators.components import connected_components
from starloom.operators.dedupe import get_latest_values
from starloom.operators.joins import lookup
from starloom.operators.similarity import similar_pairs
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows


def find_duplicate_candidates(feeds: FeedRows) -> DataFrame:
    """Return account pairs with the same birthdate and city, and names within edit distance 2."""
    normalized = feeds["user_data"].withColumns(
        {
            "name": F.nullif(F.lower(F.trim("name")), F.lit("")),
            "birthdate": parse_date(F.col("birthdate")),
        }
    )
    accounts = get_latest_values(normalized, "user_id", "name", "city", "birthdate")
    pairs = similar_pairs(accounts, "user_id", "name", ["birthdate", "city"])
    return pairs.withColumnRenamed("distance", "name_distance")


def group_linked_accounts(feeds: FeedRows) -> DataFrame:
    """Group accounts transitively linked by shared devices or cards, including historical rows.

    `group_id` is the group's minimum user id; an account without links forms its own group.
    """
    accounts = feeds["user_data"].select("user_id").dropna().distinct()
    cards = lookup(feeds["user_credit_card"], accounts, "user_id", how="left_semi")
    identifiers = _get_user_identifiers(feeds["user_data"], "device_address").union(
        _get_user_identifiers(cards, "credit_card_number")
    )
    # Linking an identifier's users to their minimum user id connects them with one edge each.
    hubs = identifiers.groupBy("kind", "value").agg(F.min("user_id").alias("hub"))
    edges = lookup(identifiers, hubs, "kind", "value").selectExpr(
        "user_id AS a", "hub AS b"
    )

    components = connected_components(edges).withColumnRenamed("node", "user_id")
    account_components = materialize(
        accounts.join(components, "user_id", "left").select(
            "user_id", F.coalesce("component", "user_id").alias("component")
        )
    )
    groups = account_components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(account_components, groups, "component").drop("component")


def _get_user_identifiers(df: DataFrame, column: str) -> DataFrame:
    valid_rows = df.filter(F.col("user_id").isNotNull() & (F.col(column) != ""))
    return valid_rows.select(
        "user_id", F.lit(column).alias("kind"), F.col(column).alias("value")
    )
