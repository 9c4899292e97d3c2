"""Load the fact tables for orders and their campaign offers."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import parse_count, to_boolean
from starloom.functions.dates import add_days, parse_timestamp
from starloom.operators.columns import SOURCE_ORDER, with_default_column
from starloom.operators.validation import REJECTION_COLUMN, cast_to_schema, flag_orphans
from starloom.sources.feeds import FeedRows, require_feed
from starloom.warehouse.options import LoadOptions
from starloom.warehouse.schema import FACT_CAMPAIGN_TRANSACTIONS, FACT_ORDERS
from starloom.warehouse.store import LoadReport, Warehouse


def load_orders(warehouse: Warehouse, feeds: FeedRows) -> LoadReport:
    """Upsert each assigned order with its latest merchant, staff member and delay.

    The assignment and delay feeds usually lack the customer and dates; the `dated_orders` option
    reads them from the order feed.
    """
    return warehouse.upsert(FACT_ORDERS, *validate_orders(feeds, warehouse.options))


def validate_orders(feeds: FeedRows, options: LoadOptions) -> list[DataFrame]:
    """Cast the assignment and delay feeds, plus the order feed if `dated_orders` is set."""
    aliases = dict(options.order_aliases)
    inputs = [
        _apply_column_aliases(require_feed(feeds, name, "order_id"), aliases)
        for name in ("order_with_merchant_data", "order_delays")
    ]
    if options.dated_orders:
        inputs.append(_get_orders_with_arrival_time(feeds))
    return [cast_to_schema(df, FACT_ORDERS.schema) for df in inputs]


def _apply_column_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename columns, skipping aliases whose target column already exists."""
    return df.withColumnsRenamed(
        {old: new for old, new in aliases.items() if new not in df.columns}
    )


def _get_orders_with_arrival_time(feeds: FeedRows) -> DataFrame:
    """Return the order feed with `estimated_arrival` converted from a day count to a timestamp."""
    columns = ["order_id", "user_id", "transaction_date", "estimated_arrival"]
    arrival_time = add_days(
        F.col("transaction_date"), parse_count(F.col("estimated_arrival"))
    )
    return (
        require_feed(feeds, "order_data", *columns)
        .withColumn("transaction_date", parse_timestamp(F.col("transaction_date")))
        .withColumn("estimated_arrival", arrival_time)
    )


def validate_offers(
    offers: DataFrame,
    parents: Mapping[str, DataFrame],
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Cast campaign offers and validate each foreign key against its table in `parents`.

    Invalid dates become null. A feed without an `availed` column lists only redeemed offers.
    """
    parse = functools.partial(parse_timestamp, notations=options.date_notations)
    cleaners = {"transaction_date": parse, "estimated_arrival": parse}
    if not options.spelled_flags:
        cleaners["availed"] = to_boolean
    offers = with_default_column(offers, "availed", True)
    validated = cast_to_schema(offers, FACT_CAMPAIGN_TRANSACTIONS.schema, cleaners)
    for key, parent in parents.items():
        if key in offers.columns:
            validated = flag_orphans(validated, parent, key)
    return validated


def load_campaign_transactions(warehouse: Warehouse, feeds: FeedRows) -> LoadReport:
    """Append offers whose order and campaign exist, assigning serial IDs in source order."""
    offers = require_feed(feeds, "transactional_campaign_data")
    return warehouse.append(
        FACT_CAMPAIGN_TRANSACTIONS, _validate_against_stored_keys(warehouse, offers)
    )


def retry_campaign_transactions(warehouse: Warehouse) -> LoadReport:
    """Append quarantined offers whose order and campaign have since been loaded."""

    def revalidate(quarantined: DataFrame) -> DataFrame:
        return _validate_against_stored_keys(
            warehouse, _restore_quarantined_offers(quarantined, warehouse.options)
        )

    return warehouse.retry(FACT_CAMPAIGN_TRANSACTIONS, revalidate)


def _validate_against_stored_keys(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Like `validate_offers`, but shuffle only the keys when checking for orphans."""
    parents = {
        parent.key: warehouse.keys(parent)
        for parent in FACT_CAMPAIGN_TRANSACTIONS.parents
    }
    validated = typed_offers = validate_offers(offers, {}, warehouse.options)
    for key, parent in parents.items():
        if key in offers.columns:
            validated = flag_orphans(validated, parent, key, keys_from=typed_offers)
    return validated


def _restore_quarantined_offers(
    quarantined: DataFrame, options: LoadOptions
) -> DataFrame:
    """Rebuild offers from the raw string values stored in quarantine.

    Flags that were numeric or boolean are normalized to strings that parse to the same value.
    """
    rejection = F.col(REJECTION_COLUMN)
    raw = {
        name: rejection["raw_values"][name]
        for name in FACT_CAMPAIGN_TRANSACTIONS.columns
    }
    flag = raw["availed"]
    flag_type = rejection["raw_types"]["availed"]
    was_true = F.when(flag_type == "boolean", to_boolean(flag.try_cast("boolean")))
    was_true = was_true.otherwise(to_boolean(flag.try_cast("double")))
    normalized_flag = F.when(was_true, "true").otherwise(
        "false" if options.spelled_flags else ""
    )
    raw["availed"] = F.when(flag_type == "string", flag).otherwise(normalized_flag)
    if options.spelled_flags:
        raw["availed"] = F.when(flag.isNotNull(), raw["availed"])
    return quarantined.withColumns(
        raw | {name: rejection[name] for name in SOURCE_ORDER}
    )
