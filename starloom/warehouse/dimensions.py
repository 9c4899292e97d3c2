"""Load the five dimensions as SCD Type 1: keep the latest valid row per key, with no history."""

import dataclasses
import functools

from pyspark.sql import DataFrame

from starloom.functions.cleaning import discount_number
from starloom.functions.dates import parse_date, parse_timestamp
from starloom.operators.validation import cast_to_schema
from starloom.sources.feeds import FeedRows, require_feed
from starloom.warehouse.options import LoadOptions
from starloom.warehouse.schema import (
    DIM_CAMPAIGN,
    DIM_CUSTOMER,
    DIM_MERCHANT,
    DIM_PRODUCT,
    DIM_STAFF,
    TableSpec,
)
from starloom.warehouse.store import LoadReport, Warehouse


def _load_simple_dimension(
    warehouse: Warehouse, spec: TableSpec, feeds: FeedRows, feed_name: str
) -> LoadReport:
    df = require_feed(feeds, feed_name, *spec.columns)
    return warehouse.upsert(spec, cast_to_schema(df, spec.schema))


def load_products(warehouse: Warehouse, feeds: FeedRows) -> LoadReport:
    """Load the product dimension, rounding prices to cents and rejecting rows that fail to cast."""
    return _load_simple_dimension(warehouse, DIM_PRODUCT, feeds, "product_list")


def load_merchants(warehouse: Warehouse, feeds: FeedRows) -> LoadReport:
    """Load the merchant dimension, rejecting rows with an invalid creation date."""
    return _load_simple_dimension(warehouse, DIM_MERCHANT, feeds, "merchant_data")


def load_staff(warehouse: Warehouse, feeds: FeedRows) -> LoadReport:
    """Load the staff dimension, rejecting rows with an invalid creation date."""
    return _load_simple_dimension(warehouse, DIM_STAFF, feeds, "staff_data")


def validate_customers(feeds: FeedRows, options: LoadOptions) -> list[DataFrame]:
    """Cast the account, card and job feeds. Invalid dates become null without rejecting the row."""
    cleaners = {
        "creation_date": functools.partial(
            parse_timestamp, notations=options.date_notations
        ),
        "birthdate": functools.partial(parse_date, notations=options.date_notations),
    }
    return [
        cast_to_schema(
            require_feed(feeds, name, "user_id"), DIM_CUSTOMER.schema, cleaners
        )
        for name in ("user_data", "user_credit_card", "user_job")
    ]


def load_customers(warehouse: Warehouse, feeds: FeedRows) -> LoadReport:
    """Load the customer dimension with each account's latest credit card and job."""
    return warehouse.upsert(DIM_CUSTOMER, *validate_customers(feeds, warehouse.options))


def validate_campaigns(campaigns: DataFrame) -> DataFrame:
    """Cast campaign rows. Discounts with no number become null; those >= 1000 fail validation."""
    return cast_to_schema(campaigns, DIM_CAMPAIGN.schema, {"discount": discount_number})


def load_campaigns(warehouse: Warehouse, feeds: FeedRows) -> LoadReport:
    """Load campaigns, skipping invalid rows even in strict mode as the data is entered manually."""
    validated = validate_campaigns(
        require_feed(feeds, "campaign_data", *DIM_CAMPAIGN.columns)
    )
    lenient_options = dataclasses.replace(warehouse.options, strict=False)
    return dataclasses.replace(warehouse, options=lenient_options).upsert(
        DIM_CAMPAIGN, validated
    )
