"""Schemas and keys for the eight warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(10, 2)
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """The definition of a warehouse table.

    Tables with a natural `key` are upserted. Tables with a `serial` surrogate key are append-only
    and reference their `parents` through foreign keys named after each parent's key.
    """

    name: str
    columns: Mapping[str, DataType]
    key: str | None = None
    serial: str | None = None
    parents: tuple["TableSpec", ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


_ADDRESS_COLUMNS = {"street": TEXT, "state": TEXT, "city": TEXT, "country": TEXT}

DIM_PRODUCT = TableSpec(
    name="dim_product",
    key="product_id",
    columns={
        "product_id": TEXT,
        "product_name": TEXT,
        "product_type": TEXT,
        "price": MONEY,
    },
)

DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    key="user_id",
    columns={
        "user_id": TEXT,
        "name": TEXT,
        "creation_date": TIMESTAMP,
        **_ADDRESS_COLUMNS,
        "birthdate": DateType(),
        "gender": TEXT,
        "device_address": TEXT,
        "user_type": TEXT,
        "job_title": TEXT,
        "job_level": TEXT,
        "credit_card_number": TEXT,
        "issuing_bank": TEXT,
    },
)

DIM_MERCHANT = TableSpec(
    name="dim_merchant",
    key="merchant_id",
    columns={
        "merchant_id": TEXT,
        "name": TEXT,
        "creation_date": TIMESTAMP,
        **_ADDRESS_COLUMNS,
        "contact_number": TEXT,
    },
)

DIM_STAFF = TableSpec(
    name="dim_staff",
    key="staff_id",
    columns={
        "staff_id": TEXT,
        "name": TEXT,
        "job_level": TEXT,
        **_ADDRESS_COLUMNS,
        "contact_number": TEXT,
        "creation_date": TIMESTAMP,
    },
)

DIM_CAMPAIGN = TableSpec(
    name="dim_campaign",
    key="campaign_id",
    columns={
        "campaign_id": TEXT,
        "campaign_name": TEXT,
        "campaign_description": TEXT,
        "discount": DecimalType(5, 2),
    },
)

FACT_ORDERS = TableSpec(
    name="fact_orders",
    key="order_id",
    columns={
        "order_id": TEXT,
        "user_id": TEXT,
        "merchant_id": TEXT,
        "staff_id": TEXT,
        "transaction_date": TIMESTAMP,
        "estimated_arrival": TIMESTAMP,
        "delay_in_days": IntegerType(),
    },
)

FACT_CAMPAIGN_TRANSACTIONS = TableSpec(
    name="fact_campaign_transactions",
    serial="transaction_id",
    parents=(FACT_ORDERS, DIM_CAMPAIGN),
    columns={
        "transaction_id": LongType(),
        "order_id": TEXT,
        "campaign_id": TEXT,
        "transaction_date": TIMESTAMP,
        "estimated_arrival": TIMESTAMP,
        "availed": BooleanType(),
    },
)

FACT_LINE_ITEMS = TableSpec(
    name="fact_line_items",
    serial="line_item_id",
    parents=(FACT_ORDERS, DIM_PRODUCT),
    columns={
        "line_item_id": LongType(),
        "order_id": TEXT,
        "product_id": TEXT,
        "price": MONEY,
        "quantity": IntegerType(),
    },
)

DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_MERCHANT, DIM_STAFF, DIM_CAMPAIGN)
FACTS = (FACT_ORDERS, FACT_CAMPAIGN_TRANSACTIONS, FACT_LINE_ITEMS)
TABLES = (*DIMENSIONS, *FACTS)
TABLES_BY_NAME = {spec.name: spec for spec in TABLES}
