"""File patterns and column definitions for the shop's thirteen feeds."""

from dataclasses import dataclass
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame

from starloom.operators.columns import SOURCE_ORDER, require_columns


class ParseMode(StrEnum):
    """How a text or numeric cell is parsed into a staged column value.

    Attributes:
        TEXT: Keep text unchanged; format whole numbers without decimals or an exponent.
        NUMBER: Parse a number or a decimal string as a double.
        INTEGER: Like `NUMBER`, but null unless the value is a whole number that fits in an int.
        DIGITS: Like `TEXT`, but strip everything except ASCII digits from text cells.
        COUNT: Parse the digits of a text cell, or a signed whole number, as a bigint.
    """

    TEXT = "text"
    NUMBER = "number"
    INTEGER = "integer"
    DIGITS = "digits"
    COUNT = "count"


@dataclass(frozen=True)
class FeedColumn:
    """A staged column, populated from the source column `header`, which defaults to `name`."""

    name: str
    reading: ParseMode = ParseMode.TEXT
    header: str | None = None


@dataclass(frozen=True)
class Feed:
    """A feed of files matching `pattern`, a delivery-relative path with `*` and `?` wildcards."""

    name: str
    pattern: str
    staged_table: str
    columns: tuple[FeedColumn, ...]
    tabs_are_commas: bool = False

    @property
    def department(self) -> str:
        """The top-level directory of the feed's files."""
        return self.pattern.partition("/")[0]


class FeedRows(Protocol):
    """A lookup from feed name to DataFrame, such as an archive, a staging area or a dict."""

    def __getitem__(self, feed_name: str, /) -> DataFrame: ...


def require_feed(feeds: FeedRows, name: str, *columns: str) -> DataFrame:
    """Return a feed's DataFrame, raising if `columns` or the source order columns are missing."""
    return require_columns(feeds[name], [*columns, *SOURCE_ORDER], name)


def select_feed(feeds: FeedRows, name: str, *columns: str) -> DataFrame:
    """Like `require_feed`, but select only `columns` and the source order columns."""
    return require_feed(feeds, name, *columns).select(*columns, *SOURCE_ORDER)


def _text(*names: str) -> tuple[FeedColumn, ...]:
    return tuple(FeedColumn(name) for name in names)


_ADDRESS_COLUMNS = ("street", "state", "city", "country")
_PRICE_COLUMN = FeedColumn("price", ParseMode.NUMBER)

_SHOP_FEEDS = (
    Feed(
        name="product_list",
        pattern="business/product_list*",
        staged_table="product_list",
        columns=(*_text("product_id", "product_name", "product_type"), _PRICE_COLUMN),
    ),
    Feed(
        name="user_credit_card",
        pattern="customer_management/user_credit_card*",
        staged_table="credit_card",
        columns=_text("user_id", "name", "credit_card_number", "issuing_bank"),
    ),
    Feed(
        name="user_data",
        pattern="customer_management/user_data*",
        staged_table="user_data",
        columns=(
            *_text("user_id", "name", "creation_date", *_ADDRESS_COLUMNS),
            *_text("birthdate", "gender", "device_address", "user_type"),
        ),
    ),
    Feed(
        name="user_job",
        pattern="customer_management/user_job*",
        staged_table="user_job",
        columns=_text("user_id", "name", "job_title", "job_level"),
    ),
    Feed(
        name="order_with_merchant_data",
        pattern="enterprise/order_with_merchant_data*",
        staged_table="order_merchant_data",
        columns=_text("order_id", "merchant_id", "staff_id"),
    ),
    Feed(
        name="merchant_data",
        pattern="enterprise/merchant_data*",
        staged_table="merchant_data",
        columns=_text(
            "merchant_id", "name", "creation_date", *_ADDRESS_COLUMNS, "contact_number"
        ),
    ),
    Feed(
        name="staff_data",
        pattern="enterprise/staff_data*",
        staged_table="staff_data",
        columns=_text(
            "staff_id",
            "name",
            "job_level",
            *_ADDRESS_COLUMNS,
            "contact_number",
            "creation_date",
        ),
    ),
    Feed(
        name="campaign_data",
        pattern="marketing/campaign_data*",
        staged_table="campaign_data",
        columns=_text(
            "campaign_id", "campaign_name", "campaign_description", "discount"
        ),
        tabs_are_commas=True,
    ),
    Feed(
        name="transactional_campaign_data",
        pattern="marketing/transactional_campaign_data*",
        staged_table="transactional_campaign_data",
        columns=(
            *_text("order_id", "campaign_id", "transaction_date", "estimated_arrival"),
            FeedColumn("availed", ParseMode.INTEGER),
        ),
    ),
    Feed(
        name="line_item_data_prices",
        pattern="operations/line_item_data_prices*",
        staged_table="line_item_data_prices",
        columns=(
            *_text("order_id"),
            _PRICE_COLUMN,
            FeedColumn("quantity", ParseMode.COUNT),
        ),
    ),
    Feed(
        name="line_item_data_products",
        pattern="operations/line_item_data_products*",
        staged_table="line_item_data_products",
        columns=_text("order_id", "product_name", "product_id"),
    ),
    Feed(
        name="order_data",
        pattern="operations/order_data*",
        staged_table="output_order_data",
        columns=(
            *_text("order_id", "user_id"),
            FeedColumn(
                "estimated_arrival", ParseMode.DIGITS, header="estimated arrival"
            ),
            *_text("transaction_date"),
        ),
    ),
    Feed(
        name="order_delays",
        pattern="operations/order_delay*",
        staged_table="order_delays",
        columns=(*_text("order_id"), FeedColumn("delay_minutes", ParseMode.INTEGER)),
    ),
)

FEEDS = {feed.name: feed for feed in _SHOP_FEEDS}
