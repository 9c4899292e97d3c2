"""Append-only streams that stage raw files and load campaign offers."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.validation import mark_rejections
from starloom.sinks.table import Table, Transaction
from starloom.sources.blocks import decode_files
from starloom.sources.feeds import Feed
from starloom.sources.rows import read_rows, build_staged_schema
from starloom.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, write_stream
from starloom.warehouse.facts import validate_offers
from starloom.warehouse.schema import FACT_CAMPAIGN_TRANSACTIONS

logger = logging.getLogger(__name__)


def stage_arriving_files(
    files: DataFrame,
    feed: Feed,
    table: Table,
    allow_pickle: bool = False,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each feed file's rows exactly once. Skipped files are recorded as rejections."""

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.append(
            read_rows(decode_files(batch, [feed], allow_pickle), feed.columns)
        )
        if transaction.rejected_rows:
            logger.warning(
                "Skipped %d new files of %s", transaction.rejected_rows, feed.name
            )

    return write_stream(
        files, table.create(build_staged_schema(feed.columns)), write_batch, trigger
    )


def append_offers(
    offers: DataFrame,
    parents: Mapping[str, Table],
    table: Table,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append campaign offers whose foreign keys exist in `parents` and quarantine the rest.

    Offers are identified by source order, because a serial ID would depend on arrival order.
    """

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        parent_snapshots = {key: parent.read() for key, parent in parents.items()}
        transaction.append(mark_rejections(validate_offers(batch, parent_snapshots)))

    spec = FACT_CAMPAIGN_TRANSACTIONS
    schema = offers.select(*SOURCE_ORDER).schema
    for name, data_type in spec.columns.items():
        if name != spec.serial:
            schema.add(name, data_type)
    return write_stream(offers, table.create(schema), write_batch, trigger)
