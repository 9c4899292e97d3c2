"""Streaming upserts that maintain one row per key.

The latest row is determined by source order, not arrival order, and late data is always accepted.
There is therefore no watermark, and state grows with the number of keys, so it is kept in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.joins import union_all
from starloom.operators.merging import find_upsert_rows
from starloom.operators.validation import (
    filter_accepted_rows,
    cast_to_schema,
    flag_null_key,
    rejected_rows,
)
from starloom.reports.views import compute_order_totals
from starloom.sinks.table import Table, Transaction
from starloom.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, write_stream
from starloom.warehouse.schema import TableSpec


def maintain_dimension(
    stream: DataFrame,
    spec: TableSpec,
    table: Table,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert rows that conform to `spec` and quarantine the rest.

    The table stores each row's source order, so a late-arriving row never overwrites a newer one.
    """

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        updates = find_upsert_rows(
            transaction.read(), filter_accepted_rows(batch), spec.key
        )
        transaction.upsert(union_all([updates, rejected_rows(batch)]))

    validated = flag_null_key(cast_to_schema(stream, spec.schema), spec.key)
    table.create(validated.select(*spec.columns, *SOURCE_ORDER).schema, spec.key)
    return write_stream(validated, table, write_batch, trigger)


def maintain_orders(
    assignments: DataFrame,
    delays: DataFrame,
    table: Table,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert each order's latest merchant, staff member and delay as either stream advances.

    A stream-stream join would keep every row in state. A union and aggregation keeps one row per
    stream for each order, and also buffers a delay that arrives before its order.
    """
    assignment = F.struct(*SOURCE_ORDER, "merchant_id", "staff_id").alias("assignment")
    delay = F.struct(*SOURCE_ORDER, "delay_minutes").alias("delay")
    orders = (
        union_all(
            [
                assignments.select("order_id", assignment),
                delays.select("order_id", delay),
            ]
        )
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max("assignment").alias("assignment"), F.max("delay").alias("delay"))
        .dropna(subset="assignment")
        .select(
            "order_id",
            "assignment.merchant_id",
            "assignment.staff_id",
            F.col("delay.delay_minutes").alias("delay_in_days"),
        )
    )
    table.create(orders.schema, "order_id")
    return write_stream(orders, table, Transaction.upsert, trigger)


def maintain_order_totals(
    price_lines: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain running totals of lines, units and revenue for each order."""
    totals = compute_order_totals(price_lines).fillna(0)
    table.create(totals.schema, "order_id")
    return write_stream(totals, table, Transaction.upsert, trigger)
