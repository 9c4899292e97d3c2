"""Exact daily order and buyer counts over a stream where corrections can change date or buyer.

Streaming aggregations cannot retract rows, so the counts are maintained with deltas: a corrected
order contributes -1 to its old group and +1 to its new one. Two state tables store each order's
latest row and each buyer's daily order count, and a micro-batch upserts only the affected keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.functions.dates import parse_date
from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.merging import find_upsert_rows, with_existing_rows
from starloom.runtime.scratch import cached
from starloom.sinks.table import Table, Transaction
from starloom.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    commit_batch_once,
    start_foreach_batch,
)

_VISITS_SCHEMA = "visit struct<order_date date, user_id string>, order_count bigint"
_DAILY_COUNTS_SCHEMA = "order_date date, order_count bigint, buyer_count bigint"


def maintain_daily_orders(
    orders: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Incrementally update the daily counts in `table`; read them with `read_daily_orders`."""
    visit = F.struct(
        parse_date(F.col("transaction_date")).alias("order_date"), "user_id"
    )
    stream = orders.select("order_id", visit.alias("visit"), *SOURCE_ORDER).dropna()
    daily_table = table.create(StructType.fromDDL(_DAILY_COUNTS_SCHEMA), "order_date")
    visits_table = Table(table.spark, f"{table.path}/visits").create(
        StructType.fromDDL(_VISITS_SCHEMA), "visit"
    )
    orders_table = Table(table.spark, f"{table.path}/orders").create(
        stream.schema, "order_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(
                find_upsert_rows(orders_table.read(), batch, "order_id")
            ) as order_updates,
            cached(
                _add_stored_counts(
                    visits_table, "visit", _compute_visit_deltas(order_updates)
                )
            ) as visit_updates,
        ):
            daily_updates = _add_stored_counts(
                daily_table, "order_date", _compute_daily_deltas(visit_updates)
            )
            # Commit each table before the one it is derived from, so a batch replayed after an
            # interruption between two commits recomputes the same deltas.
            for target, df in [
                (daily_table, daily_updates),
                (visits_table, visit_updates),
                (orders_table, order_updates),
            ]:
                commit_batch_once(target, df, batch_id, Transaction.upsert)

    return start_foreach_batch(stream, table, process_batch, trigger)


def read_daily_orders(table: Table) -> DataFrame:
    """Return the counts for days that still have at least one order."""
    return table.read().filter("order_count > 0")


def _compute_visit_deltas(order_updates: DataFrame) -> DataFrame:
    deltas = F.expr(
        "array(struct(visit, 1 AS step), struct(replaced.visit, -1 AS step))"
    )
    dated_deltas = order_updates.select(F.inline(deltas)).filter(
        F.col("visit.order_date").isNotNull()
    )
    return dated_deltas.groupBy("visit").agg(F.sum("step").alias("order_count"))


def _compute_daily_deltas(visit_updates: DataFrame) -> DataFrame:
    new_count = F.col("order_count")
    old_count = F.zeroifnull("replaced.order_count")
    buyer_delta = (new_count > 0).cast("int") - (old_count > 0).cast("int")
    return visit_updates.groupBy("visit.order_date").agg(
        F.sum(new_count - old_count).alias("order_count"),
        F.sum(F.when(F.isnull("visit.user_id"), 0).otherwise(buyer_delta)).alias(
            "buyer_count"
        ),
    )


def _add_stored_counts(table: Table, key: str, deltas: DataFrame) -> DataFrame:
    """Add the stored counts to their deltas. The `replaced` column holds the existing row."""
    count_columns = deltas.drop(key).columns
    totals = {
        name: F.col(name) + F.zeroifnull(f"replaced.{name}") for name in count_columns
    }
    return with_existing_rows(deltas, table.read(), key).withColumns(totals)
