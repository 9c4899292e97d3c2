"""Write a stream's micro-batches to a table with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.runtime.session import STATE_STORE_SETTINGS
from starloom.sinks.table import Table, Transaction

BatchWriter = Callable[[Transaction, DataFrame], None]
# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, object]

# Process all available data and stop; the next run resumes from the checkpoint.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
_STREAM_RECEIPT_KEY = "stream"
_STREAM_START_LOCK = threading.Lock()


def commit_batch_once(
    table: Table, batch: DataFrame, batch_id: int, writer: BatchWriter
) -> bool:
    """Commit a micro-batch idempotently. Return True if written, False if already committed.

    Spark replays a batch if the query stops before checkpointing its success, so the batch ID
    is committed in the same transaction as its rows.
    """
    if (
        table.last_commit().receipts.get(_STREAM_RECEIPT_KEY, {}).get("batch_id")
        == batch_id
    ):
        return False
    with table.transaction() as transaction:
        writer(transaction, batch)
        transaction.commit.receipts[_STREAM_RECEIPT_KEY] = {"batch_id": batch_id}
    return True


def start_foreach_batch(
    stream: DataFrame,
    table: Table,
    handler: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a `foreachBatch` query that checkpoints under the target table's path."""
    with _use_rocksdb_state_store(stream.sparkSession):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{table.path}/stream")
            .foreachBatch(handler)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB while a starting query copies the config, preserving caller settings."""
    with _STREAM_START_LOCK:
        unset_keys = [
            name for name in STATE_STORE_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, STATE_STORE_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def write_stream(
    stream: DataFrame,
    table: Table,
    writer: BatchWriter,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that commits each micro-batch of `stream` to `table` using `writer`."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not commit_batch_once(table, batch, batch_id, writer):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()

    return start_foreach_batch(stream, table, process_batch, trigger)
