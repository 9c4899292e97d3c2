"""Incremental load strategies for applying a batch to an existing table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedupe import keep_last_per_key
from starloom.operators.joins import lookup, union_all
from starloom.operators.merging import find_new_rows
from starloom.operators.validation import (
    REJECTION_COLUMN,
    filter_accepted_rows,
    cast_to_schema,
    flag_null_key,
    rejected_rows,
)
from starloom.warehouse.schema import TableSpec
from starloom.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


def upsert_with_outcomes(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame
) -> DataFrame:
    """Upsert a batch and return the table with each row's change type in `outcome`.

    A row is `kept` if no valid batch row has its key, and otherwise `inserted`, `changed` or
    `unchanged`.
    """
    row_struct = F.struct(*spec.columns)
    snapshot = (
        warehouse.create(spec).read().select(spec.key, row_struct.alias("_before"))
    )
    validated = cast_to_schema(batch, spec.schema)
    warehouse.upsert(spec, validated)

    batch_keys = (
        filter_accepted_rows(validated)
        .select(spec.key)
        .distinct()
        .withColumn("_sent", F.lit(True))
    )
    outcome = (
        F.when(F.isnull("_sent"), "kept")
        .when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == row_struct, "unchanged")
        .otherwise("changed")
    )
    joined = (
        warehouse.read(spec)
        .join(snapshot, spec.key, "left")
        .join(batch_keys, spec.key, "left")
    )
    return joined.select(*spec.columns, outcome.alias("outcome"))


def insert_new_rows(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame, keys: Sequence[str]
) -> int:
    """Insert the first row for each key not yet in the table, and return the number inserted.

    Existing rows are never updated, so loading a batch is idempotent.
    """
    with warehouse.create(spec).transaction() as transaction:
        transaction.append(find_new_rows(transaction.read(), batch, keys))
    return transaction.stored_rows


def upsert_valid_files(warehouse: Warehouse, spec: TableSpec, batch: DataFrame) -> int:
    """Upsert fully valid files, reject the others entirely, and return the rejected file count.

    This is equivalent to loading the files sequentially in name order, but takes one job for any
    number of files. The first invalid row of each rejected file goes to the table's rejections.
    """
    validated = flag_null_key(cast_to_schema(batch, spec.schema), spec.key)
    rejected_files = (
        rejected_rows(validated)
        .groupBy(F.col(f"{REJECTION_COLUMN}.source_file").alias("source_file"))
        .agg(
            F.min_by(REJECTION_COLUMN, f"{REJECTION_COLUMN}.source_row").alias(
                REJECTION_COLUMN
            )
        )
    )
    accepted = lookup(
        filter_accepted_rows(validated), rejected_files, "source_file", how="left_anti"
    )
    with warehouse.create(spec).transaction() as transaction:
        transaction.upsert(
            union_all([keep_last_per_key(accepted, [spec.key]), rejected_files])
        )
    if transaction.rejected_rows:
        logger.warning("Refused %d files for %s", transaction.rejected_rows, spec.name)
    return transaction.rejected_rows
