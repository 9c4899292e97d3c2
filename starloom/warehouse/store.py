"""File-based warehouse tables, loaded by upsert or by append with serial ids."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import ConcurrentWriteError, RejectedRowsError
from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.dedupe import keep_last_per_key
from starloom.operators.joins import join_left_chain, union_all
from starloom.operators.merging import find_new_rows
from starloom.operators.ordering import with_running_totals
from starloom.operators.validation import (
    REJECTION_COLUMN,
    filter_accepted_rows,
    flag_null_key,
    is_accepted,
    mark_rejections,
    has_validation_checks,
    rejected_rows,
)
from starloom.runtime.metrics import observe_totals
from starloom.runtime.scratch import cached, materialize
from starloom.sinks.table import Table, Transaction
from starloom.warehouse.options import LoadOptions
from starloom.warehouse.schema import TableSpec

logger = logging.getLogger(__name__)

# The sequence number of an accepted row within its load.
SERIAL = "_serial"
# The number of main input rows that an output row represents.
_ROW_WEIGHT_COLUMN = "_stands_for"


@dataclass(frozen=True)
class LoadReport:
    """Input, quarantined and written row counts for a load.

    Any remaining rows were superseded by later rows in the same load or were already in the table.
    """

    table_name: str
    input_rows: int
    rejected_rows: int
    written_rows: int | None = None


@dataclass(frozen=True)
class Warehouse:
    """Read and write access to the tables under `root` for one pipeline run.

    Attributes:
        run_id: If given, it is recorded in each table's commit, so that a restarted run can
            detect which tables it has already loaded.
        before_commit: Called with a table's name after its rows are written and before they
            become visible. It may raise to abort the load, for instance when a lease is lost.
    """

    spark: SparkSession
    root: str
    options: LoadOptions = field(default_factory=LoadOptions)
    run_id: str | None = None
    before_commit: Callable[[str], None] | None = None

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{spec.name}")

    def create(self, spec: TableSpec) -> Table:
        """Create an empty table from `spec` if it does not exist. Never alter an existing table."""
        return self.table(spec).create(spec.schema, spec.key)

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a table's committed rows, or fail if it does not exist."""
        return self.table(spec).read()

    def keys(self, spec: TableSpec) -> DataFrame:
        """Return a table's committed keys, possibly duplicated, or fail if it does not exist."""
        return self.table(spec).keys(spec.key)

    def finished_load(self, spec: TableSpec) -> LoadReport | None:
        """Return the report of the load that this run has committed to a table, if any."""
        report_fields = self.run_id and self.table(spec).last_commit().receipts.get(
            self.run_id
        )
        return LoadReport(**report_fields) if report_fields else None

    def upsert(
        self, spec: TableSpec, main: DataFrame, *details: DataFrame
    ) -> LoadReport:
        """Upsert the latest accepted row per key of `main`, left joined to the latest `details`.

        All inputs come from `cast_to_schema`. Each is deduplicated by key before the join
        to avoid fan-out. Each column is taken from the first input that contains it.
        """
        inputs = [
            flag_null_key(main, spec.key),
            *(df.dropna(subset=spec.key) for df in details),
        ]
        main_rejected, *details_rejected = (
            rejected_rows(rows) for rows in inputs if has_validation_checks(rows)
        )
        rejected = union_all(
            [main_rejected.withColumn(_ROW_WEIGHT_COLUMN, F.lit(1)), *details_rejected]
        )
        if self.options.strict:
            _raise_if_rejected(spec, rejected)

        rows, totals = observe_totals(
            union_all([resolve_upsert_rows(spec, inputs), rejected]),
            input_rows=F.col(_ROW_WEIGHT_COLUMN),
        )
        with self._loading(spec) as transaction:
            transaction.upsert(rows)
            return self._record(spec, transaction, totals()["input_rows"])

    def append(
        self,
        spec: TableSpec,
        validated: DataFrame,
        order_by: Sequence[str] = SOURCE_ORDER,
    ) -> LoadReport:
        """Append the accepted rows, assigning serial ids in the given sort order."""
        with self._loading(spec) as transaction:
            return self._number_and_append(spec, transaction, validated, order_by)

    def retry(
        self, spec: TableSpec, validate: Callable[[DataFrame], DataFrame]
    ) -> LoadReport:
        """Revalidate an append-only table's quarantine and append the valid rows in source order.

        Rows move from quarantine to the table in one atomic commit, so a retry is safe to interrupt
        and rerun. Rows that still fail remain quarantined with updated rejection reasons.
        """
        if not self.table(spec).last_commit().rejected_parts:
            return LoadReport(spec.name, 0, 0, 0)
        lenient_warehouse = replace(
            self, options=replace(self.options, strict=False), run_id=None
        )
        with lenient_warehouse._loading(spec) as transaction:
            validated = validate(transaction.take_rejections())
            return lenient_warehouse._number_and_append(
                spec, transaction, validated, SOURCE_ORDER
            )

    def append_numbered(
        self,
        spec: TableSpec,
        build_new_rows: Callable[[DataFrame], DataFrame],
        rejected: DataFrame,
        input_rows: int,
        **file_options: str,
    ) -> LoadReport:
        """Append rows numbered by the caller, and quarantine `rejected` in the same commit.

        `build_new_rows` takes the existing rows and returns the accepted rows to append, numbered
        consecutively from 1 in the `SERIAL` column. Accepted and rejected rows are written
        separately, because a single partitioned write would make Spark sort all rows.
        """
        with self._loading(spec) as transaction:
            if self.options.strict:
                _raise_if_rejected(spec, rejected)
            transaction.append(rejected)
            numbered = build_new_rows(transaction.read())
            _append_after_max_id(spec, transaction, numbered, **file_options)
            return self._record(spec, transaction, input_rows)

    def _number_and_append(
        self,
        spec: TableSpec,
        transaction: Transaction,
        validated: DataFrame,
        order_by: Sequence[str],
    ) -> LoadReport:
        dedupe_keys = self.options.dedupe_on.get(spec.name)
        is_valid = is_accepted(validated)
        with cached(validated) as rows:
            if dedupe_keys:
                new_rows = find_new_rows(
                    transaction.read(),
                    validated.filter(is_valid),
                    dedupe_keys,
                    order_by,
                )
                rows = materialize(new_rows.unionByName(validated.filter(~is_valid)))
            numbered = with_running_totals(
                rows, {SERIAL: is_valid.cast("int")}, order_by
            )
            row_count = self._append_to(spec, transaction, numbered)
            return self._record(
                spec, transaction, validated.count() if dedupe_keys else row_count
            )

    def _append_to(
        self, spec: TableSpec, transaction: Transaction, rows: DataFrame
    ) -> int:
        """Append rows with ids after the current maximum; return the count, including rejects."""
        if self.options.strict:
            _raise_if_rejected(spec, rejected_rows(rows))
        _append_after_max_id(spec, transaction, mark_rejections(rows))
        return transaction.stored_rows + transaction.rejected_rows

    @contextmanager
    def _loading(self, spec: TableSpec) -> Iterator[Transaction]:
        with self.create(spec).transaction() as transaction:
            if self.run_id in transaction.commit.receipts:
                raise ConcurrentWriteError(
                    f"the run {self.run_id} has already loaded {spec.name}"
                )
            yield transaction
            if self.before_commit:
                self.before_commit(spec.name)
        logger.info(
            "Committed %d rows to %s and quarantined %d",
            transaction.stored_rows,
            spec.name,
            transaction.rejected_rows,
        )

    def _record(
        self, spec: TableSpec, transaction: Transaction, input_rows: int
    ) -> LoadReport:
        report = LoadReport(
            spec.name, input_rows, transaction.rejected_rows, transaction.stored_rows
        )
        if self.run_id:
            transaction.commit.receipts[self.run_id] = asdict(report)
        return report


def resolve_upsert_rows(
    spec: TableSpec, inputs: Sequence[DataFrame], per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows to upsert from validated inputs, with the main input's source order columns.

    If `per` is given, each combination of those columns is treated as a separate load.
    """
    keys, value_cols = [spec.key, *per], [
        name for name in spec.columns if name != spec.key
    ]
    main, *details = (filter_accepted_rows(df).dropna(subset=spec.key) for df in inputs)
    latest_row = F.max(
        F.struct(*SOURCE_ORDER, *(name for name in value_cols if name in main.columns))
    )
    rows = main.groupBy(*keys).agg(
        latest_row.alias("_last"), F.count("*").alias(_ROW_WEIGHT_COLUMN)
    )
    deduped_inputs = [rows.select(*keys, "_last.*", _ROW_WEIGHT_COLUMN)]
    for detail in details:
        value_cols = [
            name for name in value_cols if name not in deduped_inputs[-1].columns
        ]
        projected = detail.select(
            *keys,
            *SOURCE_ORDER,
            *(name for name in value_cols if name in detail.columns),
        )
        deduped_inputs.append(keep_last_per_key(projected, keys).drop(*SOURCE_ORDER))
    return join_left_chain(deduped_inputs[0], deduped_inputs[1:], *keys)


def _append_after_max_id(
    spec: TableSpec, transaction: Transaction, rows: DataFrame, **options: str
) -> None:
    max_id = _get_max_id(spec, transaction)
    transaction.append(rows.withColumn(spec.serial, F.col(SERIAL) + max_id), **options)
    transaction.commit.receipts[SERIAL] = {
        "last_id": max_id + transaction.stored_rows,
        "rows": transaction.appended_rows(),
    }


def _get_max_id(spec: TableSpec, transaction: Transaction) -> int:
    """Return the maximum id from commit metadata, or scan for it if another writer added rows."""
    high_water_mark = transaction.commit.receipts.get(SERIAL, {"last_id": 0, "rows": 0})
    if high_water_mark["rows"] == transaction.appended_rows():
        return high_water_mark["last_id"]
    return transaction.read().agg(F.max(spec.serial)).first()[0] or 0


def _raise_if_rejected(spec: TableSpec, rejected: DataFrame) -> None:
    if example := rejected.select(f"{REJECTION_COLUMN}.*").first():
        raise RejectedRowsError(
            f"{spec.name} was not loaded: row {example.source_row} of {example.source_file}"
            f" is rejected for {example.reasons}"
        )
