"""Create small DataFrames and compare results regardless of row order."""

import datetime
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELIVERY_DAY = datetime.date(2024, 1, 31)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def feed(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], file="a.csv"
) -> DataFrame:
    """Create a feed DataFrame with provenance columns, numbering `rows` in input order."""
    feed_rows = [
        (*row, file, position, DELIVERY_DAY) for position, row in enumerate(rows)
    ]
    provenance_schema = "source_file string, source_row bigint, delivered_on date"
    return create_df(spark, f"{schema}, {provenance_schema}", feed_rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a multiset of row tuples, with floats rounded to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = zip(
            *(column.to_pylist() for column in rows.toArrow().columns), strict=True
        )
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows that its jobs read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> Iterator:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Skipped stages are evicted from the status store first in long-running sessions.
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
