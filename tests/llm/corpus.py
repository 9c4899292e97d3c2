"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df

# Null, empty and blank texts, null and duplicate ids, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, None),
    (9003, ""),
    (9004, " \t\n"),
    (9005, "Ünï çödé 😀 中文"),
    (None, "a row that has no id at all"),
    (None, None),
    (9006, "one id with this text"),
    (9006, "and with another"),
    (9007, "a row that was sent twice over"),
    (9007, "a row that was sent twice over"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in (*names, "a.b")})


def assert_passed_through(rows: Iterable, *names: str) -> None:
    assert all(row[name] == name for row in rows for name in (*names, "a.b"))


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfghß", k=rng.randint(2, 7))) for _ in range(count)
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
