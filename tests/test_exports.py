"""Test that CSV exports and database copies round-trip data without loss."""

import csv
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from starloom.sinks.csv import export_distinct_rows
from tests.support.frames import feed

EDGE_CASE_TEXTS = [
    *(
        " padded ",
        "NA",
        "null",
        '"',
        '""',
        'a "b", c',
        "back\\slash",
        '\\"',
        "#hash",
        "\0zero",
    ),
    *("two\nlines", "two\r\nlines", "lone\rreturn", "\n", " ", "é😀", "\ufeffmark"),
]


def test_csv_export_round_trips_across_readers_and_overwrites_output(spark, tmp_path):
    schema = "name string, price double"
    rows = [(text, 0.1 + 0.2) for text in EDGE_CASE_TEXTS]
    export_distinct_rows(feed(spark, schema, [("earlier", 1.0)]), str(tmp_path))

    blank_rows = [("", float("nan")), (None, None)]
    export = export_distinct_rows(
        feed(spark, schema, rows * 2 + blank_rows), str(tmp_path)
    )

    assert Counter(map(tuple, export.read().collect())) == Counter(
        [*rows, (None, None)]
    )
    names = []
    for path in tmp_path.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            names += [record["name"] for record in csv.DictReader(csv_file)]
    assert sorted(names) == sorted([*EDGE_CASE_TEXTS, ""])
