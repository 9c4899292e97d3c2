"""Test WARC archive round trips using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from starloom.errors import ConfigurationError
from starloom.llm import columns
from starloom.llm.warc import (
    fetch_records,
    list_archives,
    normalise_archives,
    read_index,
    write_archives,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.exports import write_files
from tests.support.frames import to_multiset, create_df

PAGE_SCHEMA = "page_id long, url string, html string"


def make_external_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n"
    return (
        f"{header}CONTENT-LENGTH: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def uri_to_path(uri):
    return Path(uri.removeprefix("file:"))


@pytest.mark.parametrize("broadcast_rows", [-1, 100])
def test_pages_round_trip_and_revisit_records_refer_to_largest_page_id(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(columns, "BROADCAST_ROWS", broadcast_rows)
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    responses = [(5, "http://a/", large_html)] * 2 + [
        (6, "http://b/", small_html),
        (7, "http://c/", small_html),
    ]
    responses += [
        (8, "http://d/", "\r\n\r\nWARC/1.1\r\n"),
        (None, "http://é/", "long" * 1_000_000),
    ]
    revisits = [(0, "http://e/", large_html), (None, "http://f/", large_html)]
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [*responses, *revisits, (9, None, None), (10, "a\r\nb: c", "")],
    )

    archives_df = write_archives(
        with_conflicting_columns(pages_df, "digest", "payload"), str(tmp_path / "whole")
    )
    report_df = normalise_archives(archives_df, str(tmp_path / "split"))
    records = fetch_records(read_index(spark, str(tmp_path / "split"))).collect()

    assert report_df.dropna().isEmpty()
    responses += [(9, "about:blank", ""), (10, "a%0D%0Ab:%20c", "")]
    assert to_multiset(
        (r.record_type, r.page_id, r.url, r.payload.decode()) for r in records
    ) == to_multiset(
        [("response", *page) for page in responses]
        + [("revisit", *page[:2], "") for page in revisits]
    )
    records_by_id = {record.record_id: record for record in records}
    for record in records:
        original = records_by_id[record.refers_to or record.record_id]
        digest = base64.b32encode(hashlib.sha1(original.payload).digest()).decode()
        assert record.payload_digest == f"sha1:{digest}"
        assert record.refers_to is None or original.page_id == 5


def test_normalises_any_framing_to_one_indexed_gzip_member_per_record(spark, tmp_path):
    rng = random.Random(8)
    records = [make_external_record(i, rng.randbytes(i * 6000)) for i in range(30)]
    warc_bytes = b"".join(records)
    files = {
        "a/same 1+%20.warc.gz": gzip.compress(warc_bytes),
        "b/same 1+%20.warc.gz": gzip.compress(warc_bytes[:999])
        + gzip.compress(warc_bytes[999:]),
        "b/plain.warc": warc_bytes,
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out [1]")
    report = normalise_archives(
        list_archives(spark, f"{input_dir}/*/*"), output_dir
    ).collect()
    assert [(row.records, row.error) for row in report] == [(30, None)] * 3

    index_df = read_index(spark, output_dir)
    entries = sorted(index_df.collect())
    for row in report:
        data = uri_to_path(row.archive).read_bytes()
        members = [
            data[e.offset : e.offset + e.length]
            for e in entries
            if e.archive == row.archive
        ]
        assert (
            list(map(gzip.decompress, members)) == records and b"".join(members) == data
        )
    subset_df = fetch_records(
        index_df.filter("record_id IN ('<urn:x:2>', '<urn:x:29>')")
    )
    assert to_multiset(subset_df.selectExpr("length(payload)")) == to_multiset(
        [[12_000], [174_000]] * 3
    )


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_record = make_external_record(1, b"kept")
    last_record = make_external_record(2, random.Random(1).randbytes(50_000))
    files = {
        "cut.gz": gzip.compress(valid_record + last_record)[:-500],
        "short": valid_record + last_record[:-500],
        "garbage": valid_record + b"<html>",
        "no_length": valid_record + b"WARC/1.0\r\n\r\n",
        "empty": b"",
    }
    input_dir = write_files(tmp_path / "in", files)
    paths = [[f"{input_dir}/{name}"] for name in [*files, "absent", "short"]] + [[None]]
    report_df = normalise_archives(
        create_df(spark, "path string", paths), str(tmp_path / "out")
    )
    assert to_multiset(
        (Path(r.path).name, r.records, bool(r.error)) for r in report_df.collect()
    ) == to_multiset(
        [(name, 1, True) for name in files if name != "empty"]
        + [("empty", 0, False), ("absent", 0, True)]
    )
    recovered_df = fetch_records(read_index(spark, str(tmp_path / "out")))
    assert to_multiset(recovered_df.select("payload")) == to_multiset([[b"kept"]] * 4)


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = write_archives(
        create_df(spark, PAGE_SCHEMA, []), str(tmp_path / "whole")
    )
    assert normalise_archives(archives_df, str(tmp_path / "split")).isEmpty()
    assert fetch_records(read_index(spark, str(tmp_path / "split"))).isEmpty()


def test_rejects_non_empty_output_directory(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        write_archives(
            create_df(spark, PAGE_SCHEMA, []),
            write_files(tmp_path, {"part-00000.warc.gz": b""}),
        )
