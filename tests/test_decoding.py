"""Edge-case tests for decoding the six file formats. The corrupt files are synthetic."""

import datetime
import io
import math
import pickle
import random
from decimal import Decimal
from html.parser import HTMLParser
from unittest import mock

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.quality.files import repeated_files
from starloom.sources.archive import Archive
from starloom.sources.blocks import explode_block_columns, decode_files
from starloom.sources.cells import read_cells, read_format
from starloom.sources.decoders import BLOCK_ROWS, DECODERS, iter_blocks
from starloom.sources.delivery import FolderDelivery
from starloom.sources.feeds import FEEDS
from tests.support.exports import (
    WRITERS,
    as_csv,
    as_parquet,
    make_table_delivery,
    build_workbook,
    write_files,
)
from tests.support.frames import to_multiset, get_final_plan


def decode(spark, file_path, content):
    """Return a file's cells keyed by (row, header), along with its status and row count."""
    files_df = make_table_delivery(spark, {file_path: content}).files()
    blocks_df = decode_files(files_df, FEEDS.values(), allow_pickle=True)
    cells = {
        (row, header): number if text is None else text
        for _, row, header, text, number in read_cells(blocks_df).collect()
    }
    return cells, tuple(blocks_df.select("status", "file_rows").first())


def test_csv_handles_quoting_null_tokens_and_short_records(spark):
    content = '\ufeff,a,b,a\r\n\r\n0,"""x, y"" z", NA,9\r\n1,"two\r\nlines","NA"\n2,12" pan\n,,,\n'
    assert decode(spark, "x.csv", content.encode()) == (
        {
            (0, "a"): '"x, y" z',
            (0, "b"): " NA",
            (1, "a"): "two\r\nlines",
            (2, "a"): '12" pan',
        },
        ("ok", 4),
    )


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*'a,"\r\n \0\\é\ufeff', '""', '"\r\n"', "a,b\n"]), max_size=12
    )
)
def test_fast_csv_parser_matches_strict_parser(fragments):
    def decode_blocks():
        blocks = iter_blocks(
            "csv", lambda: DECODERS["csv"]("".join(fragments).encode())
        )
        return [
            {name: value.to_pylist() for name, value in block.items()}
            for block in blocks
        ]

    with mock.patch(
        "starloom.sources.decoders._regular_csv_columns", return_value=None
    ):
        strict_blocks = decode_blocks()
    assert decode_blocks() == strict_blocks


def test_tabs_are_replaced_only_in_campaign_files(spark):
    content = b'a\tb\n"x\ty"\n'
    assert decode(spark, "marketing/campaign_data1.csv", content)[0] == {
        (0, "a"): "x,y"
    }
    assert decode(spark, "marketing/other.csv", content)[0] == {(0, "a\tb"): "x\ty"}


def test_html_reads_first_table_and_normalizes_text(spark):
    content = """<!-- <table><tr><td>no --><h1>Export</h1><TABLE><caption>Rows</caption>
        <tr><th> a </th><th>b<tr><th>x &amp;\n <b>y</b><td>&nbsp;z
        <tr><td> NaN </td><td>in<table><tr><td>side</td></tr></table></td><td>extra</td></tr>
        </table><table><tr><th>a</th></tr><tr><td>second</td></tr></table>"""
    expected = {(0, "a"): "x & y", (0, "b"): "\xa0z", (1, "b"): "inside"}
    assert decode(spark, "x.html", content.encode()) == (expected, ("ok", 2))


def test_html_expands_rowspan_and_colspan(spark):
    content = b"""<table><thead><tr><th rowspan=9>a<th>b<th>c</thead>
        <tr><td rowspan="3">A<td colspan=x>1<td rowspan=0>end
        <tr><td>2<tr><tr><td colspan=2 rowspan=2>wide<tr><tbody><tr><td>new</table>"""
    rows = [("A", "1", "end"), ("A", "2", "end"), ("A", None, "end")]
    rows += [("wide", "wide", "end")] * 2 + [("new", None, None)]
    cells = {
        (i, h): text
        for i, row in enumerate(rows)
        for h, text in zip("abc", row)
        if text
    }
    assert decode(spark, "x.html", content) == (cells, ("ok", 6))


def decode_html_blocks(document):
    blocks = iter_blocks("html", lambda: DECODERS["html"](document.encode()))
    return [
        {name: column.to_pylist() for name, column in block.items()} for block in blocks
    ]


def test_simple_html_bypasses_general_parser():
    document = """<!DOCTYPE html><title>Lines</title><table class="a b"><tr><th>a<th> b\n
        <tr><td ROWSPAN='2'>\v x &lt;<br/>\f y </td><td></td><tr><td>NaN<tr></table>"""
    with mock.patch.object(HTMLParser, "feed", side_effect=AssertionError):
        (block,) = decode_html_blocks(document)
    assert block["headers"] == [["a", "b"]]
    cells = [[cell["value"] for cell in column] for column in block["cells"][0]]
    assert cells == [["x < y", "x < y", None], [None] * 3]


HTML_FRAGMENTS = """<table>|</table>|<tr>|</TR>|<td>|</td>|<TH >|<tbody>|</thead>|<br>|<br />|<b>|<td/>
|<td rowspan=2>|<td colspan="2" id='x'>|<td rowspan=0 colspan>|<td rowspan="'2" colspan=' 3'>|&amp
|<td id="rowspan=2">|<td id=">">|<title>t</title>|<style>&lt;</style>|<script>|<!--|-->|<|>|&#32;|&
|lt;|x|NA| |\xa0|\t""".split(
    "|"
)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=20))
def test_fast_html_parser_matches_general_parser(fragments):
    document = "<table><tr><th>a<th>b<th>c<tr><td>" + "".join(fragments)
    assert decode_html_blocks(document) == decode_html_blocks(
        f"<!-- not plain -->{document}"
    )


@settings(deadline=None)
@given(
    st.lists(st.floats(), min_size=1) | st.lists(st.integers() | st.none(), min_size=1)
)
def test_number_formatting_is_unchanged_in_mixed_type_columns(numbers):
    def format_cells(column):
        (block,) = iter_blocks("json", lambda: (["a"], [(len(column), [column])]))
        return [cell["value"] for cell in block["cells"][0][0].as_py()]

    assert (
        format_cells(numbers)
        == format_cells([*numbers, 0.5])[:-1]
        == format_cells([*numbers, "text"])[:-1]
    )


def test_record_and_column_oriented_json_decode_to_same_cells(spark):
    records = b'[{"a": "007", "a": "again"}, {"a": null, "b": 1.5}, {"b": "NA"}]'
    columns = b'{"a": {"9": "007", "10": null}, "b": {"1": "NA", "10": 1.5}, "a": {"9": "again"}}'
    expected = {(0, "a"): "007", (1, "b"): 1.5, (2, "b"): "NA"}, ("ok", 3)
    assert (
        decode(spark, "x.json", records) == decode(spark, "x.json", columns) == expected
    )


def test_xlsx_cells_are_positioned_by_cell_reference(spark):
    shared_strings = "<si><t>a</t></si><si><r><t> ri</t></r><r><t>ch</t></r><rPh><t>no</t></rPh></si>"
    rows = """
        <row r="1"><c r="B1" t="s"><v>0</v></c><c r="AA1" t="inlineStr"><is><t>b</t></is></c></row>
        <row r="2"><c r="A2"><v>0</v></c><c r="AA2"><v>2.5</v></c></row>
        <row r="5"><c r="B5" t="s"><v>1</v></c><c r="AA5" t="str"><v>NULL</v></c></row>
        <row><c/><c t="e"><v>#DIV/0!</v></c></row>"""
    expected = {(0, "b"): 2.5, (3, "a"): " rich"}
    assert decode(spark, "x.xlsx", build_workbook(rows, shared_strings)) == (
        expected,
        ("ok", 5),
    )


def test_xlsx_date_formatted_numbers_decode_to_timestamp_strings(spark):
    styles = """<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
        <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
        </cellXfs>"""
    rows = '<row><c t="inlineStr"><is><t>a</t></is></c></row>'
    rows += "".join(
        f'<row><c s="{style}"><v>44259.75</v></c></row>' for style in range(4)
    )
    cells, _ = decode(spark, "x.xlsx", build_workbook(rows, styles=styles))
    timestamp = "2021-03-04 18:00:00"
    assert [cells[row, "a"] for row in range(4)] == [
        44259.75,
        timestamp,
        timestamp,
        44259.75,
    ]


@pytest.mark.parametrize("extension", ["parquet", "pkl"])
def test_typed_formats_preserve_strings_and_convert_other_types(spark, extension):
    timestamp = datetime.datetime(2021, 3, 4, 5, 6, 7)
    rows = [
        ("", math.nan, timestamp, True, Decimal("2.50")),
        ("NA", 3.0, None, False, None),
    ]
    cells, _ = decode(spark, f"x.{extension}", WRITERS[extension]("abcde", rows))
    assert cells == {
        **{(0, "a"): "", (0, "c"): "2021-03-04 05:06:07", (0, "d"): 1.0, (0, "e"): 2.5},
        **{(1, "a"): "NA", (1, "b"): 3.0, (1, "d"): 0.0},
    }


def test_pickled_dataframe_preserves_row_order(spark):
    content = pickle.dumps(pd.DataFrame({"a": ["x", "y"]}, index=[7, 2]))
    assert decode(spark, "x.pickle", content)[0] == {(0, "a"): "x", (1, "a"): "y"}


@pytest.mark.parametrize("extension", WRITERS)
def test_rows_are_numbered_across_blocks(spark, extension):
    row_count = BLOCK_ROWS + 2
    content = WRITERS[extension](["a"], [[f"row {i}"] for i in range(row_count)])
    expected = {(i, "a"): f"row {i}" for i in range(row_count)}
    assert decode(spark, f"x.{extension}", content) == (expected, ("ok", row_count))


def test_corrupt_files_are_reported_and_yield_no_cells(spark):
    corrupt_files = {
        "empty.csv": b"",
        "long_at_the_end.csv": b"a\n" + b"1\n" * BLOCK_ROWS * 2 + b"1,2\n",
        "open_quote.csv": b'a\n"1\n',
        "latin.csv": b"a\n\xe9\n",
        "no_table.html": b"<p>None today</p>",
        "lines.json": b'{"a": 1}\n{"a": 2}',
        "scalars.json": b"[1, 2]",
        "list.pkl": pickle.dumps([1]),
        **{
            f"cut.{ext}": WRITERS[ext]("a", [[1]])[:-9]
            for ext in ("parquet", "pkl", "xlsx")
        },
    }
    blocks_df = decode_files(
        make_table_delivery(spark, corrupt_files).files(), allow_pickle=True
    )
    errors_df = blocks_df.where("problem IS NOT NULL").select("file_path", "status")
    assert to_multiset(errors_df) == to_multiset(
        (name, "unreadable") for name in corrupt_files
    )
    assert read_cells(blocks_df).isEmpty()


class MaliciousPickleStub:
    """Simulate a malicious pickle by creating a file when unpickled."""

    def __init__(self, path):
        self.path = str(path)

    def __reduce__(self):
        return open, (self.path, "w")


def test_pickle_is_not_loaded_unless_allowed(spark, tmp_path):
    delivery = make_table_delivery(
        spark, {"x.pkl": pickle.dumps(MaliciousPickleStub(tmp_path / "trace"))}
    )
    contents = read_format(delivery, "pickle")
    assert to_multiset(contents.skipped) == to_multiset([("x.pkl", "untrusted", None)])
    assert contents.cells.isEmpty()
    assert not (tmp_path / "trace").exists()


def make_edge_case_csv(seed):
    rng = random.Random(seed)
    values = [
        "plain",
        "",
        "NA",
        "a,b",
        '"',
        '"\n',
        '\n"',
        "\n\n",
        'x\n"y",\nz',
        ',"\n,',
        "é\t😀",
    ]
    values += ["a\r\nb", "lone\rreturn", "\r\n"]
    rows = [rng.choices(values, k=rng.randint(2, 3)) for _ in range(400)]
    records = (as_csv(row, [])[:-2] for row in [["a", "b\r\nb", "c"], *rows])
    content = b"".join(
        record + rng.choice([b"\r\n", b"\n\n", b"\r"]) for record in records
    )
    return content.replace(b"plain", b'12" pan')


def make_edge_case_parquet(damaged=False):
    timestamps = pa.array(range(10**18, 10**18 + 400), pa.timestamp("ns"))
    columns = {
        "decimal": [Decimal(n) / Decimal("4.00") * Decimal("1.00") for n in range(400)],
        "float32": pa.array([19.99] * 400, pa.float32()),
        "nanoseconds": timestamps,
        "zoned": timestamps.cast(pa.timestamp("ns", "Asia/Tokyo")),
    }
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink, row_group_size=50)
    if damaged:
        sink.seek(pq.read_metadata(sink).row_group(6).column(0).data_page_offset)
        sink.write(b"\xff" * 20)
    return sink.getvalue()


def collect_outcomes_and_cells(delivery):
    blocks_df = decode_files(delivery.files(), FEEDS.values())
    outcomes_df = blocks_df.where("first_row = 0").select(
        "file_path", "status", "file_rows"
    )
    exploded_df = explode_block_columns(blocks_df).selectExpr(
        "*", "posexplode(cells) AS (offset, cell)"
    )
    cells_df = exploded_df.selectExpr(
        "file_path", "first_row + offset", "header", "cell.*"
    )
    return to_multiset(outcomes_df), to_multiset(cells_df.dropna())


def test_csv_can_be_split_at_any_byte_offset(spark, tmp_path):
    files = {"x.csv": '\ufeff\n"a",b\r\n"""\r\n",é""\r"",",\n"'.encode()}
    delivery = FolderDelivery(
        spark, write_files(tmp_path, files), split_above_bytes=0, piece_bytes=1
    )
    assert collect_outcomes_and_cells(delivery) == collect_outcomes_and_cells(
        make_table_delivery(spark, files)
    )


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    timestamp = datetime.datetime(2021, 3, 4, 5, 6, 7, 8)
    typed_rows = [
        (n / 4 if n % 7 else math.nan, f"0{n}", 2**60 + n, n < 9, timestamp)
        for n in range(400)
    ]
    files = {
        "marketing/campaign_data 1+%20[é].csv": make_edge_case_csv(1),
        "marketing/other.csv": b"\xef\xbb\xbf" + make_edge_case_csv(2),
        "plain/crlf.csv": as_csv(["", "a"], [(n, f"row {n}") for n in range(400)]),
        "plain/header_only.csv": b"a,b\n",
        "plain/blank.csv": b"\n\n",
        "plain/long.csv": make_edge_case_csv(3) + b"1,2,3,4\n",
        "plain/open.csv": make_edge_case_csv(4) + b'"1\n',
        "plain/latin.csv": b"a\n\xe9\n",
        "plain/typed 1+.parquet": as_parquet(["a", "b.b", "c", "d", "e"], typed_rows),
        "plain/swapped.parquet": as_parquet(
            ["b.b", "a", "Unnamed: 0", "e", "d"], typed_rows
        ),
        "plain/cut.parquet": as_parquet("abcde", typed_rows)[:-9],
        "plain/awkward.parquet": make_edge_case_parquet(),
        "plain/damaged_page.parquet": make_edge_case_parquet(damaged=True),
        "plain/no bytes+%20é.csv": b"",
        "plain/whole.json": b'[{"a": 1}]',
        "plain/notes.txt": b"Nothing to read.",
    }
    folder = write_files(tmp_path, files)
    split_result = collect_outcomes_and_cells(
        FolderDelivery(spark, folder, split_above_bytes=0, piece_bytes=4000)
    )
    assert ("plain/damaged_page.parquet", "unreadable", 0) in split_result[0]
    assert ("plain/awkward.parquet", 12, "decimal", "3", True) in split_result[1]
    assert split_result == collect_outcomes_and_cells(FolderDelivery(spark, folder))
    assert split_result == collect_outcomes_and_cells(make_table_delivery(spark, files))


@pytest.mark.parametrize("split_above_bytes", [0, 10**6])
def test_only_staged_files_count_as_duplicates_at_any_size(
    spark, tmp_path, split_above_bytes
):
    content = b"a\n" + b"row\n" * 300
    prefix = "business/product_list"
    files = {
        f"{prefix}{name}": content
        for name in ("1.csv", "2.csv", "0.bak", "3.CSV", "4.json", "5.json")
    }
    folder = write_files(tmp_path, files | {f"{prefix}6.csv": content[:-1] + b"!"})
    duplicates_df = repeated_files(
        FolderDelivery(spark, folder, split_above_bytes, 500), FEEDS.values()
    )
    assert to_multiset(duplicates_df) == to_multiset(
        [(prefix, f"{prefix}2.csv", f"{prefix}1.csv", 300)]
    )


def test_every_unreadable_file_is_reported(spark, caplog):
    corrupt_files = {f"{i}.json": b"[{" for i in range(25)}
    assert (
        read_format(make_table_delivery(spark, corrupt_files), "json").skipped.count()
        == 25
    )
    assert all(f"unreadable file {name}" in caplog.text for name in corrupt_files)


def test_oversized_record_makes_split_file_unreadable(spark, tmp_path):
    folder = write_files(
        tmp_path, {"x.csv": b'a\n"stray\n' + b"row\n" * 500 + b'12"\n'}
    )
    limits = {"split_above_bytes": 0, "piece_bytes": 500, "max_record_bytes": 1000}
    blocks_df = decode_files(FolderDelivery(spark, folder, **limits).files())
    assert to_multiset(blocks_df.select("status", "file_rows")) == to_multiset(
        [("unreadable", 0)]
    )


def test_feed_filter_is_pushed_down_to_file_scan(spark, sample_dir):
    files_df = Archive(spark, sample_dir).delivery().files("business/product_list*")
    assert "StringStartsWith(file_path" in get_final_plan(
        decode_files(files_df).select("status")
    )
