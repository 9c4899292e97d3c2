"""Parse the bytes of an export file into headers and cells inside a Spark task.

This is the only module that processes rows in Python. It is independent of feeds and column
types: `blocks` invokes it, and all downstream processing uses Spark expressions.
"""

import codecs
import csv
import datetime
import decimal
import functools
import io
import itertools
import json
import math
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from html import unescape
from html.parser import HTMLParser
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq

BLOCK_ROWS = 4096
CELLS_TYPE = "array<array<struct<value string, is_number boolean>>>"
BLOCK_COLUMNS = (
    "problem string, file_rows bigint, first_row bigint, block_rows bigint,"
    f" headers array<string>, cells {CELLS_TYPE}"
)

# Formats without a native null, and the strings that are treated as null in them.
FORMATS_WITHOUT_NULL = ("csv", "html", "xlsx")
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches CSV content in which every quoted field ends with its closing quote.
_VALID_CSV_QUOTING = re.compile(
    rb'(?:[^"]++|(?<![^,\r\n])"(?:[^"]++|"")*+"(?![^,\r\n])|(?<=[^,\r\n])")*+'
)

# In plain HTML, every `<` opens a tag and the next `>` closes it. There are no comments, no
# entities in attributes, and no markup inside raw text elements.
_ATTRIBUTES = r"""(?:[ \t\r\n]++[\w:-]++(?:=(?:"[^"<>&]*+"|'[^'<>&]*+'|[\w-]++))?)*+"""
_RAW_TEXT_TAGS = (
    "script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext"
)
_PLAIN_HTML = re.compile(
    rf"""(?:[^<&]*+<!doctype[^<>]*+>)? [^<&]*+
    (?:(?: </[a-z][a-z0-9]*+>
         | <(?!{_RAW_TEXT_TAGS})[a-z][a-z0-9]*+{_ATTRIBUTES}[ ]*+>
         | <(?:br|col|link|meta){_ATTRIBUTES}[ ]*+/>
         | <title>[^<&]*+</title>
         | <style{_ATTRIBUTES}>[^<&]*+</style>
    )[^<]*+)*+""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_TAG_AND_TEXT = re.compile(r"<([^!>][^>]*+)>([^<]*+)")
_ATTRIBUTE_NAME_AND_VALUE = re.compile(r"""([\w:-]+)(?:=("[^"]*"|'[^']*'|[\w-]+))?""")

# A batch of consecutive rows from a file: (row count, cells in column-major order).
Block = tuple[int, Sequence[Sequence]]
DecodedFile = tuple[Sequence, Iterable[Block]]


def _rows_to_blocks(rows: Iterable[Sequence], width: int) -> Iterator[Block]:
    """Batch rows into blocks of `width` columns, padding short rows with nulls."""
    rows = iter(rows)
    while batch := list(itertools.islice(rows, BLOCK_ROWS)):
        columns = list(itertools.zip_longest(*batch))[:width]
        yield len(batch), columns + [[None] * len(batch)] * (width - len(columns))


def _decode_csv(content: bytes) -> DecodedFile:
    csv.field_size_limit(2**31 - 1)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    records = filter(None, csv.reader(lines, strict=True))
    headers = next(records, None)
    if headers is None:
        raise ValueError("there is no header")
    if columns := _regular_csv_columns(content, len(headers)):
        return headers, _columns_to_blocks(columns, len(columns[0]))

    def validate_record(record: list[str]) -> list[str]:
        if len(record) > len(headers):
            raise ValueError("a record is longer than the header")
        return record

    return headers, _rows_to_blocks(map(validate_record, records), len(headers))


def _regular_csv_columns(content: bytes, width: int) -> list[pa.Array] | None:
    """Parse CSV with the much faster Arrow reader; return None for bad quoting or ragged rows."""
    if not _VALID_CSV_QUOTING.fullmatch(content.removeprefix(codecs.BOM_UTF8)):
        return None
    schema = dict.fromkeys(map(str, range(width)), pa.string())
    block_size = min(len(content) + 1, 2**31 - 1)
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(content),
            arrow_csv.ReadOptions(
                use_threads=False, block_size=block_size, column_names=[*schema]
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(column_types=schema),
        )
    except pa.ArrowInvalid:
        return None
    return [column.combine_chunks()[1:] for column in table.columns]


def _columns_to_blocks(columns: Sequence[Sequence], rows: int) -> Iterator[Block]:
    """Slice columns into blocks of at most `BLOCK_ROWS` rows."""
    for start in range(0, rows, BLOCK_ROWS):
        stop = min(rows, start + BLOCK_ROWS)
        yield stop - start, [column[start:stop] for column in columns]


def decode_row_groups(
    source: io.IOBase | pa.NativeFile, row_groups: range | None = None
) -> DecodedFile:
    """Decode the given row groups of a Parquet file, or all row groups by default."""
    file = pq.ParquetFile(source)
    batches = file.iter_batches(BLOCK_ROWS, row_groups, use_threads=False)
    return file.schema_arrow.names, (
        (batch.num_rows, batch.columns) for batch in batches
    )


def _decode_parquet(content: bytes) -> DecodedFile:
    return decode_row_groups(pa.BufferReader(content))


def _decode_pickle(content: bytes) -> DecodedFile:
    pandas_df = pd.read_pickle(io.BytesIO(content))
    if not isinstance(pandas_df, pd.DataFrame):
        raise ValueError("the pickled object is not a data frame")
    columns = [
        pa.array(column.to_numpy()) if _has_primitive_dtype(column) else column.tolist()
        for _, column in pandas_df.items()
    ]
    return list(pandas_df.columns), _columns_to_blocks(columns, len(pandas_df))


def _has_primitive_dtype(column: pd.Series) -> bool:
    """Check for a NumPy boolean, integer, float or naive datetime dtype of at most eight bytes."""
    dtype = column.dtype
    return isinstance(dtype, np.dtype) and dtype.kind in "biufM" and dtype.itemsize <= 8


def _deduplicate_keys(members: list[tuple[str, object]]) -> dict:
    deduplicated = {}
    for key, value in members:
        deduplicated.setdefault(key, value)
    return deduplicated


def _decode_json(content: bytes) -> DecodedFile:
    document = json.loads(
        content.decode("utf-8-sig"), object_pairs_hook=_deduplicate_keys
    )
    members = list(document.values()) if isinstance(document, dict) else document
    if not isinstance(members, list) or not all(
        isinstance(member, dict) for member in members
    ):
        raise ValueError("the document holds neither records nor columns")
    inner_keys = list(dict.fromkeys(itertools.chain.from_iterable(members)))
    if isinstance(document, dict):
        columns = [list(map(column.get, inner_keys)) for column in members]
        return list(document), _columns_to_blocks(columns, len(inner_keys))
    columns = [[record.get(header) for record in members] for header in inner_keys]
    return inner_keys, _columns_to_blocks(columns, len(members))


class _FirstTableParser(HTMLParser):
    """Extract the cells of the first table in an HTML document, allowing omitted end tags.

    Each row maps column indexes to cells, and each cell is a list of text fragments. A cell with
    a rowspan or colspan is repeated at every position it covers.
    """

    # The HTML standard clamps colspan to this value.
    _MAX_COLSPAN = 1000
    _ROW_GROUPS = ("thead", "tbody", "tfoot")

    def __init__(self):
        super().__init__()
        self.rows: list[dict[int, list[str]]] = []
        self.found = False
        self._depth = 0
        self._cell: list[str] | None = None
        self._column = 0
        self._spanned_until: dict[int, float] = {}

    def read(self, document: str) -> None:
        """Parse a complete document, using a much faster regex tokenizer for plain HTML."""
        if not _PLAIN_HTML.fullmatch(document):
            self.feed(document)
            self.close()
            return
        get_handler = functools.lru_cache(self._handler_of)
        for match in _TAG_AND_TEXT.finditer(document):
            tag, text = match.groups()
            get_handler(tag)()
            if text:
                self.handle_data(unescape(text))

    def _handler_of(self, tag: str) -> Callable[[], None]:
        """Build the parser callback for a plain HTML tag, given without its angle brackets."""
        (name, _), *attributes = _ATTRIBUTE_NAME_AND_VALUE.findall(tag.lower())
        if tag.startswith("/"):
            return functools.partial(self.handle_endtag, name)
        unquoted = [
            (key, text[1:-1] if text[:1] in "'\"" else text) for key, text in attributes
        ]
        return functools.partial(self.handle_starttag, name, unquoted)

    def handle_starttag(self, tag, attrs):
        if self._depth == 1 and tag in ("td", "th"):
            self._start_cell(attrs)
        elif self._depth == 1 and tag == "tr":
            self._start_row()
        elif tag == "table" and (self._depth or not self.found):
            self.found = True
            self._depth += 1
        elif tag == "br":
            self.handle_data(" ")
        elif self._depth == 1 and tag in self._ROW_GROUPS:
            self._spanned_until = {}

    def handle_endtag(self, tag):
        if self._depth == 1 and tag in ("td", "th", "tr", "table"):
            self._cell = None
        elif self._depth == 1 and tag in self._ROW_GROUPS:
            self._spanned_until = {}
        if self._depth and tag == "table":
            self._depth -= 1

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def _start_row(self) -> None:
        spans = self._spanned_until.items()
        self._spanned_until = {
            column: end for column, end in spans if end > len(self.rows)
        }
        self.rows.append(
            {column: self.rows[-1][column] for column in self._spanned_until}
        )
        self._cell, self._column = None, 0

    def _start_cell(self, attrs: list[tuple[str, str | None]]) -> None:
        if not self.rows:
            self._start_row()
        row, self._cell = self.rows[-1], []
        while self._column in row:
            self._column += 1
        if not attrs:
            row[self._column] = self._cell
            return
        attributes = dict(attrs)
        rowspan = self._span(attributes.get("rowspan")) or math.inf
        colspan = min(self._span(attributes.get("colspan")) or 1, self._MAX_COLSPAN)
        for column in range(self._column, self._column + colspan):
            if row.setdefault(column, self._cell) is self._cell and rowspan > 1:
                self._spanned_until[column] = len(self.rows) - 1 + rowspan

    @staticmethod
    def _span(attribute: str | None) -> int:
        match = attribute and re.match(r"\s*\+?([0-9]{1,18})", attribute)
        return int(match[1]) if match else 1


def _decode_html(content: bytes) -> DecodedFile:
    parser = _FirstTableParser()
    parser.read(content.decode("utf-8-sig"))
    if not parser.found:
        raise ValueError("the document has no table")
    header_row, *rows = parser.rows or [{}]
    positions = range(max(header_row, default=-1) + 1)
    headers = _normalize_cell_text(header_row.get(i, ()) for i in positions).to_pylist()
    return headers, (
        (
            size,
            [_normalize_cell_text(row.get(i, ()) for row in block) for i in positions],
        )
        for size, (block,) in _columns_to_blocks([rows], len(rows))
    )


def _normalize_cell_text(cells: Iterable[Sequence[str]]) -> pa.Array:
    """Concatenate each cell's text fragments, then trim and collapse ASCII whitespace."""
    texts = pc.ascii_trim_whitespace(pa.array(list(map("".join, cells)), pa.string()))
    return pc.binary_join(pc.ascii_split_whitespace(texts), " ")


class _Workbook:
    """Reader for the cell values in the first sheet of an Office Open XML workbook."""

    # IDs of the built-in number formats that represent dates.
    _DATE_FORMAT_IDS = ("14", "15", "16", "17", "22")

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        self._book = self._part("workbook.xml")
        self._shared = [self._text(item) for item in self._part("sharedStrings.xml")]
        self._date_styles = set(self._styles_of_dates())
        uses_1904_epoch = any(
            entry.get("date1904") in ("1", "true") for entry in self._book
        )
        self._day_zero = datetime.datetime(
            *(1904, 1, 1) if uses_1904_epoch else (1899, 12, 30)
        )

    def rows(self) -> Iterator[list]:
        """Yield the rows, with omitted rows and cells filled in."""
        prev_row_number = 0
        for _, row in ElementTree.iterparse(self._open_first_sheet()):
            if not row.tag.endswith("}row"):
                continue
            row_number = int(row.get("r", prev_row_number + 1))
            yield from [[]] * (row_number - prev_row_number - 1)
            prev_row_number, column, values = row_number, 0, {}
            for cell in row.iterfind("{*}c"):
                column = self._column_number(cell.get("r", "")) or column + 1
                values[column] = self._value(cell)
            yield [
                values.get(position + 1) for position in range(max(values, default=0))
            ]
            row.clear()

    def _part(self, name: str) -> ElementTree.Element:
        exists = f"xl/{name}" in self._zip.namelist()
        return ElementTree.fromstring(
            self._zip.read(f"xl/{name}") if exists else "<absent/>"
        )

    def _open_first_sheet(self) -> io.IOBase:
        sheet = self._book.find("{*}sheets/{*}sheet")
        if sheet is None:
            raise ValueError("the workbook has no sheet")
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in self._part("_rels/workbook.xml.rels")
        }
        return self._zip.open(
            posixpath.normpath(posixpath.join("/xl", targets[rel_id]))[1:]
        )

    def _styles_of_dates(self) -> Iterator[str]:
        styles = self._part("styles.xml")
        codes = {
            f.get("numFmtId"): f.get("formatCode")
            for f in styles.iterfind("{*}numFmts/*")
        }
        for style_index, style in enumerate(styles.iterfind("{*}cellXfs/*")):
            format_id = style.get("numFmtId")
            placeholders = re.sub(
                r'".*?"|\[.*?]|\\.', "", codes.get(format_id, "")
            ).lower()
            if (
                format_id in self._DATE_FORMAT_IDS
                or "d" in placeholders
                or "y" in placeholders
            ):
                yield str(style_index)

    def _value(self, cell: ElementTree.Element) -> object:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.iterfind("{*}is")))
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared[int(raw_value)]
        if cell_type == "n" and cell.get("s") in self._date_styles:
            return self._day_zero + datetime.timedelta(
                seconds=round(float(raw_value) * 86_400)
            )
        return float(raw_value) if cell_type in ("n", "b") else raw_value

    @staticmethod
    def _text(element: ElementTree.Element) -> str:
        runs = [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
        return "".join(run.text or "" for run in runs)

    @staticmethod
    def _column_number(address: str) -> int:
        letters = reversed(address.rstrip("0123456789"))
        return sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(letters)
        )


def _decode_xlsx(content: bytes) -> DecodedFile:
    rows = _Workbook(content).rows()
    headers = next(rows, [])
    return headers, _rows_to_blocks(rows, len(headers))


DECODERS = {
    "csv": _decode_csv,
    "html": _decode_html,
    "json": _decode_json,
    "parquet": _decode_parquet,
    "pickle": _decode_pickle,
    "xlsx": _decode_xlsx,
}


def _encode_cell(value: object) -> tuple[str | None, bool]:
    """Encode a value as a `(text, is_number)` pair without losing numeric precision."""
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, int) or (isinstance(value, float) and value.is_integer()):
        return str(int(value)), True
    if pd.isna(value) is True:
        return None, False
    if isinstance(value, datetime.datetime):
        return f"{value.date()} {value:%H:%M:%S}", False
    if isinstance(value, decimal.Decimal):
        return str(int(value) if value == value.to_integral_value() else value), True
    return str(value), isinstance(value, float)


def _encode_column(column: Sequence) -> tuple[pa.Array, pa.Array]:
    """Vectorized `_encode_cell`. Only mixed and uncommon types fall back to per-value encoding."""
    array = column if isinstance(column, pa.Array) else _try_convert_to_arrow(column)
    arrow_type = pa.null() if array is None else array.type
    if pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type):
        return array.cast(pa.string()), pa.repeat(False, len(array))
    if pa.types.is_timestamp(arrow_type) and arrow_type.tz is None:
        seconds = pc.floor_temporal(array, unit="second").cast(pa.timestamp("s"))
        return seconds.cast(pa.string()), pa.repeat(False, len(array))
    if pa.types.is_boolean(arrow_type) or pa.types.is_integer(arrow_type):
        integers = array.cast(pa.int8()) if pa.types.is_boolean(arrow_type) else array
        return integers.cast(pa.string()), pa.repeat(True, len(array))
    if pa.types.is_floating(arrow_type):
        return _format_floats(array.cast(pa.float64())), pa.repeat(True, len(array))
    cells = [
        _encode_cell(value)
        for value in (column if array is None else array.to_pylist())
    ]
    texts, is_number = zip(*cells, strict=True) if cells else ((), ())
    return pa.array(texts, pa.string()), pa.array(is_number, pa.bool_())


def _try_convert_to_arrow(values: Sequence) -> pa.Array | None:
    """Losslessly convert all-string or all-numeric values to Arrow; otherwise return None."""
    value_types = set(map(type, values)) - {type(None)}
    for allowed, dtype in (
        ({str}, pa.string()),
        ({int}, pa.int64()),
        ({int, float}, pa.float64()),
    ):
        if value_types <= allowed:
            try:
                return pa.array(values, dtype)
            except (OverflowError, pa.ArrowInvalid):
                break
    return None


def _format_floats(numbers: pa.Array) -> pa.Array:
    # Adding zero normalizes -0.0 to 0.0.
    numbers = pc.if_else(pc.is_nan(numbers), None, pc.add(numbers, 0.0))
    text = numbers.cast(pa.string())
    # Arrow and `_encode_cell` differ in when they use scientific notation.
    is_extreme = pc.match_substring_regex(text, r"e|^-?0\.0000").fill_null(False)
    formatted = [
        _encode_cell(number)[0] for number in numbers.filter(is_extreme).to_pylist()
    ]
    return (
        pc.replace_with_mask(text, is_extreme, pa.array(formatted))
        if formatted
        else text
    )


def _pack_cells(columns: Sequence[Sequence], file_format: str) -> pa.ListArray:
    """Pack a block's cells into one nested Arrow value: a list of columns, each a list of cells."""
    values, is_number = map(
        pa.concat_arrays, zip(*map(_encode_column, [[], *columns]), strict=True)
    )
    if file_format in FORMATS_WITHOUT_NULL:
        values = pc.if_else(pc.is_in(values, pa.array(MISSING_TOKENS)), None, values)
    cells = pa.StructArray.from_arrays([values, is_number], ["value", "is_number"])
    offsets = list(itertools.accumulate(map(len, columns), initial=0))
    return pa.ListArray.from_arrays(
        [0, len(columns)], pa.ListArray.from_arrays(offsets, cells)
    )


def iter_blocks(
    file_format: str, read_fn: Callable[[], DecodedFile] | None
) -> Iterator[dict[str, pa.Array]]:
    """Yield at least one block. Decoding finishes first, so a corrupt file yields no data rows."""
    headers, blocks, error_message = [], [], None
    if read_fn is not None:
        try:
            names, decoded = read_fn()
            blocks = [
                (size, _pack_cells(columns, file_format))
                for size, columns in decoded
                if size
            ]
            headers = pa.array(
                [_encode_cell(name)[0] or "" for name in names], pa.string()
            )
        except (MemoryError, ConnectionError):
            raise
        except Exception as error:
            # Corrupt input can raise almost any exception type, depending on the format.
            blocks, error_message = [], f"{type(error).__name__}: {error}"
    file_rows = sum(size for size, _ in blocks)
    first_row = 0
    for size, cells in blocks or [(0, _pack_cells([[]] * len(headers), file_format))]:
        yield {
            "problem": pa.array([error_message], pa.string()),
            "file_rows": pa.array([file_rows], pa.int64()),
            "first_row": pa.array([first_row], pa.int64()),
            "block_rows": pa.array([size], pa.int64()),
            "headers": pa.array([headers], pa.list_(pa.string())),
            "cells": cells,
        }
        first_row += size


def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each file's `file_bytes` into blocks, passing the other columns through."""
    for batch in batches:
        metadata = batch.drop_columns("file_bytes")
        for index, file_format in enumerate(batch["file_format"].to_pylist()):
            file = dict(
                zip(
                    metadata.column_names, metadata.slice(index, 1).columns, strict=True
                )
            )
            content = batch["file_bytes"][index].as_py()
            read_fn = (
                None
                if content is None
                else functools.partial(DECODERS[file_format], content)
            )
            for block in iter_blocks(file_format, read_fn):
                yield pa.record_batch({**file, **block})
