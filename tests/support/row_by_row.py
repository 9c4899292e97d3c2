"""Row-by-row reference implementation of staging and loading, used to verify the Spark jobs.

The parsers deliberately differ from the library's and only handle files with a standard layout.
"""

import datetime
import html
import io
import json
import math
import pickle
import re
import zipfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq

from starloom.sources.decoders import MISSING_TOKENS
from starloom.sources.feeds import FEEDS, Feed
from starloom.warehouse.schema import TABLES

Grid = list[list]


def _parse_csv(content: bytes) -> Grid:
    pandas_df = pd.read_csv(
        io.BytesIO(content), header=None, dtype=str, keep_default_na=False
    )
    return pandas_df.to_numpy().tolist()


def _parse_html(content: bytes) -> Grid:
    table = re.findall("<table.*?</table>", content.decode(), re.DOTALL)[0]
    rows = (
        re.findall("<t[dh]>(.*?)</t[dh]>", row, re.DOTALL)
        for row in table.split("<tr>")[1:]
    )
    return [
        [" ".join(re.findall(r"\S+", html.unescape(c), re.ASCII)) for c in row]
        for row in rows
    ]


def _parse_json(content: bytes) -> Grid:
    document = json.loads(content)
    if isinstance(document, list):
        headers = list({header: None for record in document for header in record})
        return [
            headers,
            *([record.get(header) for header in headers] for record in document),
        ]
    index_labels = {label: None for column in document.values() for label in column}
    rows = (
        [column.get(label) for column in document.values()] for label in index_labels
    )
    return [list(document), *rows]


def _pandas_to_grid(pandas_df: pd.DataFrame) -> Grid:
    return [list(pandas_df.columns), *pandas_df.astype(object).to_numpy().tolist()]


def _parse_xlsx(content: bytes) -> Grid:
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_in_part(pattern: str, part: str) -> list:
        return re.findall(pattern, workbook.read(f"xl/{part}").decode(), re.DOTALL)

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", markup))

    rel_id = find_in_part('r:id="(.*?)"', "workbook.xml")[0]
    sheet = find_in_part(f'Id="{rel_id}".*?Target="(.*?)"', "_rels/workbook.xml.rels")[
        0
    ]
    shared_strings = list(
        map(extract_text, find_in_part("<si>(.*?)</si>", "sharedStrings.xml"))
    )
    grid = [[None] * 26 for _ in range(int(find_in_part(r'<row r="(\d+)"', sheet)[-1]))]
    for column, row, cell_type, markup in find_in_part(
        r'<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>', sheet
    ):
        parse = {
            "": float,
            ' t="s"': lambda i: shared_strings[int(i)],
            ' t="inlineStr"': str,
        }[cell_type]
        grid[int(row) - 1][ord(column) - ord("A")] = parse(extract_text(markup))
    return grid


_PARSERS = {
    "csv": _parse_csv,
    "html": _parse_html,
    "json": _parse_json,
    "parquet": lambda content: _pandas_to_grid(pd.read_parquet(io.BytesIO(content))),
    "pickle": lambda content: _pandas_to_grid(pickle.loads(content)),
    "xlsx": _parse_xlsx,
}


class RawFile:
    """A source file with its feed, format, status, named headers and rows (null cells omitted)."""

    def __init__(self, path: str, content: bytes):
        extension = path.rpartition(".")[2].replace("pkl", "pickle")
        self.path, self.content = path, content
        self.feed = next(
            (f for f in FEEDS.values() if path.startswith(f.pattern[:-1])), None
        )
        self.format = extension if extension in _PARSERS else None
        self.status = "unsupported"
        self.headers = []
        self.rows = []
        if self.format == "csv" and path.startswith("marketing/campaign_data"):
            content = content.replace(b"\t", b",")
        if self.format:
            self._parse(content)

    def _parse(self, content: bytes) -> None:
        try:
            headers, *rows = _PARSERS[self.format](content)
        except (ValueError, zipfile.BadZipFile):
            self.status = "unreadable"
            return
        self.status = "ok"
        self.headers = [
            name for name in headers if name and not name.startswith("Unnamed")
        ]
        null_tokens = MISSING_TOKENS if self.format in ("csv", "html", "xlsx") else ()
        for row in rows:
            cells = {name: row[headers.index(name)] for name in self.headers}
            self.rows.append(
                {
                    k: v
                    for k, v in cells.items()
                    if not pd.isna(v) and v not in null_tokens
                }
            )


def read_raw_files(data_dir: str) -> list[RawFile]:
    table = pq.read_table(f"{data_dir}/feed_files.parquet").sort_by("file_path")
    return [
        RawFile(file["file_path"], file["file_bytes"]) for file in table.to_pylist()
    ]


def read_archived_rows(data_dir: str) -> dict[str, list[dict]]:
    empty_feeds = {"merchant_data": [], "staff_data": []}
    sort_keys = [("source_file", "ascending"), ("source_row", "ascending")]
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in FEEDS - empty_feeds.keys()
    }
    return {
        name: table.sort_by(sort_keys).to_pylist() for name, table in tables.items()
    } | empty_feeds


def _extract_digits(text: str) -> str:
    return "".join(character for character in text if character in "0123456789")


def _to_long(value: object) -> int | None:
    if isinstance(value, str):
        value = _extract_digits(value) or None
    return None if value is None or int(value) >= 2**63 else int(value)


def _to_staged_value(feed: Feed, column: str, cell: object) -> object:
    if cell is None or column == "quantity":
        return _to_long(cell)
    if column in ("price", "availed", "delay_minutes"):
        if isinstance(cell, str) and not _extract_digits(cell):
            return None
        return float(cell) if column == "price" else int(float(cell))
    if not isinstance(cell, str):
        return str(int(cell))
    return (
        _extract_digits(cell)
        if (feed.name, column) == ("order_data", "estimated_arrival")
        else cell
    )


def build_staged_rows(files: list[RawFile]) -> dict[str, list[dict]]:
    staged = defaultdict(list)
    for file in files:
        for row_index, cells in enumerate(file.rows if file.feed else []):
            row = {"source_file": file.path, "source_row": row_index}
            for column in file.feed.columns:
                cell = cells.get(column.header or column.name)
                row[column.name] = _to_staged_value(file.feed, column.name, cell)
            staged[file.feed.name].append(row)
    return staged


def _parse_timestamp(text: str | None) -> datetime.datetime | None:
    for date_format in ("%Y-%m-%d", "%m/%d/%Y"):
        for timestamp_format in (
            date_format,
            f"{date_format} %H:%M:%S",
            f"{date_format}T%H:%M:%S",
        ):
            try:
                timestamp = datetime.datetime.strptime(
                    (text or "").strip(" "), timestamp_format
                )
            except ValueError:
                continue
            if timestamp.strftime(timestamp_format) == text.strip(" "):
                return timestamp
    return None


class RejectedRowError(Exception):
    """Raised when a row violates a type or key constraint of its target table."""


def _to_decimal(number: object, limit: int) -> Decimal | None:
    if number is None or math.isnan(float(number)):
        return None
    if abs(Decimal(str(number))) >= limit - Decimal("0.005"):
        raise RejectedRowError
    return Decimal(str(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)


class ReferenceWarehouse:
    """In-memory warehouse storing each table as a dict of rows by natural or surrogate key."""

    def __init__(self):
        self.tables = {spec.name: {} for spec in TABLES}

    def load(self, feeds: dict[str, list[dict]]) -> Counter:
        """Load one delivery and return the number of rejected rows per table."""
        details_by_user = defaultdict(dict)
        for row in feeds["user_credit_card"] + feeds["user_job"]:
            details_by_user[row["user_id"]] |= row
        delays = {
            row["order_id"]: row["delay_minutes"] for row in feeds["order_delays"]
        }
        prices = defaultdict(list)
        for row in feeds["line_item_data_prices"]:
            prices[row["order_id"]].append(row)
        users = feeds["user_data"]
        orders = feeds["order_with_merchant_data"]
        line_items = feeds["line_item_data_products"]
        inputs = {
            "dim_product": feeds["product_list"],
            "dim_customer": [details_by_user[row["user_id"]] | row for row in users],
            "dim_merchant": feeds["merchant_data"],
            "dim_staff": feeds["staff_data"],
            "dim_campaign": feeds["campaign_data"],
            "fact_orders": [
                row | {"delay_in_days": delays.get(row["order_id"])} for row in orders
            ],
            "fact_campaign_transactions": feeds["transactional_campaign_data"],
            "fact_line_items": [
                row | price for row in line_items for price in prices[row["order_id"]]
            ],
        }
        rejected_counts = Counter()
        for spec in TABLES:
            table = self.tables[spec.name]
            for raw_row in inputs[spec.name]:
                try:
                    row = self._checked(
                        spec, {name: raw_row.get(name) for name in spec.columns}
                    )
                except RejectedRowError:
                    rejected_counts[spec.name] += 1
                    continue
                if spec.serial:
                    row[spec.serial] = len(table) + 1
                table[row[spec.key or spec.serial]] = row
        return rejected_counts

    def _checked(self, spec, row: dict) -> dict:
        is_orphan = any(
            row[parent.key] is not None
            and row[parent.key] not in self.tables[parent.name]
            for parent in spec.parents
        )
        if is_orphan or (spec.key and row[spec.key] is None):
            raise RejectedRowError
        return {
            name: _cast_value(spec.name, name, value) for name, value in row.items()
        }


def _cast_value(table: str, column: str, value: object) -> object:
    if column == "availed":
        return value != 0
    if value is None:
        return None
    if column == "price":
        return _to_decimal(value, 10**8)
    if column == "discount":
        cleaned = "".join(
            character for character in value if character in "0123456789."
        )
        return (
            _to_decimal(cleaned, 1000)
            if _extract_digits(cleaned) and cleaned.count(".") < 2
            else None
        )
    if column == "quantity":
        if (_to_long(value) or 0) >= 2**31:
            raise RejectedRowError
        return _to_long(value)
    if column in (
        "creation_date",
        "birthdate",
        "transaction_date",
        "estimated_arrival",
    ):
        timestamp = _parse_timestamp(value)
        if timestamp is None and table in ("dim_merchant", "dim_staff"):
            raise RejectedRowError
        return timestamp.date() if timestamp and column == "birthdate" else timestamp
    return value
