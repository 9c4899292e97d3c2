"""Serialize small tables to bytes in each of the six export formats."""

import csv
import html
import io
import json
import pickle
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from starloom.sources.delivery import FILE_SCHEMA, TableDelivery
from tests.support.frames import DELIVERY_DAY, create_df

Rows = Sequence[Sequence]

_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_LINK_NAMESPACE = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def as_csv(headers: Sequence[str], rows: Rows) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([headers, *rows])
    return buffer.getvalue().encode()


def as_html(headers: Sequence[str], rows: Rows) -> bytes:
    def render_row(cells: Sequence) -> str:
        texts = ("" if cell is None else html.escape(str(cell)) for cell in cells)
        return "<tr>" + "".join(f"<td>{text}</td>" for text in texts) + "</tr>"

    return f"<table>{''.join(map(render_row, [headers, *rows]))}</table>".encode()


def as_json(headers: Sequence[str], rows: Rows) -> bytes:
    return json.dumps([dict(zip(headers, row, strict=True)) for row in rows]).encode()


def as_parquet(headers: Sequence[str], rows: Rows) -> bytes:
    columns = [pa.array([row[i] for row in rows]) for i in range(len(headers))]
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns, names=list(headers)), buffer, row_group_size=50)
    return buffer.getvalue()


def as_pickle(headers: Sequence[str], rows: Rows) -> bytes:
    return pickle.dumps(pd.DataFrame(list(rows), columns=list(headers)))


def build_workbook(
    sheet_rows: str, shared_strings: str = "", styles: str = ""
) -> bytes:
    """Build an XLSX workbook from row XML, storing the first sheet as `sheet2.xml`."""
    sheets = '<sheet name="Data" r:id="second"/><sheet name="Notes" r:id="first"/>'
    relationships = (
        '<Relationship Id="first" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="second" Target="worksheets/sheet2.xml"/>'
    )
    note_row = '<row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row>'
    sheet_template = (
        f"<worksheet {_SHEET_NAMESPACE}><sheetData>{{}}</sheetData></worksheet>"
    )
    parts = {
        "workbook.xml": f"<workbook {_SHEET_NAMESPACE} {_LINK_NAMESPACE}><sheets>{sheets}"
        "</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "sharedStrings.xml": f"<sst {_SHEET_NAMESPACE}>{shared_strings}</sst>",
        "styles.xml": f"<styleSheet {_SHEET_NAMESPACE}>{styles}</styleSheet>",
        "worksheets/sheet1.xml": sheet_template.format(note_row),
        "worksheets/sheet2.xml": sheet_template.format(sheet_rows),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as workbook:
        for name, text in parts.items():
            workbook.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def as_xlsx(headers: Sequence[str], rows: Rows) -> bytes:
    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        return "" if pd.isna(value) else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return build_workbook(
        "".join(
            render_row(row_number, row)
            for row_number, row in enumerate([headers, *rows], 1)
        )
    )


WRITERS = {
    "csv": as_csv,
    "html": as_html,
    "json": as_json,
    "parquet": as_parquet,
    "pkl": as_pickle,
    "xlsx": as_xlsx,
}


def make_table_delivery(
    spark: SparkSession, files: Mapping[str, bytes]
) -> TableDelivery:
    rows = [(path, DELIVERY_DAY, content) for path, content in files.items()]
    return TableDelivery(create_df(spark, FILE_SCHEMA, rows))


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
