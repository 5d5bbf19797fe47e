"""Helpers for building test inputs and comparing results. All people and numbers in the tests are synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.schemas import (
    ARCHIVED_WORKBOOKS,
    BANK_DIMENSIONS,
    BASE_TABLES,
    DROP_ROWS,
)
from nightledger.sources.feeds import TRANSACTION_FEED

TABLES = (
    *BASE_TABLES,
    *(dimension.source for dimension in BANK_DIMENSIONS),
    DROP_ROWS,
    ARCHIVED_WORKBOOKS,
)
HEADER = ";".join(TRANSACTION_FEED.header)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
    "binary": pa.binary(),
}

parse_timestamp = datetime.fromisoformat


def write_table(path, table, rows):
    """Write tuples to a Parquet file, filling missing trailing values with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    records = [dict(zip(table.columns, row)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_location(folder, **rows_by_table):
    """Write all tables to `folder` and return its path. Tables not passed in are written empty."""
    for table in TABLES:
        write_table(
            f"{folder}/{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def make_payment_row(
    trans_id, timestamp, card="c1", amount="10", terminal="T1", result="SUCCESS"
):
    return (
        trans_id,
        parse_timestamp(timestamp),
        Decimal(amount),
        card,
        "PAYMENT",
        result,
        terminal,
    )


def make_client_row(
    client_id, passport="P1", valid_to=None, phone="555", created=None, updated=None
):
    timestamps = (value and parse_timestamp(value) for value in (created, updated))
    return client_id, "Doe", "Jo", None, None, passport, valid_to, phone, *timestamps


def make_text_file_rows(file_name, *lines, arrived="2024-03-02"):
    rows = enumerate([HEADER, *lines], 1)
    return [
        (file_name, None, row_no, line, None, parse_timestamp(arrived))
        for row_no, line in rows
    ]


def make_sheet_rows(
    file_name, sheet_name, *data_rows, arrived="2024-03-02", header=("header",)
):
    rows = enumerate([header, *data_rows], 1)
    return [
        (file_name, sheet_name, row_no, None, row, parse_timestamp(arrived))
        for row_no, row in rows
    ]


def build_sheet_xml(rows):
    """Serialize rows of text and numbers to sheet XML with inline strings, omitting None cells."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no, values):
        cells = (
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip("ABCDEFGH", values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return "".join(render_row(row_no, values) for row_no, values in enumerate(rows, 1))


def build_workbook(sheets, shared_strings_xml="", properties=""):
    """Build an .xlsx file as bytes from each sheet's row XML and the shared strings XML."""
    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_uri = f"{base_uri}/officeDocument/2006/relationships"
    sheet_list_xml = ""
    rels_xml = (
        f'<Relationship Id="s" Type="{rels_uri}/sharedStrings" Target="/xl/s.xml"/>'
    )
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        for n, (name, rows_xml) in enumerate(sheets.items()):
            sheet_list_xml += f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
            rels_xml += f'<Relationship Id="r{n}" Type="{rels_uri}/worksheet" Target="w/{n}.xml"/>'
            worksheet_xml = (
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            package.writestr(f"xl/w/{n}.xml", worksheet_xml)
        body_xml = f"{properties}<sheets>{sheet_list_xml}</sheets>"
        workbook_xml = (
            f'<workbook {main_xmlns} xmlns:r="{rels_uri}">{body_xml}</workbook>'
        )
        package.writestr("xl/workbook.xml", workbook_xml)
        package.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        package.writestr("xl/s.xml", f"<sst {main_xmlns}>{shared_strings_xml}</sst>")
    return buffer.getvalue()


def load_into_duckdb(location):
    """Return a DuckDB connection with each table at `location` loaded under its name."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table.name} AS FROM '{location}/{table.name}.parquet'"
        )
    return connection


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset. Floats are compared to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row) for row in rows
    )


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current = [i]
        for j, char_b in enumerate(b):
            current.append(
                min(
                    previous[j] + (char_a != char_b),
                    previous[j + 1] + 1,
                    current[j] + 1,
                )
            )
        previous = current
    return previous[-1]
