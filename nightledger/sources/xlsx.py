"""Read cell values from an .xlsx file (ECMA-376) on executors, using only the standard library."""

from __future__ import annotations

import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from io import BytesIO
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# Row number, cell text starting at column A, per-cell numeric flags, and the first cell parsed
# as a datetime where possible.
SheetRow = tuple[int, list[str | None], list[bool], datetime | None]

# Epochs of the two date systems that a workbook can declare.
_SYSTEM_1900 = datetime(1899, 12, 30)
_SYSTEM_1904 = datetime(1904, 1, 1)

# Exceptions raised while parsing a truncated, encrypted or otherwise corrupt file.
_CORRUPTION_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-F]{2})_")


class UnreadableWorkbookError(ValueError):
    """Raised when the bytes cannot be parsed as a complete workbook."""


def _iter_elements(package: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with package.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(holder: Element) -> str:
    text_nodes = (*holder.iterfind("{*}t"), *holder.iterfind("{*}r/{*}t"))
    text = "".join(node.text or "" for node in text_nodes)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    if (inline := cell.find("{*}is")) is not None:
        return _extract_text(inline)
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _column_number(address: str) -> int:
    letters = address.rstrip("0123456789")[:3]
    return reduce(lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0)


def _parse_datetime(value: str, kind: str, epoch: datetime) -> datetime | None:
    """Parse a serial date (rounded to milliseconds) or an ISO date cell as a naive datetime."""
    try:
        if kind == "n":
            return epoch + timedelta(milliseconds=round(float(value) * 86_400_000))
        return (
            datetime.fromisoformat(value).replace(tzinfo=None) if kind == "d" else None
        )
    except (ValueError, OverflowError):
        return None


def _iter_rows(
    package: ZipFile, part: str, shared_strings: list[str], epoch: datetime
) -> Iterator[SheetRow]:
    """Yield a sheet's rows. A row or cell without an ``r`` reference follows the previous one."""
    row_no = 0
    for row in _iter_elements(package, part, "row"):
        row_no, column, values, cell_types = int(row.get("r", row_no + 1)), 0, {}, {}
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if value := _parse_cell_value(cell, shared_strings):
                values[column], cell_types[column] = value, cell.get("t", "n")
        columns = range(1, max(values, default=0) + 1)
        timestamp = (
            _parse_datetime(values[1], cell_types[1], epoch) if 1 in values else None
        )
        yield row_no, [values.get(n) for n in columns], [
            cell_types.get(n) == "n" for n in columns
        ], timestamp


def read_sheets(
    content: bytes, sheet_name: str | None = None
) -> dict[str, list[SheetRow]]:
    """Read all sheets, or only ``sheet_name``, into memory. The format limits a sheet's size."""
    try:
        with ZipFile(BytesIO(content)) as package:
            parts, shared_strings, sheets = {}, [], {}
            for rel in _iter_elements(
                package, "xl/_rels/workbook.xml.rels", "Relationship"
            ):
                part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[
                    1:
                ]
                parts[rel.attrib["Id"]] = part
                if rel.attrib["Type"].endswith("/sharedStrings"):
                    shared_strings = [
                        _extract_text(entry)
                        for entry in _iter_elements(package, part, "si")
                    ]
            workbook = fromstring(package.read("xl/workbook.xml"))
            date1904_flags = {
                props.get("date1904") for props in workbook.iterfind("{*}workbookPr")
            }
            epoch = _SYSTEM_1904 if date1904_flags & {"1", "true"} else _SYSTEM_1900
            for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
                attrs = {
                    name.rpartition("}")[2]: value for name, value in sheet.items()
                }
                if sheet_name in (None, attrs["name"]):
                    rows = _iter_rows(
                        package, parts[attrs["id"]], shared_strings, epoch
                    )
                    sheets[attrs["name"]] = list(rows)
            return sheets
    except _CORRUPTION_ERRORS as error:
        raise UnreadableWorkbookError(str(error)) from error
