"""Excel workbook source: Python tasks decode the files, and Spark expressions cast the cells."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.sources import xlsx

# Pickle the decoder by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_DECODED_DDL = (
    "sheet_name string, row_no bigint, cells array<string>, is_number array<boolean>, "
    "first_time timestamp_ntz, problem string"
)
_ROWS_PER_BATCH = 10_000
# Excel stores a date as the number of days since this epoch.
_EXCEL_EPOCH = date(1899, 12, 30)


def decode_sheet_rows(files: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Decode each file's ``file_bytes`` into the rows of the named sheet, or of all sheets.

    A file that is unreadable or lacks the sheet never fails the job: it yields one row with
    ``problem`` set to ``unreadable`` or ``no_sheet``. An empty sheet yields one row with a null
    ``row_no``. ``first_time`` is a row's first cell parsed using the workbook's date system.
    """
    metadata_schema = files.drop("file_bytes").schema
    schema = StructType(
        [*metadata_schema.fields, *StructType.fromDDL(_DECODED_DDL).fields]
    )
    record_type = pa.struct(to_arrow_schema(schema))
    batch_size = _ROWS_PER_BATCH

    def decode_file(content: bytes) -> list[tuple]:
        null_row = (None,) * 4
        try:
            sheets = xlsx.read_sheets(content, sheet_name)
        except xlsx.UnreadableWorkbookError:
            return [(None, *null_row, "unreadable")]
        if not sheets:
            return [(None, *null_row, "no_sheet")]
        return [
            (name, *row, None)
            for name, rows in sheets.items()
            for row in rows or [null_row]
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*metadata, *row)
            for batch in batches
            for *metadata, content in zip(*batch.to_pydict().values())
            for row in decode_file(content)
        )
        while chunk := list(islice(rows, batch_size)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, record_type))

    return files.select(*metadata_schema.names, "file_bytes").mapInArrow(
        decode_batches, schema
    )


def cell_number(position: int) -> Column:
    """Return the value of the cell at zero-based ``position``, or null if it is not numeric."""
    return F.when(
        F.get("is_number", position), F.get("cells", position).try_cast("double")
    )


def serial_to_date(serial: Column) -> Column:
    """Convert an Excel serial number to a date, truncating any fraction; null if out of range."""
    days = serial.try_cast("int")
    in_range = days.between(
        (date.min - _EXCEL_EPOCH).days, (date.max - _EXCEL_EPOCH).days
    )
    return F.when(in_range, F.date_add(F.lit(_EXCEL_EPOCH), days))
