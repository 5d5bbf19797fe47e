"""Source tests using real text files, workbooks and an in-memory database. Corrupt inputs are synthetic."""

import html
import re
from datetime import date
from io import BytesIO
from zipfile import ZipFile, is_zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightledger.operators.marks import changed_since
from nightledger.plans.audit import drop_discover
from nightledger.plans.load import (
    blacklist_workbooks_scan,
    terminal_workbooks_scan,
    workbook_rejects,
)
from nightledger.schemas import CARDS
from nightledger.sources.bank import BankDatabase
from nightledger.sources.drop import DropFolder
from nightledger.sources.feeds import build_file_inventory
from nightledger.sources.xlsx import UnreadableWorkbookError, read_sheets
from tests.support import (
    parse_timestamp,
    to_multiset,
    build_sheet_xml,
    build_workbook,
    write_location,
)


def test_lines_are_numbered_across_input_splits(stressed, tmp_path):
    name = "transactions_a b+%20ж[1].txt"
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 4000)]
    (tmp_path / name).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert stressed.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    (tmp_path / "transactions_unwanted.txt").write_text("header")
    rows_df = DropFolder(stressed, str(tmp_path), str(tmp_path / "archive")).rows(
        [name]
    )
    expected = [(name, *numbered_line) for numbered_line in enumerate(lines, 1)]
    assert to_multiset(
        rows_df.select("file_name", "row_no", "raw_line")
    ) == to_multiset(expected)


def test_corrupt_and_unrecognized_files_are_listed_but_not_loadable(spark, tmp_path):
    workbook = build_workbook({"terminals": build_sheet_xml([["id"], ["T1"]])})
    files = {
        "terminals_01032024.xlsx": workbook,
        "terminals_02032024.xlsx": workbook[:90],
        "a.gz": b"?",
    }
    files["transactions_01032024.txt"] = b""
    (tmp_path / "drop").mkdir()
    for name, content in files.items():
        (tmp_path / "drop" / name).write_bytes(content)
    inventory_df = drop_discover(spark, str(tmp_path)).select(
        "file_name", "n_rows", "loadable"
    )
    assert to_multiset(inventory_df) == to_multiset(
        zip(files, (2, 0, 0, 0), (True, False, False, False))
    )


def test_archive_preserves_backups_and_skips_files_modified_after_read(spark, tmp_path):
    drop_folder = DropFolder(spark, str(tmp_path), str(tmp_path / "archive"))
    for content in ("first", "second"):
        (tmp_path / "transactions_1.txt").write_text(content)
        drop_folder.archive(processed_files := build_file_inventory(drop_folder.rows()))
    (tmp_path / "transactions_1.txt").write_text("not consumed")
    drop_folder.archive(processed_files)
    assert (tmp_path / "archive" / "transactions_1.txt.backup").read_text() == "first"
    assert (
        tmp_path / "archive" / "transactions_1.txt.2.backup"
    ).read_text() == "second"
    assert (tmp_path / "transactions_1.txt").read_text() == "not consumed"


def test_read_sheets_parses_all_cell_encodings():
    shared_strings = "<si><r><t> a</t></r><r><rPr/><t>b </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>0012</v></c></row>'
        '<row><c t="inlineStr"><is><t>x_x000D_y</t></is></c><c/><c t="str"><v>7</v></c></row>'
        '<row><c r="AA5"><v>1</v></c></row><row/>'
    )
    (rows,) = read_sheets(
        build_workbook({"cover": "", "data": rows_xml}, shared_strings), "data"
    ).values()
    assert rows[0] == (
        3,
        [None, " ab ", None, "0012"],
        [False, False, False, True],
        None,
    )
    assert rows[1] == (4, ["x\ry", None, "7"], [False] * 3, None)
    assert rows[2][1] == [None] * 26 + ["1"]
    assert rows[3] == (6, [], [], None)


def test_read_sheets_reports_corruption_as_unreadable_workbook():
    content = build_workbook({"data": build_sheet_xml([["a", 1]])})
    expected = read_sheets(content)
    for offset, byte in enumerate(content):
        flipped = content[:offset] + bytes([byte ^ 0xFF]) + content[offset + 1 :]
        for corrupted in (content[:offset], flipped):
            try:
                assert read_sheets(corrupted) == expected
            except UnreadableWorkbookError:
                continue


def test_archive_scans_cast_cells_and_list_rejects(spark, tmp_path):
    entries = [["date"], [45352.75, 12], ["2024-02-29", " P"], [], ["45352"]]
    entries += [[None, None, "beyond"], [1e9]]
    terminals = [["id"], ["T1", None, "Omsk", 5], [None, "", None, None, "beyond"]]
    blacklist = build_workbook({"cover": "", "blacklist": build_sheet_xml(entries)})
    files = {
        "passport_blacklist_01032024.xlsx.backup": blacklist,
        "passport_blacklist_02032024.xlsx.backup": blacklist[:200],
        "passport_blacklist_31022024.xlsx.backup": blacklist,
        "terminals_01032024.xlsx.backup": build_workbook(
            {"terminals": build_sheet_xml(terminals)}
        ),
        "terminals_02032024.xlsx.backup": blacklist,
    }
    location = write_location(tmp_path, archived_workbooks=files.items())
    assert to_multiset(
        blacklist_workbooks_scan(spark, location).drop("file_name")
    ) == to_multiset(
        [
            (2, date(2024, 3, 1), "12", True),
            (3, date(2024, 2, 29), " P", False),
            (5, None, None, False),
            (7, None, None, False),
        ]
    )
    assert to_multiset(
        terminal_workbooks_scan(spark, location).drop("file_name")
    ) == to_multiset(
        [(2, "T1", None, "Omsk", "5", parse_timestamp("2024-03-01"), None)]
    )
    assert to_multiset(
        workbook_rejects(spark, location).drop("file_name")
    ) == to_multiset([("blacklist", "unreadable"), ("terminals", "no_sheet")])


def parse_cells_with_regex(content, sheet_name):
    """Parse a sheet into {row: {column letter: text}}. Reference parser for the sample files only."""

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    package = ZipFile(BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rows = {}
    for sheet_id in re.findall(
        rf'name="{sheet_name}" sheetId="(\d)"', parts["xl/workbook.xml"]
    ):
        sheet_xml = parts[f"xl/worksheets/sheet{sheet_id}.xml"]
        cells = re.findall(r'<c r="(\D)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.S)
        for column_letter, row_no, attrs, body in cells:
            if text := extract_text(
                shared_strings[int(extract_text(body))] if 't="s"' in attrs else body
            ):
                rows.setdefault(int(row_no), {})[column_letter] = text
    return rows


@pytest.mark.parametrize(
    ("scan", "sheet", "letters", "columns"),
    [
        (terminal_workbooks_scan, "terminals", "ABCD", slice(2, 6)),
        (blacklist_workbooks_scan, "blacklist", "B", slice(3, 4)),
    ],
)
def test_sample_workbook_scans_match_reference_parser(
    spark, sample, scan, sheet, letters, columns
):
    expected = [
        (file["file_name"], row_no, *map(cells.get, letters))
        for file in pq.read_table(f"{sample}/archived_workbooks.parquet").to_pylist()
        if is_zipfile(BytesIO(file["file_bytes"]))
        for row_no, cells in parse_cells_with_regex(file["file_bytes"], sheet).items()
        if row_no > 1
    ]
    assert expected
    assert to_multiset(
        row[:2] + row[columns] for row in scan(spark, sample).collect()
    ) == to_multiset(expected)


def test_jdbc_read_partitions_evenly_and_pushes_down_watermark_filter(spark):
    java = spark._jvm.java
    url = "jdbc:derby:memory:cards"
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    java.lang.System.setProperty("derby.stream.error.method", null_stream_method)
    statement = java.sql.DriverManager.getConnection(
        f"{url};create=true"
    ).createStatement()
    statement.execute(
        "CREATE TABLE BANK.CARDS (card_num VARCHAR(20) PRIMARY KEY, account VARCHAR(20), "
        "create_dt TIMESTAMP, update_dt TIMESTAMP)"
    )
    bank = BankDatabase(spark, url, connections=4)
    assert bank.read(CARDS).count() == 0

    cards = [
        (f"c'{n:02d} ", "a1", parse_timestamp(f"2024-03-{n:02d}"), None)
        for n in range(1, 21)
    ]
    for card_num, _, created, _ in cards:
        escaped_num = card_num.replace("'", "''")
        statement.execute(
            f"INSERT INTO BANK.CARDS VALUES ('{escaped_num}', 'a1', '{created}', NULL)"
        )
    source_df = bank.read(CARDS)
    assert source_df.columns == CARDS.table.columns
    assert (
        list(to_multiset(source_df.select(F.spark_partition_id())).values()) == [5] * 4
    )
    changed_df = source_df.filter(changed_since(parse_timestamp("2024-03-18")))
    assert to_multiset(changed_df) == to_multiset(cards[-3:])
    assert "GreaterThanOrEqual(UPDATE_DT" in changed_df._jdf.queryExecution().toString()
