"""End-to-end tests on real files: consecutive nightly runs, failure recovery and backfills."""

from datetime import date
from pathlib import Path

import pytest

from nightledger.cli import main
from nightledger.plans.load import daily_backfill
from nightledger.plans.load.intake import RejectedFilesError
from nightledger.plans.load.nightly import (
    BACKFILL_LOG,
    create_warehouse,
    run_backfill,
    run_nightly,
)
from nightledger.plans.load.receipts import (
    load_transactions_with_receipt,
    load_workbooks_with_receipt,
)
from nightledger.plans.load.totals import DAILY_TOTALS, refresh_totals
from nightledger.plans.load.transactions import QUARANTINE
from nightledger.schemas import (
    BLACKLIST,
    CLIENTS,
    FRAUD_MART,
    WATERMARKS,
    TERMINALS,
    TRANSACTIONS,
)
from nightledger.site import JobContext
from nightledger.sources.bank import BankExport
from nightledger.sources.drop import DropFolder
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming.ingest import INGESTED_TRANSACTIONS
from nightledger.streaming.monitors import TERMINAL_HOURS
from tests.support import (
    HEADER,
    parse_timestamp,
    to_multiset,
    make_client_row,
    build_sheet_xml,
    build_workbook,
    write_location,
    write_table,
)

CREATED_DATE = "2024-01-01"
# Excel serial date for 2024-04-01.
APRIL_1_EXCEL_SERIAL = 45383


@pytest.fixture
def site(spark, tmp_path):
    bank_location = write_location(
        tmp_path / "bank",
        bank_clients=[
            make_client_row("k1", created=CREATED_DATE),
            make_client_row("k2", "P2", created=CREATED_DATE),
        ],
        bank_accounts=[("a1", date(2024, 3, 1), "k1", parse_timestamp(CREATED_DATE))],
        bank_cards=[("c1 ", "a1", parse_timestamp(CREATED_DATE))],
    )
    (tmp_path / "drop").mkdir()
    drop = DropFolder(spark, str(tmp_path / "drop"), str(tmp_path / "archive"))
    warehouse = Warehouse(spark, str(tmp_path))
    create_warehouse(warehouse)
    return JobContext(warehouse, drop, BankExport(spark, bank_location))


def write_payment_file(context, day, *extra_lines):
    line = f"{day.day};{day} 10:00:00;12,50;c1;PAYMENT;SUCCESS;T1"
    text = "\n".join([HEADER, line, *extra_lines])
    Path(context.drop.path, f"transactions_{day:%d%m%Y}.txt").write_text(text)


def write_excel_file(context, file_name, sheet_name, *rows):
    Path(context.drop.path, file_name).write_bytes(
        build_workbook({sheet_name: build_sheet_xml([["header"], *rows])})
    )


def names(folder):
    return sorted(path.name for path in Path(folder).glob("*"))


def command(context, subcommand, *extra_args):
    path_args = ["--drop", context.drop.path, "--archive", context.drop.archive_path]
    bank_args = (
        [] if subcommand == "stream" else ["--bank-export", context.bank.location]
    )
    return main(
        [subcommand, context.warehouse.root, *extra_args, *path_args, *bank_args]
    )


def stop(*_):
    raise InterruptedError


def test_consecutive_nightly_runs_via_cli(site, capsys):
    write_payment_file(site, date(2024, 3, 31))
    write_excel_file(
        site, "terminals_31032024.xlsx", "terminals", ["T1", "POS", "Omsk"], ["T2"]
    )
    Path(site.drop.path, "readme.txt").write_text("not a feed")
    assert command(site, "run") == 0
    assert [row.event_type for row in site.warehouse.read(FRAUD_MART).collect()] == [
        "2"
    ]

    write_payment_file(site, date(2024, 4, 1), "a made-up broken line")
    write_excel_file(
        site, "terminals_01042024.xlsx", "terminals", ["T1", "POS", "Tver"]
    )
    blacklist_rows = [[APRIL_1_EXCEL_SERIAL - 1, "P2"], [APRIL_1_EXCEL_SERIAL, "P1"]]
    write_excel_file(
        site, "passport_blacklist_01042024.xlsx", "blacklist", *blacklist_rows
    )
    updated_client = make_client_row(
        "k1", phone="777", created=CREATED_DATE, updated="2024-04-01 09:00"
    )
    write_table(
        f"{site.bank.location}/bank_clients.parquet", CLIENTS.source, [updated_client]
    )
    assert command(site, "run", "--mart", "refresh") == 0

    tables = site.warehouse.current()
    watermarks = dict(tables.read(WATERMARKS).drop("table_db").collect())
    assert (watermarks["TERMINALS"], watermarks["CLIENTS"]) == (
        parse_timestamp("2024-04-01"),
        parse_timestamp("2024-04-01 09:00"),
    )
    assert to_multiset(tables.read(CLIENTS.table)) == to_multiset([updated_client])
    assert [row[:3] for row in tables.read(TERMINALS.table).collect()] == [
        ("T1", "POS", "Tver")
    ]
    mart_df = tables.read(FRAUD_MART).select("event_type", "phone")
    assert to_multiset(mart_df) == to_multiset([("1", "777"), ("2", "777")] * 2)
    assert to_multiset(
        tables.read(QUARANTINE).select("row_no", "reason")
    ) == to_multiset([(3, "field_count")])
    assert names(site.drop.path) == ["readme.txt"]
    assert len(names(site.drop.archive_path)) == 5

    assert main(["query", "blacklisted_clients", site.warehouse.root]) == 0
    assert main(["status", site.warehouse.root]) == 0
    stdout = capsys.readouterr().out
    assert "777" in stdout and "25.00" in stdout


@pytest.mark.parametrize(
    ("owner", "step"), [(Warehouse, "publish"), (DropFolder, "archive")]
)
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    site, monkeypatch, owner, step
):
    write_payment_file(site, date(2024, 3, 31))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, stop)
        run_nightly(site)
    assert names(site.drop.path) == ["transactions_31032024.txt"]
    assert site.warehouse.read(TRANSACTIONS).count() == (step == "archive")

    run_nightly(site)
    assert site.warehouse.read(TRANSACTIONS).count() == 1
    assert site.warehouse.read(FRAUD_MART).count() == 1
    assert names(site.drop.path) == []
    assert names(site.drop.archive_path) == ["transactions_31032024.txt.backup"]


def test_strict_run_fails_without_side_effects_on_malformed_line(site):
    write_payment_file(site, date(2024, 3, 31), "a made-up broken line")
    initial_release = site.warehouse.current()
    assert command(site, "run", "--strict") == 1
    assert site.warehouse.current() == initial_release
    assert names(site.drop.path) == ["transactions_31032024.txt"]


def test_daily_mart_mode_does_not_rewrite_earlier_partitions(site):
    partition_paths = []
    for day in (date(2024, 3, 31), date(2024, 4, 1)):
        write_payment_file(site, day)
        assert command(site, "run", "--mart", "days") == 0
        partition_paths.append(
            site.warehouse.current().tables[FRAUD_MART.name]["2024-03-31"]
        )
    assert site.warehouse.read(FRAUD_MART).count() == 2
    assert partition_paths[0] == partition_paths[1]


def test_stream_and_single_load_job_via_cli(site):
    write_payment_file(site, date(2024, 3, 31))
    assert command(site, "stream", "terminal-hours") == 0
    assert command(site, "job", "load-transactions") == 0
    assert site.warehouse.read(TERMINAL_HOURS).first().hour_start == parse_timestamp(
        "2024-03-31 10:00"
    )
    assert site.warehouse.read(TRANSACTIONS).count() == 1


def test_redelivered_file_is_loaded_only_if_content_is_new(site):
    extra_line = "99;2024-03-31 11:00:00;1;c1;PAYMENT;SUCCESS;T1"
    receipts = []
    for extra_lines in ([], [extra_line], []):
        write_payment_file(site, date(2024, 3, 31), *extra_lines)
        receipt_df = load_transactions_with_receipt(site).select(
            "status", "n_appended", "n_backups"
        )
        receipts += receipt_df.collect()
    assert receipts == [("loaded", 1, 1), ("loaded", 2, 2), ("repeat", 0, 2)]
    assert to_multiset(site.warehouse.read(TRANSACTIONS).select("trans_id")) == {
        (31,): 2,
        (99,): 1,
    }
    assert names(site.drop.path) == []
    assert command(site, "back-out", "transactions_31032024.txt") == 0
    assert site.warehouse.read(TRANSACTIONS).isEmpty()


def test_workbook_load_parses_all_date_formats_and_reports_rejected_files(site):
    iso_row = '<row r="2"><c t="d"><v>2024-04-01T00:00:00Z</v></c><c><v>3</v></c></row>'
    sheet_1904 = build_sheet_xml(
        [
            ["date"],
            [APRIL_1_EXCEL_SERIAL - 1462, 2],
            [APRIL_1_EXCEL_SERIAL, "four years on"],
        ]
    )
    sheet_1900 = build_sheet_xml(
        [["date"], [APRIL_1_EXCEL_SERIAL, 1], [], [APRIL_1_EXCEL_SERIAL + 0.5, "noon"]]
    )
    # The corrupt files are synthetic test data.
    cases = [
        (build_workbook({"blacklist": sheet_1900}), "loaded", 2, 1),
        (
            build_workbook(
                {"blacklist": sheet_1904}, properties='<workbookPr date1904="1"/>'
            ),
            "loaded",
            2,
            1,
        ),
        (build_workbook({"blacklist": iso_row}), "loaded", 1, 1),
        (build_workbook({"blacklist": ""}), "loaded", 0, 0),
        (build_workbook({"other": sheet_1900}), "no_sheet", 0, 0),
        (build_workbook({"blacklist": sheet_1900})[:-30], "unreadable", 0, 0),
        (b"", "unreadable", 0, 0),
    ]
    for index, (content, *_) in enumerate(cases):
        Path(site.drop.path, f"passport_blacklist_01042024_{index}.xlsx").write_bytes(
            content
        )
    with pytest.warns(RejectedFilesError, match="3 files"):
        receipt_df = load_workbooks_with_receipt(site)
    assert [row[2:5] for row in sorted(receipt_df.collect())] == [
        case[1:] for case in cases
    ]
    assert to_multiset(site.warehouse.read(BLACKLIST)) == to_multiset(
        (n, date(2024, 4, 1)) for n in "123"
    )
    assert len(names(site.drop.path)) == 3


def test_stream_ingests_each_file_once_even_if_archived_between_runs(site):
    write_payment_file(site, date(2024, 3, 30))
    assert command(site, "stream", "transactions") == 0
    write_payment_file(site, date(2024, 3, 31))
    assert command(site, "job", "load-transactions") == 0
    assert command(site, "stream", "transactions") == 0
    ingested_df = site.warehouse.read(INGESTED_TRANSACTIONS)
    assert to_multiset(ingested_df.select("trans_id")) == {(30,): 1, (31,): 1}


def test_totals_count_each_file_once_across_refresh_and_nightly_run(site):
    write_payment_file(site, date(2024, 3, 31))
    refresh_totals(site)
    partition_paths = site.warehouse.current().tables[DAILY_TOTALS.name]["2024-03-31"]
    write_payment_file(site, date(2024, 4, 1))
    run_nightly(site)
    assert [row.n_payments for row in site.warehouse.read(DAILY_TOTALS).collect()] == [
        1,
        1,
    ]
    assert (
        site.warehouse.current().tables[DAILY_TOTALS.name]["2024-03-31"]
        == partition_paths
    )


def test_backfill_runs_in_date_order_and_resumes_after_failure(site, monkeypatch):
    days = [date(2024, 3, 31), date(2024, 4, 1)]
    for day in days:
        write_payment_file(site, day)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DropFolder, "archive", stop)
        run_backfill(site)
    run_backfill(site)
    log_df = site.warehouse.read(BACKFILL_LOG).select(
        "file_date", "n_transactions", "n_mart"
    )
    assert to_multiset(log_df) == to_multiset([(days[0], 1, 1), (days[1], 2, 3)])
    assert names(site.drop.path) == []


def test_run_raises_on_uninitialized_warehouse(spark, site, tmp_path):
    uninitialized_context = JobContext(
        Warehouse(spark, str(tmp_path / "typo")), site.drop, site.bank
    )
    with pytest.raises(LookupError, match="no marks"):
        run_nightly(uninitialized_context)
