"""Tests that jobs avoid rescanning large inputs and that reused results handle edge cases."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import date

import pytest
from nightledger.plans.fraud.rules import findings
from nightledger.plans.load import fraud_mart_delta
from nightledger.plans.load.nightly import run_backfill
from nightledger.plans.load.receipts import load_transactions_with_receipt
from nightledger.schemas import BLACKLIST, DROP_ROWS, FRAUD_MART
from nightledger.session import create_small_df
from nightledger.site import create_dry_run_context
from nightledger.sources.drop import DropFolder, DropTable
from nightledger.storage.warehouse import PublishConflictError
from tests.support import (
    HEADER,
    to_multiset,
    make_client_row,
    make_payment_row,
    make_sheet_rows,
    make_text_file_rows,
    write_location,
    write_table,
)

MARCH_DATES = [date(2024, 3, day) for day in (1, 2, 3)]


@contextmanager
def rows_read(session):
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    spark_context = session.sparkContext._jsc.sc()
    counts = []
    first_stage_id = spark_context.dagScheduler().nextStageId()
    yield counts
    spark_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, spark_context.dagScheduler().nextStageId())
    counts += (
        spark_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def make_transaction_line(trans_id, trans_date, card="c1"):
    return f"{trans_id};{trans_date} 00:00:00;10;{card};PAYMENT;SUCCESS;T1"


def make_dimension_and_bank_tables(clients, accounts, cards):
    """Return identical dimension and bank source tables, so syncing them is a no-op."""
    tables = {"clients": clients, "accounts": accounts, "cards": cards}
    return {
        f"{prefix}_{name}": rows
        for name, rows in tables.items()
        for prefix in ("dim", "bank")
    }


def land_files_separately(context, folder, files):
    """Return a copy of the job context with each input file landed as a separate Parquet file."""
    for index, rows in enumerate(files):
        write_table(folder / f"{index}.parquet", DROP_ROWS, rows)
    landed_df = context.warehouse.spark.read.schema(DROP_ROWS.ddl).parquet(str(folder))
    return replace(context, drop=replace(context.drop, landed=landed_df))


def test_extra_backfill_day_reuses_findings_without_rescanning_inputs(spark, tmp_path):
    n_stored = 2_000
    n_unrelated = 5_000
    total_rows_read = []
    for days in (MARCH_DATES[:2], MARCH_DATES):
        files = [
            make_text_file_rows(
                f"transactions_{day:%d%m%Y}.txt", make_transaction_line(1, day)
            )
            for day in days
        ]
        location = write_location(
            tmp_path / str(len(days)),
            fact_transactions=[
                make_payment_row(n, "2024-02-01") for n in range(n_stored)
            ],
            fact_blacklist=[("P1", date(2024, 1, 1))],
            **make_dimension_and_bank_tables(
                [make_client_row("k1")], [("a1", None, "k1")], [("c1", "a1")]
            ),
        )
        context = create_dry_run_context(spark, location)
        files.append(
            make_text_file_rows("notes.txt", *["a made-up note"] * n_unrelated)
        )
        context = land_files_separately(
            context, tmp_path / f"landed-{len(days)}", files
        )
        with rows_read(spark) as counts:
            run_backfill(context)
        total_rows_read.append(sum(counts))
    # The extra day's findings are read twice: once to append them, once to count them for the log.
    assert n_stored < total_rows_read[1] - total_rows_read[0] < 2.5 * n_stored


@pytest.fixture
def eventful(tmp_path):
    """Write three days of resent payments, blacklist additions, newly used cards and null keys."""
    clients = [make_client_row(f"k{n}", f"P{n}") for n in (1, 2, 3, 5)]
    clients.append(make_client_row("k4", None, valid_to=date(2024, 1, 1), phone=None))
    accounts = [
        (f"a{n}", date(2024, 1, 1) if n % 2 else None, f"k{n}") for n in (1, 2, 3, 4)
    ]
    cards = [
        *((f"c{n}", f"a{n}") for n in (1, 2, 3, 4)),
        ("c1 ", "a2"),
        ("c5", "a1"),
        ("c6", None),
    ]
    stored_rows = [
        make_payment_row(n, "2024-02-01", f"c{n}") for n in (1, 1, 2, 2, 4, 6)
    ]
    stored_rows += [
        make_payment_row(7, "2024-02-01", None),
        make_payment_row(8, "2024-02-02"),
        make_payment_row(1, "2024-02-03"),
    ]
    stored_rows += [
        (None, None, None, card, "PAYMENT", "SUCCESS") for card in ("c1", "c1", "c2")
    ]
    resent_lines = [make_transaction_line(n, "2024-02-01", f"c{n}") for n in (1, 2, 4)]
    blacklist_rows = (
        ("2024-03-02", "P2"),
        ("2024-03-02", "P3"),
        ("2024-03-01", "P5"),
        ("2024-03-02", None),
    )
    return write_location(
        tmp_path,
        fact_transactions=stored_rows,
        fact_blacklist=[("P1", date(2024, 1, 1)), (None, date(2024, 1, 1))],
        drop_rows=[
            *make_text_file_rows(
                "transactions_01032024.txt",
                *resent_lines,
                make_transaction_line(9, MARCH_DATES[0]),
                "",
                None,
            ),
            *make_sheet_rows(
                "passport_blacklist_02032024.xlsx", "blacklist", *blacklist_rows
            ),
            *make_text_file_rows(
                "transactions_03032024.txt",
                make_transaction_line(9, MARCH_DATES[0]),
                make_transaction_line(10, MARCH_DATES[2], "c3"),
            ),
            *make_text_file_rows(
                "transactions_resend.txt",
                *resent_lines,
                make_transaction_line(11, "2024-01-15", "c5"),
            ),
        ],
        **make_dimension_and_bank_tables(clients, accounts, cards),
    )


def test_findings_appended_each_backfill_day_match_full_recompute(
    spark, eventful, monkeypatch
):
    context = create_dry_run_context(spark, eventful)
    original_archive = DropTable.archive
    expected = []
    archived_counts = []

    def check_mart_and_archive(drop, *files):
        tables = context.warehouse.current()
        expected.extend(findings(tables).collect())
        assert to_multiset(tables.read(FRAUD_MART)) == to_multiset(expected)
        original_archive(drop, *files)
        archived_counts.append(drop.archived(drop.rows()).count())

    monkeypatch.setattr(DropTable, "archive", check_mart_and_archive)
    run_backfill(context)
    assert archived_counts == [7, 12, 20]


def test_backfill_raises_on_concurrent_blacklist_update(spark, eventful, monkeypatch):
    context = create_dry_run_context(spark, eventful)

    def append_blacklist_entry(*_):
        with context.warehouse.change() as draft:
            draft.append(
                BLACKLIST,
                create_small_df(spark, [("P9", MARCH_DATES[0])], BLACKLIST.ddl),
            )

    monkeypatch.setattr(DropTable, "archive", append_blacklist_entry)
    with pytest.raises(PublishConflictError):
        run_backfill(context)


@pytest.fixture
def receipt_for(spark, empty, tmp_path):
    """Provide a function that writes lines to a fixed path, loads them and returns the receipt."""
    (tmp_path / "drop").mkdir()
    drop = DropFolder(spark, str(tmp_path / "drop"), str(tmp_path / "archive"))
    context = replace(create_dry_run_context(spark, empty), drop=drop)

    def write_and_load(*lines):
        (tmp_path / "drop" / "transactions_a+b 1.txt").write_text(
            "\n".join([HEADER, *lines])
        )
        (row,) = load_transactions_with_receipt(context).collect()
        return row.status, row.n_appended, row.n_rejected, row.n_backups

    return write_and_load


def test_receipt_skips_reading_backups_with_different_size(spark, receipt_for):
    lines = [make_transaction_line(n, MARCH_DATES[0]) for n in range(100)]
    with rows_read(spark) as counts:
        assert receipt_for(*lines) == ("loaded", 100, 0, 1)
    # Five passes over the input: landing, row numbering, hashing, parsing and aggregation.
    assert sum(count >= len(lines) for count in counts) == 5


def test_backups_of_equal_size_are_compared_by_content(receipt_for, tmp_path):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "transactions_a+b 1.txt.backup").write_text("")
    (tmp_path / "archive" / "transactions_other.txt.backup").write_text(HEADER)
    edge_case_lines = [
        "",
        "a made-up broken line",
        make_transaction_line(1, MARCH_DATES[0], card=""),
    ]
    assert receipt_for(*edge_case_lines, make_transaction_line(1, MARCH_DATES[0])) == (
        "loaded",
        2,
        1,
        2,
    )
    assert receipt_for(*edge_case_lines, make_transaction_line(2, MARCH_DATES[0])) == (
        "loaded",
        2,
        1,
        3,
    )
    assert receipt_for(*edge_case_lines, make_transaction_line(1, MARCH_DATES[0])) == (
        "repeat",
        0,
        0,
        3,
    )
