"""Tests for the warehouse output and idempotency of individual load jobs."""

from datetime import date

import pytest

from nightledger.plans.load import terminals_cycle
from nightledger.plans.load.blacklist import load_blacklist, recover_entries
from nightledger.plans.load.dimensions import cycle_source, cycle_terminals, resync
from nightledger.plans.load.history import record_history
from nightledger.plans.load.intake import LANDED_ROWS, sweep_drop
from nightledger.plans.load.repairs import repair_quarantine
from nightledger.plans.load.totals import refresh_totals
from nightledger.plans.load.trail import history_table
from nightledger.plans.load.transactions import (
    QUARANTINE,
    compact_transactions,
    load_transactions,
    upsert_transactions,
)
from nightledger.schemas import CLIENTS, TERMINALS, TRANSACTIONS
from nightledger.site import create_dry_run_context
from nightledger.sources.drop import ARCHIVED_ROWS
from nightledger.storage.warehouse import Warehouse
from tests.support import (
    parse_timestamp,
    to_multiset,
    make_client_row,
    make_payment_row,
    make_sheet_rows,
    make_text_file_rows,
    write_location,
    write_table,
)


def test_blacklist_recovery_and_resync_are_idempotent(spark, awkward):
    context = create_dry_run_context(spark, awkward)
    assert not recover_entries(context).isEmpty()
    assert recover_entries(context).isEmpty()
    resync(context.warehouse, context.bank, CLIENTS)
    assert {
        row.action for row in resync(context.warehouse, context.bank, CLIENTS).collect()
    } == {"keep"}


def test_landed_files_are_archived_once_with_backup_suffix(spark, awkward):
    context = create_dry_run_context(spark, awkward)
    sweep_drop(context, parse_timestamp("2024-03-01 12:00"))
    sweep_drop(context)
    archived_df = Warehouse(spark, context.drop.archive_path).read(ARCHIVED_ROWS)
    landed_df = context.warehouse.read(LANDED_ROWS).selectExpr(
        "file_name || '.backup'", "row_no"
    )
    assert to_multiset(archived_df.select("file_name", "row_no")) == to_multiset(
        landed_df
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    existing_rows = [make_payment_row(n, f"2024-03-0{n} 10:00") for n in (1, 2)]
    incoming_rows = make_text_file_rows(
        "transactions_x.txt", "2;2024-03-03 10:00:00;10;c1;PAYMENT;SUCCESS;T1"
    )
    context = create_dry_run_context(
        spark,
        write_location(
            tmp_path, fact_transactions=existing_rows, drop_rows=incoming_rows
        ),
    )
    compact_transactions(context.warehouse)
    original_partition = context.warehouse.current().tables[TRANSACTIONS.name][
        "2024-03-01"
    ]
    upsert_transactions(context)
    snapshot = context.warehouse.current()
    assert to_multiset(snapshot.read(TRANSACTIONS)) == to_multiset(
        [existing_rows[0], make_payment_row(2, "2024-03-03 10:00")]
    )
    assert snapshot.days(TRANSACTIONS) == [date(2024, 3, 1), date(2024, 3, 3)]
    assert snapshot.tables[TRANSACTIONS.name]["2024-03-01"] == original_partition


def test_repair_fixes_only_unambiguous_format_errors_and_is_idempotent(spark, tmp_path):
    def make_line(date_str, amount, suffix=""):
        return f"1;{date_str} 10:00:00;{amount};c1;PAYMENT;SUCCESS;T1{suffix}"

    # Synthetic malformed lines.
    repairable_lines = [
        make_line("01.03.2024", "1 001 250.5", ";"),
        make_line("2024-03-01", "1 001 250,50"),
    ]
    ambiguous_lines = [
        make_line("2024-03-01", "1.250"),
        make_line("01/03/2024", "1"),
        make_line("2024-03-01", "12 50"),
    ]
    repairable_lines.append(make_line("2024-03-01", "-1 000 000 000 000 001,50"))
    ambiguous_lines += [
        make_line("2024-03-01", "1 000 00"),
        make_line("2024-03-01", "1000 000"),
    ]
    rows = make_text_file_rows(
        "transactions_x.txt", *repairable_lines, *ambiguous_lines
    )
    context = create_dry_run_context(spark, write_location(tmp_path, drop_rows=rows))
    load_transactions(context)
    assert repair_quarantine(context.warehouse).count() == 3
    assert repair_quarantine(context.warehouse).isEmpty()
    expected_row = make_payment_row(1, "2024-03-01 10:00", amount="1001250.50")
    max_precision_row = make_payment_row(
        1, "2024-03-01 10:00", amount="-1000000000000001.50"
    )
    assert to_multiset(context.warehouse.read(TRANSACTIONS)) == to_multiset(
        [expected_row, expected_row, max_precision_row]
    )
    assert to_multiset(
        context.warehouse.read(QUARANTINE).select("raw_line")
    ) == to_multiset(zip(ambiguous_lines))


def test_stale_snapshot_does_not_delete_terminals(spark, tmp_path):
    existing_row = ("T1", "POS", "Omsk", None, parse_timestamp("2024-03-01"), None)
    location = write_location(
        tmp_path,
        dim_terminals=[existing_row],
        load_marks=[("BANK", "TERMINALS", parse_timestamp("2024-03-01"))],
        drop_rows=make_sheet_rows("terminals_29022024.xlsx", "terminals", ["T2"]),
    )
    assert to_multiset(terminals_cycle(spark, location)) == to_multiset([existing_row])


def test_scd2_history_tracks_client_update_delete_and_reinsert(spark, tmp_path):
    original_row = make_client_row("k1", phone="1", created="2024-01-01")
    updated_row = make_client_row("k1", phone="2", updated="2024-02-01")
    location = write_location(
        tmp_path, dim_clients=[original_row], load_marks=[("BANK", "CLIENTS")]
    )
    context = create_dry_run_context(spark, location)
    for day, source_rows in enumerate(
        ([updated_row], [updated_row], [], [updated_row]), 1
    ):
        write_table(f"{location}/bank_clients.parquet", CLIENTS.source, source_rows)
        record_history(
            context.warehouse, context.bank, CLIENTS, parse_timestamp(f"2024-03-0{day}")
        )
    history_df = context.warehouse.read(history_table(CLIENTS))
    assert to_multiset(
        history_df.select("version", "phone", "effective_from", "effective_to")
    ) == to_multiset(
        [
            (1, "1", parse_timestamp("2024-01-01"), parse_timestamp("2024-02-01")),
            (2, "2", parse_timestamp("2024-02-01"), parse_timestamp("2024-03-03")),
            (3, "2", parse_timestamp("2024-03-03"), None),
        ]
    )
