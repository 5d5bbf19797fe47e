"""Tests that totals, history and the audit trail stay consistent regardless of which job writes."""

from datetime import date

import pytest

from nightledger.plans.audit.merges import record_field_changes
from nightledger.plans.load.backout import back_out_files
from nightledger.plans.load.dimensions import resync
from nightledger.plans.load.history import record_history
from nightledger.plans.load.nightly import run_nightly
from nightledger.plans.load.repairs import repair_quarantine
from nightledger.plans.load.totals import DAILY_TOTALS, refresh_totals
from nightledger.plans.load.trail import audit_table, history_table
from nightledger.plans.load.transactions import (
    QUARANTINE,
    compact_transactions,
    load_transactions,
    upsert_transactions,
)
from nightledger.schemas import CLIENTS, TRANSACTIONS
from nightledger.session import create_small_df
from nightledger.site import create_dry_run_context
from tests.support import (
    parse_timestamp,
    to_multiset,
    make_client_row,
    make_payment_row,
    make_text_file_rows,
    write_location,
    write_table,
)

STORED_TRANSACTIONS = [
    *[make_payment_row(1, "2024-03-01 10:00")] * 2,
    make_payment_row(2, "2024-03-02 10:00", amount="20"),
]
WRONG_FILE = "transactions_wrong.txt"
JOBS = {
    "refresh": refresh_totals,
    "load": load_transactions,
    "upsert": upsert_transactions,
    "repair": lambda context: repair_quarantine(context.warehouse),
    "compact": lambda context: compact_transactions(context.warehouse),
    "back-out": lambda context: back_out_files(
        context,
        create_small_df(context.warehouse.spark, [[WRONG_FILE]], "file_name string"),
    ),
}


@pytest.fixture
def site(spark, tmp_path):
    """Return a dry-run context with two pending files.

    One contains a third copy of payment 1 and a repairable line. The other contains payment 2
    with a new date and amount.
    """
    rows = make_text_file_rows(
        WRONG_FILE,
        "1;2024-03-01 10:00:00;10;c1;PAYMENT;SUCCESS;T1",
        "3;2024-03-03 10:00:00;3.00;c1;PAYMENT;SUCCESS;T1",
    ) + make_text_file_rows(
        "transactions_right.txt", "2;2024-03-03 10:00:00;25;c1;PAYMENT;SUCCESS;T1"
    )
    return create_dry_run_context(
        spark,
        write_location(tmp_path, fact_transactions=STORED_TRANSACTIONS, drop_rows=rows),
    )


@pytest.mark.parametrize(
    ("jobs", "totals"),
    [
        ("refresh load repair compact refresh", {1: (1, 10), 2: (1, 20), 3: (2, 28)}),
        ("refresh upsert repair refresh", {1: (1, 10), 3: (2, 28)}),
        ("load refresh repair back-out back-out", {1: (2, 20), 2: (1, 20), 3: (1, 25)}),
    ],
)
def test_totals_match_full_recompute_after_job_sequence(site, jobs, totals):
    for job in jobs.split():
        JOBS[job](site)
    expected = to_multiset(
        (date(2024, 3, day), *metrics) for day, metrics in totals.items()
    )
    facts_df = site.warehouse.read(TRANSACTIONS).selectExpr(
        "date(trans_date) AS day", "1", "amt"
    )
    assert to_multiset(facts_df.groupBy("day").sum()) == expected
    assert (
        to_multiset(site.warehouse.read(DAILY_TOTALS).drop("terminal", "n_new"))
        == expected
    )


def test_back_out_removes_only_target_file_rows_and_preserves_other_partitions(site):
    compact_transactions(site.warehouse)
    load_transactions(site)
    original_partition = site.warehouse.current().tables[TRANSACTIONS.name][
        "2024-03-03"
    ]
    JOBS["back-out"](site)
    snapshot = site.warehouse.current()
    other_file_row = make_payment_row(2, "2024-03-03 10:00", amount="25")
    assert to_multiset(snapshot.read(TRANSACTIONS)) == to_multiset(
        [*set(STORED_TRANSACTIONS), other_file_row]
    )
    assert snapshot.tables[TRANSACTIONS.name]["2024-03-03"] == original_partition
    assert snapshot.read(QUARANTINE).isEmpty()


def test_loads_record_each_change_once_in_history_and_audit_trail(spark, tmp_path):
    original_row = make_client_row("k1", "OLD", created="2024-01-01")
    watermarks = [("BANK", "CLIENTS", parse_timestamp("2024-01-01"))]
    location = write_location(
        tmp_path,
        dim_clients=[original_row],
        bank_clients=[original_row],
        load_marks=watermarks,
    )
    context = create_dry_run_context(spark, location)

    def update_source_client(passport, updated):
        updated_row = make_client_row("k1", passport, updated=updated)
        write_table(f"{location}/bank_clients.parquet", CLIENTS.source, [updated_row])

    record_history(
        context.warehouse, context.bank, CLIENTS, parse_timestamp("2024-03-01")
    )
    update_source_client("NEW", "2024-03-01")
    for _ in range(2):
        assert (
            record_field_changes(context.warehouse, context.bank, CLIENTS).count() == 1
        )
    for _ in range(2):
        run_nightly(context)
    update_source_client("BACKDATED", "2024-02-01")
    resync(context.warehouse, context.bank, CLIENTS)

    history_df = context.warehouse.read(history_table(CLIENTS))
    assert to_multiset(
        history_df.select("version", "passport_num", "is_current")
    ) == to_multiset([(1, "OLD", False), (2, "NEW", False), (3, "BACKDATED", True)])
    audit_df = context.warehouse.read(audit_table(CLIENTS)).select(
        "old_value", "new_value"
    )
    assert to_multiset(audit_df) == to_multiset([("OLD", "NEW"), ("NEW", "BACKDATED")])
