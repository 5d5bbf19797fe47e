"""Tests for fraud rule boundary cases and mart write modes against hand-computed results."""

from datetime import date

import pytest

from nightledger.plans.audit import fraud_point_in_time
from nightledger.plans.fraud.mart import (
    append_findings,
    refresh_findings,
    publish_daily_report,
)
from nightledger.plans.fraud.rules import findings
from nightledger.schemas import FRAUD_MART
from nightledger.site import open_tables, create_dry_run_warehouse
from tests.support import (
    parse_timestamp,
    to_multiset,
    make_client_row,
    make_payment_row,
    write_location,
)

EXPIRY_DATE = date(2024, 3, 1)
MORNING_TIMESTAMP = parse_timestamp("2024-03-01 10:11:12")


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    """Write a dataset with one client per test case, using the case name as the passport number."""
    passport_expiry_dates = dict.fromkeys(
        ["expiry_day", "both", "repeats"], EXPIRY_DATE
    )
    cardholders = [*passport_expiry_dates, "valid", "declined", "listed_later"]
    return write_location(
        tmp_path_factory.mktemp("rules"),
        dim_clients=[
            make_client_row(n, n, passport_expiry_dates.get(n))
            for n in (*cardholders, "no_account")
        ],
        dim_accounts=[
            (name, EXPIRY_DATE if name == "repeats" else None, name)
            for name in cardholders
        ],
        dim_cards=[(f"{name}  ", name) for name in cardholders],
        fact_blacklist=[
            (name, date(2024, 6, 1))
            for name in ("both", "declined", "listed_later", "no_account")
        ],
        fact_transactions=[
            make_payment_row(1, "2024-03-01 00:00:00", "expiry_day"),
            *(
                make_payment_row(2, str(MORNING_TIMESTAMP), name)
                for name in ("expiry_day", "both", "valid")
            ),
            *(
                make_payment_row(trans_id, str(MORNING_TIMESTAMP), "repeats")
                for trans_id in (3, 3, 4)
            ),
            make_payment_row(5, str(MORNING_TIMESTAMP), "declined", result="REJECT"),
            make_payment_row(6, "2024-02-10 23:59:59", "listed_later"),
        ],
    )


@pytest.fixture(scope="module")
def found(spark, location):
    return findings(open_tables(spark, location)).collect()


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("expiry_day", [(MORNING_TIMESTAMP, "1")]),
        ("valid", []),
        ("both", [(MORNING_TIMESTAMP, "1")]),
        ("no_account", [(None, "1")]),
        ("declined", [(None, "1")]),
        ("listed_later", [(parse_timestamp("2024-02-10 23:59:59"), "1")]),
        ("repeats", [(MORNING_TIMESTAMP, "1")] * 2 + [(MORNING_TIMESTAMP, "2")] * 3),
    ],
)
def test_case_is_reported_as_expected(found, case, expected):
    assert to_multiset(
        (r.event_dt, r.event_type) for r in found if r.passport == case
    ) == to_multiset(expected)


def test_report_date_is_next_run_and_null_name_part_keeps_separator(found):
    (row,) = (row for row in found if row.passport == "both")
    assert (row.fio, row.report_dt) == (
        "Doe Jo ",
        parse_timestamp("2024-03-02 00:13:00"),
    )


def test_point_in_time_audit_flags_payments_made_before_passport_renewal(
    spark, tmp_path
):
    renewed_at = "2024-03-05 12:00"
    location = write_location(
        tmp_path,
        dim_clients=[make_client_row("k1", "old", EXPIRY_DATE)],
        bank_clients=[make_client_row("k1", "new", updated=renewed_at)],
        load_marks=[("BANK", "CLIENTS")],
        dim_accounts=[("a1", None, "k1")],
        dim_cards=[("c1", "a1")],
        fact_transactions=[
            make_payment_row(1, str(MORNING_TIMESTAMP)),
            make_payment_row(2, renewed_at),
        ],
    )
    expected = ("k1", 1, 1, MORNING_TIMESTAMP, "old", True, False)
    assert to_multiset(fraud_point_in_time(spark, location)) == to_multiset([expected])


def test_append_duplicates_findings_and_refresh_deduplicates_them(
    spark, location, found
):
    warehouse = create_dry_run_warehouse(spark, location)
    for _ in range(2):
        with warehouse.change() as draft:
            append_findings(draft)
    assert to_multiset(warehouse.read(FRAUD_MART)) == to_multiset(found * 2)

    with warehouse.change() as first_refresh:
        refresh_findings(first_refresh)
    assert to_multiset(warehouse.read(FRAUD_MART)) == to_multiset(found)

    with warehouse.change() as second_refresh:
        assert refresh_findings(second_refresh).isEmpty()
    assert (
        second_refresh.tables[FRAUD_MART.name] == first_refresh.tables[FRAUD_MART.name]
    )


def test_republishing_daily_report_preserves_other_partitions(spark, location, found):
    warehouse = create_dry_run_warehouse(spark, location)
    with warehouse.change() as draft:
        append_findings(draft)
    publish_daily_report(warehouse, EXPIRY_DATE)
    assert to_multiset(warehouse.read(FRAUD_MART)) == to_multiset(found)
