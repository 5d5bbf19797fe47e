"""Test reports against hand-calculated results on a small bank dataset of rule boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from nightledger.catalog import QUERIES
from nightledger.plans.audit import fraud_point_in_time, unlisted_terminal_use
from nightledger.plans.fraud import terminal_risk_propagation
from tests.support import (
    parse_timestamp,
    to_multiset,
    make_client_row,
    make_payment_row,
    make_sheet_rows,
    make_text_file_rows,
    write_location,
)

MAR1, MAR2, MAR3, MAR4, MAR5 = (date(2024, 3, day) for day in range(1, 6))
APR1, APR2 = date(2024, 4, 1), date(2024, 4, 2)
ON_MAR1 = parse_timestamp("2024-03-01")
ON_MAR2 = parse_timestamp("2024-03-02")
JUST_MAR1 = parse_timestamp("2024-03-01 00:00:01")
JUST_MAR2 = parse_timestamp("2024-03-02 00:00:01")
TEN = parse_timestamp("2024-03-02 10:00")
ELEVEN = parse_timestamp("2024-03-02 11:00")
DATED_FILE = "transactions_02032024.txt"

ACCOUNTS = [
    ("a1", None, "k1"),
    ("a2", MAR2, "k2"),
    ("a3", APR2, "k3"),
    ("a5", MAR3, "k3"),
]
ACCOUNTS.append(("a4", None, "ghost"))
CARDS = [("c1 ", "a1"), ("c2", "a2"), ("c3", "a3"), ("c4", None), ("c5", "a3")]
T1 = ("T1", "POS", "Omsk", "A")
T2 = ("T2", "POS", "Tver", "B")
T3 = ("T3", "POS", "Omsk", "C")
T3_LOWERCASE_CITY = "T3", "POS", "omsk", "C"
TABLES = {
    "dim_clients": [
        make_client_row("k1", "P1", MAR1, "1"),
        make_client_row("k2", "P2", None, "2"),
        make_client_row("k3", "P3", APR1, "3"),
        make_client_row("k4", "P2 ", None, None),
    ],
    "bank_clients": [
        make_client_row("k1", "P1", MAR1, "9", updated="2024-03-01"),
        make_client_row("k2", "P2", None, "2", updated="2024-03-02"),
        make_client_row(
            "k3", "P3", APR1, "8", created="2024-03-02", updated="2024-02-29"
        ),
        make_client_row("k5"),
    ],
    "dim_accounts": ACCOUNTS,
    "bank_accounts": [
        (*account, parse_timestamp("2024-01-01")) for account in ACCOUNTS
    ],
    "dim_cards": [*CARDS, ("c1  ", "a1")],
    "bank_cards": [*CARDS, ("c6", "a3", ON_MAR2)],
    "dim_terminals": [T1, ("T1", "POS", "Tver"), ("T2",), T3, (None, "POS", "Omsk")],
    "load_marks": [
        ("BANK", "CLIENTS", ON_MAR1),
        ("BANK", "CARDS", ON_MAR1),
        ("BANK", "ACCOUNTS", None),
        ("BANK", "TERMINALS", ON_MAR2),
    ],
    "fact_transactions": [
        make_payment_row(1, "2024-03-01 00:00:00", "c1", "10"),
        *[make_payment_row(2, "2024-03-01 00:00:01", "c1", "20")] * 2,
        make_payment_row(3, "2024-03-01 23:59:59", "c2", "30", "T3"),
        make_payment_row(4, "2024-03-02 00:00:00", "c2", "40", "T3"),
        (5, JUST_MAR2, None, "c2", "PAYMENT", "SUCCESS", "T2"),
        make_payment_row(6, "2024-03-02 10:00", "c3", "60"),
        make_payment_row(7, "2024-03-02 11:00", "c3", "70", result="REJECT"),
        make_payment_row(8, "2024-03-02 12:00", "c1 ", "80", None),
    ],
    "fact_blacklist": [
        *[
            ("P2", MAR2),
            ("P2", MAR5),
            ("P6", MAR3),
            ("P7", MAR1),
            ("P8", MAR1),
            ("P9", MAR4),
        ],
        (None, MAR1),
    ],
    "drop_rows": [
        *make_text_file_rows(
            DATED_FILE,
            "6;2024-03-02 10:00:00;60,0;c3;PAYMENT;SUCCESS;T1",
            "7;2024-03-02 11:00:00;71;c3;PAYMENT;SUCCESS;T2",
            "9;2024-02-29 23:59:59;1;c3;PAYMENT;SUCCESS;T9",
            "10;2024-02-29 12:00:00;;c3;PAYMENT;SUCCESS;T2",
            "a made-up broken line",
        ),
        *make_text_file_rows("transactions_extra.txt"),
        *make_sheet_rows(
            "passport_blacklist_01032024.xlsx",
            "blacklist",
            *[[None, "P7"], [None, "P8"]],
            header=("date", "passport"),
        ),
        *make_sheet_rows(
            "passport_blacklist_03032024.xlsx",
            "blacklist",
            *[[None, "P7"], [None, "P8 "]],
            header=("passport", "date"),
        ),
        *make_sheet_rows(
            "terminals_01032024.xlsx", "terminals", T1, T2, T3, header=None
        ),
        *make_sheet_rows(
            "terminals_02032024.xlsx",
            "terminals",
            *[("T1", "POS", "Kazan"), T1, T3_LOWERCASE_CITY],
            arrived="2024-03-03 00:13:00",
        ),
        *make_sheet_rows(
            "terminals_04032024.xlsx",
            "terminals",
            T1,
            T3,
            arrived="2024-03-05 00:13:01",
        ),
    ],
}

EXPECTED = {
    "blacklist_delisted": [("P6", MAR3, None, 0), ("P8", MAR1, MAR1, 0)],
    "blacklisted_clients": [("k2", "P2", "2", MAR2, MAR5, 1, 1)],
    "client_portfolio": [
        ("k1", 1, 2, 0, 3, 50, JUST_MAR1),
        ("k2", 1, 1, 0, 3, 70, JUST_MAR2),
        ("k3", 2, 2, 1, 1, 60, TEN),
        ("k4", 0, 0, 0, 0, 0, None),
    ],
    "clients_change_feed": [
        ("k1", "phone", "update", "1", "9"),
        ("k4", "client_id", "delete", "k4", None),
        ("k4", "last_name", "delete", "Doe", None),
        ("k4", "first_name", "delete", "Jo", None),
        ("k4", "passport_num", "delete", "P2 ", None),
    ],
    "dimension_changes": [
        ("CLIENTS", "k1", "update", ON_MAR1),
        ("CLIENTS", "k4", "delete", None),
        ("CARDS", "c1  ", "delete", None),
        ("CARDS", "c6", "insert", ON_MAR2),
    ],
    "dimension_drift_audit": [
        ("CLIENTS", "k3", "stale", parse_timestamp("2024-02-29")),
        ("CLIENTS", "k5", "missing", None),
    ],
    "dimension_merge_stats": [
        ("CARDS", 6, 1, 1, 0, 0, 1, 6),
        ("ACCOUNTS", 5, 5, 0, 0, 5, 0, 5),
        ("CLIENTS", 4, 2, 0, 1, 1, 1, 3),
    ],
    "drop_calendar": [
        ("transactions", MAR2, 1, ON_MAR2, "on_time"),
        ("blacklist", MAR1, 1, ON_MAR2, "on_time"),
        ("blacklist", MAR2, 0, None, "missing"),
        ("blacklist", MAR3, 1, ON_MAR2, "on_time"),
        ("terminals", MAR1, 1, ON_MAR2, "on_time"),
        ("terminals", MAR2, 1, parse_timestamp("2024-03-03 00:13:00"), "on_time"),
        ("terminals", MAR3, 0, None, "missing"),
        ("terminals", MAR4, 1, parse_timestamp("2024-03-05 00:13:01"), "late"),
    ],
    "drop_header_check": [
        (DATED_FILE, "transactions", "ok", 7),
        ("transactions_extra.txt", "transactions", "ok", 7),
        ("passport_blacklist_01032024.xlsx", "blacklist", "ok", 2),
        ("passport_blacklist_03032024.xlsx", "blacklist", "reordered", 2),
        ("terminals_01032024.xlsx", "terminals", "missing", None),
        ("terminals_02032024.xlsx", "terminals", "different", 1),
        ("terminals_04032024.xlsx", "terminals", "different", 1),
    ],
    "expiry_watchlist": [
        ("a3", "passport", "k3", "3", APR1, 30, 1),
        ("a5", "passport", "k3", "3", APR1, 30, 0),
        ("a5", "contract", "k3", "3", MAR3, 1, 0),
    ],
    "file_control_totals": [
        (DATED_FILE, 5, 4, 1, 132, parse_timestamp("2024-02-29 12:00"), ELEVEN, 2, 2),
        ("transactions_extra.txt", 0, 0, 0, 0, None, None, None, 0),
    ],
    "fraud_blacklist_effective": [
        ("k2", 4, ON_MAR2, "P2", MAR2, 0),
        ("k2", 5, JUST_MAR2, "P2", MAR2, 0),
    ],
    "fraud_client_exposure": [
        ("k1", 2, 40, JUST_MAR1, JUST_MAR1, 1, True, False, False),
        (
            "k2",
            3,
            70,
            parse_timestamp("2024-03-01 23:59:59"),
            JUST_MAR2,
            2,
            False,
            True,
            True,
        ),
    ],
    "fraud_daily_summary": [
        (MAR1, 4, 2, 0, 1, 3, 0, 70, 0.75),
        (MAR2, 4, 0, 1, 2, 2, 1, 40, 0.5),
    ],
    "fraud_terminal_hotspots": [("Omsk", 1, "T1", 2, 4), ("Omsk", 2, "T3", 2, 2)],
    "orphan_references": [
        ("transaction_card", "c1 ", 1),
        ("transaction_terminal", None, 1),
        ("card_account", None, 1),
        ("account_client", "ghost", 1),
    ],
    "source_profile": [
        ("card_num", 6, 0, 6, 1, 1, 3),
        ("account", 6, 1, 3, 3, 0, 2),
        ("create_dt", 6, 5, 1, 1, None, None),
        ("update_dt", 6, 6, 0, 0, None, None),
    ],
    "terminals_history": [
        (*T1, MAR1, None),
        (*T2, MAR1, MAR2),
        (*T3, MAR1, MAR2),
        (*T3_LOWERCASE_CITY, MAR2, MAR4),
        (*T3, MAR4, None),
    ],
    "terminals_snapshot_diff": [
        (MAR2, "T2", MAR1, "removed", *T2[1:], None, None, None),
        (MAR2, "T3", MAR1, "changed", *T3[1:], *T3_LOWERCASE_CITY[1:]),
        (MAR4, "T3", MAR2, "changed", *T3_LOWERCASE_CITY[1:], *T3[1:]),
    ],
    "transactions_duplicates": [
        (2, 2, 0, 1, False, JUST_MAR1, JUST_MAR1),
        (6, 1, 1, 1, False, TEN, TEN),
        (7, 1, 1, 2, True, ELEVEN, ELEVEN),
    ],
    "transactions_enriched": [
        *((trans_id, "a1", "k1", False, "Omsk") for trans_id in (1, 2, 2)),
        *((trans_id, "a2", "k2", True, "Omsk") for trans_id in (3, 4)),
        (5, "a2", "k2", True, None),
        *((trans_id, "a3", "k3", False, "Omsk") for trans_id in (6, 7)),
        (8, None, None, False, None),
    ],
    "transactions_terminal_asof": [
        (6, MAR2, "Omsk", "A"),
        (7, MAR1, "Tver", "B"),
        (9, None, None, None),
        (10, None, None, None),
    ],
    "turnover_rollup": [
        *(
            (level, MAR1, "Omsk", operation_type, 4, 80, 2)
            for level, operation_type in ((3, "PAYMENT"), (2, None))
        ),
        *(
            (level, MAR2, "Omsk", operation_type, 2, 100, 2)
            for level, operation_type in ((3, "PAYMENT"), (2, None))
        ),
        *(
            (level, MAR2, None, operation_type, 2, 80, 2)
            for level, operation_type in ((3, "PAYMENT"), (2, None))
        ),
        (1, MAR1, None, None, 4, 80, 2),
        (1, MAR2, None, None, 4, 180, 3),
        (0, None, None, None, 8, 260, 4),
    ],
    "unlisted_terminal_use": [
        (MAR2, "T2", MAR2, 1, 71),
        (date(2024, 2, 29), "T9", None, 1, 1),
    ],
    "vanished_keys": [
        ("TERMINALS", "T2", 1),
        ("CLIENTS", "k4", 1),
        ("CARDS", "c1  ", 1),
    ],
}
# Restrict wide results to the rows and columns covered by EXPECTED.
RESULT_SELECTORS = {
    "source_profile": lambda df: df.filter("table_name = 'bank_cards'").drop(
        "table_name"
    ),
    "transactions_enriched": lambda df: df.select(
        "trans_id", "account_num", "client_id", "blacklisted", "city"
    ),
    "transactions_terminal_asof": lambda df: df.select(
        "trans_id", "snapshot_date", "terminal_city", "terminal_address"
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently and yield their futures, keyed by query name."""
    location = write_location(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_query(name):
        return to_multiset(
            RESULT_SELECTORS.get(name, lambda df: df)(QUERIES[name](spark, location))
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(results, name):
    assert results[name].result() == to_multiset(EXPECTED[name])


def test_risk_propagation_after_two_steps(spark, tmp_path):
    # After step one, T1's risk is 1/2 and T2's is 0, so c2's is 0.15 + 0.85 / 2 and c3's is 0.85 / 4.
    edges = [("c2", "T1"), ("c2", "T1"), ("c3", "T1"), ("c3", "T2")]
    transactions = [
        make_payment_row(1, "2024-03-01", card, terminal=terminal)
        for card, terminal in edges
    ]
    location = write_location(tmp_path, **TABLES | {"fact_transactions": transactions})
    risk_df = terminal_risk_propagation(spark, location, steps=2)
    assert to_multiset(risk_df) == to_multiset(
        [("T1", 2, 1, 0.39375), ("T2", 1, 0, 0.2125)]
    )


def test_audit_falls_back_to_terminal_dimension_when_snapshot_is_missing(
    spark, tmp_path
):
    lines = [row for row in TABLES["drop_rows"] if row[0] == DATED_FILE]
    location = write_location(tmp_path, dim_terminals=[T1, T2], drop_rows=lines)
    unlisted_df = unlisted_terminal_use(spark, location)
    assert to_multiset(unlisted_df) == to_multiset(
        [(date(2024, 2, 29), "T9", None, 1, 1)]
    )


def test_fraud_check_covers_card_and_account_added_in_same_load(spark, tmp_path):
    expired_passport_client = make_client_row("k1", "P1", MAR1)
    location = write_location(
        tmp_path,
        dim_clients=[expired_passport_client],
        bank_clients=[expired_passport_client],
        bank_accounts=[("a1", None, "k1", ON_MAR2)],
        bank_cards=[("c1 ", "a1", ON_MAR2)],
        load_marks=TABLES["load_marks"],
        drop_rows=make_text_file_rows(
            DATED_FILE, "1;2024-03-02 10:00:00;5;c1;PAYMENT;SUCCESS;T1"
        ),
    )
    assert to_multiset(fraud_point_in_time(spark, location)) == to_multiset(
        [("k1", 1, 1, TEN, "P1", True, False)]
    )
