"""A small test warehouse dense in edge cases: nulls, ties, duplicates and boundary values.

All names, numbers and malformed lines are synthetic.
"""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from nightledger.sources.feeds import BLACKLIST_FEED, TERMINAL_FEED
from tests.support import (
    parse_timestamp,
    make_payment_row,
    make_sheet_rows,
    make_text_file_rows,
)

# DST starts in New York on the middle day, skipping from 02:00 to 03:00.
DAYS = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 11)]
END_DATES = [
    None,
    *DAYS,
    date(2024, 3, 12),
    date(2024, 4, 10),
    date(2024, 4, 11),
    date(9999, 12, 31),
]
HISTORICAL_TIMESTAMPS = ["0001-01-09", "1582-10-10", "1969-12-31 23:59:59.500"]
WATERMARK = parse_timestamp("2024-03-10 02:30:00")
CHANGE_TIMES = [
    None,
    parse_timestamp("1899-12-31"),
    WATERMARK - timedelta.resolution,
    WATERMARK,
    parse_timestamp("2024-03-12"),
]
CARDS = [f"c{n}" for n in range(14)]
PASSPORTS = [None, "P1 ", "p1", "555-1", *(f"P{n}" for n in range(22))]
TERMINALS = [None, "t1", *(f"T{n}" for n in range(16))]
CITIES = [None, "Omsk", "Omsk", "Omsk", "Omsk", "omsk", "Ёлки", "😀"]
MALFORMED_LINES = [
    None,
    "",
    " ",
    ";;;;;;",
    "1;2024-03-10 10:00:00;1,00;c1;PAYMENT;SUCCESS",
    "1;2024-03-10 10:00:00;1,00;c1;PAYMENT;SUCCESS;T1;",
    *(f"{bad};2024-03-10 10:00:00;1;;;;" for bad in ("-1", " 1", "1\n", "١", "9" * 19)),
    *(
        f"1;{bad};1;;;;"
        for bad in (
            "2023-02-29 10:00:00",
            "2024-03-10 24:00:00",
            "2024-03-10 23:59:60",
            "2024-3-10 10:00:00",
            "2024-03-10T10:00:00",
            "2024-03-10 10:00:00.0",
            "0000-01-01 00:00:00",
        )
    ),
    *(
        f"1;2024-03-10 10:00:00;{bad};;;;"
        for bad in ("1.5", "1,", ",5", "+1", "1,234", "9" * 17)
    ),
]
VALID_EDGE_CASE_LINES = [
    "007;2024-02-29 00:00:00;-0,5;;;;",
    f"{'9' * 18};1582-10-10 02:30:00;{'9' * 16},99; c1;\"PAYMENT\";SUCCESS ;T1",
]


def _random_time(rng):
    start = rng.choice(["2024-03-09 23:30", "2024-03-10 01:40", "2024-03-11 05:30"])
    jitter = rng.choice([0, 0, 0, 0, 1, 1_000_000])
    return parse_timestamp(start) + timedelta(
        minutes=5 * rng.randrange(18), microseconds=jitter
    )


def _random_transaction(rng):
    amounts = [
        "-5",
        "0",
        "1",
        "2",
        "2",
        "3",
        "3.5",
        "20",
        "20.01",
        "35.01",
        "9999999999999999.99",
    ]
    return (
        rng.randrange(250),
        _random_time(rng),
        rng.choice([None, *map(Decimal, amounts)]),
        rng.choice([None, "c1 ", "unknown", *CARDS[:11], *["c0"] * 7]),
        rng.choice([None, "payment", "WITHDRAW", *["PAYMENT"] * 9]),
        rng.choice([None, "Success", "REJECT", "REJECT", *["SUCCESS"] * 8]),
        rng.choice([*TERMINALS, *["T0"] * 8]),
    )


def _make_amount_guessing_sequence(card, start, seconds):
    """Build three failed transactions with decreasing amounts, then a success ``seconds`` after the first."""
    steps = [
        (0, "REJECT"),
        (0, "TIMEOUT"),
        (seconds // 2, "REJECT"),
        (seconds, "SUCCESS"),
    ]
    return [
        (
            900 + n,
            parse_timestamp(start) + timedelta(seconds=offset),
            Decimal(9 - n),
            card,
            None,
            result,
            "T1",
        )
        for n, (offset, result) in enumerate(steps)
    ]


def _format_line(transaction):
    trans_id, timestamp, amount, *text_fields = transaction
    amount_text = "" if amount is None else str(amount).replace(".", ",")
    fields = [
        str(trans_id),
        f"{timestamp:%Y-%m-%d %H:%M:%S}",
        amount_text,
        *text_fields,
    ]
    return ";".join(field or "" for field in fields)


def _make_target_and_source(rng, keys, make_attributes):
    """Build target and source snapshots with inserts, deletes, updates and timestamp-only changes."""
    target, source = [], []
    for key in keys:
        old = make_attributes()
        new = [
            updated if rng.random() < 0.2 else current
            for current, updated in zip(old, make_attributes())
        ]
        for rows, values in ((target, old), (source, new)):
            if rng.random() < 0.9 or key in keys[:2]:
                rows.append(
                    (key, *values, rng.choice(CHANGE_TIMES), rng.choice(CHANGE_TIMES))
                )
    return target, source


def _make_drop_rows(rng, transactions):
    def make_terminal_row():
        cells = [
            rng.choice([*TERMINALS, ""]),
            "POS",
            rng.choice(CITIES[:6]),
            "",
            "extra",
        ]
        return rng.choice([cells, cells, cells, cells, cells[:2], [], None])

    def make_blacklist_row():
        dates = [
            None,
            "",
            "10.03.2024",
            "2024-02-30",
            "2024-03-10 00:00:00",
            *map(str, DAYS * 3),
        ]
        cells = [rng.choice(dates), rng.choice([*PASSPORTS, ""])]
        return cells[: rng.choice([1, 2, 2, 2])]

    def make_lines():
        return [
            _format_line(rng.choice([_random_transaction(rng), existing]))
            for existing in transactions[:40]
        ]

    rows = make_text_file_rows(
        "transactions_09032024.txt", *make_lines(), arrived="2024-03-01 00:13:00"
    )
    rows += make_text_file_rows(
        "transactions_11032024.txt", *make_lines(), arrived="2024-03-12 00:13:01"
    )
    rows += make_text_file_rows(
        "transactions_11032024_2.txt", *MALFORMED_LINES, *VALID_EDGE_CASE_LINES
    )
    rows += make_text_file_rows(
        "transactions_.txt", *make_lines()
    ) + make_text_file_rows("transactions_31022024.txt")
    rows += make_text_file_rows(
        "Transactions_09032024.txt", *make_lines()
    ) + make_text_file_rows("transactions_1.txt\n", "")
    rows += make_sheet_rows("transactions_09032024_sheet.txt", "transactions", ["1"])
    for suffix in (
        "29022024",
        "09032024",
        "09032024_b",
        "10032024",
        "01042024",
        "30022024",
        "1",
    ):
        cells = [make_terminal_row() for _ in range(16)]
        header = rng.choice(
            [TERMINAL_FEED.header, TERMINAL_FEED.header[::-1], [None], None]
        )
        rows += make_sheet_rows(
            f"terminals_{suffix}.xlsx", "terminals", *cells, header=header
        )
    rows += make_sheet_rows("terminals_10032024.xlsx", "draft", ["T99"])
    for day in DAYS:
        name, cells = f"passport_blacklist_{day:%d%m%Y}.xlsx", [
            make_blacklist_row() for _ in range(20)
        ]
        rows += make_sheet_rows(name, "blacklist", *cells, header=BLACKLIST_FEED.header)
    rows += make_sheet_rows(
        "passport_blacklist_15032024.xlsx", "Blacklist", ["2024-03-15", "P9"]
    )
    return rng.sample(rows, len(rows))


def make_edge_case_tables(seed=1):
    rng = Random(seed)
    client_keys = [f"k{n}" for n in range(40)]
    account_keys = [f"a{n}" for n in range(16)]

    def make_client_attributes():
        return (
            rng.choice(
                [None, "Ив", "Иванов", "ИВАНОВА", "Ива нов", "Иаванов", "Ливанов"]
            ),
            rng.choice([None, "", "Ян", "Яна"]),
            rng.choice([None, None, "😀"]),
            rng.choice([None, date(1970, 1, 1), date(1970, 1, 1), date(1980, 2, 29)]),
            rng.choice(PASSPORTS),
            rng.choice(END_DATES),
            rng.choice([None, None, None, *(f"555-{n}" for n in range(40))]),
        )

    def make_account_attributes():
        return rng.choice(END_DATES), rng.choice(
            [None, "gone", *client_keys[:10], *["k0"] * 5]
        )

    def make_card_attributes():
        return (rng.choice([None, "gone", *account_keys[:12], *["a0"] * 5]),)

    card_keys = [
        "c0",
        "c0  ",
        " c2",
        "c3\t",
        "c4",
        "c5  ",
        *(f"{card} " for card in CARDS),
    ]
    dim_clients, bank_clients = _make_target_and_source(
        rng, client_keys, make_client_attributes
    )
    dim_accounts, bank_accounts = _make_target_and_source(
        rng, account_keys, make_account_attributes
    )
    dim_cards, bank_cards = _make_target_and_source(
        rng, card_keys, make_card_attributes
    )
    duplicate_clients = [(f"twin{n}", "Doe", None, None, None, "P0") for n in range(2)]
    transactions = [_random_transaction(rng) for _ in range(600)]
    transactions += rng.choices(transactions, k=40) + transactions[:1] * 60
    transactions += _make_amount_guessing_sequence("c0", "2024-03-10 11:50", 1200)
    transactions += _make_amount_guessing_sequence("c2", "2024-03-10 12:00", 1201)
    transactions += [
        make_payment_row(5, timestamp, card)
        for timestamp in HISTORICAL_TIMESTAMPS
        for card in CARDS[:6]
    ]
    blacklisted = [*PASSPORTS[:2], *PASSPORTS[4:10]] * 2
    entry_days = [*DAYS, date(2024, 3, 17), date(2023, 1, 1)]
    return {
        "fact_transactions": transactions,
        "fact_blacklist": [
            (passport, rng.choice(entry_days)) for passport in blacklisted
        ],
        "dim_clients": dim_clients + duplicate_clients,
        "dim_accounts": dim_accounts,
        "dim_cards": dim_cards,
        "dim_terminals": [
            (terminal, "POS", rng.choice(CITIES), None, parse_timestamp("2024-01-01"))
            for terminal in [*TERMINALS[:-2], *TERMINALS[:5], "closed", "closed"]
        ],
        "bank_clients": bank_clients + duplicate_clients,
        "bank_accounts": bank_accounts,
        "bank_cards": bank_cards,
        "load_marks": [
            ("BANK", "TERMINALS", parse_timestamp("2024-03-09")),
            ("BANK", "CLIENTS", WATERMARK),
            ("BANK", "ACCOUNTS", None),
            ("OTHER", "CARDS", parse_timestamp("2000-01-01")),
        ],
        "drop_rows": _make_drop_rows(rng, transactions),
    }
