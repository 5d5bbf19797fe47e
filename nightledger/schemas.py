"""Schemas of tables shared across jobs. Job-specific tables are declared next to their job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A named table with a fixed schema, written as ``name type`` pairs joined by ``", "``.

    If ``day_of`` is set, the table is partitioned by that column's calendar day, so individual
    days can be read and overwritten.
    """

    name: str
    ddl: str
    day_of: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split(" ", 1) for field in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        )
        return df.selectExpr(*casts)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension with a key, attributes and create/update timestamps.

    ``name`` identifies its watermark. ``source`` is the bank table it is loaded from, or None
    if it is loaded from files.
    """

    name: str
    table: Table
    source: Table | None = None

    @property
    def key(self) -> str:
        return self.table.columns[0]

    @property
    def has_primary_key(self) -> bool:
        """Whether the bank enforces the key. Keys from files may be null, duplicated or skewed."""
        return self.source is not None

    @property
    def attributes(self) -> list[str]:
        return self.table.columns[1:-2]

    @property
    def staging(self) -> Table:
        return Table(f"stg_{self.name.lower()}", self.table.ddl)


_CHANGE_DATES_DDL = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_CLIENT_DDL = (
    "client_id string, last_name string, first_name string, patronymic string, "
    "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
    f"{_CHANGE_DATES_DDL}"
)

TERMINALS = Dimension(
    "TERMINALS",
    Table(
        "dim_terminals",
        "terminal_id string, terminal_type string, terminal_city string, "
        f"terminal_address string, {_CHANGE_DATES_DDL}",
    ),
)
CARDS = Dimension(
    "CARDS",
    Table("dim_cards", f"card_num string, account_num string, {_CHANGE_DATES_DDL}"),
    Table("bank_cards", f"card_num string, account string, {_CHANGE_DATES_DDL}"),
)
ACCOUNTS = Dimension(
    "ACCOUNTS",
    Table(
        "dim_accounts",
        f"account_num string, valid_to date, client string, {_CHANGE_DATES_DDL}",
    ),
    Table(
        "bank_accounts",
        f"account string, valid_to date, client string, {_CHANGE_DATES_DDL}",
    ),
)
CLIENTS = Dimension(
    "CLIENTS", Table("dim_clients", _CLIENT_DDL), Table("bank_clients", _CLIENT_DDL)
)

BANK_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
DIMENSIONS = (TERMINALS, *BANK_DIMENSIONS)

TRANSACTIONS = Table(
    "fact_transactions",
    "trans_id bigint, trans_date timestamp_ntz, amt decimal(18,2), card_num string, "
    "oper_type string, oper_result string, terminal string",
    day_of="trans_date",
)
BLACKLIST = Table("fact_blacklist", "passport_num string, entry_dt date")
WATERMARKS = Table(
    "load_marks", "table_db string, table_name string, last_update_dt timestamp_ntz"
)
FRAUD_MART = Table(
    "rep_fraud",
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, "
    "report_dt timestamp_ntz",
    day_of="event_dt",
)

BASE_TABLES = (
    TRANSACTIONS,
    BLACKLIST,
    *(dimension.table for dimension in DIMENSIONS),
    WATERMARKS,
)

DROP_ROWS = Table(
    "drop_rows",
    "file_name string, sheet_name string, row_no bigint, raw_line string, cells array<string>, "
    "arrived_at timestamp_ntz",
)
ARCHIVED_WORKBOOKS = Table("archived_workbooks", "file_name string, file_bytes binary")
