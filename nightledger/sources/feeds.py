"""The three file feeds: how their files are named, and what their rows mean.

Everything here takes *drop rows* (``schemas.DROP_ROWS``): one row per text line or sheet row. The
row parsers are plain projections, so they serve batches and streams alike. Their expressions are
large and needed by every batch, so each is built once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import (
    timestamp_literal,
    start_of_day,
    parse_date,
    parse_day_first,
    parse_timestamp,
)
from nightledger.functions.payments import parse_amount
from nightledger.functions.text import full_match, array_item_or_null
from nightledger.schemas import TERMINALS, TRANSACTIONS

BACKUP_SUFFIX = ".backup"
# Of several delivered rows for one key, the greatest in this order is the last word.
DELIVERY_ORDER = ("file_date", "file_name", "row_no")


@dataclass(frozen=True)
class Feed:
    """Files named ``<prefix>DDMMYYYY*<extension>``. A workbook's sheet is named as its feed."""

    name: str
    prefix: str
    extension: str
    header: tuple[str, ...]

    @property
    def is_text(self) -> bool:
        return self.extension == ".txt"

    @cache
    def owns_file(self, suffix: str = "") -> Column:
        name = F.col("file_name")
        return name.startswith(self.prefix) & name.endswith(self.extension + suffix)

    @cache
    def owns_row(self) -> Column:
        sheet = F.col("sheet_name")
        return self.owns_file() & (
            sheet.isNull() if self.is_text else sheet == self.name
        )

    @cache
    def file_date(self) -> Column:
        return parse_day_first(F.substring("file_name", len(self.prefix) + 1, 8))

    def fields(self) -> Column:
        """A row's fields, left to right. Text has no quoting: every semicolon separates."""
        return F.split("raw_line", ";") if self.is_text else F.col("cells")


# File names and expected header rows, as agreed with the sending systems.
TRANSACTION_FEED = Feed(
    "transactions",
    "transactions_",
    ".txt",
    (
        "trans_id",
        "transaction_date",
        "amt",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
    ),
)
BLACKLIST_FEED = Feed("blacklist", "passport_blacklist_", ".xlsx", ("date", "passport"))
TERMINAL_FEED = Feed(
    "terminals",
    "terminals_",
    ".xlsx",
    ("terminal_id", "terminal_type", "terminal_city", "terminal_address"),
)
FEEDS = (TRANSACTION_FEED, BLACKLIST_FEED, TERMINAL_FEED)


@cache
def feed_name() -> Column:
    """The feed that ``file_name`` belongs to; null for a stray file."""
    return F.coalesce(*(F.when(feed.owns_file(), feed.name) for feed in FEEDS))


def matches_file_date(file_date: date) -> Column:
    """Whether ``file_name`` starts as a feed's files of that date do. A scan can skip by this."""
    stamp = f"{file_date:%d%m}{file_date.year:04d}"
    return reduce(
        or_, (F.col("file_name").startswith(feed.prefix + stamp) for feed in FEEDS)
    )


def is_from_real_files(rows: DataFrame) -> bool:
    """Rows read from real files also tell their ``file_size`` and any ``problem`` with the file."""
    return "file_size" in rows.columns


def build_file_inventory(rows: DataFrame) -> DataFrame:
    """One row per file: ``feed``, ``file_date``, ``n_rows``, ``arrived_at`` and ``loadable``.

    Any transactions file with content can be loaded. A workbook needs a date, which its rows depend
    on, and its feed's sheet. A real file also has a ``file_size``, a ``content_hash`` and maybe a
    ``problem``. A landed one cannot change under its name, so its hash is simply 0.
    """
    if is_from_real_files(rows):
        content = F.xxhash64(
            "file_size", "sheet_name", "row_no", "raw_line", F.to_json("cells")
        )
        described = [F.bit_xor(content), F.max("file_size"), F.max("problem")]
    else:
        described = [
            F.expr("bigint(0)"),
            F.expr("bigint(NULL)"),
            F.expr("string(NULL)"),
        ]
    sheets = rows.groupBy("file_name", "sheet_name").agg(
        F.count("row_no").alias("n_rows"),
        F.max("arrived_at").alias("arrived_at"),
        *(
            each.alias(name)
            for each, name in zip(described, ("hash", "file_size", "problem"))
        ),
    )
    file_date = F.coalesce(
        *(F.when(feed.owns_file(), feed.file_date()) for feed in FEEDS)
    )
    is_dated_sheet = F.col("file_date").isNotNull() & (
        F.col("sheet_name") == F.col("feed")
    )
    is_text = TRANSACTION_FEED.owns_file() & F.isnull("problem")
    return (
        sheets.withColumns({"feed": feed_name(), "file_date": file_date})
        .groupBy("file_name", "feed", "file_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("arrived_at").alias("arrived_at"),
            (F.count_if(is_text | is_dated_sheet) > 0).alias("loadable"),
            F.bit_xor("hash").alias("content_hash"),
            F.max("file_size").alias("file_size"),
            F.max("problem").alias("problem"),
        )
    )


def check_headers(rows: DataFrame) -> DataFrame:
    """Per feed file, the ``status`` of its header (ok, reordered, different or missing)."""
    header = F.col("header")
    expected = F.col("expected")
    fields = F.coalesce(*(F.when(feed.owns_row(), feed.fields()) for feed in FEEDS))
    agreed = F.coalesce(
        *(F.when(feed.owns_file(), F.lit(list(feed.header))) for feed in FEEDS)
    )
    status = (
        F.when(header.isNull(), "missing")
        .when(header == expected, "ok")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    n_columns = F.array_size(header).alias("n_columns")
    headers = (
        rows.filter("row_no = 1").select("file_name", fields.alias("header")).dropna()
    )
    return (
        rows.select("file_name")
        .distinct()
        .join(headers, "file_name", "left")
        .withColumns({"feed": feed_name(), "expected": agreed})
        .dropna(subset="feed")
        .select("file_name", "feed", status.alias("status"), n_columns)
    )


def _evaluate_once(value: Column) -> Column:
    """Evaluate an expression once per row. A plain column is copied into each filter above it."""
    return F.explode(F.array(value))


def _data_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.filter(feed.owns_row()).filter("row_no > 1")


def _dated_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    with_date = _data_rows(rows, feed).withColumn(
        "file_date", _evaluate_once(feed.file_date())
    )
    return with_date.filter("file_date IS NOT NULL")


@cache
def _typed_fields() -> Column:
    """A line's ``fields`` as a struct of fact columns; a field that doesn't parse is null."""
    text = {
        name: array_item_or_null("fields", position)
        for position, name in enumerate(TRANSACTIONS.columns)
    }
    is_id = full_match(text["trans_id"], "[0-9]{1,18}")
    typed = text | {
        "trans_id": F.when(is_id, text["trans_id"].try_cast("bigint")),
        "trans_date": parse_timestamp(text["trans_date"]),
        "amt": parse_amount(text["amt"]),
    }
    return F.struct(*(value.alias(name) for name, value in typed.items()))


_REJECT_REASON_SQL = """
    CASE
        WHEN size(fields) != 7 THEN 'field_count'
        WHEN typed.trans_id IS NULL THEN 'trans_id'
        WHEN typed.trans_date IS NULL THEN 'trans_date'
        WHEN typed.amt IS NULL AND fields[2] != '' THEN 'amt'
    END
"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each ``raw_line``'s fields, bound by position and typed.

    ``reason`` names the first check that the line fails, and is null if it is well formed.
    """
    return (
        lines.withColumn("fields", _evaluate_once(TRANSACTION_FEED.fields()))
        .withColumn("typed", _evaluate_once(_typed_fields()))
        .selectExpr(*lines.columns, "typed.*", f"{_REJECT_REASON_SQL} AS reason")
    )


def transaction_lines(rows: DataFrame) -> DataFrame:
    """Every non-empty line of the transaction files, parsed, with where and when it came."""
    lines = (
        _data_rows(rows, TRANSACTION_FEED)
        .filter("raw_line != ''")
        .drop("sheet_name", "cells")
    )
    return parse_lines(lines.withColumn("file_date", TRANSACTION_FEED.file_date()))


def select_well_formed(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NULL").drop("raw_line", "reason")


def select_malformed(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NOT NULL").select(
        "file_name", "row_no", "raw_line", "reason"
    )


def blacklist_rows(rows: DataFrame) -> DataFrame:
    """The entries of dated blacklist files. ``entry_dt`` is null unless it is a plain ISO date."""
    return _dated_rows(rows, BLACKLIST_FEED).select(
        "file_date",
        parse_date(array_item_or_null("cells", 0)).alias("entry_dt"),
        array_item_or_null("cells", 1).alias("passport_num"),
    )


@cache
def terminal_columns() -> tuple[Column, ...]:
    """A terminal row's ``cells`` as dimension columns, created at midnight of its ``file_date``."""
    names = [TERMINALS.key, *TERMINALS.attributes]
    cells = [
        array_item_or_null("cells", position).alias(name)
        for position, name in enumerate(names)
    ]
    return (
        *cells,
        start_of_day("file_date").alias("create_dt"),
        timestamp_literal(None).alias("update_dt"),
    )


def terminal_rows(rows: DataFrame) -> DataFrame:
    """The rows of dated terminal snapshots, with the columns of ``DELIVERY_ORDER``."""
    return _dated_rows(rows, TERMINAL_FEED).select(*DELIVERY_ORDER, *terminal_columns())
