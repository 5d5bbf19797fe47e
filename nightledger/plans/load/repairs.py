"""Repair and load quarantined lines that have only formatting errors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.plans.load.totals import restate_totals
from nightledger.plans.load.transactions import QUARANTINE
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.session import run_concurrently
from nightledger.site import drop_rows, create_dry_run_warehouse
from nightledger.sources.feeds import (
    select_malformed,
    parse_lines,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.warehouse import Warehouse

REPAIRED_LINES = Table(
    "repaired_lines", f"file_name string, row_no bigint, {TRANSACTIONS.ddl}"
)

# (field index, pattern, replacement), applied in order. Only unambiguous formats are repaired.
_REPAIR_RULES = (
    # Convert dd.MM.yyyy dates to yyyy-MM-dd.
    (1, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ", "$3-$2-$1 "),
    # Remove spaces used as thousands separators in the amount, for any number of digit groups.
    (2, r"(\A-?[0-9]{1,3}(?=(?: [0-9]{3})++(?:[,.]|\z))|(?!\A)\G[0-9]{3}) ", "$1"),
    # Convert a decimal point to a comma. A point followed by three digits is left unchanged
    # because it could be a thousands separator.
    (2, r"\A(-?[0-9]+)\.([0-9]{1,2})\z", "$1,$2"),
)
_SEPARATOR_AFTER_LAST_FIELD = r"\A((?:[^;]*;){6}[^;]*);\z"


def _apply_repair_rules(field: Column, position: Column) -> Column:
    repaired = {}
    for index, pattern, replacement in _REPAIR_RULES:
        repaired[index] = F.regexp_replace(
            repaired.get(index, field), pattern, replacement
        )
    return F.coalesce(
        *(F.when(position == index, text) for index, text in repaired.items()), field
    )


def repair_quarantine(warehouse: Warehouse) -> DataFrame:
    """Move quarantined lines that are valid after repair into the fact table.

    Returns them with their source file and row number, as also recorded in ``repaired_lines``.
    """
    fields = F.split(
        F.regexp_replace("raw_line", _SEPARATOR_AFTER_LAST_FIELD, "$1"), ";"
    )
    line = F.array_join(F.transform(fields, _apply_repair_rules), ";")
    with warehouse.change() as draft:
        quarantined = draft.read(QUARANTINE)
        parsed = parse_lines(
            quarantined.select(F.struct("*").alias("held"), line.alias("raw_line"))
        )
        lineage = {name: F.col("held")[name] for name in ("file_name", "row_no")}
        repaired = draft.append(
            REPAIRED_LINES, select_well_formed(parsed).withColumns(lineage)
        )
        remaining = parsed.filter("reason IS NOT NULL").select("held.*")
        append_task = partial(draft.append, TRANSACTIONS, repaired)
        run_concurrently(
            draft.spark, [append_task, partial(draft.replace, QUARANTINE, remaining)]
        )
        restate_totals(draft, repaired.limit(0), repaired)
    return repaired


def transactions_repair(spark: SparkSession, location: str) -> DataFrame:
    """Return the transactions recovered from lines that had only formatting errors."""
    warehouse = create_dry_run_warehouse(spark, location)
    with warehouse.change() as draft:
        draft.append(
            QUARANTINE, select_malformed(transaction_lines(drop_rows(spark, location)))
        )
    return repair_quarantine(warehouse)
