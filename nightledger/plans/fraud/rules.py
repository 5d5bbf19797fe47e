"""The two fraud rules.

Rule 1 flags payments by clients whose passport has expired or is blacklisted. Rule 2 flags
payments on accounts whose contract has ended. A document is valid until midnight at the *start* of
its expiry date, and a blacklist entry applies regardless of its date.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import timestamp_literal, start_of_day, next_run_time
from nightledger.functions.payments import is_successful_payment
from nightledger.functions.text import NAME_PARTS, full_name
from nightledger.operators.sketches import (
    KeyPrefilter,
    build_key_prefilter,
    selective_join,
)
from nightledger.operators.skew import lookup_join
from nightledger.plans.links import (
    join_cardholders,
    read_clients,
    join_holdings,
    get_latest_transaction_time,
    read_clients_with_blacklist_date,
    get_time_upper_bound,
    with_blacklist_date,
)
from nightledger.schemas import TRANSACTIONS
from nightledger.storage.scratch import materialize, with_size_stats, scratch_path
from nightledger.storage.warehouse import Release

# The ``event_type`` value for each rule's findings in the mart.
PASSPORT_EVENT = "1"
CONTRACT_EVENT = "2"

# A rule maps a payment timestamp to a predicate on cardholder columns that is true for violations.
Rule = Callable[[Column], Column]

# Rule 1 deduplicates its findings on these columns.
_PERSON_COLUMNS = (*NAME_PARTS, "phone", "passport_num", "passport_valid_to")
_VIOLATION_COLUMNS = (
    *_PERSON_COLUMNS,
    "account_num",
    "stored_card",
    "trans_id",
    "trans_date",
)


def is_blacklisted() -> Column:
    return F.col("listed_since").isNotNull()


def is_passport_expired(at: Column) -> Column:
    return at > start_of_day("passport_valid_to")


def bad_passport(at: Column) -> Column:
    return is_passport_expired(at) | is_blacklisted()


def contract_ended(at: Column) -> Column:
    return at > start_of_day("valid_to")


def any_rule(at: Column) -> Column:
    return bad_passport(at) | contract_ended(at)


def filter_at_risk_holders(
    holders: DataFrame, cutoff: datetime | None, rule: Rule
) -> DataFrame:
    """Keep the cardholders who could violate ``rule`` with a payment made up to ``cutoff``.

    Rules are monotonic in time, so evaluating at the cutoff is sufficient. This filters out most
    cardholders before the join with the fact table.
    """
    return holders.filter(rule(timestamp_literal(cutoff)))


def _build_card_prefilter(
    holders: DataFrame, folder: str | None = None
) -> KeyPrefilter:
    return build_key_prefilter(
        holders.dropna(subset="card_num"), "card_num", folder, store=True
    )


def _find_violations(
    transactions: DataFrame,
    holders: DataFrame,
    rule: Rule,
    prefilter: KeyPrefilter | None = None,
) -> DataFrame:
    """Return one row for each pair of payment and matching card that violates ``rule``."""
    payments = transactions.filter(is_successful_payment()).select(
        "card_num", "trans_id", "trans_date"
    )
    joined = selective_join(
        payments, holders.dropna(subset="card_num"), "card_num", prefilter
    )
    return joined.filter(rule(F.col("trans_date")))


def _format_report(violations: DataFrame, event_type: str) -> DataFrame:
    return violations.select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
        F.lit(event_type).alias("event_type"),
        next_run_time("trans_date").alias("report_dt"),
    )


def _watched(
    tables: Release, clients: DataFrame, cutoff: datetime | None, rule: Rule
) -> DataFrame:
    return filter_at_risk_holders(
        join_holdings(tables, clients).drop("client_id", "date_of_birth"), cutoff, rule
    )


def _evaluate_rule(
    tables: Release, rule: Rule, days: Collection[date] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return at-risk holdings and their violations, materialized to join the fact table only once."""
    cutoff = (
        datetime.combine(max(days), time.max) if days else get_time_upper_bound(tables)
    )
    at_risk_holdings = materialize(
        _watched(tables, read_clients_with_blacklist_date(tables), cutoff, rule)
    )
    violations = _find_violations(
        tables.read(TRANSACTIONS, days),
        at_risk_holdings,
        rule,
        _build_card_prefilter(at_risk_holdings),
    )
    return at_risk_holdings, materialize(violations)


def _find_unused_holdings(
    violations: DataFrame, at_risk_holdings: DataFrame
) -> DataFrame:
    """Return blacklisted clients' holdings that have no payments."""
    used_cards = violations.filter(is_blacklisted()).select("card_num").distinct()
    return lookup_join(
        at_risk_holdings.filter(is_blacklisted()), used_cards, "card_num", "left_anti"
    )


def _build_passport_report(
    violations: DataFrame, at_risk_holdings: DataFrame | None
) -> DataFrame:
    """Build the deduplicated report for rule 1.

    If ``at_risk_holdings`` is given, also report blacklisted clients' unused holdings, with a null
    event time.
    """
    passport_violations = violations.filter(bad_passport(F.col("trans_date")))
    if at_risk_holdings is not None:
        passport_violations = passport_violations.unionByName(
            _find_unused_holdings(violations, at_risk_holdings),
            allowMissingColumns=True,
        )
    return _format_report(
        passport_violations.select(*_VIOLATION_COLUMNS).distinct(), PASSPORT_EVENT
    )


def _build_combined_report(
    violations: DataFrame, at_risk_holdings: DataFrame | None
) -> DataFrame:
    contract_report = _format_report(
        violations.filter(contract_ended(F.col("trans_date"))), CONTRACT_EVENT
    )
    return _build_passport_report(violations, at_risk_holdings).union(contract_report)


def passport_findings(tables: Release) -> DataFrame:
    """Return the mart rows for rule 1. Duplicate payments are reported once."""
    at_risk_holdings, violations = _evaluate_rule(tables, bad_passport)
    return _build_passport_report(violations, at_risk_holdings)


def contract_findings(tables: Release) -> DataFrame:
    """Return the mart rows for rule 2. Payments are not deduplicated."""
    transactions = tables.read(TRANSACTIONS)
    holders = join_cardholders(tables, read_clients(tables)).select(
        "card_num", "valid_to", *_PERSON_COLUMNS
    )
    at_risk_holders = with_size_stats(
        filter_at_risk_holders(holders, get_time_upper_bound(tables), contract_ended)
    )
    return _format_report(
        _find_violations(transactions, at_risk_holders, contract_ended), CONTRACT_EVENT
    )


def findings(tables: Release, days: Collection[date] | None = None) -> DataFrame:
    """Return the mart rows for both rules, over the full history or only payments on ``days``."""
    at_risk_holdings, violations = _evaluate_rule(tables, any_rule, days)
    return _build_combined_report(
        violations, at_risk_holdings if days is None else None
    )


class IncrementalFindings:
    """Compute ``findings`` incrementally over loads that leave the bank's dimensions unchanged.

    The ``baseline`` facts are joined only once, to all holdings at risk as of the final load, which
    finalizes most of their findings. A violation stays pending only if a load may blacklist its
    client or redeliver its payment. Each load appends its violations to the pending set, which is
    then re-evaluated against the blacklist as of that load.
    """

    def __init__(
        self,
        baseline: Release,
        incoming_transactions: DataFrame,
        incoming_blacklist: DataFrame,
    ):
        self._stored = baseline
        self._folder = scratch_path(baseline.spark, "findings")
        self._open_folder = scratch_path(baseline.spark, "breaches")
        self._payments = incoming_transactions.filter(is_successful_payment())
        self._coming = incoming_blacklist.groupBy("passport_num").agg(
            F.min("entry_dt").alias("coming")
        )
        self._watched: DataFrame | None = None
        self._screen: KeyPrefilter | None = None
        self._settled: DataFrame | None = None
        self._idle: DataFrame | None = None

    def _watch(self, tables: Release, cutoff: datetime | None) -> DataFrame:
        blacklist_columns = {
            "listed_later": ~is_blacklisted() & F.col("coming").isNotNull(),
            "listed_since": F.least("listed_since", "coming"),
        }
        incoming_blacklist = with_size_stats(self._coming)
        clients = lookup_join(
            read_clients_with_blacklist_date(tables),
            incoming_blacklist,
            "passport_num",
            "left",
        )
        clients = clients.withColumns(blacklist_columns).drop("coming")
        return materialize(
            _watched(tables, clients, cutoff, any_rule), folder=self._folder
        )

    def _link_history(self, tables: Release) -> None:
        history_cutoff = get_time_upper_bound(self._stored)
        paid_at = F.col("trans_date")
        # Only late-arriving payments can duplicate a stored one, so the other IDs aren't needed.
        late_id = F.when(
            paid_at <= timestamp_literal(history_cutoff), F.col("trans_id")
        ).alias("trans_id")
        incoming_summary = materialize(
            self._payments.groupBy(late_id).agg(F.max(paid_at).alias("trans_date"))
        )
        cutoff = max(
            filter(
                None, [history_cutoff, get_latest_transaction_time(incoming_summary)]
            ),
            default=None,
        )
        self._watched = at_risk_holdings = self._watch(tables, cutoff)
        self._screen = _build_card_prefilter(at_risk_holdings, self._folder)
        violations = _find_violations(
            self._stored.read(TRANSACTIONS), at_risk_holdings, any_rule, self._screen
        )
        self._settle(materialize(violations), incoming_summary.select("trans_id"))

    def _settle(self, historical_violations: DataFrame, late_ids: DataFrame) -> None:
        resent_ids = late_ids.withColumn("resent", F.lit(True))
        flagged = lookup_join(historical_violations, resent_ids, "trans_id", "left")
        is_pending = F.col("listed_later") | F.col("resent").isNotNull()
        materialize(
            flagged.filter(is_pending).select(*historical_violations.columns),
            folder=self._open_folder,
        )
        finalized_findings = _build_combined_report(flagged.filter(~is_pending), None)
        self._settled = materialize(finalized_findings, folder=self._folder)
        self._idle = materialize(
            _find_unused_holdings(historical_violations, self._watched),
            folder=self._folder,
        )

    def after_load(self, tables: Release, added: DataFrame) -> DataFrame:
        """Return the full-history findings, given the transactions ``added`` by the latest load."""
        if self._watched is None:
            self._link_history(tables)
        new_violations = _find_violations(added, self._watched, any_rule, self._screen)
        materialize(new_violations, folder=self._open_folder)
        pending_violations = tables.spark.read.schema(new_violations.schema).parquet(
            f"{self._open_folder}/*"
        )
        report_inputs = (
            with_blacklist_date(tables, df.drop("listed_since"))
            for df in (pending_violations, self._idle)
        )
        return self._settled.union(_build_combined_report(*report_inputs))
