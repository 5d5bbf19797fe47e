"""Unsupervised detection of payments that are anomalous for their card.

A card's profile describes its distributions of amount, time of day and city, each shrunk towards a
bank-wide prior when the card has few payments. A payment's score is its surprisal (negative
log-likelihood) under that profile. Profiles are stored as sums to allow leave-one-out scoring, so
an outlier is excluded from the card statistics it is scored against.

Zero, negative and null amounts have no logarithm. They form a separate category, counted in
``n_odd``, and are scored by how rare such amounts are for the card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.payments import is_successful_payment
from nightledger.operators.ordering import running_total
from nightledger.operators.skew import lookup_join
from nightledger.plans.links import with_city
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.site import create_dry_run_warehouse
from nightledger.storage.scratch import materialize, with_size_stats
from nightledger.storage.warehouse import Draft, Release, Warehouse

_QUARTER_COLUMNS = tuple(f"n_quarter_{quarter}" for quarter in range(4))
_STAT_COLUMNS = ("n", "n_odd", "amount_sum", "amount_squares", *_QUARTER_COLUMNS)
_STATS_DDL = ", ".join(f"{name} double" for name in _STAT_COLUMNS)
CARD_PLACE_PROFILES = Table(
    "place_habits", f"card_num string, place string, {_STATS_DDL}"
)
PAYMENT_SCORES = Table(
    "payment_scores",
    "trans_id bigint, trans_date timestamp_ntz, card_num string, amt decimal(18,2), "
    "terminal string, city string, score double, reason string",
)

# Weight of the bank-wide prior, as a pseudo-count of payments per card.
_PRIOR_PAYMENTS = 4.0
# Log amounts are modelled with a heavy-tailed Student's t-distribution.
_DEGREES_OF_FREEDOM = 8.0
_MIN_VARIANCE = 0.01
_MIN_CHANCE_OF_NEW_PLACE = 0.001


def _payments(tables: Release) -> DataFrame:
    """Return successful card payments with features. A null city maps to an empty ``place``."""
    payments_df = (
        tables.read(TRANSACTIONS)
        .filter(is_successful_payment() & F.col("card_num").isNotNull())
        .drop("oper_type", "oper_result")
    )
    features = {
        "place": F.coalesce("city", F.lit("")),
        "log_amount": F.log("amt"),
        "quarter": F.expr("hour(trans_date) div 6").cast("int"),
    }
    return with_city(tables, payments_df).withColumns(features)


def fit_card_profiles(draft: Draft, payments_df: DataFrame) -> None:
    """Aggregate and store payment statistics per card and place."""
    log_amount = F.col("log_amount")
    quarter_counts = (
        F.count_if(F.col("quarter") == i).alias(name)
        for i, name in enumerate(_QUARTER_COLUMNS)
    )
    stats_df = payments_df.groupBy("card_num", "place").agg(
        F.count("*").alias("n"),
        F.count_if(log_amount.isNull()).alias("n_odd"),
        F.zeroifnull(F.sum(log_amount)).alias("amount_sum"),
        F.zeroifnull(F.sum(log_amount * log_amount)).alias("amount_squares"),
        *quarter_counts,
    )
    draft.replace(CARD_PLACE_PROFILES, stats_df)


def _feature_surprisal(value_count: Column, prior_prob: Column) -> Column:
    """Return a feature value's surprisal from its smoothed leave-one-out frequency for the card."""
    n_other_payments = F.col("n") - 1
    return -F.log(
        (value_count - 1 + _PRIOR_PAYMENTS * prior_prob)
        / (n_other_payments + _PRIOR_PAYMENTS)
    )


def _amount_surprisal(global_means: dict[str, float]) -> Column:
    """Return the log amount's surprisal, which is zero at or below the card's smoothed mean.

    ``global_means`` holds the bank-wide per-payment mean of each profile statistic.
    """
    log_amount = F.col("log_amount")
    weight = F.col("n") - F.col("n_odd") - 1 + _PRIOR_PAYMENTS
    prior_weight = _PRIOR_PAYMENTS / ((1 - global_means["n_odd"]) or 1)
    mean = (
        F.col("amount_sum") - log_amount + prior_weight * global_means["amount_sum"]
    ) / weight
    sum_squares = (
        F.col("amount_squares")
        - log_amount * log_amount
        + prior_weight * global_means["amount_squares"]
    )
    variance = F.greatest(sum_squares / weight - mean * mean, F.lit(_MIN_VARIANCE))
    excess = F.greatest(log_amount - mean, F.lit(0.0))
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(excess * excess / variance / _DEGREES_OF_FREEDOM)
    )


def score_payments(tables: Release, payments_df: DataFrame) -> DataFrame:
    """Return payments with an anomaly ``score`` and its largest component as ``reason``.

    The payments must be the ones the profiles were fitted on.
    """
    stats_df = tables.read(CARD_PLACE_PROFILES)
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in _STAT_COLUMNS]
    # Estimate the probability of a new place as the share of payments whose card-place pair occurs
    # once (Good-Turing). Unlike the place's overall frequency, this doesn't penalise small towns.
    global_totals = (
        stats_df.agg(*sum_exprs, F.count_if(F.col("n") == 1).alias("new_place"))
        .first()
        .asDict()
    )
    global_means = {
        name: value / (global_totals["n"] or 1) for name, value in global_totals.items()
    }
    place_counts_df = stats_df.select("card_num", "place", F.col("n").alias("n_here"))
    profiles_df = with_size_stats(
        place_counts_df.join(stats_df.groupBy("card_num").agg(*sum_exprs), "card_num")
    )
    place_surprisal = _feature_surprisal(
        F.col("n_here"), F.lit(max(global_means["new_place"], _MIN_CHANCE_OF_NEW_PLACE))
    )
    quarter = F.col("quarter")
    is_log_null = F.isnull("log_amount")
    null_log_surprisal = _feature_surprisal(
        F.col("n_odd"), F.lit(global_means["n_odd"])
    )
    surprisals = {
        "amount": F.when(~is_log_null, _amount_surprisal(global_means)).otherwise(0.0),
        "odd_amount": F.when(is_log_null, null_log_surprisal).otherwise(0.0),
        "hour": _feature_surprisal(
            F.array(*_QUARTER_COLUMNS)[quarter],
            F.lit([global_means[name] for name in _QUARTER_COLUMNS])[quarter],
        ),
        "place": F.when(F.col("city").isNotNull(), place_surprisal).otherwise(0.0),
    }
    components = {name: F.col(f"{name}_surprise") for name in surprisals}
    max_component = F.greatest(*components.values())
    reason = F.coalesce(
        *(
            F.when(component == max_component, name)
            for name, component in components.items()
        )
    )
    payment_columns = ("trans_id", "trans_date", "card_num", "amt", "terminal", "city")
    return (
        lookup_join(payments_df, profiles_df, ["card_num", "place"])
        .withColumns(
            {f"{name}_surprise": surprisal for name, surprisal in surprisals.items()}
        )
        .select(
            *payment_columns,
            F.bround(sum(components.values()), 3).alias("score"),
            reason.alias("reason"),
        )
    )


def rank_payments(warehouse: Warehouse) -> DataFrame:
    """Publish profiles and scores, and return the scores with ``rank`` 1 for the most anomalous.

    Ties share a rank, so ranks are computed from counts per score without sorting the payments.
    """
    with warehouse.change() as draft:
        payments_df = materialize(_payments(draft))
        fit_card_profiles(draft, payments_df)
        scores_df = draft.replace(PAYMENT_SCORES, score_payments(draft, payments_df))
    counts_df = scores_df.groupBy(F.lit(0).alias("all"), "score").count()
    ranks_df = running_total(
        counts_df, "all", [F.desc("score")], F.col("count")
    ).select("score", F.expr("running - count + 1").alias("rank"))
    return lookup_join(scores_df, with_size_stats(ranks_df), "score").select(
        *scores_df.columns, "rank"
    )


def payment_anomaly_model(spark: SparkSession, location: str) -> DataFrame:
    """Rank successful card payments by how anomalous their amount, hour and place are."""
    return rank_payments(create_dry_run_warehouse(spark, location))
