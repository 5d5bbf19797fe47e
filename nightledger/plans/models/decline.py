"""Predict the probability that a transaction is declined.

A logistic regression on amount, hour and type gives the baseline odds. Per-card and per-terminal
offsets then adjust them for decline history, shrunk towards zero when there are few transactions.

The regression is fitted on counts per feature combination, which total a few thousand rows at any
transaction volume. Training therefore scans the fact table twice rather than once per iteration.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.payments import is_failed, is_night
from nightledger.operators.skew import lookup_join
from nightledger.plans.models.holdout import split_latest_week
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.session import create_small_df
from nightledger.site import create_dry_run_warehouse
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Release, Warehouse

DECLINE_WEIGHTS = Table("decline_weights", "term string, weight double")
DECLINE_OFFSETS = Table("decline_offsets", "party string, id string, log_odds double")
DECLINE_SCORES = Table(
    "decline_scores",
    "trans_id bigint, trans_date timestamp_ntz, failed boolean, score double",
)
DECLINE_QUALITY = Table(
    "decline_quality",
    "n_scored bigint, failed_share double, mean_score double, roc_auc double",
)

_ENTITY_COLUMNS = ("card_num", "terminal")
_INTERCEPT = "intercept"
# Expected failure count at which an entity's own history and the prior have equal weight.
_PRIOR_FAILURES = {"card_num": 2.0, "terminal": 30.0}
_SCORE_BINS = 10_000


def _features() -> dict[str, Column]:
    log_amount = F.floor(F.log(F.when(F.col("amt") > 0, F.col("amt"))) * 4) / 4
    features = {
        "log_amount": log_amount,
        "no_amount": log_amount.isNull(),
        "night": is_night(),
    }
    features |= {
        oper_type: F.col("oper_type") == oper_type
        for oper_type in ("WITHDRAW", "DEPOSIT", "REFUND")
    }
    return {name: F.zeroifnull(expr.cast("double")) for name, expr in features.items()}


def _log_odds(weights: dict[str, float]) -> Column:
    return sum(
        (weights[name] * expr for name, expr in _features().items()),
        weights[_INTERCEPT],
    )


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_weights(labelled_df: DataFrame) -> dict[str, float]:
    features = _features()
    counts_df = labelled_df.groupBy(
        *features.values(), is_failed().cast("double")
    ).count()
    # Add a low-weight pseudo-observation per class so small or single-class data can be fitted.
    zeros = (0.0,) * len(features)
    ddl = ", ".join(f"{name} double" for name in (*features, "label", "n"))
    pseudo_counts_df = create_small_df(
        labelled_df.sparkSession, [(*zeros, 0.0, 0.01), (*zeros, 1.0, 0.01)], ddl
    )
    smoothed_df = materialize(pseudo_counts_df.union(counts_df))
    training_df = smoothed_df.withColumn(
        "features", array_to_vector(F.array(*features))
    )
    model = LogisticRegression(weightCol="n", regParam=1e-4, tol=1e-4).fit(training_df)
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def fit_decline_model(draft: Draft, transactions_df: DataFrame) -> None:
    """Fit on transactions with a known result, and write the weights and offsets tables."""
    labelled_df = transactions_df.filter("oper_result IS NOT NULL")
    weights = _fit_weights(labelled_df)
    draft.replace(
        DECLINE_WEIGHTS,
        create_small_df(draft.spark, weights.items(), DECLINE_WEIGHTS.ddl),
    )
    prior = F.coalesce(
        *(F.when(F.col("party") == name, n) for name, n in _PRIOR_FAILURES.items())
    )
    observed_to_expected = (F.count_if("failed") + prior) / (F.sum("expected") + prior)
    offsets_df = (
        labelled_df.withColumns(
            {"failed": is_failed(), "expected": _probability(_log_odds(weights))}
        )
        .unpivot(["failed", "expected"], list(_ENTITY_COLUMNS), "party", "id")
        .dropna(subset="id")
        .groupBy("party", "id")
        .agg(F.log(observed_to_expected).alias("log_odds"))
    )
    draft.replace(DECLINE_OFFSETS, offsets_df)


def score_declines(tables: Release, transactions_df: DataFrame) -> DataFrame:
    """Add the stored model's ``score``. Unseen cards and terminals get a zero offset."""
    log_odds = _log_odds(dict(tables.read(DECLINE_WEIGHTS).collect()))
    joined_df = transactions_df
    for entity in _ENTITY_COLUMNS:
        entity_df = tables.read(DECLINE_OFFSETS).filter(F.col("party") == entity)
        offsets_df = entity_df.select("id", "log_odds").toDF(entity, f"{entity}_offset")
        joined_df = lookup_join(
            joined_df, offsets_df, entity, "left", profile=transactions_df
        )
        log_odds += F.zeroifnull(f"{entity}_offset")
    return joined_df.select(
        *transactions_df.columns, _probability(log_odds).alias("score")
    )


def evaluate_scores(scores_df: DataFrame) -> DataFrame:
    """Compute calibration and ROC AUC from a score histogram with a fixed number of bins."""
    histogram_df = scores_df.groupBy(F.floor(F.col("score") * _SCORE_BINS)).agg(
        F.count_if("failed"), F.count_if(~F.col("failed")), F.sum("score")
    )
    n_failed = n_succeeded = score_sum = concordant_pairs = 0
    for _, bin_failed, bin_succeeded, bin_score_sum in sorted(histogram_df.collect()):
        concordant_pairs += bin_failed * (n_succeeded + bin_succeeded / 2)
        n_failed = n_failed + bin_failed
        n_succeeded = n_succeeded + bin_succeeded
        score_sum = score_sum + bin_score_sum
    n_scored = n_failed + n_succeeded
    roc_auc = (
        concordant_pairs / (n_failed * n_succeeded)
        if n_failed and n_succeeded
        else None
    )
    metrics = (
        [(n_scored, n_failed / n_scored, score_sum / n_scored, roc_auc)]
        if n_scored
        else []
    )
    return create_small_df(scores_df.sparkSession, metrics, DECLINE_QUALITY.ddl)


def train_and_score(warehouse: Warehouse) -> DataFrame:
    """Fit on all but the latest week, score that week, and publish model, scores and metrics."""
    with warehouse.change() as draft:
        split = split_latest_week(draft.read(TRANSACTIONS))
        fit_decline_model(draft, split.earlier)
        predictions_df = score_declines(
            draft, split.week.filter("oper_result IS NOT NULL")
        )
        scores_df = draft.replace(
            DECLINE_SCORES, predictions_df.withColumn("failed", is_failed())
        )
        draft.replace(DECLINE_QUALITY, evaluate_scores(scores_df))
    return scores_df


def decline_risk_model(spark: SparkSession, location: str) -> DataFrame:
    """Score the latest week's transactions for decline risk, training on earlier transactions."""
    return train_and_score(create_dry_run_warehouse(spark, location))
