"""Tests for model accuracy on holdout data, target leakage and edge-case inputs."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from nightledger.plans import models
from nightledger.plans.models.decline import DECLINE_QUALITY, train_and_score
from nightledger.plans.models.segments import FEATURES
from nightledger.site import create_dry_run_warehouse
from tests.support import (
    to_multiset,
    load_into_duckdb,
    make_payment_row,
    write_location,
)


@pytest.fixture(scope="module")
def operations(sample):
    return load_into_duckdb(sample).execute("FROM fact_transactions").fetchall()


@pytest.fixture(scope="module")
def week_starts(operations):
    return max(row[1] for row in operations).date() - timedelta(days=6)


@pytest.fixture(scope="module")
def declines(spark, sample):
    warehouse = create_dry_run_warehouse(spark, sample)
    return (
        train_and_score(warehouse).toPandas(),
        warehouse.read(DECLINE_QUALITY).first(),
    )


def test_decline_scores_meet_auc_and_calibration_thresholds(
    declines, operations, week_starts
):
    scores, metrics = declines
    assert len(scores) == sum(
        r[1].date() >= week_starts and r[5] is not None for r in operations
    )
    n_failed = scores.failed.sum()
    concordant_pairs = (
        scores.score.rank()[scores.failed].sum() - n_failed * (n_failed + 1) / 2
    )
    auc = concordant_pairs / n_failed / (len(scores) - n_failed)
    assert auc >= 0.65
    assert metrics.roc_auc == pytest.approx(auc, abs=0.001)
    assert abs(scores.score.mean() - scores.failed.mean()) <= 0.03


def test_decline_scores_ignore_holdout_labels(
    spark, declines, operations, week_starts, tmp_path
):
    relabelled_rows = [
        (*row[:5], row[5] and "REJECT", row[6]) if row[1].date() >= week_starts else row
        for row in operations
    ]
    rescored_df = models.decline_risk_model(
        spark, write_location(tmp_path, fact_transactions=relabelled_rows)
    )
    assert sorted(rescored_df.toPandas().score) == pytest.approx(
        sorted(declines[0].score), abs=1e-9
    )


def test_card_segments_form_compact_clusters(spark, sample):
    cards = models.card_segments(spark, sample).toPandas().sort_values("card_num")
    expected = load_into_duckdb(sample).execute("""
        SELECT avg(ln(amt)), avg((hour(trans_date) < 6)::INT),
            count(*) FILTER (oper_type = 'PAYMENT') / count(*)
        FROM fact_transactions WHERE card_num NOTNULL AND amt > 0
        GROUP BY card_num HAVING count(*) >= 5 ORDER BY card_num
        """)
    points = cards[list(FEATURES)].to_numpy()
    np.testing.assert_allclose(points, expected.fetchall())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[cards.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cards.segment).mean() >= 0.95
    assert ((points - centroids[cards.segment]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_identical_cards_share_a_segment(spark, tmp_path):
    payments = [
        make_payment_row(n, "2024-03-01 10:00", card)
        for n in range(5)
        for card in ("c1", "c2")
    ]
    cards_df = models.card_segments(
        spark, write_location(tmp_path, fact_transactions=payments)
    )
    assert [row.segment for row in cards_df.collect()] == [0, 0]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample, operations, week_starts, tmp_path
):
    counts = Counter((row[6], row[1].date()) for row in operations)
    training_terminals = {terminal for terminal, day in counts if day < week_starts} - {
        None
    }
    forecast = sorted(models.terminal_volume_forecast(spark, sample).collect())
    assert len(forecast) == 7 * len(training_terminals)
    assert all(row.n_actual == counts[row[:2]] for row in forecast)
    naive_error = sum(
        abs(n - counts[terminal, day - timedelta(7)])
        for terminal, day, n, _ in forecast
    )
    assert (
        sum(abs(row.n_actual - row.forecast) for row in forecast) <= 0.9 * naive_error
    )

    surge_rows = operations + [
        row for row in operations if row[1].date() >= week_starts
    ]
    location = write_location(tmp_path, fact_transactions=surge_rows)
    surge_forecast = sorted(models.terminal_volume_forecast(spark, location).collect())
    assert [row.forecast for row in surge_forecast] == pytest.approx(
        [row.forecast for row in forecast]
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    def make_baseline_payments(card, hour, amount, terminal):
        days = range(1, 29)
        return [
            make_payment_row(
                0, f"2024-02-{n:02d} {hour}:00", card, amount + n, terminal
            )
            for n in days
        ]

    # Each injected payment would be normal for the other card.
    baseline = make_baseline_payments(
        "modest", "12", 100, "T1"
    ) + make_baseline_payments("lavish", "03", 90_000, "T2")
    anomalies = {
        "amount": make_payment_row(1, "2024-03-01 12:00", "modest", 90_000, "T1"),
        "hour": make_payment_row(2, "2024-03-01 03:00", "modest", 110, "T1"),
        "place": make_payment_row(3, "2024-03-01 12:00", "modest", 110, "T2"),
        "odd_amount": make_payment_row(4, "2024-03-01 12:00", "modest", 0, "T1"),
    }
    location = write_location(
        tmp_path,
        fact_transactions=[*baseline, *anomalies.values()],
        dim_terminals=[("T1", "POS", "Omsk"), ("T2", "POS", "Tver")],
    )
    ranked = models.payment_anomaly_model(spark, location).collect()
    assert len(ranked) == len(baseline) + len(anomalies)
    assert all(
        row.rank == 1 + sum(other.score > row.score for other in ranked)
        for row in ranked
    )
    top_ids_by_reason = {
        row.reason: row.trans_id for row in ranked if row.rank <= len(anomalies)
    }
    assert top_ids_by_reason == {reason: row[0] for reason, row in anomalies.items()}


def test_zero_negative_and_null_amounts_are_scored(spark, tmp_path):
    nonpositive_rows = [
        make_payment_row(n, "2024-03-01 12:00", amount=-n) for n in range(2)
    ]
    location = write_location(
        tmp_path,
        fact_transactions=[
            *nonpositive_rows,
            (2, nonpositive_rows[0][1], None, *nonpositive_rows[0][3:]),
        ],
    )
    scores_df = models.payment_anomaly_model(spark, location).select(
        "trans_id", "score"
    )
    assert to_multiset(scores_df) == to_multiset((n, 0.0) for n in range(3))


@pytest.mark.parametrize("location", ["awkward", "empty"])
@pytest.mark.parametrize("name", models.__all__)
def test_model_returns_finite_values_for_edge_case_input(
    request, spark, name, location
):
    result_df = getattr(models, name)(spark, request.getfixturevalue(location))
    numeric_columns = [
        column for column, dtype in result_df.dtypes if dtype in ("double", "int")
    ]
    assert all(
        math.isfinite(value)
        for row in result_df.select(*numeric_columns).collect()
        for value in row
    )
