"""Forecast daily transaction volume per terminal as a baseline for detecting gaps and spikes.

A single terminal's daily counts are too sparse to estimate seasonality. Weekly seasonality and
trend are therefore fitted on the whole network, then scaled by each terminal's share of the volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import date_literal, day
from nightledger.plans.models.holdout import DAYS_PER_WEEK, split_latest_week
from nightledger.schemas import TRANSACTIONS
from nightledger.site import open_tables

# Half-life of the exponential decay that downweights older days.
_HALF_LIFE_DAYS = 28
# L2 penalty that shrinks seasonality and trend towards zero when the history is short.
_RIDGE = 0.05
# Maximum number of weeks to extrapolate the trend past the last observed day.
_TREND_WEEKS = 2


def _network_forecast(
    daily_totals: dict[date, int], days: Sequence[date]
) -> list[float]:
    """Fit ``log(total) = level + weekday + trend`` to the daily totals and forecast ``days``."""
    last_day = max(daily_totals)

    def build_features(dt: date) -> list[float]:
        weeks = min((dt - last_day).days / DAYS_PER_WEEK, _TREND_WEEKS)
        return [1.0, weeks, *np.eye(DAYS_PER_WEEK)[dt.weekday()]]

    design_matrix = np.array([build_features(dt) for dt in daily_totals])
    counts = np.array(list(daily_totals.values()), dtype=float)
    age_days = np.array([(last_day - dt).days for dt in daily_totals])
    # Downweight low-volume days because the logarithm of a small count is noisy.
    weights = 0.5 ** (age_days / _HALF_LIFE_DAYS) * np.minimum(
        counts / counts.mean(), 1
    )
    penalty = np.diag([0.0] + [_RIDGE] * (design_matrix.shape[1] - 1))
    weighted_transpose = design_matrix.T * weights
    coefficients = np.linalg.solve(
        weighted_transpose @ design_matrix + penalty,
        weighted_transpose @ np.log(counts),
    )
    return np.exp(np.array([build_features(dt) for dt in days]) @ coefficients).tolist()


def forecast_terminals(history_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return a ``forecast`` per ``terminal`` in the history and ``trans_day`` in ``days``."""
    activity_df = history_df.filter("terminal IS NOT NULL").select(
        "terminal", day("trans_date").alias("day")
    )
    daily_totals = dict(activity_df.groupBy("day").count().collect()) or {days[0]: 1}
    last_day = max(daily_totals)
    weighted_total = sum(
        n * 0.5 ** ((last_day - dt).days / _HALF_LIFE_DAYS)
        for dt, n in daily_totals.items()
    )
    recency_weight = F.pow(
        0.5, F.datediff(date_literal(last_day), "day") / _HALF_LIFE_DAYS
    )
    forecast_structs = (
        F.struct(
            date_literal(dt).alias("trans_day"),
            (F.col("share") * total).alias("forecast"),
        )
        for dt, total in zip(days, _network_forecast(daily_totals, days))
    )
    shares_df = activity_df.groupBy("terminal").agg(
        (F.sum(recency_weight) / weighted_total).alias("share")
    )
    return shares_df.select("terminal", F.inline(F.array(*forecast_structs)))


def terminal_volume_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Return actual and forecast transaction counts per terminal and day for the latest week."""
    split = split_latest_week(open_tables(spark, location).read(TRANSACTIONS))
    days = [split.first_day + timedelta(days=offset) for offset in range(DAYS_PER_WEEK)]
    actual_df = split.week.groupBy(
        "terminal", day("trans_date").alias("trans_day")
    ).count()
    return (
        forecast_terminals(split.earlier, days)
        .join(actual_df, ["terminal", "trans_day"], "left")
        .select(
            "terminal", "trans_day", F.zeroifnull("count").alias("n_actual"), "forecast"
        )
    )
