"""Time-based train/test split for evaluating models on unseen days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import MIN_TIMESTAMP, date_literal, start_of_day
from nightledger.plans.links import get_latest_transaction_time

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Holdout:
    """Transactions split into a test week starting on ``first_day`` and earlier training data."""

    first_day: date
    earlier: DataFrame
    week: DataFrame


def split_latest_week(transactions_df: DataFrame) -> Holdout:
    """Hold out the latest calendar day and the six before it."""
    first_day = (
        get_latest_transaction_time(transactions_df) or MIN_TIMESTAMP
    ).date() - timedelta(days=DAYS_PER_WEEK - 1)
    is_training = F.col("trans_date") < start_of_day(date_literal(first_day))
    return Holdout(
        first_day,
        transactions_df.filter(is_training),
        transactions_df.filter(~is_training),
    )
