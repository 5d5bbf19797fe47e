"""Column expressions for card transactions and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.text import full_match

# The oper_type and oper_result values that reports filter on, as spelled in the source feeds.
PAYMENT = "PAYMENT"
SUCCESS = "SUCCESS"


def is_successful() -> Column:
    return F.col("oper_result") == SUCCESS


def is_failed() -> Column:
    """Check for a result other than success. A null result is neither failed nor successful."""
    return ~is_successful()


def is_successful_payment() -> Column:
    """Check whether a transaction is a successful payment."""
    return (F.col("oper_type") == PAYMENT) & is_successful()


def is_night() -> Column:
    """Check whether a transaction occurred before 06:00."""
    return F.hour("trans_date") < 6


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma, such as ``-1520,75``, returning null if invalid."""
    return F.when(
        full_match(text, "-?[0-9]{1,16}(?:,[0-9]{1,2})?"),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("decimal(18,2)"),
    )


def sum_amounts(amount: Column | str = "amt") -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")
