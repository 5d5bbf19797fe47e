"""String expressions. Warehouse strings are compared exactly, with no case folding or trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_PARTS = ("last_name", "first_name", "patronymic")


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def array_item_or_null(array_col: Column | str, index: int) -> Column:
    """Return the string at a zero-based array index, or null if it is missing or empty."""
    return F.nullif(F.get(array_col, index), F.lit(""))


def full_name() -> Column:
    """Join a client's three name parts with spaces, keeping the separator for null parts."""
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in NAME_PARTS))
