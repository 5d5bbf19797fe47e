"""Date and time expressions for timezone-naive timestamps.

Warehouse timestamps have no time zone. ``date_trunc``, ``timestampdiff``, ``unix_timestamp`` and
Python datetime literals all convert through the session time zone and give incorrect results
around DST transitions, so these expressions stay in ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.text import full_match

# Sentinel for an unset watermark, or the start time of an undated version.
MIN_TIMESTAMP = datetime(1900, 1, 1)
# Offset from the start of a business day to the nightly run that reports on it.
RUN_DELAY = timedelta(days=1, minutes=13)

_UNIX_EPOCH_DATE = date(1970, 1, 1)
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def date_literal(value: date | None) -> Column:
    """Return a date literal, avoiding the calendar conversion in ``lit`` that shifts very old dates."""
    return F.lit(value and value.isoformat()).cast("date")


def day(column: Column | str) -> Column:
    return _to_column(column).cast("date")


def start_of_day(column: Column | str) -> Column:
    """Return midnight on the day of a date or timestamp."""
    return day(column).cast("timestamp_ntz")


def hour_start(column: Column | str) -> Column:
    return start_of_day(column) + F.make_dt_interval(hours=F.hour(column))


def next_run_time(column: Column | str) -> Column:
    """Return the timestamp of the nightly run that follows a business day."""
    return start_of_day(column) + F.lit(RUN_DELAY)


def slot(column: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's time bucket. ``width`` must be in whole seconds."""
    seconds = (_to_column(column) - timestamp_literal(datetime.min)).cast("bigint")
    return F.floor(seconds / width.total_seconds())


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return F.when(
        full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_day_first(text: Column) -> Column:
    """Parse a leading ``DDMMYYYY`` date, returning null if missing or invalid."""
    return parse_date(
        F.concat_ws("-", text.substr(5, 4), text.substr(3, 2), text.substr(1, 2))
    )


def is_on_days(column: Column | str, days: Collection[date | None]) -> Column:
    """Check whether a timestamp falls on one of ``days``, where None matches a null timestamp.

    A redundant range filter is included to enable predicate pushdown.
    """
    column = _to_column(column)
    condition = column.isNull() if None in days else F.lit(False)
    if sorted_days := sorted(d for d in days if d is not None):
        start = datetime.combine(sorted_days[0], time.min)
        end = datetime.combine(sorted_days[-1], time.max)
        is_listed = F.unix_date(day(column)).isin(
            [(d - _UNIX_EPOCH_DATE).days for d in sorted_days]
        )
        condition |= (
            column.between(timestamp_literal(start), timestamp_literal(end)) & is_listed
        )
    return condition
