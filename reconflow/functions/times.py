"""Helpers for timezone-naive timestamps (``timestamp_ntz``).

Several built-ins (``date_trunc``, ``date_format``, ``unix_seconds``) convert to the session time
zone first, which shifts timestamps that fall in a DST gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from reconflow.functions.columns import ColumnOrName, column, int_divide

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?\z"
)
_MONTH_FIRST_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def moment(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def read_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with optional fractional seconds. Returns null otherwise."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def time_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a string that round-trips through :func:`read_time`."""
    return column(timestamp).cast("string")


def read_sheet_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` or ``M/D/YYYY``. Returns null for other formats and invalid dates."""
    text = column(text)
    return (
        when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text)
        .when(
            text.rlike(_MONTH_FIRST_DATE_PATTERN),
            regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )


def to_date(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def to_ordinal_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 0001-01-01, so the result is never negative."""
    return (column(timestamp) - moment(datetime.min)).cast("bigint")


def time_bucket(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains the timestamp."""
    return int_divide(to_ordinal_seconds(timestamp), int(bucket_size.total_seconds()))


def hour_start(timestamp: ColumnOrName) -> Column:
    hour = timedelta(hours=1)
    return moment(datetime.min) + time_bucket(timestamp, hour) * lit(hour)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` after truncating each to whole seconds."""
    return to_ordinal_seconds(end) - to_ordinal_seconds(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:59 to 00:01 the next day is one day."""
    return datediff(to_date(end), to_date(start))


def days_apart(first: ColumnOrName, second: ColumnOrName) -> Column:
    return F.abs(days_between(first, second))


def midnight_before(run_at: datetime, days: int) -> datetime:
    return datetime.combine(run_at.date() - timedelta(days=days), time.min)


def is_within_calendar_days(
    timestamp: ColumnOrName, run_at: datetime, days: int
) -> Column:
    """Check whether the timestamp is at or after midnight ``days`` days before ``run_at``."""
    return column(timestamp) >= moment(midnight_before(run_at, days))


def is_newer_than(timestamp: ColumnOrName, run_at: datetime, days: int) -> Column:
    """Check whether the timestamp is strictly after ``run_at`` minus ``days`` days."""
    return column(timestamp) > moment(run_at - timedelta(days=days))
