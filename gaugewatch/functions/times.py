"""UTC date and time expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trim,
    trunc,
    unix_date,
    unix_micros,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_MAX_FILTER_RANGES = 50


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null. Values without an offset are read as UTC.

    The format is validated first because a plain cast also accepts a bare year or date.
    """
    text = trim(text)
    with_offset = when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def floor_time(timestamp: str | Column, interval: timedelta | Column) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket.

    If ``interval`` is a column, it must be in microseconds.
    """
    epoch_micros = unix_micros(timestamp)
    interval_micros = (
        interval if isinstance(interval, Column) else lit(to_micros(interval))
    )
    return timestamp_micros(epoch_micros - pmod(epoch_micros, interval_micros))


def utc_day(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = unix_micros(floor_time(timestamp, DAY)) / to_micros(DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def is_on_days(time_col: str, epoch_days: Collection[int]) -> Column:
    """Build a scan filter that matches timestamps on the given UTC days since the Unix epoch."""
    days = set(epoch_days)
    starts = sorted(day for day in days if day - 1 not in days)
    ends = sorted(day + 1 for day in days if day + 1 not in days)
    if len(starts) > _MAX_FILTER_RANGES:
        return unix_date(utc_day(time_col)).isin(days)

    def is_before(day: int) -> Column:
        return col(time_col) < timestamp_micros(lit(day * to_micros(DAY)))

    range_filters = [
        ~is_before(start) & is_before(end) for start, end in zip(starts, ends)
    ]
    return reduce(or_, range_filters, lit(False))


def utc_week(timestamp: str | Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_hour_of_day(timestamp: str | Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_micros(timestamp), to_micros(DAY)) / to_micros(HOUR)).cast(
        "int"
    )
