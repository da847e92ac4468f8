"""Date and time arithmetic on timezone-naive timestamps.

Readings use local wall-clock time. Several built-ins (`date_trunc`, `timestampdiff`, `date_format`,
a `datetime` literal) convert through the session time zone, shifting timestamps that fall in a
daylight-saving gap. The expressions here are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    expr,
    hour,
    lit,
    make_dt_interval,
    timestamp_add,
    to_date,
    unix_date,
    weekday,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_EPOCH = datetime(1970, 1, 1)


def wall_time(moment: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"expected a local time without a zone, got {moment.isoformat()}"
        )
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def hours(n_hours: Column | int) -> Column:
    """Return a day-time interval of `n_hours` whole hours."""
    return make_dt_interval(hours=lit(n_hours))


def to_epoch_hour(moment: Column | str) -> Column:
    """Convert a timestamp to whole hours since 1970-01-01 00:00."""
    return unix_date(to_date(moment)) * HOURS_PER_DAY + hour(moment)


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour; the inverse of `to_epoch_hour`."""
    return timestamp_add("HOUR", epoch_hour, wall_time(_EPOCH))


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_hour(to_epoch_hour(moment))


def period_start(moment: Column | str, period_hours: int) -> Column:
    """Truncate a timestamp to the start of its `period_hours`-hour period, aligned to each day's midnight."""
    return from_epoch_hour(to_epoch_hour(moment) - hour(moment) % period_hours)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def is_in_dates(date_sql: str, days: Iterable[date | str]) -> Column:
    """Build an IN predicate on a date expression that Spark can use for partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{date_sql} IN ({date_literals})" if date_literals else "false")


def weekday_from_sunday(moment: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(moment) - 1


def is_weekend(moment: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(moment) > 4
