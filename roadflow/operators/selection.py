"""Filter readings by link and time.

Stored tables are partitioned by a `day` column. When that column is present, these filters also apply
their predicate to it to enable partition pruning.
"""

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date

from roadflow.functions.clock import hour_start, is_in_dates, start_of_day, wall_time

# Wildcard that matches all values in a table of filter combinations.
ANY = "*"

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def day_of(readings: DataFrame) -> Column:
    """Return a column expression for each reading's calendar date."""
    return expr(_day_sql(readings))


def collect_distinct_days(
    df: DataFrame, time_column: str = "measurement_date"
) -> list[date]:
    """Collect the distinct dates to the driver. The result size is bounded by the date range, regardless of row count."""
    return [day for (day,) in df.select(to_date(time_column)).distinct().collect()]


def filter_by_days(readings: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter readings to the given days."""
    return readings.filter(is_in_dates(_day_sql(readings), days))


def filter_by_hours(
    readings: DataFrame, hour_starts: Collection[datetime]
) -> DataFrame:
    """Filter readings to the clock hours beginning at `hour_starts`."""
    day_readings = filter_by_days(readings, {start.date() for start in hour_starts})
    return day_readings.filter(
        hour_start("measurement_date").isin(*map(wall_time, hour_starts))
    )


def filter_by_period(
    readings: DataFrame, after: datetime, until: datetime | None = None
) -> DataFrame:
    """Filter readings to the period from `after` (exclusive) to the optional `until` (inclusive)."""
    timestamp = col("measurement_date")
    day = day_of(readings)
    readings = readings.filter((timestamp > wall_time(after)) & (day >= after.date()))
    return (
        readings
        if until is None
        else readings.filter((timestamp <= wall_time(until)) & (day <= until.date()))
    )


def filter_by_links(df: DataFrame, link_ids: Collection[int] | None) -> DataFrame:
    """Filter rows to `link_ids`, or return all rows if it is None. Unknown IDs match no rows."""
    return df if link_ids is None else df.filter(col("link_id").isin(list(link_ids)))


def get_link_history(
    history: DataFrame, since: date, link_ids: Collection[int] | None = None
) -> DataFrame:
    """Return readings strictly after 00:00 on `since`, optionally limited to `link_ids`."""
    return filter_by_period(filter_by_links(history, link_ids), start_of_day(since))


def filter_calendar(
    readings: DataFrame,
    as_of: datetime,
    year: int | None = None,
    month: str | None = None,
    hour: int | None = None,
) -> DataFrame:
    """Filter readings by any combination of year, English month name and hour of day.

    A year and month that begin after `as_of` match no rows, even if misdated readings fall in that month.
    """
    if month is not None and month not in MONTHS:
        raise ValueError(f"month must be one of {', '.join(MONTHS)}; got {month!r}")
    if hour is not None and not 0 <= hour <= 23:
        raise ValueError(f"hour must be from 0 to 23; got {hour}")

    day = day_of(readings)
    if year is not None:
        readings = readings.filter(F.year(day) == year)
    if hour is not None:
        readings = readings.filter(F.hour("measurement_date") == hour)
    if month is not None:
        month_number = MONTHS.index(month) + 1
        month_has_started = year is None or (year, month_number) <= (
            as_of.year,
            as_of.month,
        )
        readings = readings.filter(
            (F.month(day) == month_number) & lit(month_has_started)
        )
    return readings


def _day_sql(readings: DataFrame) -> str:
    return "day" if ("day", "date") in readings.dtypes else "to_date(measurement_date)"
