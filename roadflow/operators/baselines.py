"""Speed baselines per link: the quartiles of its readings in each slot (a weekday and hour of day)."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    hour,
    lit,
    when,
)

from roadflow.functions.clock import (
    HOURS_PER_WEEK,
    to_epoch_hour,
    start_of_day,
    wall_time,
    weekday_from_sunday,
)
from roadflow.operators.selection import filter_by_period, filter_by_days
from roadflow.scaling.quantiles import (
    COUNT,
    MEAN,
    count_values,
    compute_group_stats,
    compute_stats_from_counts,
    observed_quantile,
)

# Supported lookback windows, in days.
LOOKBACKS = (7, 14, 21, 30, 60)
DEFAULT_LOOKBACK = 14

# An hour's trailing baseline uses the same hour of day this many weeks earlier.
TRAILING_WEEKS = (1, 2)

_BASELINE_AGGREGATES = {"n": COUNT, "avg_speed": MEAN} | {
    f"q{quartile}": observed_quantile(quartile / 4) for quartile in (1, 2, 3)
}


def compute_speed_baseline(
    readings: DataFrame, keys: Sequence[str] = ("link_id",)
) -> DataFrame:
    """Compute the count `n`, `avg_speed` and quartiles `q1`, `q2`, `q3` per group. Quartiles are observed speeds.

    The readings are usually a small subset of a long history. Pre-aggregating counts per speed scans it only once.
    """
    return compute_stats_from_counts(
        count_values(readings, keys, "speed"), keys, "speed", **_BASELINE_AGGREGATES
    )


def filter_same_slot(
    history: DataFrame, as_of: datetime, lookback_days: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Keep readings with the weekday and hour of `as_of`, after midnight `lookback_days` days earlier up to `as_of`."""
    recent = filter_by_period(history, _lookback_start(as_of, lookback_days), as_of)
    return filter_by_days(recent, _slot_days(as_of, lookback_days)).filter(
        hour("measurement_date") == as_of.hour
    )


def with_slot(readings: DataFrame, time_column: str = "measurement_date") -> DataFrame:
    """Add `weekday` (0 for Sunday) and `hour_of_day`."""
    return readings.withColumns(
        {"weekday": weekday_from_sunday(time_column), "hour_of_day": hour(time_column)}
    )


def compute_weekly_baseline(
    history: DataFrame, as_of: datetime, lookback_days: int = max(LOOKBACKS)
) -> DataFrame:
    """Compute each link's baseline for all 168 slots of the week."""
    recent = filter_by_period(history, _lookback_start(as_of, lookback_days), as_of)
    return compute_group_stats(
        with_slot(recent),
        ["link_id", "weekday", "hour_of_day"],
        "speed",
        **_BASELINE_AGGREGATES,
    )


def compute_baselines_by_lookback(
    history: DataFrame, as_of: datetime, lookbacks: Collection[int]
) -> DataFrame:
    """Compute each link's baseline at `as_of` per lookback window (`days_ago`), in one scan of the longest window."""
    measured_at = col("measurement_date")
    matching_lookbacks = [
        when(measured_at > wall_time(_lookback_start(as_of, days)), days)
        for days in lookbacks
    ]
    readings = filter_same_slot(history, as_of, max(lookbacks))
    return compute_speed_baseline(
        readings.withColumn(
            "days_ago", explode(array_compact(array(*matching_lookbacks)))
        ),
        ["link_id", "days_ago"],
    )


def get_baseline_hours(
    polls: Collection[datetime], lookback_days: int
) -> set[datetime]:
    """Return the start of every hour needed to compute baselines for the given polls."""
    return {
        start_of_day(day) + timedelta(hours=poll.hour)
        for poll in polls
        for day in _slot_days(poll, lookback_days)
    }


def compute_baselines_by_poll(
    history: DataFrame, polls: Collection[datetime], lookback_days: int
) -> DataFrame:
    """Compute each link's baseline as of every `polled_at`, in one scan of the relevant slots."""
    slots = [
        {
            "polled_at": poll,
            "after": _lookback_start(poll, lookback_days),
            "slot": datetime.combine(day, poll.time()),
        }
        for poll in polls
        for day in _slot_days(poll, lookback_days)
    ]
    # Small enough to broadcast: a few rows per poll, regardless of the number of links or readings.
    slot_table = history.sparkSession.createDataFrame(
        pa.Table.from_pylist(slots),
        "polled_at timestamp_ntz, after timestamp_ntz, slot timestamp_ntz",
    )
    readings = (
        filter_by_days(history, {slot["slot"].date() for slot in slots})
        .join(
            broadcast(slot_table),
            to_epoch_hour("measurement_date") == to_epoch_hour("slot"),
        )
        .filter("measurement_date > after AND measurement_date <= polled_at")
    )
    return compute_speed_baseline(readings, ["polled_at", "link_id"])


def trailing_baselines(history: DataFrame) -> DataFrame:
    """Compute each link's baseline for every epoch `hour`, from the same hour of day one and two weeks earlier."""
    epoch_hour = to_epoch_hour("measurement_date")
    offset_hours = explode(
        array(*(lit(weeks * HOURS_PER_WEEK) for weeks in TRAILING_WEEKS))
    )
    exploded = history.select(
        "link_id", "speed", epoch_hour.alias("own_hour"), offset_hours.alias("later")
    )
    return compute_speed_baseline(
        exploded.selectExpr("link_id", "own_hour + later AS hour", "speed"),
        ["link_id", "hour"],
    )


def _lookback_start(as_of: datetime, lookback_days: int) -> datetime:
    if lookback_days < 0:
        raise ValueError(f"the look-back must not be negative; got {lookback_days}")
    return start_of_day(as_of.date() - timedelta(days=lookback_days))


def _slot_days(as_of: datetime, lookback_days: int) -> list[date]:
    return [
        as_of.date() - timedelta(days=days) for days in range(0, lookback_days + 1, 7)
    ]
