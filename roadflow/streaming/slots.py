"""Incremental cache of the historical readings used for a stream's baselines, stored with its checkpoint.

Each day is scanned once, for the requested hour and all later ones. If rows are then appended, as happens every minute
for the current day, only the new rows are fetched. A day is rescanned only if its rows may have been rewritten.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadflow.jobs.history import HISTORY
from roadflow.operators.selection import filter_by_hours
from roadflow.sources.folders import compute_day_fingerprints
from roadflow.sources.table import Layout, read_with_metadata
from roadflow.streaming.runner import StreamSetup

# The path of a stored history table, or a callable that loads the history from another source.
HistorySource = str | Callable[[], DataFrame]

_SLOT_READINGS = Layout(
    "link_id bigint, speed double, measurement_date timestamp_ntz, hour_start timestamp_ntz",
    "hour_start",
    "timestampadd(HOUR, hour(measurement_date), CAST(to_date(measurement_date) AS timestamp_ntz))",
)


def slot_readings(
    setup: StreamSetup, history: HistorySource, hour_starts: set[datetime]
) -> DataFrame:
    """Return historical readings for the given hours. For a stored history, only their day partitions are listed."""
    days = {start.date() for start in hour_starts}
    readings, metadata = (
        (history(), {})
        if callable(history)
        else read_with_metadata(setup.spark, history, HISTORY, days)
    )
    day_fingerprints = compute_day_fingerprints(readings, days)
    fingerprints = {
        start.replace(hour=hour): day_fingerprints[start.date()]
        for start in hour_starts
        for hour in range(start.hour, 24)
    }

    cache_table = setup.state_table("slot_readings", _SLOT_READINGS)
    cached_fingerprints = {
        datetime.fromisoformat(hour): fingerprint
        for hour, fingerprint in cache_table.note("stamps", {}).items()
    }
    stale_hours = {
        hour
        for hour, fingerprint in fingerprints.items()
        if fingerprint is None or fingerprint != cached_fingerprints.get(hour)
    }
    if stale_hours:
        is_append_only = "last_id" in metadata and metadata.get(
            "edition", ""
        ) == cache_table.note("history_edition")
        incremental_hours = (
            stale_hours & cached_fingerprints.keys() if is_append_only else set()
        )
        new_readings = filter_by_hours(readings, stale_hours - incremental_hours)
        if incremental_hours:
            # Appended rows have higher IDs than all existing rows, so predicate pushdown can skip older Parquet files.
            new_readings = new_readings.union(
                filter_by_hours(
                    readings.filter(
                        col("id_measurement") > cache_table.note("last_id")
                    ),
                    incremental_hours,
                )
            )
        cache_table.replace_periods(
            new_readings,
            set(cache_table.periods())
            - (fingerprints.keys() - stale_hours)
            - incremental_hours,
            stamps={
                hour.isoformat(): fingerprint
                for hour, fingerprint in fingerprints.items()
            },
            history_edition=metadata.get("edition"),
            last_id=metadata.get("last_id", 0),
        )
    return cache_table.read(hour_starts).drop("hour_start")
