"""Streams that classify congestion on every link as each snapshot arrives.

The history and links can change while a stream runs, so each batch reloads them. For a stored history, only the
baseline's day partitions are listed, so the cost of a batch does not depend on the length of the history.

A snapshot is classified once it is complete, as of its own poll time. A backfill therefore gives the same result as a
live run, regardless of how the files arrive.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.baselines import DEFAULT_LOOKBACK, get_baseline_hours
from roadflow.operators.congestion import link_status, rate_snapshots
from roadflow.sources.scratch import materialize
from roadflow.sources.table import (
    Layout,
    IdempotencyKey,
    read_table_metadata,
    read_table,
)
from roadflow.streaming.runner import StreamSetup, newest_poll
from roadflow.streaming.slots import HistorySource, slot_readings

STATUS = Layout.by_poll("""
    link_id bigint, borough string, last_observation timestamp_ntz,
    speed_min double, speed_mean double, speed_median double, speed_max double, traffic string
""")
CHANGES = Layout.by_day(
    "link_id bigint, polled_at timestamp_ntz, previous_traffic string, traffic string",
    "polled_at",
)
_LAST_CLASSES = Layout("link_id bigint, polled_at timestamp_ntz, traffic string")


def stream_congestion(
    setup: StreamSetup,
    history: HistorySource,
    links: Callable[[], DataFrame],
    days_ago: int = DEFAULT_LOOKBACK,
) -> StreamingQuery:
    """Write every link's status for each snapshot. Use `read_current_status` to read the latest."""

    def write_status(
        poll_times: list[datetime], idempotency_key: IdempotencyKey
    ) -> None:
        table = setup.target_table(STATUS)
        status = link_status(
            _classify_polls(setup, history, poll_times, days_ago), links(), "polled_at"
        )
        table.replace_periods(
            status,
            poll_times,
            idempotency_key,
            period=max(newest_poll(table), *poll_times).isoformat(),
        )

    return setup.start_by_snapshot(write_status)


def read_current_status(spark: SparkSession, target_path: str) -> DataFrame:
    """Return the link statuses of the latest snapshot. The result is empty if it had no valid readings."""
    latest_poll = read_table_metadata(spark, target_path).get("period")
    return read_table(
        spark,
        target_path,
        STATUS,
        [datetime.fromisoformat(latest_poll)] if latest_poll else [],
    )


def stream_congestion_changes(
    setup: StreamSetup, history: HistorySource, days_ago: int = DEFAULT_LOOKBACK
) -> StreamingQuery:
    """Append an alert whenever a link's traffic class changes. The last class is stored with the checkpoint.

    Snapshots in which a link is missing or unclassified are skipped. Alerts cannot be retracted, so a
    classification that is not newer than the link's last one is ignored.
    """

    def append_alerts(
        poll_times: list[datetime], idempotency_key: IdempotencyKey
    ) -> None:
        last_classes_table = setup.state_table("last_classes", _LAST_CLASSES)
        new_classes = _classify_polls(setup, history, poll_times, days_ago).filter(
            "traffic IS NOT NULL"
        )
        timeline = materialize(
            _build_class_timeline(last_classes_table.read(), new_classes)
        )
        setup.target_table(CHANGES).append(
            timeline.filter("traffic <> previous_traffic"), idempotency_key
        )
        last_classes_table.replace(timeline.filter("is_last"), idempotency_key)

    return setup.start_by_snapshot(append_alerts)


def _classify_polls(
    setup: StreamSetup,
    history: HistorySource,
    poll_times: list[datetime],
    days_ago: int,
) -> DataFrame:
    baseline_readings = slot_readings(
        setup, history, get_baseline_hours(poll_times, days_ago)
    )
    return rate_snapshots(
        baseline_readings,
        materialize(setup.snapshot_readings(poll_times)),
        poll_times,
        days_ago,
    )


def _build_class_timeline(
    stored_classes: DataFrame, new_classes: DataFrame
) -> DataFrame:
    """Return each link's stored traffic class followed by any newer ones, one row per poll."""
    link_window = Window.partitionBy("link_id")
    ordered_window = link_window.orderBy("polled_at")
    return (
        stored_classes.withColumn("remembered_at", col("polled_at"))
        .unionByName(
            new_classes.select(*stored_classes.columns), allowMissingColumns=True
        )
        .withColumn("known_until", F.max("remembered_at").over(link_window))
        .filter(
            "remembered_at IS NOT NULL OR known_until IS NULL OR polled_at > known_until"
        )
        .withColumns(
            {
                "previous_traffic": lag("traffic").over(ordered_window),
                "is_last": lead("traffic").over(ordered_window).isNull(),
            }
        )
    )
