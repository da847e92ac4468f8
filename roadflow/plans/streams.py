"""Run each streaming query on a replay of the recorded feed or snapshots and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.history import HISTORY, LIVE
from roadflow.jobs.rollups import HOURLY
from roadflow.operators.selection import get_link_history
from roadflow.plans.defaults import EXPLORE_SINCE
from roadflow.sources.dataset import Dataset
from roadflow.streaming import aggregates, congestion, ingest, monitors
from roadflow.streaming.playback import play_feed, play_snapshots


def stream_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid readings from all landed feed files to an empty history table and return it."""
    return play_feed(
        Dataset(spark, data_dir).feed_records, ingest.stream_history, HISTORY
    )


def stream_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings appended by a catch-up load that runs every six hours as the source publishes."""
    dataset = Dataset(spark, data_dir)
    appended = play_feed(
        dataset.feed_records,
        ingest.stream_catch_up,
        ingest.CAUGHT_UP,
        history=dataset.speed_history,
        links=dataset.road_links,
    )
    return appended.drop("id_measurement")


def stream_live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the live table with each snapshot in order and return its final state."""
    lines = Dataset(spark, data_dir).snapshot_lines
    return play_snapshots(lines, ingest.stream_live_snapshot, LIVE).drop("polled_at")


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of readings deduplicated across overlapping snapshots."""
    return play_snapshots(
        Dataset(spark, data_dir).snapshot_lines,
        ingest.stream_distinct_readings,
        ingest.ARCHIVE,
    )


def stream_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the congestion status per link and snapshot."""
    dataset = Dataset(spark, data_dir)
    return play_snapshots(
        dataset.snapshot_lines,
        congestion.stream_congestion,
        congestion.STATUS,
        history=lambda: dataset.speed_history,
        links=lambda: dataset.road_links,
    )


def stream_congestion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each change in a link's congestion class between snapshots."""
    dataset = Dataset(spark, data_dir)
    return play_snapshots(
        dataset.snapshot_lines,
        congestion.stream_congestion_changes,
        congestion.CHANGES,
        history=lambda: dataset.speed_history,
    )


def stream_hourly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's hourly median speed, updated for late-arriving records."""
    return play_feed(
        Dataset(spark, data_dir).feed_records, aggregates.stream_hourly_median, HOURLY
    )


def stream_borough_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's min, mean and max speed over two-hour windows sliding every 30 minutes."""
    dataset = Dataset(spark, data_dir)
    return play_feed(
        dataset.feed_records,
        aggregates.stream_borough_windows,
        aggregates.BOROUGH_WINDOWS,
        links=dataset.road_links,
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received, failed, late and future-dated source records."""
    return play_feed(
        Dataset(spark, data_dir).feed_records,
        monitors.stream_feed_health,
        monitors.FEED_HEALTH,
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming readings that fall outside their link's historical outlier fences."""
    dataset = Dataset(spark, data_dir)
    history = get_link_history(dataset.speed_history, EXPLORE_SINCE)
    return play_feed(
        dataset.feed_records,
        monitors.stream_outlier_alerts,
        monitors.ALERTS,
        history=history,
    )


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's failure reports into outage sessions."""
    return play_feed(
        Dataset(spark, data_dir).feed_records,
        monitors.stream_outage_sessions,
        monitors.OUTAGES,
    )
