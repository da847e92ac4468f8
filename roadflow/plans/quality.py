"""Data quality checks for the source, the sensors and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.bootstrap import quarantine_export
from roadflow.operators import feed, integrity, reconciliation, sensor_quality
from roadflow.operators.cleaning import clean_records
from roadflow.plans.defaults import REPORT_TIME
from roadflow.schemas import RECORD_FIELDS
from roadflow.sources.dataset import Dataset
from roadflow.sources.landing import parse_lines
from roadflow.sources.scratch import new_scratch_path


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's high-water mark and lag, including links with no stored history."""
    dataset = Dataset(spark, data_dir)
    return feed.with_seconds_behind(
        feed.compute_high_water_marks(dataset.speed_history, dataset.road_links),
        REPORT_TIME,
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day between a link's consecutive readings."""
    return sensor_quality.find_reporting_gaps(Dataset(spark, data_dir).speed_history)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant speed readings, which distort a sensor's baseline and outlier fences."""
    return sensor_quality.stuck_sensor_runs(Dataset(spark, data_dir).speed_history)


def travel_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each link's speeds and travel times are consistent with its length."""
    dataset = Dataset(spark, data_dir)
    return sensor_quality.travel_time_consistency(
        dataset.speed_history, dataset.road_links
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each integrity constraint in the staged and stored data."""
    dataset = Dataset(spark, data_dir)
    return integrity.union_audits(
        link_shapes=integrity.audit_shapes(dataset.link_shapes),
        feed_records=integrity.audit_feed(dataset.feed_records, dataset.road_links),
        speed_history=integrity.audit_readings(
            dataset.speed_history, dataset.road_links
        ),
        live_readings=integrity.audit_readings(
            dataset.live_readings, dataset.road_links
        ),
    )


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each link's export records by outcome: loaded, or the reason they were quarantined."""
    return quarantine_export(
        Dataset(spark, data_dir).speed_export, new_scratch_path(spark, "quarantine")
    )


def reconcile_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each link's published readings that are stored, pending, or too late for the catch-up load."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile(
        clean_records(dataset.feed_records), dataset.speed_history
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings added and dropped between consecutive snapshots to detect a stalled or failing source."""
    lines = Dataset(spark, data_dir).snapshot_lines.withColumnRenamed(
        "line_text", "value"
    )
    return reconciliation.snapshot_changes(
        parse_lines(lines, RECORD_FIELDS, "polled_at")
    )
