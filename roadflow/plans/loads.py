"""Batch loads and maintenance, run on new tables or scratch copies."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.text import as_integer
from roadflow.jobs import (
    bootstrap,
    database_store,
    exchange,
    history,
    maintenance,
    polling,
    rollups,
)
from roadflow.jobs.links import LINKS_LAYOUT
from roadflow.operators import cleaning, feed
from roadflow.operators.reconciliation import not_yet_stored, of_known_links
from roadflow.operators.selection import collect_distinct_days, filter_by_days
from roadflow.plans.defaults import POLL_TIME, REPORT_TIME
from roadflow.scaling.placement import estimate_partition_count
from roadflow.schemas import READING_FIELDS, RECORD_FIELDS
from roadflow.sources import landing
from roadflow.sources.database import Database, in_process_database
from roadflow.sources.dataset import Dataset
from roadflow.sources.export import read_export, write_export
from roadflow.sources.scratch import materialize, new_scratch_path
from roadflow.sources.table import Table
from roadflow.streaming.ingest import stream_database_history
from roadflow.streaming.playback import play_feed

DATABASE_URL_SETTING = "spark.roadflow.databaseUrl"

PAGE_SIZE = 1000


def export_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bulk export from CSV files, matching columns by header and keeping values as raw strings."""
    return read_export(spark, _write_export_csv(spark, data_dir))


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five measurement fields of each export record, returning null for unparseable values."""
    export = Dataset(spark, data_dir).speed_export.select(*RECORD_FIELDS)
    return cleaning.cast_readings(cleaning.parse_export_time(export))


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings from the full feed."""
    return cleaning.clean_records(Dataset(spark, data_dir).feed_records)


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's total record count, non-failed record count and time range."""
    return feed.summarize_feed(Dataset(spark, data_dir).feed_records)


def new_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records of any status that are past their link's high-water mark or whose link has no history."""
    data = Dataset(spark, data_dir)
    high_water_marks = feed.compute_high_water_marks(
        data.speed_history, data.road_links
    )
    return feed.filter_new_records(
        data.feed_records, high_water_marks, status=None, include_new=True
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty history table with the valid readings from the bulk CSV export and return its rows."""
    return history.backfill_history(
        spark, _write_export_csv(spark, data_dir), new_scratch_path(spark, "history")
    ).drop("day")


def cold_start_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap empty storage from the export alone and return the time range of each link's readings."""
    storage = bootstrap.cold_start(
        spark, _write_export_csv(spark, data_dir), new_scratch_path(spark, "storage")
    )
    return bootstrap.compute_link_coverage(storage)


def first_load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full feed in time order for an initial load and return one summary row per page."""
    return feed.summarize_pages(Dataset(spark, data_dir).feed_records, PAGE_SIZE)


def feed_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the second page of the time-ordered feed by page size and offset."""
    return feed.get_feed_page(
        Dataset(spark, data_dir).feed_records, PAGE_SIZE, offset=PAGE_SIZE
    )


def land_live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the last two hours of the feed, write the snapshot to a landing file and read it back."""
    landing_dir = new_scratch_path(spark, "snapshots")
    polling.land_live_snapshot(
        Dataset(spark, data_dir).feed_records, POLL_TIME, landing_dir
    )
    return landing.read_snapshots(spark, landing_dir, [POLL_TIME]).drop("polled_at")


def land_catch_up_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each known link's records past its high-water mark to a landing file and read them back."""
    data = Dataset(spark, data_dir)
    landing_dir = new_scratch_path(spark, "catch-up")
    polling.land_catch_up_files(
        data.feed_records, data.speed_history, data.road_links, landing_dir
    )
    return landing.read_feed(spark, landing_dir).select(
        as_integer("id").alias("link_id"), "*"
    )


def catch_up_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the feed into a copy of the history and return the appended readings."""
    data = Dataset(spark, data_dir)
    return history.catch_up_history(
        data.feed_records, data.road_links, _copy_history_table(data)
    ).drop("day")


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected feed readings into a copy of the history and return the changed rows."""
    data = Dataset(spark, data_dir)
    return history.merge_late_readings(
        data.feed_records, data.road_links, _copy_history_table(data)
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history and return each day's row counts before and after."""
    target = history.open_history(spark, new_scratch_path(spark, "history"))
    return history.compact_history(Dataset(spark, data_dir).speed_history, target)


def maintain_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maintenance on a scratch copy of the store and report the outcome for each link and its readings."""
    data = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "store")
    Table(spark, f"{root}/links", LINKS_LAYOUT).replace(data.road_links)
    history.store_history(
        data.speed_history, history.open_history(spark, f"{root}/history")
    )
    return maintenance.maintain_store(data.link_shapes, data.feed_records, root)


def refresh_hourly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the hourly median rollup with new and late-arriving readings and return the changed hours."""
    data = Dataset(spark, data_dir)
    table = Table(spark, new_scratch_path(spark, "hourly"), rollups.HOURLY)
    rollups.build_hourly_medians(data.speed_history, table)
    incoming = materialize(of_known_links(clean_feed(spark, data_dir), data.road_links))
    # Later steps only need the feed's days. Size the partition count from the full history to keep join tasks small.
    days = collect_distinct_days(incoming)
    partitions = estimate_partition_count(data.speed_history) or 0
    stored = materialize(
        filter_by_days(data.speed_history, days).select(*READING_FIELDS)
    )
    return rollups.refresh_hourly_medians(
        not_yet_stored(incoming, stored, days, partitions), stored, table, partitions
    )


def database_live_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the live readings through a relational database and return them with their borough.

    Set `spark.roadflow.databaseUrl` to choose the database. If unset, an embedded in-memory database is used,
    which only works in local mode.
    """
    data = Dataset(spark, data_dir)
    with _open_database(spark) as database:
        exchange.publish_links(database, data.road_links)
        exchange.publish_live(database, data.live_readings)
        return materialize(exchange.read_live_with_borough(database))


def database_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and then stream the history into a database, and return each valid record's outcome.

    The outcome is "stored", or "unknown_link" if quarantined. See `database_live_exchange` for database configuration.
    """
    data = Dataset(spark, data_dir)
    with _open_database(spark) as database:
        exchange.publish_links(database, data.road_links)
        exchange.backfill_database(spark, _write_export_csv(spark, data_dir), database)
        last_export_id = exchange.last_history_id(database)
        quarantined = {
            "export": materialize(exchange.read_unknown_link_readings(database))
        }
        play_feed(
            data.feed_records,
            stream_database_history,
            history.HISTORY,
            database=database,
        )
        quarantined["feed"] = exchange.read_unknown_link_readings(database).exceptAll(
            quarantined["export"]
        )

        outcomes = exchange.read_history(database).selectExpr(
            f"if(id_measurement <= {last_export_id}, 'export', 'feed') AS source",
            "'stored' AS outcome",
            "*",
        )
        for source, readings in quarantined.items():
            outcomes = outcomes.union(
                readings.selectExpr(
                    f"'{source}'", "'unknown_link'", "bigint(NULL)", "*"
                )
            )
        return materialize(outcomes)


def database_link_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all links into a relational database, sync the newer geometry and return the resulting links.

    See `database_live_exchange` for database configuration.
    """
    data = Dataset(spark, data_dir)
    with _open_database(spark) as database:
        exchange.publish_links(database, data.road_links)
        exchange.sync_links(database, data.link_shapes)
        return materialize(exchange.read_links(database))


def database_catch_up_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each link's incremental load progress and live congestion class, using only database storage.

    See `database_live_exchange` for database configuration.
    """
    data = Dataset(spark, data_dir)
    with _open_database(spark) as database:
        database_store.set_up_database(
            database, data.road_links, data.speed_history, data.live_readings
        )
        old_high_water_marks = materialize(
            database_store.latest_times(database).toDF("link_id", "old_mark")
        )
        appended_counts = (
            database_store.catch_up_database(data.feed_records, database)
            .groupBy("link_id")
            .count()
        )
        new_high_water_marks = database_store.latest_times(database).toDF(
            "link_id", "new_mark"
        )

        report = database_store.rate_links(database, REPORT_TIME)
        for load_metric in old_high_water_marks, new_high_water_marks, appended_counts:
            report = report.join(load_metric, "link_id", "left")
        load_columns = "old_mark", "new_mark", "zeroifnull(count) AS n_appended"
        congestion_columns = "n_baseline", "q1", "q3", "speed_median", "traffic"
        return materialize(
            report.selectExpr("link_id", "borough", *load_columns, *congestion_columns)
        )


def _open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    return nullcontext(Database(spark, url)) if url else in_process_database(spark)


def _write_export_csv(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "export")
    write_export(Dataset(spark, data_dir).speed_export, path)
    return path


def _copy_history_table(data: Dataset) -> Table:
    history_copy = history.open_history(
        data.spark, new_scratch_path(data.spark, "history")
    )
    history.store_history(data.speed_history, history_copy)
    return history_copy
