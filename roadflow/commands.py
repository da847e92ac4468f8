"""CLI commands. Keyword parameters become options, and returned DataFrames are shown or saved.

Commands that only read a history, link, live or model table also accept plain Parquet files in its place.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.jobs import bootstrap, database_store, exchange, polling
from roadflow.jobs.history import (
    HISTORY,
    LIVE,
    backfill_history,
    catch_up_history,
    compact_history,
    latest_times,
    merge_late_readings,
    store_history,
)
from roadflow.jobs.links import LINKS_LAYOUT, build_links, upsert_links
from roadflow.jobs.maintenance import maintain_store
from roadflow.jobs.models import MODELS_LAYOUT, retrain_stale_models, train_models
from roadflow.operators import exploration, live_view
from roadflow.operators.baselines import DEFAULT_LOOKBACK, get_baseline_hours
from roadflow.operators.congestion import congestion_report
from roadflow.operators.corridors import compute_corridor_congestion
from roadflow.operators.events import HOME_TEAM, event_hours, home_games
from roadflow.operators.feed import RESPONSE_ROW_LIMIT
from roadflow.operators.forecasting import build_forecast_report
from roadflow.operators.selection import day_of, get_link_history
from roadflow.operators.shapes import STRAY_CHARACTER_LINKS
from roadflow.plans.catalog import discover_queries
from roadflow.plans.defaults import EXPLORE_SINCE
from roadflow.sources.database import Database
from roadflow.sources.table import (
    Table,
    read_table_copy,
    read_table_metadata,
    read_table_or_parquet,
)
from roadflow.streaming import aggregates, ingest, monitors
from roadflow.streaming.congestion import (
    read_current_status,
    stream_congestion,
    stream_congestion_changes,
)
from roadflow.streaming.runner import StreamSetup


@dataclass(frozen=True)
class _StreamSources:
    """Lazily loaded side inputs required by some streams."""

    spark: SparkSession
    history_path: str | None
    links_path: str | None
    connection: str | None

    def stored_history(self) -> str:
        return _require_path("history", self.history_path)

    def history(self) -> DataFrame:
        return read_table_or_parquet(self.spark, self.stored_history(), HISTORY)

    def links(self) -> DataFrame:
        return read_table_or_parquet(
            self.spark, _require_path("links", self.links_path), LINKS_LAYOUT
        )

    def database(self) -> Database | None:
        return _load_database(self.spark, self.connection) if self.connection else None


def _require_path(option: str, path: str | None) -> str:
    if path is None:
        raise ValueError(f"this stream needs --{option}")
    return path


def _stream_history(setup: StreamSetup, inputs: _StreamSources) -> StreamingQuery:
    if inputs.connection:
        return ingest.stream_database_history(setup, inputs.database())
    return ingest.stream_history(setup, inputs.links if inputs.links_path else None)


STREAMS: dict[str, Callable[[StreamSetup, _StreamSources], StreamingQuery]] = {
    "history": _stream_history,
    "catch-up": lambda setup, inputs: ingest.stream_catch_up(
        setup, inputs.history(), inputs.links()
    ),
    "live": lambda setup, inputs: ingest.stream_live_snapshot(setup, inputs.database()),
    "archive": lambda setup, _: ingest.stream_distinct_readings(setup),
    "congestion": lambda setup, inputs: stream_congestion(
        setup, inputs.stored_history(), inputs.links
    ),
    "congestion-changes": lambda setup, inputs: stream_congestion_changes(
        setup, inputs.stored_history()
    ),
    "hourly-median": lambda setup, _: aggregates.stream_hourly_median(setup),
    "borough-windows": lambda setup, inputs: aggregates.stream_borough_windows(
        setup, inputs.links()
    ),
    "feed-health": lambda setup, _: monitors.stream_feed_health(setup),
    "outages": lambda setup, _: monitors.stream_outage_sessions(setup),
    "outlier-alerts": lambda setup, inputs: monitors.stream_outlier_alerts(
        setup, get_link_history(inputs.history(), EXPLORE_SINCE)
    ),
}


def cold_start(
    spark: SparkSession,
    *,
    csv: str,
    root: str,
    trim_ids: Sequence[int] = STRAY_CHARACTER_LINKS,
) -> DataFrame:
    """Bootstrap the link, history and live tables from the bulk export."""
    return bootstrap.compute_link_coverage(
        bootstrap.cold_start(spark, csv, root, trim_ids)
    )


def backfill(
    spark: SparkSession,
    *,
    csv: str,
    history: str,
    links: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Append valid readings from a bulk export to the history; --links restricts the load to known links."""
    return backfill_history(
        spark,
        csv,
        history,
        dry_run,
        read_table_or_parquet(spark, links, LINKS_LAYOUT) if links else None,
    )


def backfill_database(spark: SparkSession, *, csv: str, connection: str) -> None:
    """Append valid readings from a bulk export to the history in a relational database."""
    exchange.backfill_database(spark, csv, _load_database(spark, connection))


def import_history(
    spark: SparkSession, *, source: str, history: str, connection: str | None = None
) -> DataFrame:
    """Create a history table from existing readings, preserving their IDs."""
    table = Table(spark, history, HISTORY)
    if table.version:
        raise FileExistsError(f"there is a history at {history} already")
    if connection is None:
        store_history(spark.read.parquet(source), table)
    else:
        store_history(
            _load_database(spark, connection).read(source, split_by="id_measurement"),
            table,
        )
    return table.read()


def load_links(
    spark: SparkSession,
    *,
    shapes: str,
    links: str,
    rejects: str,
    trim_ids: Sequence[int] = STRAY_CHARACTER_LINKS,
) -> DataFrame:
    """Build the link table from raw geometry, or upsert into the table if it already exists."""
    job = upsert_links if Table(spark, links, LINKS_LAYOUT).version else build_links
    return job(spark.read.parquet(shapes), links, rejects, trim_ids)


def set_up_database(
    spark: SparkSession, *, links: str, history: str, live: str, connection: str
) -> None:
    """Set up a relational database as the storage backend: create its tables and constraints, and load the data."""
    source_dfs = (
        read_table_or_parquet(spark, *spec)
        for spec in ((links, LINKS_LAYOUT), (history, HISTORY), (live, LIVE))
    )
    database_store.set_up_database(_load_database(spark, connection), *source_dfs)


def maintain(
    spark: SparkSession,
    *,
    shapes: str,
    feed: str,
    root: str,
    trim_ids: Sequence[int] = STRAY_CHARACTER_LINKS,
) -> DataFrame:
    """Update the link and history tables and deduplicate readings without blocking readers."""
    return maintain_store(
        spark.read.parquet(shapes), spark.read.parquet(feed), root, trim_ids
    )


def catch_up(
    spark: SparkSession,
    *,
    feed: str,
    links: str | None = None,
    history: str | None = None,
    connection: str | None = None,
    include_new: bool = False,
) -> DataFrame:
    """Append feed readings newer than each link's high-water mark to the history table or a database."""
    if database := _resolve_database(spark, connection, links=links, history=history):
        return database_store.catch_up_database(
            spark.read.parquet(feed), database, include_new
        )
    links_df = read_table_or_parquet(spark, links, LINKS_LAYOUT)
    return catch_up_history(
        spark.read.parquet(feed), links_df, Table(spark, history, HISTORY), include_new
    )


def merge_late(
    spark: SparkSession, *, feed: str, links: str, history: str
) -> DataFrame:
    """Upsert the feed's late and corrected readings into the history."""
    links_df = read_table_or_parquet(spark, links, LINKS_LAYOUT)
    return merge_late_readings(
        spark.read.parquet(feed), links_df, Table(spark, history, HISTORY)
    )


def compact(
    spark: SparkSession, *, history: str, since: date | None = None
) -> DataFrame:
    """Compact the history by day and remove duplicate readings."""
    table = Table(spark, history, HISTORY)
    days = (
        None
        if since is None
        else [start.date() for start in table.periods() if start.date() >= since]
    )
    return compact_history(table.read(days), table, days)


def land_snapshot(
    spark: SparkSession,
    *,
    feed: str,
    at: datetime,
    folder: str,
    limit: int | None = None,
) -> DataFrame:
    """Land the feed's last two hours as a snapshot and report how many records --limit excluded."""
    return polling.land_live_snapshot(spark.read.parquet(feed), at, folder, limit)


def land_catch_up(
    spark: SparkSession,
    *,
    feed: str,
    folder: str,
    history: str | None = None,
    links: str | None = None,
    connection: str | None = None,
    cap: int = RESPONSE_ROW_LIMIT,
) -> DataFrame:
    """Land each link's records newer than its high-water mark in one file and report the remaining backlog."""
    if database := _resolve_database(spark, connection, links=links, history=history):
        history_df = database_store.latest_times(database)
        links_df = exchange.read_links(database)
    else:
        history_df = (
            latest_times(spark, history)
            if read_table_metadata(spark, history)
            else spark.read.parquet(history)
        )
        links_df = read_table_or_parquet(spark, links, LINKS_LAYOUT)
    return polling.land_catch_up_files(
        spark.read.parquet(feed), history_df, links_df, folder, cap
    )


def stream(
    spark: SparkSession,
    *,
    job: str,
    folder: str,
    checkpoint: str,
    target: str | None = None,
    history: str | None = None,
    links: str | None = None,
    connection: str | None = None,
    every: str = StreamSetup.every,
    once: bool = False,
    max_files: int | None = None,
) -> None:
    """Run a streaming job over a landing folder."""
    if connection and job not in ("history", "live"):
        raise ValueError("only the history and live streams can write to a database")
    if (target is None) != (job == "history" and connection is not None):
        raise ValueError(
            "this stream needs --target, except that the history stream takes --connection instead"
        )
    setup = StreamSetup(
        spark, folder, target, checkpoint, None if once else every, max_files
    )
    STREAMS[job](
        setup, _StreamSources(spark, history, links, connection)
    ).awaitTermination()


def publish_links(
    spark: SparkSession,
    *,
    connection: str,
    links: str | None = None,
    shapes: str | None = None,
    trim_ids: Sequence[int] = STRAY_CHARACTER_LINKS,
) -> DataFrame:
    """Sync links to a relational database from a link table, raw geometry or both."""
    database = _load_database(spark, connection)
    if links:
        exchange.publish_links(
            database, read_table_or_parquet(spark, links, LINKS_LAYOUT)
        )
    if shapes:
        exchange.sync_links(database, spark.read.parquet(shapes), trim_ids)
    return exchange.read_links(database)


def publish_history(
    spark: SparkSession, *, history: str, since: date, connection: str
) -> None:
    """Copy readings from --since onward to a relational database that already contains their links."""
    history_df = read_table_or_parquet(spark, history, HISTORY)
    exchange.publish_history(
        _load_database(spark, connection),
        history_df.filter(day_of(history_df) >= since),
    )


def publish_live(
    spark: SparkSession, *, live: str, links: str, connection: str
) -> DataFrame:
    """Overwrite the live table in a relational database and read it back with each link's borough."""
    database = _load_database(spark, connection)
    exchange.publish_links(database, read_table_or_parquet(spark, links, LINKS_LAYOUT))
    exchange.publish_live(database, read_table_copy(spark, live, LIVE))
    return exchange.read_live_with_borough(database)


def congestion(
    spark: SparkSession,
    *,
    at: datetime,
    history: str | None = None,
    live: str | None = None,
    links: str | None = None,
    connection: str | None = None,
    days_ago: int = DEFAULT_LOOKBACK,
    borough: str | None = None,
    traffic: str | None = None,
    view: str = "links",
) -> DataFrame:
    """Classify each link's live speed against its weekday and hour baseline, using tables or a database."""
    if database := _resolve_database(
        spark, connection, links=links, history=history, live=live
    ):
        links_df = exchange.read_links(database)
        snapshot_df = database_store.read_live(database)
        history_df = database_store.read_slot_history(database, at, days_ago)
    else:
        links_df = read_table_or_parquet(spark, links, LINKS_LAYOUT)
        history_df = read_table_or_parquet(
            spark, history, HISTORY, get_baseline_hours([at], days_ago)
        )
        snapshot_df = read_table_copy(spark, live, LIVE)
    if view == "corridors":
        return compute_corridor_congestion(
            history_df, snapshot_df, links_df, at, days_ago
        )
    status_df = congestion_report(history_df, snapshot_df, links_df, at, days_ago)
    if view == "map":
        return live_view.build_map_layer(links_df, status_df, borough, traffic)
    filtered_df = live_view.filter_status(status_df, borough, traffic)
    return (
        live_view.summarize_network(filtered_df) if view == "summary" else filtered_df
    )


def status(
    spark: SparkSession,
    *,
    target: str,
    borough: str | None = None,
    traffic: str | None = None,
) -> DataFrame:
    """Report link statuses from the latest snapshot processed by the congestion stream."""
    return live_view.filter_status(read_current_status(spark, target), borough, traffic)


def explore(
    spark: SparkSession,
    *,
    history: str,
    at: datetime,
    since: date = EXPLORE_SINCE,
    link_ids: Sequence[int] | None = None,
    year: int | None = None,
    month: str | None = None,
    hour: int | None = None,
    page: int | None = None,
    bin_width: float | None = None,
) -> DataFrame:
    """Paginate readings or compute a speed histogram, excluding outliers."""
    history_df = read_table_or_parquet(spark, history, HISTORY)
    query_args = history_df, since, at, link_ids, year, month, hour
    if bin_width is None:
        return exploration.history_pages(*query_args, page)
    return exploration.compute_speed_histogram(
        exploration.explore_history(*query_args), bin_width
    )


def train(
    spark: SparkSession,
    *,
    history: str,
    schedules: str,
    models: str,
    at: datetime,
    team: str = HOME_TEAM,
    stale_only: bool = False,
) -> DataFrame:
    """Train and store a forecast model per link."""
    job = retrain_stale_models if stale_only else train_models
    events_df = event_hours(home_games(spark.read.parquet(schedules), team))
    return job(
        read_table_or_parquet(spark, history, HISTORY),
        events_df,
        at,
        Table(spark, models, MODELS_LAYOUT),
    )


def forecast(
    spark: SparkSession,
    *,
    history: str,
    schedules: str,
    models: str,
    at: datetime,
    team: str = HOME_TEAM,
    horizon: int = 24,
    link_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Combine recent readings, hourly medians and the forecast into one time series."""
    events_df = event_hours(home_games(spark.read.parquet(schedules), team))
    history_df = read_table_or_parquet(spark, history, HISTORY)
    return build_forecast_report(
        history_df,
        read_table_or_parquet(spark, models, MODELS_LAYOUT),
        events_df,
        at,
        horizon,
        link_ids,
    )


def query(spark: SparkSession, *, name: str, data: str) -> DataFrame:
    """Run a predefined query over a dataset folder."""
    return discover_queries()[name](spark, data)


def _load_database(spark: SparkSession, connection: str) -> Database:
    """Create a Database from a JSON connection file, which keeps passwords off the command line."""
    options = json.loads(Path(connection).read_text())
    return Database(spark, options.pop("url"), options)


def _resolve_database(
    spark: SparkSession, connection: str | None, **table_paths: str | None
) -> Database | None:
    """Return the database for `connection`, or None if table paths are given instead."""
    if any((path is None) == (connection is None) for path in table_paths.values()):
        raise ValueError(
            f"give either --connection or all of {', '.join(f'--{option}' for option in table_paths)}"
        )
    return _load_database(spark, connection) if connection else None


COMMANDS = (
    cold_start,
    backfill,
    backfill_database,
    import_history,
    load_links,
    set_up_database,
    maintain,
    catch_up,
    merge_late,
    compact,
    land_snapshot,
    land_catch_up,
    stream,
    publish_links,
    publish_history,
    publish_live,
    congestion,
    status,
    explore,
    train,
    forecast,
    query,
)
