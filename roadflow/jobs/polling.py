"""Jobs that poll the source feed and land the responses as files for streaming ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from roadflow.operators.cursors import (
    CURSOR_SCHEMA,
    advance_cursors,
    filter_after_cursors,
)
from roadflow.operators.feed import (
    RESPONSE_ROW_LIMIT,
    flag_within_link_limit,
    compute_high_water_marks,
    get_latest_records,
    filter_new_records,
    filter_trailing_window,
)
from roadflow.sources import landing
from roadflow.sources.scratch import materialize


def land_live_snapshot(
    feed_df: DataFrame,
    polled_at: datetime,
    landing_dir: str,
    limit: int | None = RESPONSE_ROW_LIMIT,
) -> DataFrame:
    """Land the latest `limit` raw records from the two hours before `polled_at` in one new file.

    If `limit` is None, all records in the window are written, possibly to multiple files. Empty responses are
    skipped so the live table keeps its rows, as are polls that have already landed. Return one row with
    `n_records` (records in the window) and `n_left_out` (records excluded by the limit).
    """
    recent_df = filter_trailing_window(feed_df, polled_at)
    n_records = recent_df.count()
    if n_records and polled_at not in landing.landed_polls(
        feed_df.sparkSession, landing_dir
    ):
        snapshot_df = (
            recent_df.hint("rebalance")
            if limit is None
            else get_latest_records(recent_df, limit).coalesce(1)
        )
        landing.write_snapshot(snapshot_df, landing_dir, polled_at)
    n_excluded = 0 if limit is None else max(n_records - limit, 0)
    return feed_df.sparkSession.sql(
        f"SELECT {n_records}L AS n_records, {n_excluded}L AS n_left_out"
    )


def land_catch_up_files(
    feed_df: DataFrame,
    history_df: DataFrame,
    links_df: DataFrame,
    landing_dir: str,
    max_records_per_link: int = RESPONSE_ROW_LIMIT,
    max_link_files: int = landing.MOST_LINK_FILES,
) -> DataFrame:
    """Land the oldest `max_records_per_link` valid records after each link's high-water mark, unmodified.

    Each link's records go to one file. Links share files only if more than `max_link_files` have a backlog.

    The landing directory's cursors track all landed records, regardless of validity or load status, so each record
    lands exactly once and landed files are never read back. Return the links that still have a backlog, with
    `n_waiting` counting the records deferred to the next run.
    """
    if "published_at" not in feed_df.columns:
        feed_df = feed_df.withColumn("published_at", lit(None).cast("timestamp_ntz"))
    cursors_df = landing.open_cursors(feed_df.sparkSession, landing_dir, CURSOR_SCHEMA)
    high_water_marks_df = materialize(compute_high_water_marks(history_df, links_df))
    pending_df = materialize(
        filter_after_cursors(
            filter_new_records(
                feed_df, high_water_marks_df, fields=landing.PUBLISHED_FIELDS
            ),
            cursors_df,
        )
    )
    flagged_df = flag_within_link_limit(pending_df, max_records_per_link)
    if not pending_df.isEmpty():
        batch_df = flagged_df.filter("is_taken")
        landing.write_link_files(
            batch_df,
            landing_dir,
            advance_cursors(cursors_df, batch_df, high_water_marks_df),
            max_link_files,
        )
    return (
        flagged_df.filter("NOT is_taken")
        .groupBy("link_id")
        .agg(count("*").alias("n_waiting"))
    )
