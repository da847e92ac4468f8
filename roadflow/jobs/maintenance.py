"""Maintenance of the link and history tables without blocking concurrent readers."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from roadflow.jobs.history import merge_late_readings, open_history, remove_copies
from roadflow.jobs.links import upsert_links
from roadflow.operators.shapes import STRAY_CHARACTER_LINKS


def maintain_store(
    shapes_df: DataFrame,
    feed_df: DataFrame,
    root: str,
    trim_ids: Collection[int] = STRAY_CHARACTER_LINKS,
) -> DataFrame:
    """Upsert newer geometry into `links`, merge the feed into `history`, and deduplicate the readings.

    Links are upserted first so readings for new links load without breaking referential integrity. Each of the
    three steps commits atomically. If the job is interrupted, a rerun completes the remaining work.

    Return one row per link with its `action`, the reading counts for this run, and the mean speed and
    latest timestamp of its remaining readings.
    """
    links_df = upsert_links(
        shapes_df, f"{root}/links", f"{root}/rejected_links", trim_ids
    )
    history_table = open_history(feed_df.sparkSession, f"{root}/history")
    merge_counts_df = (
        merge_late_readings(feed_df, links_df, history_table)
        .groupBy("link_id")
        .agg(
            expr("count_if(action = 'inserted') AS n_inserted"),
            expr("count_if(action = 'updated') AS n_updated"),
        )
    )
    dedup_counts_df = remove_copies(history_table)
    stats_df = (
        history_table.read()
        .groupBy("link_id")
        .agg(
            count("*").alias("n_after"),
            avg("speed").alias("speed_mean"),
            F.max("measurement_date").alias("last_time"),
        )
    )

    count_cols = ["n_inserted", "n_updated", "n_removed", "n_after"]
    report_df = (
        links_df.join(merge_counts_df, "link_id", "left")
        .join(dedup_counts_df, "link_id", "left")
        .join(stats_df, "link_id", "left")
    )
    return report_df.fillna(0, count_cols).selectExpr(
        "link_id",
        "action",
        "borough",
        "distance",
        "n_after + n_removed - n_inserted AS n_before",
        *count_cols,
        "speed_mean",
        "last_time",
    )
