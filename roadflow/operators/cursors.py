"""Ingestion cursors that track which records have been fetched for each link, whether valid or not.

A link's cursor is a list of watermark pairs, `steps`. Each step covers records measured up to `measured_until` and
published up to `published_until`. With an event-time watermark alone, one misdated record would cause all records
published later with an earlier event time to be skipped. A step is pruned once a later step or the history's
high-water mark covers it, so a link usually has only one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadflow.scaling.lookup import Lookup

CURSOR_SCHEMA = "link_id bigint, steps array<struct<measured_until: timestamp_ntz, published_until: timestamp_ntz>>"

# Treat a null publish time as the earliest possible timestamp.
_PUBLISHED_AT_SQL = "coalesce(published_at, TIMESTAMP_NTZ '0001-01-01 00:00:00')"


def filter_after_cursors(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return records not covered by their link's cursor. Requires `link_id`, `data_as_of` and `published_at`."""
    is_covered = f"exists(steps, step -> data_as_of <= step.measured_until AND {_PUBLISHED_AT_SQL} <= step.published_until)"
    return (
        Lookup(cursors)
        .join(records, "left")
        .filter(f"{is_covered} IS NOT TRUE")
        .drop("steps")
    )


def advance_cursors(
    cursors: DataFrame, ingested: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Advance cursors past `ingested` (each link's oldest pending records) and prune obsolete steps."""
    latest_steps = ingested.groupBy("link_id").agg(
        expr(
            f"(max(data_as_of) AS measured_until, max({_PUBLISHED_AT_SQL}) AS published_until) AS newest"
        )
    )
    is_obsolete = """
        step.measured_until <= most_recent_date
        OR step.measured_until <= newest.measured_until AND step.published_until <= newest.published_until
    """
    retained_steps_sql = (
        f"coalesce(filter(steps, step -> ({is_obsolete}) IS NOT TRUE), array())"
    )
    return (
        cursors.join(latest_steps, "link_id", "full")
        .join(high_water_marks.select("link_id", "most_recent_date"), "link_id", "left")
        .selectExpr(
            "link_id",
            f"array_compact(array_append({retained_steps_sql}, newest)) AS steps",
        )
        .filter("size(steps) > 0")
    )
