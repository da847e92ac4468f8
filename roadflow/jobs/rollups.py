"""Incrementally maintained rollup tables derived from the history."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from roadflow import schemas
from roadflow.functions.clock import hour_start
from roadflow.operators.hourly import hourly_median
from roadflow.operators.selection import collect_distinct_days, filter_by_days
from roadflow.operators.sketches import daily_summaries
from roadflow.scaling.lookup import salted_join
from roadflow.scaling.placement import divided_join
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Layout, Table

HOURLY = Layout.by_day(schemas.HOURLY_SCHEMA, "ds")
HOURLY_KEY = ["link_id", "ds"]
DAILY_SUMMARIES = Layout.by_day(
    "borough string, hour_of_day int, n bigint, sketch binary", "day"
)


def build_hourly_medians(history: DataFrame, table: Table) -> None:
    """Rebuild the hourly median table from the full history."""
    table.replace(hourly_median(history))


def refresh_hourly_medians(
    new_readings_df: DataFrame, history: DataFrame, table: Table, min_tasks: int = 0
) -> DataFrame:
    """Recompute the hours affected by readings not yet in `history`; return them with `n_new` and `old_y`.

    Affected hours are recomputed from their readings, so the refresh is idempotent. `history` only needs to cover
    the dates of the new readings; `min_tasks` can then keep join parallelism the same as for the full history.
    """
    new_readings_df = materialize(new_readings_df.select(*schemas.READING_FIELDS))
    ds = hour_start("measurement_date").alias("ds")
    affected_hours_df = materialize(
        new_readings_df.groupBy("link_id", ds).agg(count("*").alias("n_new"))
    )
    days = collect_distinct_days(affected_hours_df, "ds")

    join = partial(divided_join, min_tasks=min_tasks)
    existing_df = salted_join(
        filter_by_days(history, days).select("*", ds),
        affected_hours_df,
        HOURLY_KEY,
        "semi",
        join,
    )
    # Materialize to avoid running the join twice: `hourly_median` checks for skewed hours before ranking.
    refreshed_df = hourly_median(
        materialize(existing_df.select(*schemas.READING_FIELDS)).unionByName(
            new_readings_df
        )
    )
    previous_df = table.read(days).selectExpr(*HOURLY_KEY, "n AS old_n", "y AS old_y")
    report_df = materialize(
        join(
            join(refreshed_df, affected_hours_df, HOURLY_KEY),
            previous_df,
            HOURLY_KEY,
            "left",
        )
    )
    table.upsert(report_df.filter("NOT (n <=> old_n AND y <=> old_y)"), HOURLY_KEY)
    return report_df.select(*HOURLY_KEY, "n_new", "n", "old_y", "y")


def add_daily_summaries(
    history: DataFrame, links: DataFrame, table: Table, days: Iterable[date]
) -> None:
    """Append summaries for the given completed days, skipping days already in the table."""
    missing_days = set(days) - {period.date() for period in table.periods()}
    if missing_days:
        table.append(daily_summaries(filter_by_days(history, missing_days), links))
