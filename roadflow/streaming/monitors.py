"""Streams that monitor feed health, speed outliers and sensor outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.clock import to_epoch_hour, hour_start, hours
from roadflow.functions.text import as_integer
from roadflow.operators.cleaning import (
    STATUS_FAILED,
    cast_readings,
    clean_records,
    is_valid,
)
from roadflow.operators.outliers import flag_outliers, iqr_fences, speed_counts
from roadflow.scaling.lookup import Lookup
from roadflow.sources.landing import PUBLISHED_FIELDS
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Layout, IdempotencyKey, Table
from roadflow.streaming.runner import StreamSetup

FEED_HEALTH = Layout.by_day(
    """
    published_hour timestamp_ntz, n_records bigint, n_failed bigint, n_valid bigint, n_late bigint,
    n_ahead bigint, first_time timestamp_ntz, last_time timestamp_ntz
    """,
    "published_hour",
)
ALERTS = Layout.by_day(
    "link_id bigint, measurement_date timestamp_ntz, speed double, side string, fence double",
    "measurement_date",
)
OUTAGES = Layout.by_day(
    "link_id bigint, first_failure timestamp_ntz, last_failure timestamp_ntz, n_failures bigint",
    "first_failure",
)
_FENCES = Layout("link_id bigint, lower_fence double, upper_fence double")


def stream_feed_health(
    setup: StreamSetup, late_after: timedelta = timedelta(minutes=10)
) -> StreamingQuery:
    """Count total, failed, valid, late and future-dated records per hour of `published_at`."""
    health_metrics = (
        cast_readings(setup.feed(PUBLISHED_FIELDS).dropna(subset="published_at"))
        .groupBy(hour_start("published_at").alias("published_hour"))
        .agg(
            count("*").alias("n_records"),
            count_if(col("status") == STATUS_FAILED).alias("n_failed"),
            count_if(is_valid()).alias("n_valid"),
            count_if(expr("published_at - data_as_of") > lit(late_after)).alias(
                "n_late"
            ),
            count_if(expr("published_at < data_as_of")).alias("n_ahead"),
            F.min("data_as_of").alias("first_time"),
            F.max("data_as_of").alias("last_time"),
        )
    )
    return setup.start_upserting(health_metrics, ["published_hour"], FEED_HEALTH)


def stream_outlier_alerts(setup: StreamSetup, history: DataFrame) -> StreamingQuery:
    """Append an alert for each valid reading at or beyond its link's IQR fences.

    The fences are computed from `history` on the first run and persisted, so a restart never changes them.
    """
    fences_table = setup.state_table("fences", _FENCES)
    if not fences_table.version:
        fences_table.replace(iqr_fences(speed_counts(history)))
    fences_lookup = Lookup(fences_table.read())

    def append_alerts(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        setup.target_table(ALERTS).append(
            flag_outliers(batch_df, fences_lookup), idempotency_key
        )

    return setup.start(clean_records(setup.feed()), append_alerts)


def stream_outage_sessions(setup: StreamSetup) -> StreamingQuery:
    """Sessionize each link's failure reports into outages. A gap of an hour or more starts a new outage.

    A report can arrive arbitrarily late and merge two outages, which `session_window` could only support by
    keeping every outage in state. The target table serves as the state instead. Each batch reads the day
    partitions in which an outage near its failures could have started, and rewrites those that change.
    """

    def upsert_outages(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table = setup.target_table(OUTAGES)
        new_outages = materialize(_aggregate_hourly_outages(batch_df))
        changed_outages = materialize(
            _merge_outages(_read_candidate_outages(table, new_outages), new_outages)
        )
        superseded_keys = changed_outages.select(
            "link_id", explode("absorbed").alias("first_failure")
        )
        (batch_max_days,) = changed_outages.agg(
            F.max(datediff("last_failure", "first_failure"))
        ).first()
        longest_days = max(batch_max_days or 0, table.note("longest_days", 0))
        table.upsert(
            changed_outages,
            ["link_id", "first_failure"],
            idempotency_key,
            replacing=superseded_keys,
            longest_days=longest_days,
        )

    failures = setup.feed().filter(col("status") == STATUS_FAILED)
    return setup.start(
        failures.select(as_integer("id").alias("link_id"), "data_as_of").dropna(),
        upsert_outages,
    )


def _aggregate_hourly_outages(failures: DataFrame) -> DataFrame:
    """Pre-aggregate to at most one row per link and hour. Failures in the same clock hour always share an outage."""
    return (
        failures.groupBy("link_id", to_epoch_hour("data_as_of").alias("hour"))
        .agg(
            F.min("data_as_of").alias("first_failure"),
            F.max("data_as_of").alias("last_failure"),
            count("*").alias("n_failures"),
        )
        .drop("hour")
    )


def _read_candidate_outages(table: Table, new_outages: DataFrame) -> DataFrame:
    """Read stored outages that could merge with a link's new ones, pruning partitions by the longest duration."""
    day_offsets = range(-1, table.note("longest_days", 0) + 2)
    new_days = table.periods_of(new_outages)
    candidate_days = [
        start
        for start in table.periods()
        if any((day - start.date()).days in day_offsets for day in new_days)
    ]
    return (
        table.read(candidate_days)
        .drop("day")
        .join(new_outages.select("link_id").distinct(), "link_id", "semi")
    )


def _merge_outages(stored_outages: DataFrame, new_outages: DataFrame) -> DataFrame:
    """Return merged outages with new failures. `absorbed` lists the start times of the stored outages each replaces."""
    ordered_window = Window.partitionBy("link_id").orderBy("first_failure", "is_new")
    max_previous_end = F.max("last_failure").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored_outages.withColumn("is_new", lit(False))
        .unionByName(new_outages.withColumn("is_new", lit(True)))
        .withColumn(
            "follows_pause", col("first_failure") >= max_previous_end + hours(1)
        )
        .withColumn("outage", count_if("follows_pause").over(ordered_window))
        .groupBy("link_id", "outage")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("n_failures").alias("n_failures"),
            bool_or("is_new").alias("has_changed"),
            expr("collect_list(first_failure) FILTER (WHERE NOT is_new)").alias(
                "absorbed"
            ),
        )
        .filter("has_changed")
    )
