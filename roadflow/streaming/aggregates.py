"""Streaming speed aggregations. Late records are never dropped, so no watermark is set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.clock import hour_start
from roadflow.jobs.rollups import HOURLY, HOURLY_KEY
from roadflow.operators.cleaning import clean_records
from roadflow.operators.feed import LIVE_WINDOW_HOURS
from roadflow.operators.network import with_borough
from roadflow.scaling.lookup import salted_join
from roadflow.scaling.quantiles import (
    COUNT,
    MEDIAN,
    count_values,
    compute_stats_from_counts,
)
from roadflow.sources.scratch import materialize
from roadflow.sources.table import Layout, IdempotencyKey
from roadflow.streaming.runner import StreamSetup

_SPEED_COUNTS = Layout.by_day(
    "link_id bigint, ds timestamp_ntz, speed double, copies bigint", "ds"
)
BOROUGH_WINDOWS = Layout.by_day(
    "borough string, window_end timestamp_ntz, n bigint, speed_min double, speed_mean double, speed_max double",
    "window_end",
)


def stream_hourly_median(setup: StreamSetup) -> StreamingQuery:
    """Maintain the exact hourly median speed per link, recomputing an hour whenever it receives new records.

    An exact median needs every speed in the hour, and hours are never finalized. That is too large for the state
    store, so counts per speed live in a table partitioned by day, and each batch reads only the affected partitions.
    """

    def upsert_medians(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        counts_table = setup.state_table("speed_counts", _SPEED_COUNTS)
        new_counts = count_values(
            batch_df.withColumn("ds", hour_start("measurement_date")),
            HOURLY_KEY,
            "speed",
        )
        affected_keys = new_counts.select(*HOURLY_KEY).distinct()
        stored_counts = salted_join(
            counts_table.read(counts_table.periods_of(new_counts)),
            affected_keys,
            HOURLY_KEY,
            "semi",
        ).drop("day")
        medians = compute_stats_from_counts(
            stored_counts.unionByName(new_counts),
            HOURLY_KEY,
            "speed",
            n=COUNT,
            y=MEDIAN,
        )
        setup.target_table(HOURLY).upsert(
            materialize(medians), HOURLY_KEY, idempotency_key
        )
        counts_table.append(new_counts, idempotency_key)

    return setup.start(clean_records(setup.feed()), upsert_medians)


def stream_borough_windows(setup: StreamSetup, links: DataFrame) -> StreamingQuery:
    """Aggregate borough speeds in two-hour windows sliding every 30 minutes. State grows 48 rows/day per borough."""
    window = F.window("measurement_date", f"{LIVE_WINDOW_HOURS} hours", "30 minutes")
    window_stats = (
        with_borough(clean_records(setup.feed()), links)
        .groupBy("borough", window)
        .agg(
            count("*").alias("n"),
            F.min("speed").alias("speed_min"),
            avg("speed").alias("speed_mean"),
            F.max("speed").alias("speed_max"),
        )
        .withColumn("window_end", col("window.end"))
    )
    return setup.start_upserting(
        window_stats, ["borough", "window_end"], BOROUGH_WINDOWS
    )
