"""Historical congestion analysis that replays the live classification at every hour boundary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number, when

from roadflow.functions.clock import HOURS_PER_WEEK, from_epoch_hour, to_epoch_hour
from roadflow.functions.speeds import FLUID, HEAVY, VERY_HEAVY, classify_traffic
from roadflow.operators.baselines import TRAILING_WEEKS
from roadflow.operators.feed import LIVE_WINDOW_HOURS
from roadflow.scaling.crowds import build_skew_conditions
from roadflow.scaling.lookup import Lookup
from roadflow.scaling.placement import repartition_if_large, estimate_partition_count
from roadflow.scaling.quantiles import (
    COUNT,
    MEDIAN,
    compute_group_stats,
    compute_small_group_stats,
    observed_quantile,
)
from roadflow.scaling.ranking import top_n_per_group

_WINDOW_KEYS = ("hour", "link_id", "is_recent")
# The hours a reading contributes to, mapped to True for the recent window and False for the baseline.
_WINDOW_HOUR_EXPRS = {
    **{f"hour_passed + {offset}": True for offset in range(1, LIVE_WINDOW_HOURS + 1)},
    **{f"own_hour + {weeks * HOURS_PER_WEEK}": False for weeks in TRAILING_WEEKS},
}
_STATISTICS = {
    "n": COUNT,
    "median": MEDIAN,
    "q1": observed_quantile(0.25),
    "q3": observed_quantile(0.75),
}


def congestion_replay(history: DataFrame) -> DataFrame:
    """Classify each link at every hour `ds` by its median speed over the two hours up to and including `ds`.

    Each reading is exploded into the four hours it contributes to, which avoids a range join. Non-skewed links
    are shuffled only once, before the explode. Skewed links are salted by hour in the same shuffle, and need
    a separate scan only if a single hour is too large for one task.
    """
    readings = history.select(
        "link_id",
        "speed",
        to_epoch_hour("measurement_date").alias("own_hour"),
        # Subtract one microsecond so that a reading exactly on the hour falls in the window ending at that hour.
        to_epoch_hour(expr("measurement_date - INTERVAL 1 MICROSECOND")).alias(
            "hour_passed"
        ),
    )
    is_skewed_link, is_skewed_hour = build_skew_conditions(
        readings, ["link_id"], ["link_id", "own_hour"]
    )
    if is_skewed_link is None:
        return _classify_single_shuffle(readings)
    if is_skewed_hour is None:
        salts_expr = (
            f"if({is_skewed_link}, array({', '.join(_WINDOW_HOUR_EXPRS)}), array(NULL))"
        )
        return _classify_single_shuffle(
            readings.selectExpr("*", f"explode({salts_expr}) AS lane"), "lane"
        )
    skewed_stats = compute_group_stats(
        _explode_into_windows(readings.filter(is_skewed_link)),
        _WINDOW_KEYS,
        "speed",
        **_STATISTICS,
    )
    return _classify_single_shuffle(
        readings.filter(f"NOT ({is_skewed_link})")
    ).unionByName(_classify_windows(skewed_stats))


def find_congestion_episodes(replay: DataFrame) -> DataFrame:
    """Find runs of consecutive hours of very heavy traffic per link. Sorts at most one row per link and hour."""
    # Gaps and islands: epoch hour minus row number is constant across consecutive hours.
    episode_id = to_epoch_hour("ds") - row_number().over(
        Window.partitionBy("link_id").orderBy("ds")
    )
    return (
        repartition_if_large(replay.filter(col("traffic") == VERY_HEAVY), ["link_id"])
        .withColumn("episode", episode_id)
        .groupBy("link_id", "episode")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            count("*").alias("n_hours"),
            F.min("speed_median").alias("lowest_median"),
        )
        .drop("episode")
    )


def build_borough_congestion_timeline(replay: DataFrame, links: DataFrame) -> DataFrame:
    """Count the links in each traffic class and sum the miles of very heavy traffic per borough and hour."""
    traffic = col("traffic")
    return (
        Lookup(links.select("link_id", "borough", "distance"))
        .join(replay)
        .groupBy("borough", "ds")
        .agg(
            count_if(traffic == VERY_HEAVY).alias("n_very_heavy"),
            count_if(traffic == HEAVY).alias("n_heavy"),
            count_if(traffic == FLUID).alias("n_fluid"),
            count_if(traffic.isNull()).alias("n_unrated"),
            F.sum(when(traffic == VERY_HEAVY, col("distance")).otherwise(0.0)).alias(
                "very_heavy_miles"
            ),
        )
    )


def rank_worst_links_per_borough(
    replay: DataFrame, links: DataFrame, top_n: int = 10, min_rated_hours: int = 24
) -> DataFrame:
    """Return the `top_n` links per borough by share of classified hours in very heavy traffic."""
    congestion_shares = (
        replay.filter("q1 IS NOT NULL")
        .groupBy("link_id")
        .agg(
            count("*").alias("n_rated"),
            count_if(col("traffic") == VERY_HEAVY).alias("n_jammed"),
        )
        .filter(col("n_rated") >= min_rated_hours)
        .withColumn("jammed_share", expr("n_jammed / n_rated"))
        .join(links.select("link_id", "borough"), "link_id")
    )
    ranked = top_n_per_group(
        congestion_shares, ["borough"], [desc("jammed_share"), "link_id"], top_n
    )
    return ranked.selectExpr(
        "borough", "rank AS place", "link_id", "n_rated", "n_jammed", "jammed_share"
    )


def _classify_single_shuffle(readings: DataFrame, *salt_columns: str) -> DataFrame:
    """Classify traffic with one shuffle by link and optional salt. A row salted with a `lane` counts only for that hour."""
    keys = ["link_id", *salt_columns]
    n_partitions = estimate_partition_count(readings, copies=len(_WINDOW_HOUR_EXPRS))
    windowed = _explode_into_windows(
        (
            readings.repartition(n_partitions, *keys)
            if n_partitions
            else readings.repartition(*keys)
        ),
        *salt_columns,
    )
    windowed = (
        windowed.filter("lane IS NULL OR lane = hour") if salt_columns else windowed
    )
    return _classify_windows(
        compute_small_group_stats(
            windowed, [*_WINDOW_KEYS, *salt_columns], "speed", **_STATISTICS
        ),
        *salt_columns,
    )


def _explode_into_windows(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each reading into one row per `hour` it contributes to. `is_recent` is false for baseline rows."""
    stack_args = ", ".join(
        f"{hour}, {is_recent}" for hour, is_recent in _WINDOW_HOUR_EXPRS.items()
    )
    return readings.selectExpr(
        "link_id",
        "speed",
        *extra_columns,
        f"stack({len(_WINDOW_HOUR_EXPRS)}, {stack_args}) AS (hour, is_recent)",
    )


def _classify_windows(window_stats: DataFrame, *salt_columns: str) -> DataFrame:
    hourly_stats = window_stats.groupBy("link_id", "hour", *salt_columns).agg(
        expr("max(n) FILTER (WHERE is_recent) AS n_recent"),
        expr("max(median) FILTER (WHERE is_recent) AS speed_median"),
        expr("max(q1) FILTER (WHERE NOT is_recent) AS q1"),
        expr("max(q3) FILTER (WHERE NOT is_recent) AS q3"),
    )
    traffic = classify_traffic(col("speed_median"), col("q1"), col("q3"))
    return hourly_stats.filter("n_recent > 0").select(
        "link_id",
        from_epoch_hour("hour").alias("ds"),
        "n_recent",
        "speed_median",
        "q1",
        "q3",
        traffic.alias("traffic"),
    )
