"""Data quality checks that detect unreliable sensors from historical readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    lead,
    lit,
    when,
)

from roadflow.functions.clock import to_epoch_hour, hours, seconds_between
from roadflow.functions.speeds import is_below
from roadflow.scaling.crowds import (
    build_skew_conditions,
    assign_range_slices,
    repartition_by_slice,
)
from roadflow.scaling.lookup import Lookup
from roadflow.scaling.quantiles import (
    COUNT,
    MEDIAN,
    count_values,
    compute_stats_from_counts,
)
from roadflow.sources.scratch import materialize

_SECONDS_PER_HOUR = 3600
_TIME_ORDER = ("measurement_date", "id_measurement")


def find_reporting_gaps(history: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Find gaps longer than `threshold_hours` between a link's consecutive readings.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps
    need sorting. This leaves a few rows per link and day, regardless of reporting frequency.
    """
    if threshold_hours < 1:
        raise ValueError(f"the gap must be at least an hour; got {threshold_hours}")
    time_bucket = floor(to_epoch_hour("measurement_date") / threshold_hours)
    gap_start = col("gap_start")
    gap_end = col("gap_end")
    return (
        history.groupBy("link_id", time_bucket.alias("block"))
        .agg(
            F.min("measurement_date").alias("gap_end"),
            F.max("measurement_date").alias("last_time"),
        )
        .withColumn(
            "gap_start",
            lag("last_time").over(Window.partitionBy("link_id").orderBy("block")),
        )
        .filter(gap_end - gap_start > hours(threshold_hours))
        .select(
            "link_id",
            gap_start,
            gap_end,
            seconds_between(gap_start, gap_end).alias("gap_seconds"),
        )
    )


def stuck_sensor_runs(
    history: DataFrame,
    min_readings: int = 12,
    min_duration: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find long runs of consecutive readings in which a link reports exactly the same speed.

    Skewed links are split into time slices. Runs are detected within each slice and then merged across
    slice boundaries.
    """
    is_long_run = (col("n") >= min_readings) & (
        expr("run_end - run_start") >= lit(min_duration)
    )
    readings = history.select(
        "link_id",
        "speed",
        *_TIME_ORDER,
        to_epoch_hour("measurement_date").alias("hour"),
    )
    is_skewed_link, is_skewed_hour = build_skew_conditions(
        readings, ["link_id"], ["link_id", "hour"]
    )
    if is_skewed_link is None:
        runs = _find_runs(readings, ["link_id"])
    else:
        at_boundary = expr("run = 1 OR is_last")
        slice_runs = materialize(
            _find_runs_in_slices(
                readings, is_skewed_link, by_hour=is_skewed_hour is None
            ).filter(is_long_run | at_boundary)
        )
        runs = slice_runs.filter(~at_boundary).unionByName(
            _merge_runs_across_slices(slice_runs.filter(at_boundary)),
            allowMissingColumns=True,
        )
    return runs.filter(is_long_run).select(
        "link_id", "first_id", "run_start", "run_end", "speed", "n"
    )


def travel_time_consistency(
    history: DataFrame,
    links: DataFrame,
    min_ratio: float = 0.8,
    max_ratio: float = 1.25,
) -> DataFrame:
    """Compute each link's median implied length (speed * travel time) and count readings far from its actual length."""
    implied_lengths = history.withColumn(
        "miles", expr(f"speed * travel_time / {_SECONDS_PER_HOUR}")
    )
    counts = count_values(implied_lengths, ["link_id"], "miles")
    ratio = expr("miles / distance")
    is_inconsistent = is_below(ratio, lit(min_ratio)) | is_below(lit(max_ratio), ratio)
    inconsistent_counts = (
        Lookup(links.filter("distance > 0").select("link_id", "distance"))
        .join(counts)
        .groupBy("link_id", "distance")
        .agg(
            F.sum(when(is_inconsistent, col("copies")).otherwise(0)).alias(
                "n_inconsistent"
            )
        )
    )
    medians = compute_stats_from_counts(
        counts, ["link_id"], "miles", n=COUNT, implied_miles=MEDIAN
    )
    return medians.join(inconsistent_counts, "link_id").select(
        "link_id", "distance", "n", "implied_miles", "n_inconsistent"
    )


def _find_runs_in_slices(
    readings: DataFrame, is_skewed_link: str, by_hour: bool
) -> DataFrame:
    """Find runs per slice, treating each non-skewed link as a single slice.

    With `by_hour`, skewed links are sliced by hour in the same scan, which requires each hour to fit in one task.
    Otherwise they are range-partitioned.
    """
    keys = ["link_id", "slice"]
    if by_hour:
        return _find_runs(
            readings.withColumn("slice", expr(f"if({is_skewed_link}, hour, 0)")), keys
        )
    skewed = repartition_by_slice(
        assign_range_slices(readings.filter(is_skewed_link), ["link_id", *_TIME_ORDER])
    )
    non_skewed = readings.filter(f"NOT ({is_skewed_link})").withColumn("slice", lit(0))
    return _find_runs(skewed, keys).unionByName(_find_runs(non_skewed, keys))


def _find_runs(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Find all constant-speed runs per group. `run` numbers them from 1 and `is_last` flags the final run."""
    window = Window.partitionBy(*keys).orderBy(*_TIME_ORDER)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = readings.withColumns(
        {
            "starts": ~lag("speed").over(window).eqNullSafe(col("speed")),
            "is_last": lead("speed").over(window).isNull(),
        }
    )
    return (
        flagged.withColumn("run", count_if("starts").over(cumulative_window))
        .groupBy(*keys, "run", "speed")
        .agg(
            expr("max(id_measurement) FILTER (WHERE starts)").alias("first_id"),
            F.min("measurement_date").alias("run_start"),
            F.max("measurement_date").alias("run_end"),
            count("*").alias("n"),
            bool_or("is_last").alias("is_last"),
        )
    )


def _merge_runs_across_slices(boundary_runs: DataFrame) -> DataFrame:
    """Merge each slice's last run with the next slice's first if their speeds match. Expects up to two rows per slice."""
    window = Window.partitionBy("link_id").orderBy("slice", "run")
    is_continuation = (col("run") == 1) & lag("speed").over(window).eqNullSafe(
        col("speed")
    )
    return (
        boundary_runs.withColumn("starts", ~is_continuation)
        .withColumn("whole_run", count_if("starts").over(window))
        .groupBy("link_id", "whole_run", "speed")
        .agg(
            expr("max(first_id) FILTER (WHERE starts)").alias("first_id"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n").alias("n"),
        )
    )
