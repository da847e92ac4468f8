"""Hourly median speed series per link, with trend, seasonality and event analysis.

A series has at most one row per link and hour, regardless of reporting frequency. After this aggregation,
a link's row count is bounded by the number of hours, so high-volume links do not cause skew.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    hour,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from roadflow.functions.clock import (
    from_epoch_hour,
    to_epoch_hour,
    is_weekend,
    wall_time,
)
from roadflow.functions.speeds import DECIMALS
from roadflow.operators.baselines import with_slot
from roadflow.operators.events import flag_events
from roadflow.scaling.placement import repartition_if_large
from roadflow.scaling.quantiles import COUNT, MEDIAN, compute_group_stats

# Candidate seasonalities and their grouping columns, simplest first.
SEASONALITIES = {
    "flat": (),
    "daily": ("hour_of_day",),
    "daily_weekend": ("hour_of_day", "weekend"),
    "weekly": ("hour_of_day", "weekday"),
}


def hourly_median(readings: DataFrame) -> DataFrame:
    """Compute the count `n` and median speed `y` per link and hour starting at `ds`. Empty hours are omitted."""
    with_hour = readings.withColumn("hour", to_epoch_hour("measurement_date"))
    medians = compute_group_stats(
        with_hour, ["hour", "link_id"], "speed", n=COUNT, y=MEDIAN
    )
    return medians.select("link_id", from_epoch_hour("hour").alias("ds"), "n", "y")


def compute_weekend_speed_profile(hourly: DataFrame) -> DataFrame:
    """Compute mean workday and weekend speeds, and their ratio, per link and hour of day."""
    weekend, speed = is_weekend("ds"), col("y")
    return (
        repartition_if_large(hourly, ["link_id"])
        .groupBy("link_id", hour("ds").alias("hour_of_day"))
        .agg(
            count_if(~weekend).alias("n_workday"),
            count_if(weekend).alias("n_weekend"),
            avg(when(~weekend, speed)).alias("workday_speed"),
            avg(when(weekend, speed)).alias("weekend_speed"),
        )
        .withColumn("speed_ratio", expr("weekend_speed / workday_speed"))
    )


def compute_event_speed_impact(hourly: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each link's speed in event hours with its non-event mean for the same weekday and hour."""
    flagged = repartition_if_large(flag_events(hourly, events), ["link_id"])
    slot_stats = (
        with_slot(flagged, "ds")
        .groupBy("link_id", "weekday", "hour_of_day")
        .agg(
            F.sum("event").alias("n_event_hours"),
            expr("sum(y * event)").alias("event_total"),
            expr("avg(y) FILTER (WHERE event = 0)").alias("usual_speed"),
        )
    )
    return (
        slot_stats.filter("n_event_hours > 0 AND usual_speed IS NOT NULL")
        .groupBy("link_id")
        .agg(
            F.sum("n_event_hours").alias("n_event_hours"),
            expr("sum(event_total) / sum(n_event_hours)").alias("event_speed"),
            expr("sum(usual_speed * n_event_hours) / sum(n_event_hours)").alias(
                "usual_speed"
            ),
        )
        .withColumn("speed_ratio", expr("event_speed / usual_speed"))
    )


def fit_link_speed_trend(hourly: DataFrame) -> DataFrame:
    """Fit a least-squares line to each link's series and return the fitted speeds at its first and last hour."""
    trends = (
        repartition_if_large(hourly, ["link_id"])
        .withColumn("hour", to_epoch_hour("ds"))
        .groupBy("link_id")
        .agg(
            count("*").alias("n_hours"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            avg("hour").alias("mean_hour"),
            avg("y").alias("mean_speed"),
            regr_slope("y", "hour").alias("slope"),
        )
    )
    return trends.filter("n_hours >= 2").select(
        "link_id",
        "n_hours",
        from_epoch_hour("first_hour").alias("first_ds"),
        from_epoch_hour("last_hour").alias("last_ds"),
        expr("mean_speed + slope * (first_hour - mean_hour) AS start_speed"),
        expr("mean_speed + slope * (last_hour - mean_hour) AS end_speed"),
    )


def select_seasonality(hourly: DataFrame, cutoff: datetime) -> DataFrame:
    """Select the seasonality with the lowest validation RMSE per link, fitting seasonal means before `cutoff`.

    Every candidate is constant within a weekday and hour, so scoring needs at most 168 aggregated rows
    per link. Groups without training data fall back to the link's overall training mean.
    """
    is_train = col("ds") < wall_time(cutoff)
    y_train = when(is_train, col("y"))
    y_validation = when(~is_train, col("y"))
    slot_stats = (
        with_slot(repartition_if_large(hourly, ["link_id"]), "ds")
        .groupBy("link_id", "weekday", "hour_of_day", is_weekend("ds").alias("weekend"))
        .agg(
            count(y_train).alias("n_train"),
            F.sum(y_train).alias("train_total"),
            count(y_validation).alias("n_validation"),
            avg(y_validation).alias("held_out_mean"),
            var_pop(y_validation).alias("held_out_variance"),
        )
    )

    seasonal_means = {}
    for name, columns in SEASONALITIES.items():
        season_window = Window.partitionBy("link_id", *columns)
        seasonal_means[name] = try_divide(
            F.sum("train_total").over(season_window),
            F.sum("n_train").over(season_window),
        )

    def build_rmse_sql(name: str) -> str:
        squared_error = (
            f"held_out_variance + pow(held_out_mean - coalesce({name}, flat), 2)"
        )
        return f"round(sqrt(try_divide(sum(n_validation * ({squared_error})), sum(n_validation))), {DECIMALS})"

    candidates = ", ".join(
        f"struct({build_rmse_sql(name)} AS rmse, {complexity_rank} AS place, '{name}' AS seasonality)"
        for complexity_rank, name in enumerate(SEASONALITIES)
    )
    return (
        slot_stats.withColumns(seasonal_means)
        .groupBy("link_id")
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_validation").alias("n_validation"),
            expr(f"least({candidates})").alias("best"),
        )
        .filter("n_train > 0 AND n_validation > 0")
        .select("link_id", "n_train", "n_validation", "best.seasonality", "best.rmse")
    )
