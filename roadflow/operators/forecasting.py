"""Generate forecasts from stored models. Scoring uses native column expressions and needs no Python UDFs."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    when,
)

from roadflow.functions.clock import to_epoch_hour, hours, wall_time
from roadflow.functions.speeds import classify_by_range
from roadflow.operators.baselines import TRAILING_WEEKS, trailing_baselines
from roadflow.operators.congestion import classify_congestion
from roadflow.operators.events import with_flags
from roadflow.operators.hourly import hourly_median
from roadflow.operators.selection import get_link_history, filter_by_days
from roadflow.scaling.placement import repartition_if_small
from roadflow.sources.scratch import materialize

# Maximum forecast horizon, measured from a model's last training hour.
MAX_FORECAST_HOURS = 360
# Supported forecast horizons, in hours.
HORIZONS = (8, 12, 24, 48, 72)
# Report lookback in days, starting at midnight.
REPORT_DAYS = 3
# Z-score for a two-sided 80% prediction interval.
BAND_SIGMAS = 1.2816

_HOURS_SINCE_START = "(bigint(ds - train_start) / 3600)"
_TRAINING_HOURS = "(bigint(train_end - train_start) / 3600)"


def build_future_grid(
    models: DataFrame, periods: int = MAX_FORECAST_HOURS
) -> DataFrame:
    """Expand each model to one row per hour `ds`, from 1 to `periods` hours after `train_end`."""
    return _build_hourly_grid(
        repartition_if_small(models, "link_id"),
        col("train_end") + hours(1),
        col("train_end") + hours(periods),
    )


def build_window_grid(
    models: DataFrame, start: datetime, end: datetime, after_training: bool = False
) -> DataFrame:
    """Expand each model to one row per whole hour `ds` in its valid range between `start` and `end`, inclusive.

    The valid range includes the training period unless `after_training` is set.
    """
    first_hour = start + (datetime.min - start) % timedelta(hours=1)
    valid_from = col("train_end") + hours(1) if after_training else col("train_start")
    return _build_hourly_grid(
        models,
        greatest(valid_from, wall_time(first_hour)),
        least(_max_forecast_time(), wall_time(end)),
    )


def predict(grid: DataFrame, events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Score each row's model at hour `ds`, returning the flags, `yhat` and its 80% prediction interval.

    The interval's half-width is `half_band` if present; otherwise it is derived assuming normal errors.
    """
    trend_and_seasonality = """
        intercept + slope * t
        + aggregate(changepoints, 0D, (total, bend) -> total + bend.slope_change * greatest(0, t - bend.start_hour))
        + aggregate(
            waves, 0D,
            (total, wave) -> total + wave.amplitude * cos(2 * pi() * (t - wave.peak_hour) / wave.period_hours)
        )
    """
    if "half_band" not in grid.columns:
        grid = grid.withColumn("half_band", lit(None))
    # Reduce the array columns before the join to avoid shuffling them with every hourly row.
    scored = grid.withColumn("t", expr(_HOURS_SINCE_START)).selectExpr(
        "link_id",
        "ds",
        *passthrough_columns,
        "weekend_effect",
        "event_effect",
        f"{trend_and_seasonality} AS base",
        f"coalesce(half_band, {BAND_SIGMAS}D * sigma) AS half_band",
    )
    yhat = expr("base + weekend * weekend_effect + event * event_effect")
    half_width = col("half_band")
    bounds = (yhat - half_width).alias("yhat_lower"), (yhat + half_width).alias(
        "yhat_upper"
    )
    return with_flags(scored, events).select(
        "link_id",
        "ds",
        *passthrough_columns,
        "weekend",
        "event",
        yhat.alias("yhat"),
        *bounds,
    )


def predict_with_trend_uncertainty(
    models: DataFrame, events: DataFrame, periods: int = MAX_FORECAST_HOURS
) -> DataFrame:
    """Forecast with prediction intervals that widen with `hours_ahead` to account for future trend changepoints.

    Changepoints are assumed to occur at the rate seen in training, with Laplace-distributed slope changes of the
    same mean magnitude. After h hours the trend variance is rate * 2 * magnitude^2 * h^3 / 3, which is added
    to the noise variance. The closed form needs no simulation and is deterministic.
    """
    total_magnitude = (
        "aggregate(changepoints, 0D, (total, bend) -> total + abs(bend.slope_change))"
    )
    mean_magnitude = f"try_divide({total_magnitude}, size(changepoints))"
    rate = f"size(changepoints) / greatest({_TRAINING_HOURS}, 1)"
    grid = (
        build_future_grid(
            models.withColumn(
                "drift", expr(f"zeroifnull({rate} * 2 * pow({mean_magnitude}, 2))")
            ),
            periods,
        )
        .withColumn("hours_ahead", to_epoch_hour("ds") - to_epoch_hour("train_end"))
        .withColumn("trend_sigma", expr("sqrt(drift * pow(hours_ahead, 3) / 3)"))
        .withColumn("half_band", hypot("sigma", "trend_sigma") * BAND_SIGMAS)
    )
    return predict(grid, events, "hours_ahead", "trend_sigma").drop("weekend", "event")


def build_forecast_report(
    history: DataFrame,
    models: DataFrame,
    events: DataFrame,
    as_of: datetime,
    horizon_hours: int = 24,
    link_ids: Collection[int] | None = None,
) -> DataFrame:
    """Combine each link's recent readings, hourly medians and forecast from `as_of` on one time axis.

    Links without recent readings are omitted entirely, including their forecasts.
    """
    if horizon_hours not in HORIZONS:
        raise ValueError(
            f"the horizon must be one of {HORIZONS} hours; got {horizon_hours}"
        )
    since = as_of.date() - timedelta(days=REPORT_DAYS)
    # All three series use the recent readings, so materialize them to scan the history only once.
    recent = materialize(
        get_link_history(history, since, link_ids).select(
            "link_id", "speed", "measurement_date"
        )
    )
    active_link_models = models.join(
        recent.select("link_id").distinct(), "link_id", "semi"
    )
    forecast = predict(
        build_window_grid(
            active_link_models, as_of, as_of + timedelta(hours=horizon_hours)
        ),
        events,
    )
    return build_forecast_overlay(recent, hourly_median(recent), forecast)


def build_forecast_overlay(
    readings: DataFrame, hourly: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Union the three series of the forecast chart. Only forecast rows have `lower` and `upper` values."""
    observed = readings.selectExpr(
        "link_id",
        "'All observations' AS series",
        "measurement_date AS ds",
        "speed AS value",
    )
    medians = hourly.selectExpr("link_id", "'Real' AS series", "ds", "y AS value")
    predicted = forecast.selectExpr(
        "link_id",
        "'Forecast' AS series",
        "ds",
        "yhat AS value",
        "yhat_lower AS lower",
        "yhat_upper AS upper",
    )
    return observed.unionByName(medians).unionByName(
        predicted, allowMissingColumns=True
    )


def compare_live_to_forecast(
    live: DataFrame, models: DataFrame, events: DataFrame
) -> DataFrame:
    """Classify each link's live hourly median against its prediction interval as "slower", "expected" or "faster"."""
    grid = (
        hourly_median(live)
        .join(models, "link_id")
        .filter(col("ds").between(col("train_start"), _max_forecast_time()))
    )
    verdict = classify_by_range(
        col("y"), col("yhat_lower"), col("yhat_upper"), ("slower", "expected", "faster")
    )
    return predict(grid, events, "y").select(
        "link_id", "ds", "y", "yhat", verdict.alias("verdict")
    )


def forecast_congestion(
    history: DataFrame,
    models: DataFrame,
    events: DataFrame,
    start: datetime,
    n_hours: int = 24,
) -> DataFrame:
    """Predict each link's hourly congestion class from `start` by comparing its forecast with its baseline."""
    end = start + timedelta(hours=n_hours, microseconds=-1)
    forecast = predict(
        build_window_grid(models, start, end, after_training=True), events
    )
    baseline_days = {
        start.date() + timedelta(days=day, weeks=-weeks)
        for day in range((end.date() - start.date()).days + 1)
        for weeks in TRAILING_WEEKS
    }
    baseline = trailing_baselines(filter_by_days(history, baseline_days))
    classified = classify_congestion(
        forecast.withColumn("hour", to_epoch_hour("ds")),
        baseline,
        ["link_id", "hour"],
        "yhat",
    )
    return classified.select("link_id", "ds", "yhat", "traffic")


def _max_forecast_time() -> Column:
    return col("train_end") + hours(MAX_FORECAST_HOURS)


def _build_hourly_grid(models: DataFrame, start: Column, end: Column) -> DataFrame:
    timestamps = when(start <= end, sequence(start, end, hours(1)))
    return models.withColumn("ds", explode(timestamps))
