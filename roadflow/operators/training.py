"""Train one forecast model per link in parallel.

Spark aggregates the readings into hourly series and fits each series in a single task. A series has at most
8,784 rows per year, regardless of how often its link reports.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow import schemas
from roadflow.functions.clock import HOURS_PER_DAY, hours, wall_time
from roadflow.functions.speeds import DECIMALS
from roadflow.operators import regression
from roadflow.operators.forecasting import HORIZONS, MAX_FORECAST_HOURS
from roadflow.operators.hourly import hourly_median
from roadflow.operators.selection import day_of
from roadflow.scaling.placement import repartition_by_key

# Pickle the regression module by value so that executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(regression)

# Model schema plus the half-width of the 80% prediction interval (estimated from residuals) and training statistics.
TRAINED_MODEL_SCHEMA = (
    f"{schemas.MODEL_SCHEMA}, half_band double, n_hours bigint, y_std double"
)


def build_training_series(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Build each link's hourly series from the readings before `cutoff`."""
    training_readings = history.where(
        (col("measurement_date") < wall_time(cutoff))
        & (day_of(history) <= cutoff.date())
    )
    return hourly_median(training_readings).drop("n")


def fit_models(
    series: DataFrame,
    variant_columns: Sequence[str] = (),
    n_changepoints: int = regression.BEND_CANDIDATES,
    changepoint_range: float = regression.BEND_RANGE,
    n_variants: int = 1,
) -> DataFrame:
    """Fit one model per link and optional `variant_columns` from an hourly series with weekend and event flags.

    `n_changepoints` candidate changepoints are spaced evenly over the first `changepoint_range` fraction of each
    link's training period. `n_variants` is the number of variants per link and only affects partition sizing.
    """
    keys = ["link_id", *variant_columns]
    schema = StructType(
        [
            *StructType.fromDDL(TRAINED_MODEL_SCHEMA),
            *(series.schema[name] for name in variant_columns),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("ds")
        timestamps, speeds, weekend, event = (
            group[name].to_numpy() for name in ("ds", "y", "weekend", "event")
        )
        elapsed_hours = (timestamps - timestamps[0]) // np.timedelta64(1, "h")
        model = regression.fit(
            elapsed_hours, speeds, weekend, event, n_changepoints, changepoint_range
        )
        model |= {key: group[key][0].as_py() for key in keys}
        model |= {
            "train_start": timestamps[0].item(),
            "train_end": timestamps[-1].item(),
        }
        return pa.Table.from_pylist([model], arrow_schema)

    training_data = series.select(*keys, "ds", "y", "weekend", "event")
    return (
        repartition_by_key(training_data, "link_id", n_variants)
        .groupBy(*keys)
        .applyInArrow(fit_group, schema)
    )


def summarize_models(models: DataFrame) -> DataFrame:
    """Return each model's training statistics and a flat array of its coefficients.

    The array holds the intercept, slope, weekend effect and event effect, then each changepoint's start hour and
    slope change, then each Fourier term's period, amplitude and peak hour.
    """
    coefficients = """
        concat(
            array(intercept, slope, weekend_effect, event_effect),
            flatten(transform(changepoints, bend -> array(bend.start_hour, bend.slope_change))),
            flatten(transform(waves, wave -> array(wave.period_hours, wave.amplitude, wave.peak_hour)))
        )
    """
    return models.selectExpr(
        "link_id",
        "train_start",
        "train_end",
        "n_hours",
        f"round(y_std, {DECIMALS}) AS y_std",
        f"{coefficients} AS coefficients",
        "sigma",
    )


def extract_trend_changepoints(models: DataFrame) -> DataFrame:
    """Return one row per trend changepoint with its timestamp, trend speed and slopes in mph per day."""
    prior_changepoints = "filter(changepoints, bend -> bend.start_hour < start_hour)"
    slope_before = f"aggregate({prior_changepoints}, slope, (total, bend) -> total + bend.slope_change)"
    trend = f"""
        aggregate(
            {prior_changepoints}, intercept + slope * start_hour,
            (total, bend) -> total + bend.slope_change * (start_hour - bend.start_hour)
        )
    """
    changepoints = models.select("*", inline("changepoints")).where("slope_change <> 0")
    return changepoints.withColumn(
        "ds", col("train_start") + hours(col("start_hour").cast("int"))
    ).selectExpr(
        "link_id",
        "ds",
        f"{trend} AS trend_speed",
        f"{slope_before} * {HOURS_PER_DAY} AS slope_before",
        f"({slope_before} + slope_change) * {HOURS_PER_DAY} AS slope_after",
        f"slope_change * {HOURS_PER_DAY} AS slope_change",
    )


def filter_current_models(models: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the models that are recent enough to forecast the longest horizon from `as_of`."""
    return models.where(
        col("train_end")
        >= wall_time(as_of + timedelta(hours=max(HORIZONS) - MAX_FORECAST_HOURS))
    )


def find_links_to_train(series: DataFrame, models: DataFrame) -> DataFrame:
    """Find links with enough hourly data for training whose model is missing or stale.

    `action` is "added" if the link has no model, or "retrained" if the series extends past the model's `train_end`.
    """
    return (
        series.groupBy("link_id")
        .agg(count("*").alias("n_hours"), F.max("ds").alias("last_hour"))
        .where(col("n_hours") >= regression.MIN_HOURS)
        .join(models.select("link_id", "train_end"), "link_id", "left")
        .where("train_end IS NULL OR train_end < last_hour")
        .selectExpr("link_id", "if(train_end IS NULL, 'added', 'retrained') AS action")
    )
