"""Evaluate forecast accuracy against observed hourly medians."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    lag,
    signum,
    when,
)

from roadflow.functions.clock import to_epoch_hour, hours, wall_time
from roadflow.functions.speeds import DECIMALS, is_below
from roadflow.operators.events import with_flags
from roadflow.operators.forecasting import predict, build_window_grid
from roadflow.operators.hourly import hourly_median
from roadflow.operators.regression import MIN_HOURS
from roadflow.operators.selection import collect_distinct_days, filter_by_days
from roadflow.operators.training import fit_models
from roadflow.scaling.placement import divided_join, repartition_by_key
from roadflow.sources.scratch import materialize


def join_observed(
    forecasts: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join forecasts to the observed median `y`, reading only the days they cover. "left" keeps unobserved hours."""
    observed = hourly_median(
        filter_by_days(history, collect_distinct_days(forecasts, "ds"))
    )
    return divided_join(forecasts, observed.drop("n"), ["link_id", "ds"], how)


def compute_forecast_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the root mean squared error of each issued forecast."""
    return predictions.groupBy("link_id", "issued_at").agg(
        count("*").alias("n"), _rmse("yhat").alias("rmse")
    )


def compute_forecast_mda(predictions: DataFrame) -> DataFrame:
    """Compute each issued forecast's mean directional accuracy: how often it matches the observed direction.

    No change counts as a separate direction. A forecast has one row per hour, so the window partitions are small.
    """
    forecast_window = Window.partitionBy("link_id", "issued_at").orderBy("ds")

    def get_direction(column: str) -> Column:
        return signum(
            F.round(col(column) - lag(column).over(forecast_window), DECIMALS)
        )

    return (
        predictions.withColumn(
            "hit", (get_direction("y") == get_direction("yhat")).cast("int")
        )
        .groupBy("link_id", "issued_at")
        .agg(count("hit").alias("n_steps"), avg("hit").alias("mda"))
    )


def compute_error_by_horizon(predictions: DataFrame, links: DataFrame) -> DataFrame:
    """Compute RMSE and prediction interval coverage per borough and forecast horizon."""
    y = col("y")
    lower = col("yhat_lower")
    upper = col("yhat_upper")
    is_covered = when(
        lower.isNotNull() & upper.isNotNull(), ~is_below(y, lower) & ~is_below(upper, y)
    )
    return (
        predictions.join(links.select("link_id", "borough"), "link_id")
        .withColumn("covered", is_covered.cast("int"))
        .groupBy(
            "borough",
            (to_epoch_hour("ds") - to_epoch_hour("issued_at")).alias("hours_ahead"),
        )
        .agg(
            count("*").alias("n"),
            _rmse("yhat").alias("rmse"),
            count("covered").alias("n_banded"),
            avg("covered").alias("coverage"),
        )
    )


def holdout(
    history: DataFrame,
    models: DataFrame,
    events: DataFrame,
    start: datetime,
    duration: timedelta = timedelta(days=3),
) -> DataFrame:
    """Forecast the holdout period from `start` with models trained before it, and left-join the observed `y`.

    Only links that have a full model and reported within `duration` before `start` are included.
    """
    eligible_models = models.filter(
        (col("n_hours") >= MIN_HOURS)
        & (col("train_end") >= wall_time(start - duration))
    )
    forecast = materialize(
        predict(build_window_grid(eligible_models, start, start + duration), events)
    )
    with_observed = join_observed(forecast, history, "left")
    return with_observed.select(
        "link_id", "ds", "y", "yhat", "yhat_lower", "yhat_upper"
    )


def backtest(
    history: DataFrame,
    events: DataFrame,
    origins: Collection[datetime],
    horizon_hours: int = 24,
) -> DataFrame:
    """Run a rolling-origin backtest, comparing forecast RMSE with a training-mean baseline at each `origin`."""
    keys = ["link_id", "origin"]
    # Partition by link before exploding by origin, so training needs no further shuffle.
    hourly = repartition_by_key(
        materialize(hourly_median(history).drop("n")), "link_id", len(origins)
    )
    series = hourly.withColumn(
        "origin", explode(array(*map(wall_time, sorted(set(origins)))))
    )
    train_set = series.filter("ds < origin")
    fitted = fit_models(
        with_flags(train_set, events), ["origin"], n_variants=len(origins)
    )
    models = fitted.filter(col("n_hours") >= MIN_HOURS)
    train_means = train_set.groupBy(*keys).agg(avg("y").alias("train_mean"))

    test_set = series.filter(
        col("ds").between(col("origin"), col("origin") + hours(horizon_hours))
    )
    return (
        predict(
            test_set.join(models, keys).join(train_means, keys),
            events,
            "origin",
            "y",
            "n_hours",
            "train_mean",
        )
        .groupBy(*keys, col("n_hours").alias("n_train"))
        .agg(
            count("*").alias("n_test"),
            expr("sort_array(collect_list(struct(ds, yhat))).yhat").alias("yhats"),
            _rmse("yhat").alias("rmse"),
            F.round(_rmse("train_mean"), DECIMALS).alias("mean_rmse"),
        )
    )


def _rmse(prediction_column: str) -> Column:
    return expr(f"sqrt(avg(pow(y - {prediction_column}, 2)))")
