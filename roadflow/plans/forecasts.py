"""Hourly speed forecasts: features, training, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs import models
from roadflow.operators import evaluation, events, forecasting, hourly, training
from roadflow.plans.defaults import (
    BACKTEST_ORIGINS,
    FORECAST_START,
    HOLDOUT_START,
    VALIDATION_START,
)
from roadflow.sources.dataset import Dataset
from roadflow.sources.scratch import new_scratch_path
from roadflow.sources.table import Table


def event_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours affected by home games."""
    return events.event_hours(
        events.home_games(Dataset(spark, data_dir).game_schedules)
    )


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: each link's hourly median speed with weekend and event flags."""
    series = hourly.hourly_median(Dataset(spark, data_dir).speed_history).drop("n")
    return events.with_flags(series, event_hours(spark, data_dir))


def fit_link_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a model for each link, and return the model summaries."""
    history = Dataset(spark, data_dir).speed_history
    link_models = models.train_models(
        history,
        event_hours(spark, data_dir),
        FORECAST_START,
        _create_model_table(spark),
    )
    return training.summarize_models(link_models)


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for each link and return its speed trend changepoints."""
    return _fit_changepoints(
        Dataset(spark, data_dir).speed_history, event_hours(spark, data_dir)
    )


def roadwork_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slowdown and recovery changepoints for links with long-term roadworks."""
    return _fit_changepoints(
        Dataset(spark, data_dir).roadwork_history, event_hours(spark, data_dir)
    )


def retrain_stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train missing models and retrain those about to expire, using a scratch copy of the model table."""
    data = Dataset(spark, data_dir)
    table = _create_model_table(spark)
    models.import_models(data.link_models, table)
    merged = models.retrain_stale_models(
        data.speed_history, event_hours(spark, data_dir), FORECAST_START, table
    )
    return merged.select("link_id", "action", "train_start", "train_end", "sigma")


def predict_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast speeds with prediction intervals for the 360 hours after each stored model's training window."""
    link_models = Dataset(spark, data_dir).link_models
    return models.store_forecasts(
        link_models, event_hours(spark, data_dir), new_scratch_path(spark, "forecasts")
    )


def forecast_trend_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast speeds with prediction intervals that widen with the horizon to allow for future changepoints."""
    link_models = Dataset(spark, data_dir).link_models
    return forecasting.predict_with_trend_uncertainty(
        link_models, event_hours(spark, data_dir)
    )


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's last three days of readings, their hourly medians and its 24-hour forecast."""
    data = Dataset(spark, data_dir)
    game_hours = event_hours(spark, data_dir)
    return forecasting.build_forecast_report(
        data.speed_history, data.link_models, game_hours, FORECAST_START
    )


def live_versus_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each link's live hourly speed with its stored model's forecast."""
    data = Dataset(spark, data_dir)
    return forecasting.compare_live_to_forecast(
        data.live_readings, data.link_models, event_hours(spark, data_dir)
    )


def forecast_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each link's congestion class for the next 24 hours."""
    data = Dataset(spark, data_dir)
    game_hours = event_hours(spark, data_dir)
    return forecasting.forecast_congestion(
        data.speed_history, data.link_models, game_hours, FORECAST_START
    )


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived forecast's root mean squared error (RMSE) against observed speeds."""
    return evaluation.compute_forecast_rmse(
        _join_archive_with_observed(Dataset(spark, data_dir))
    )


def forecast_mda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived forecast's mean directional accuracy (MDA) against observed speeds."""
    return evaluation.compute_forecast_mda(
        _join_archive_with_observed(Dataset(spark, data_dir))
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and prediction interval coverage of archived forecasts by borough and horizon."""
    data = Dataset(spark, data_dir)
    return evaluation.compute_error_by_horizon(
        _join_archive_with_observed(data), data.road_links
    )


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store models, then return forecast and observed speeds for a three-day holdout period."""
    history = Dataset(spark, data_dir).speed_history
    game_hours = event_hours(spark, data_dir)
    link_models = models.train_models(
        history, game_hours, HOLDOUT_START, _create_model_table(spark)
    )
    return evaluation.holdout(history, link_models, game_hours, HOLDOUT_START)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each link's 24-hour forecast from three origins against a mean baseline."""
    history = Dataset(spark, data_dir).speed_history
    return evaluation.backtest(history, event_hours(spark, data_dir), BACKTEST_ORIGINS)


def select_link_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seasonality with the lowest validation RMSE over each link's last two weeks."""
    return hourly.select_seasonality(
        hourly.hourly_median(Dataset(spark, data_dir).speed_history), VALIDATION_START
    )


def _fit_changepoints(history: DataFrame, game_hours: DataFrame) -> DataFrame:
    series = events.with_flags(
        training.build_training_series(history, FORECAST_START), game_hours
    )
    return training.extract_trend_changepoints(training.fit_models(series))


def _create_model_table(spark: SparkSession) -> Table:
    return Table(spark, new_scratch_path(spark, "models"), models.MODELS_LAYOUT)


def _join_archive_with_observed(data: Dataset) -> DataFrame:
    return evaluation.join_observed(data.forecast_archive, data.speed_history)
