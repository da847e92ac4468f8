"""Exploratory queries on the speed history: outliers, pagination, distributions and hourly patterns."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.models import cluster_links
from roadflow.operators import exploration, hourly, outliers, reliability
from roadflow.operators.events import event_hours, home_games
from roadflow.operators.selection import get_link_history
from roadflow.plans.defaults import EXPLORE_SINCE, REPORT_TIME
from roadflow.sources.dataset import Dataset
from roadflow.sources.scratch import new_scratch_path


def explored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in the exploration period, including outliers."""
    return get_link_history(Dataset(spark, data_dir).speed_history, EXPLORE_SINCE)


def readings_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in the exploration period that fall within their link's IQR fences."""
    return exploration.explore_history(
        Dataset(spark, data_dir).speed_history, EXPLORE_SINCE, REPORT_TIME
    )


def explore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for hour 23 of each day in January 2022, excluding outliers."""
    history = Dataset(spark, data_dir).speed_history
    return exploration.explore_history(
        history, EXPLORE_SINCE, REPORT_TIME, year=2022, month="January", hour=23
    )


def history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each link's readings, newest first and 15 per page, excluding outliers."""
    return exploration.history_pages(
        Dataset(spark, data_dir).speed_history, EXPLORE_SINCE, REPORT_TIME
    )


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's speed histogram in 5 mph bins, excluding outliers."""
    return exploration.compute_speed_histogram(
        readings_without_outliers(spark, data_dir)
    )


def calendar_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each link's speeds over a cube of year, month and hour, excluding outliers."""
    return exploration.aggregate_calendar_cube(
        readings_without_outliers(spark, data_dir)
    )


def history_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 500 readings per link for plotting."""
    return exploration.sample_for_plot(explored_readings(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's IQR fences and outlier count."""
    return outliers.build_fence_report(explored_readings(spark, data_dir))


def repeated_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove IQR outliers iteratively until convergence and report each link's remaining speeds."""
    return outliers.remove_outliers_iteratively(explored_readings(spark, data_dir))


def hourly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each link's irregular readings to hourly median speeds."""
    return hourly.hourly_median(Dataset(spark, data_dir).speed_history)


def weekend_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's average workday and weekend speed by hour of day."""
    return hourly.compute_weekend_speed_profile(hourly_median(spark, data_dir))


def event_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each link's speed during home games with the same weekday and hour without a game."""
    events = event_hours(home_games(Dataset(spark, data_dir).game_schedules))
    return hourly.compute_event_speed_impact(hourly_median(spark, data_dir), events)


def link_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each link's hourly median speeds."""
    return hourly.fit_link_speed_trend(hourly_median(spark, data_dir))


def cluster_link_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the links into four clusters by normalized workday speed profile."""
    return cluster_links(
        Dataset(spark, data_dir).speed_history,
        new_scratch_path(spark, "cluster-profiles"),
    )


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's mean and planning travel times by day type and hour, indexed against free flow."""
    return reliability.compute_travel_time_reliability(
        Dataset(spark, data_dir).speed_history
    )
