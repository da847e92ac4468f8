"""Live and historical congestion queries."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.speeds import VERY_HEAVY
from roadflow.operators import (
    baselines,
    congestion,
    corridors,
    live_view,
    network,
    replay,
)
from roadflow.plans.defaults import REPORT_TIME
from roadflow.sources.dataset import Dataset


def congestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each link's live speed against its baseline for the report's weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return congestion.congestion_report(
        dataset.speed_history, dataset.live_readings, dataset.road_links, REPORT_TIME
    )


def enrich_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live readings of known links, enriched with their borough."""
    dataset = Dataset(spark, data_dir)
    return network.with_borough(dataset.live_readings, dataset.road_links)


def same_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline readings from the last 14 days that match the report's weekday and hour."""
    return baselines.filter_same_slot(
        Dataset(spark, data_dir).speed_history, REPORT_TIME
    )


def speed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's baseline speed (mean and quartiles) for the report's weekday and hour."""
    return baselines.compute_speed_baseline(same_slot(spark, data_dir))


def classify_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live link's traffic class with its baseline quartiles and sample size."""
    stats = congestion.live_stats(Dataset(spark, data_dir).live_readings)
    return congestion.classify_congestion(stats, speed_baseline(spark, data_dir))


def jammed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links currently in very heavy traffic, with speeds rounded to whole km/h."""
    return live_view.to_kmh(
        live_view.filter_status(congestion_report(spark, data_dir), traffic=VERY_HEAVY)
    )


def congestion_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify live traffic for each supported lookback window to show its sensitivity to the window length."""
    dataset = Dataset(spark, data_dir)
    return congestion.congestion_by_lookback(
        dataset.speed_history, dataset.live_readings, REPORT_TIME
    )


def weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's baseline speed for every weekday and hour over the longest lookback window."""
    return baselines.compute_weekly_baseline(
        Dataset(spark, data_dir).speed_history, REPORT_TIME
    )


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, average and maximum live speed in km/h and the slowest and fastest links."""
    dataset = Dataset(spark, data_dir)
    return live_view.summarize_network(
        congestion.speed_ranges(dataset.live_readings).join(
            dataset.road_links, "link_id"
        )
    )


def network_summary_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize speeds for every borough and traffic class filter combination."""
    links = Dataset(spark, data_dir).road_links
    return live_view.summarize_network_by_filter(
        congestion_report(spark, data_dir), links
    )


def traffic_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live map layer with each link's geometry styled by traffic class."""
    return live_view.build_map_layer(
        Dataset(spark, data_dir).road_links, congestion_report(spark, data_dir)
    )


def congestion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each link's traffic classification at every hour boundary in the history."""
    return replay.congestion_replay(Dataset(spark, data_dir).speed_history)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each link's continuous periods of very heavy traffic, with their duration and lowest median speed."""
    return replay.find_congestion_episodes(congestion_replay(spark, data_dir))


def borough_congestion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of congested links and miles per borough and hour."""
    links = Dataset(spark, data_dir).road_links
    return replay.build_borough_congestion_timeline(
        congestion_replay(spark, data_dir), links
    )


def worst_links_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten links per borough that are most often in very heavy traffic."""
    links = Dataset(spark, data_dir).road_links
    return replay.rank_worst_links_per_borough(
        congestion_replay(spark, data_dir), links
    )


def corridor_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the live classification to connected corridors, with the miles in each traffic class."""
    dataset = Dataset(spark, data_dir)
    return corridors.compute_corridor_congestion(
        dataset.speed_history, dataset.live_readings, dataset.road_links, REPORT_TIME
    )


def congestion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often very heavy traffic on a link propagates to its upstream links."""
    return corridors.congestion_spread(
        congestion_replay(spark, data_dir), Dataset(spark, data_dir).road_links
    )
