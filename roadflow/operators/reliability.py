"""Travel time reliability metrics per link."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour

from roadflow.functions.clock import is_weekend
from roadflow.scaling.quantiles import (
    COUNT,
    MEAN,
    count_values,
    compute_stats_from_counts,
    observed_percentile,
)

_PERIOD_KEYS = ("link_id", "weekend", "hour_of_day")


def compute_travel_time_reliability(
    history: DataFrame, planning_percentile: int = 95, free_flow_percentile: int = 15
) -> DataFrame:
    """Compute mean and planning travel times and their ratios to free-flow time per link, weekend flag and hour.

    Planning time is the `planning_percentile` of the period's travel times. Free-flow time is a low percentile
    of all the link's travel times. Both are observed values and are computed in one pass over the readings.
    """
    time_column = "measurement_date"
    with_periods = history.withColumns(
        {
            "weekend": is_weekend(time_column).cast("int"),
            "hour_of_day": hour(time_column),
        }
    )
    counts = count_values(with_periods, _PERIOD_KEYS, "travel_time")
    period_stats = compute_stats_from_counts(
        counts,
        _PERIOD_KEYS,
        "travel_time",
        n=COUNT,
        mean_seconds=MEAN,
        planning_seconds=observed_percentile(planning_percentile),
    )
    free_flow = compute_stats_from_counts(
        counts,
        ["link_id"],
        "travel_time",
        free_flow_seconds=observed_percentile(free_flow_percentile),
    )
    return period_stats.join(free_flow, "link_id").selectExpr(
        "*",
        "mean_seconds / free_flow_seconds AS travel_time_index",
        "planning_seconds / free_flow_seconds AS planning_index",
    )
