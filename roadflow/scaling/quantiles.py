"""Exact quantiles per group.

Spark's `percentile` and `median` hold all distinct values of a group in the memory of one task, and are
slow when there are many small groups. This module ranks values with a sort, which can spill to disk and be split
across tasks, and selects each quantile by rank. Statistics are SQL aggregate expressions over the ranked rows:

    compute_group_stats(readings, ["link_id"], "speed", n=COUNT, y=MEDIAN, q1=observed_quantile(0.25))
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from roadflow.scaling.crowds import split_skewed_groups
from roadflow.scaling.placement import repartition_if_large
from roadflow.scaling.ranking import rank_in_groups, rank_in_small_groups
from roadflow.sources.scratch import materialize


def _value_at_rank(rank_sql: str) -> str:
    return f"min(CASE WHEN rank >= {rank_sql} THEN value END)"


def observed_quantile(quantile: float) -> str:
    """Return SQL for the nearest-rank quantile: the observed value at 1-based rank ceil(quantile * n)."""
    return _value_at_rank(f"{quantile}D * group_size")


def observed_percentile(percent: int) -> str:
    """Like `observed_quantile`, but take an integer percentage to avoid floating-point rounding error."""
    return _value_at_rank(f"{percent} * group_size / 100")


def interpolated_quantile(quantile: float) -> str:
    """Return SQL for the linearly interpolated value at 0-based position quantile * (n - 1)."""
    position = f"{quantile}D * (group_size - 1)"
    lower = _value_at_rank(f"floor({position}) + 1")
    upper = _value_at_rank(f"{position} + 1")
    return f"{lower} + ({upper} - {lower}) * ({quantile}D * (max(group_size) - 1) % 1)"


COUNT = "max(group_size)"
MEAN = "sum(value * copies) / max(group_size)"
MEDIAN = f"{_value_at_rank('group_size / 2')} / 2 + {_value_at_rank('(group_size + 1) / 2')} / 2"


def compute_group_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, **statistics: str
) -> DataFrame:
    """Return one row per group with the named statistics of `value_col`, which must not contain nulls.

    Non-skewed groups need one shuffle. Skewed groups are pre-aggregated to a count per distinct value.
    """
    non_skewed_df, skewed_df = split_skewed_groups(df.select(*keys, value_col), keys)
    stats_df = compute_small_group_stats(
        repartition_if_large(non_skewed_df, keys), keys, value_col, **statistics
    )
    if skewed_df is None:
        return stats_df
    counts_df = count_values(skewed_df, keys, value_col)
    return stats_df.unionByName(
        compute_stats_from_counts(counts_df, keys, value_col, **statistics)
    )


def compute_small_group_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, **statistics: str
) -> DataFrame:
    """Like `compute_group_stats`, for groups that are known not to be skewed."""
    ranked_df = rank_in_small_groups(df, keys, [value_col]).withColumn("copies", lit(1))
    return _aggregate(ranked_df, keys, value_col, statistics)


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each distinct value per group as `copies`, and materialize the result.

    Sensor speeds have low cardinality, so this greatly reduces a large group before the shuffle.
    """
    return materialize(df.groupBy(*keys, value_col).agg(count("*").alias("copies")))


def compute_stats_from_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, **statistics: str
) -> DataFrame:
    """Like `compute_group_stats`, for rows weighted by a `copies` column. Prefer this for large groups."""
    return _aggregate(
        rank_in_groups(counts_df, keys, [value_col], "copies"),
        keys,
        value_col,
        statistics,
    )


def _aggregate(
    ranked_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    statistics: dict[str, str],
) -> DataFrame:
    agg_exprs = [
        expr(f"{statistic} AS {name}") for name, statistic in statistics.items()
    ]
    return (
        ranked_df.withColumnRenamed(value_col, "value").groupBy(*keys).agg(*agg_exprs)
    )
