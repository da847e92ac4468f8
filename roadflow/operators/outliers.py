"""Per-link outlier detection using Tukey fences, 1.5 interquartile ranges (IQR) beyond the interpolated quartiles.

A speed is kept only if it lies strictly between its link's fences, so all readings are dropped for a link
with zero IQR, such as one with a stuck sensor.
"""

from decimal import ROUND_HALF_UP, Context, Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadflow.functions.speeds import DECIMALS
from roadflow.scaling.crowds import split_skewed_groups
from roadflow.scaling.lookup import Lookup
from roadflow.scaling.quantiles import (
    COUNT,
    count_values,
    compute_stats_from_counts,
    interpolated_quantile,
)
from roadflow.sources.scratch import materialize

IQR_MULTIPLIER = 1.5

_IS_WITHIN_FENCES = "speed > lower_fence AND speed < upper_fence"


def build_fence_columns(iqr_multiplier: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Build the `lower_fence` and `upper_fence` expressions from the `q1` and `q3` columns."""
    margin = expr("q3 - q1") * iqr_multiplier
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def speed_counts(readings: DataFrame) -> DataFrame:
    """Count the occurrences of each speed per link as `copies`. The fences depend only on these counts."""
    return count_values(readings, ["link_id"], "speed")


def iqr_fences(counts: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Compute each link's count `n`, quartiles and fences (rounded to six decimals) from `speed_counts`."""
    quartiles = compute_stats_from_counts(
        counts,
        ["link_id"],
        "speed",
        n=COUNT,
        q1=interpolated_quantile(0.25),
        q3=interpolated_quantile(0.75),
    )
    return quartiles.withColumns(
        {
            name: F.round(fence, DECIMALS)
            for name, fence in build_fence_columns(iqr_multiplier).items()
        }
    )


def build_fence_lookup(
    counts: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> Lookup:
    """Materialize `iqr_fences` as a lookup table for joining to readings."""
    return Lookup(materialize(iqr_fences(counts, iqr_multiplier)))


def remove_outliers(df: DataFrame, fences: Lookup) -> DataFrame:
    """Keep the rows whose speed lies strictly between their link's fences."""
    return fences.join(df).filter(_IS_WITHIN_FENCES).select(*df.columns)


def flag_outliers(readings: DataFrame, fences: Lookup) -> DataFrame:
    """Return readings at or beyond a fence, with that fence's `side` and value. Links without fences are skipped."""
    return (
        fences.join(readings)
        .filter(f"NOT ({_IS_WITHIN_FENCES})")
        .selectExpr(
            "link_id",
            "measurement_date",
            "speed",
            "if(speed <= lower_fence, 'low', 'high') AS side",
            "if(speed <= lower_fence, lower_fence, upper_fence) AS fence",
        )
    )


def build_fence_report(
    readings: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each link's fences and `n_outliers` in a single pass over the readings."""
    counts = speed_counts(readings)
    return (
        build_fence_lookup(counts, iqr_multiplier)
        .join(counts)
        .groupBy("link_id", "n", "q1", "q3", "lower_fence", "upper_fence")
        .agg(expr(f"sum(if({_IS_WITHIN_FENCES}, 0, copies))").alias("n_outliers"))
    )


def remove_outliers_iteratively(
    readings: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Recompute fences and remove outliers until convergence.

    Returns each link's iteration count and a summary of its remaining readings. A non-skewed link runs all
    iterations in one task. Only links with too many distinct speeds for one task need a Spark job per iteration.
    """
    counts = speed_counts(readings)
    non_skewed, skewed = split_skewed_groups(counts, ["link_id"])
    results = _remove_outliers_local(non_skewed, iqr_multiplier)
    if skewed is not None:
        results = results.unionByName(
            _remove_outliers_distributed(skewed, iqr_multiplier)
        )
    return (
        counts.groupBy("link_id")
        .agg(F.sum("copies").alias("n_start"))
        .join(results, "link_id")
    )


def _remove_outliers_local(counts: DataFrame, iqr_multiplier: float) -> DataFrame:
    def round_half_up(fence: float) -> float:
        """Match Spark's rounding: use the shortest decimal representation and round ties away from zero."""
        return float(
            Decimal(repr(fence)).quantize(
                Decimal(10) ** -DECIMALS, ROUND_HALF_UP, Context(prec=400, traps=[])
            )
        )

    def remove_link_outliers(link_counts: pa.Table) -> pa.Table:
        link_counts = link_counts.sort_by("speed")
        speeds = link_counts["speed"].to_numpy()
        frequencies = link_counts["copies"].to_numpy()
        n_iterations = 0
        while len(speeds):
            ranks = np.cumsum(frequencies)
            positions = np.array([0.25, 0.75]) * (ranks[-1] - 1)
            low, high = speeds[
                np.searchsorted(ranks, [np.floor(positions) + 1, positions + 1])
            ]
            q1, q3 = (low + (high - low) * (positions % 1)).tolist()
            margin = (q3 - q1) * iqr_multiplier
            is_inlier = (speeds > round_half_up(q1 - margin)) & (
                speeds < round_half_up(q3 + margin)
            )
            if is_inlier.all():
                break
            speeds = speeds[is_inlier]
            frequencies = frequencies[is_inlier]
            n_iterations = n_iterations + 1
        speed_min, speed_max = (speeds[0], speeds[-1]) if len(speeds) else (None, None)
        return pa.table(
            {
                "link_id": link_counts["link_id"][:1],
                "n_rounds": pa.array([n_iterations], pa.int32()),
                "n_kept": pa.array([frequencies.sum()], pa.int64()),
                "speed_min": pa.array([speed_min], pa.float64()),
                "speed_max": pa.array([speed_max], pa.float64()),
            }
        )

    schema = "link_id bigint, n_rounds int, n_kept bigint, speed_min double, speed_max double"
    return counts.groupBy("link_id").applyInArrow(remove_link_outliers, schema)


def _remove_outliers_distributed(counts: DataFrame, iqr_multiplier: float) -> DataFrame:
    converged_results = []
    while True:
        flagged = (
            build_fence_lookup(counts, iqr_multiplier)
            .join(counts)
            .withColumn("inside", expr(_IS_WITHIN_FENCES))
        )
        iteration_stats = materialize(
            flagged.groupBy("link_id").agg(
                expr(f"{len(converged_results)} + int(any(NOT inside))").alias(
                    "n_rounds"
                ),
                expr("sum(if(inside, copies, 0))").alias("n_kept"),
                expr("min(speed) FILTER (WHERE inside)").alias("speed_min"),
                expr("max(speed) FILTER (WHERE inside)").alias("speed_max"),
                expr("any(inside) AND any(NOT inside)").alias("goes_on"),
            )
        )
        converged_results.append(iteration_stats.filter("NOT goes_on").drop("goes_on"))
        pending_links = iteration_stats.filter("goes_on").select("link_id")
        if pending_links.isEmpty():
            return reduce(DataFrame.unionByName, converged_results)
        counts = materialize(
            Lookup(pending_links).join(
                flagged.filter("inside").select(*counts.columns), "semi"
            )
        )
