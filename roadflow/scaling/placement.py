"""Repartitioning helpers for workloads where input size is a poor predictor of task cost.

Spark sizes partitions by bytes, so a small input goes to a single task, even if that task must then write
hundreds of files or explode each row into hundreds. Large inputs have the opposite problem: Spark coalesces shuffle
partitions but never adds any, so each task's sorts and aggregations grow with the input until they spill.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

TASK_BYTES_SETTING = "spark.roadflow.taskBytes"
# 16 MiB of Parquet holds about two million readings, which need roughly 300 MB to sort and aggregate.
DEFAULT_TASK_BYTES = 16 * 2**20

_SMALL_BYTES = 32 * 2**20
# Spark's default size estimate for a source without size statistics, such as a database.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, capped at the total input size, without running a job.

    Without the cap, a join would be estimated as the product of the sizes of its two sides.
    """
    return min(_get_plan_size_bytes(rows), _get_input_size_bytes(rows))


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is small enough to fit in a single task."""
    return estimate_size_bytes(rows) < _SMALL_BYTES


def estimate_partition_count(rows: DataFrame, copies: int = 1) -> int | None:
    """Estimate the partition count that keeps task size bounded when each row expands into `copies` rows.

    Return None if the input is small or its size is unknown. Otherwise return the core count times a power of
    two, so that steps over similarly sized inputs use the same count and need no shuffle between them.
    """
    spark = rows.sparkSession
    input_bytes = _get_input_size_bytes(rows)
    required_partitions = (
        input_bytes
        * copies
        / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )
    if required_partitions <= 2 or input_bytes >= _UNKNOWN_BYTES:
        return None
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * 2 ** max(
        math.ceil(math.log2(required_partitions / num_cores)), 0
    )


def repartition_if_large(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large input by `keys` into partitions of bounded size for a window or aggregation.

    There is no partial aggregation before this shuffle, so the caller must ensure that no key is skewed.
    """
    num_partitions = estimate_partition_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def divided_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    min_tasks: int = 0,
) -> DataFrame:
    """Join with bounded partition sizes on both sides, unless Spark will broadcast `table`. Keys must not be skewed."""
    num_partitions = max(
        estimate_partition_count(rows) or 0,
        estimate_partition_count(table) or 0,
        min_tasks,
    )
    if (
        num_partitions
        and _get_plan_size_bytes(table)
        > rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        rows = rows.repartition(num_partitions, *keys)
        table = table.repartition(num_partitions, *keys)
    return rows.join(table, list(keys), how)


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by `key` across all cores."""
    return _repartition_across_cores(rows, key) if is_small(rows) else rows


def repartition_for_write(rows: DataFrame, partition_column: str) -> DataFrame:
    """Repartition so that a partitioned write produces one file per small partition and many per large one."""
    if is_small(rows):
        return _repartition_across_cores(rows, partition_column)
    return rows.hint("rebalance", partition_column)


def repartition_by_key(rows: DataFrame, key: str, copies: int = 1) -> DataFrame:
    """Hash-partition by `key`, allowing for each row to expand into `copies` rows. Keys must not be skewed."""
    if num_partitions := estimate_partition_count(rows, copies):
        return rows.repartition(num_partitions, key)
    return (
        _repartition_across_cores(rows, key)
        if is_small(rows)
        else rows.repartition(key)
    )


def _get_plan_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_input_size_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)
