"""Detect skewed groups that are too large for a single task.

Sorting a group within one task is by far the cheapest way to rank it, and works for nearly all groups.
The few skewed groups are detected up front, so only they incur the cost of range partitioning into slices. Both
paths give the same exact result; the split only affects how the work is distributed.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id
from pyspark.sql.types import IntegralType

from roadflow.scaling.placement import estimate_size_bytes, estimate_partition_count
from roadflow.sources.folders import Location
from roadflow.sources.scratch import materialize

SKEW_THRESHOLD_ROWS_SETTING = "spark.roadflow.crowdedRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 200_000

# SQL condition that treats every group as skewed.
ALL_GROUPS_CONDITION = "true"

# Expected sample rows for a group at the skew threshold, enough to estimate its size to within about 5%.
_SAMPLE_ROWS_AT_THRESHOLD = 400
# Above this many skewed groups, an IN list is not worthwhile and every group is treated as skewed.
_MAX_LISTED_GROUPS = 10_000
_MIN_BYTES_PER_ROW = 4
# Above this many files, sampling is faster than reading the Parquet footers sequentially.
_MAX_FOOTERS = 32
# Represents a null integer key. A real key with this value is simply counted together with the nulls.
_NULL_KEY_SENTINEL = 2**63 - 1


def crowded_rows(spark: SparkSession) -> int:
    """Return the skew threshold: the row count below which a group is always processed by a single task."""
    return int(
        spark.conf.get(SKEW_THRESHOLD_ROWS_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS))
    )


def build_skew_condition(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL condition on `keys` that matches the skewed groups, or None if there are none.

    A group is skewed if its size reaches both `crowded_rows` and half the average row count per task. Detection
    runs one job over a sample of the key columns, unless the input is too small to contain a skewed group.
    """
    return build_skew_conditions(df, keys)[0]


def build_skew_conditions(df: DataFrame, *key_sets: Sequence[str]) -> list[str | None]:
    """Like `build_skew_condition`, but return one condition per key set from a single sample."""
    threshold = crowded_rows(df.sparkSession)
    if _has_fewer_rows(df, threshold):
        return [None] * len(key_sets)

    group_exprs = [_group_id_sql(df, keys) for keys in key_sets]
    return list(
        map(
            _build_in_condition,
            group_exprs,
            _find_skewed_groups(df, group_exprs, threshold),
        )
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], group_sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into non-skewed and skewed rows. The second result is None if no group is skewed.

    Pass `group_sizes` to skip sampling when an upper bound `n` on each group's row count is already known.
    """
    skew_condition = (
        build_skew_condition(df, keys)
        if group_sizes is None
        else _build_condition_from_sizes(group_sizes, keys)
    )
    return (
        (df, None)
        if skew_condition is None
        else (df.filter(f"NOT ({skew_condition})"), df.filter(skew_condition))
    )


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` into roughly task-sized slices and add the partition id as `slice`.

    Spark picks the range boundaries from a random sample, so the result is materialized to keep them stable.
    Otherwise a second reader, or a retry after a lost executor, could see different slices.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition directly by slice id for a window. Hashing so few values would give unbalanced partitions."""
    return df.repartitionById(_get_shuffle_partitions(df), "slice")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_id_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for an integer group id. A single integer key is left unhashed to allow predicate pushdown."""
    if len(keys) == 1 and isinstance(df.schema[keys[0]].dataType, IntegralType):
        return keys[0]
    return f"xxhash64({', '.join(keys)})"


def _coalesce_null_key(group: str) -> str:
    return f"coalesce({group}, {_NULL_KEY_SENTINEL}L)"


def _build_in_condition(group: str, crowds: list[int]) -> str | None:
    if len(crowds) > _MAX_LISTED_GROUPS:
        return ALL_GROUPS_CONDITION
    if not crowds:
        return None
    null_check = "IS NULL OR" if _NULL_KEY_SENTINEL in crowds else "IS NOT NULL AND"
    return f"({group} {null_check} {group} IN ({', '.join(f'{group_id}L' for group_id in crowds)}))"


def _build_condition_from_sizes(
    group_sizes: DataFrame, keys: Sequence[str]
) -> str | None:
    half_rows_per_task = group_sizes.select(
        F.sum("n") / _get_shuffle_partitions(group_sizes) / 2
    ).scalar()
    skewed_groups = group_sizes.filter(
        (col("n") >= crowded_rows(group_sizes.sparkSession))
        & (col("n") >= half_rows_per_task)
    )
    group_expr = _group_id_sql(group_sizes, keys)
    group_id_rows = skewed_groups.selectExpr(_coalesce_null_key(group_expr)).take(
        _MAX_LISTED_GROUPS + 1
    )
    return _build_in_condition(group_expr, [group_id for (group_id,) in group_id_rows])


def _has_fewer_rows(df: DataFrame, threshold: int) -> bool:
    """Return whether the input is known to be small. Checks Parquet row counts, as duplicates compress heavily."""
    if estimate_size_bytes(df) >= threshold * _MIN_BYTES_PER_ROW:
        return False
    files = [unquote(file) for file in df.inputFiles() if file.endswith(".parquet")]
    return (
        len(files) <= _MAX_FOOTERS
        and sum(Location(df.sparkSession, file).parquet_rows() for file in files)
        < threshold
    )


def _find_skewed_groups(
    df: DataFrame, group_exprs: list[str], threshold: int
) -> list[list[int]]:
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    sampled_ids = df.selectExpr(
        f"array({', '.join(map(_coalesce_null_key, group_exprs))}) AS groups"
    ).sample(fraction, seed=0)
    # The rollup also yields the total sample size, under a null group.
    group_sizes = (
        sampled_ids.selectExpr("posexplode(groups) AS (place, group)")
        .rollup("place", "group")
        .count()
    )
    large_groups = group_sizes.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    size_rows = large_groups.take(len(group_exprs) * (_MAX_LISTED_GROUPS + 2) + 1)
    num_partitions = max(_get_shuffle_partitions(df), estimate_partition_count(df) or 1)
    sample_rows_per_task = (
        sum(size for index, _, size in size_rows if index is None)
        / len(group_exprs)
        / num_partitions
    )
    skewed_groups = [
        (index, group_id)
        for index, group_id, size in size_rows
        if group_id is not None and size >= sample_rows_per_task / 2
    ]
    return [
        [group_id for index, group_id in skewed_groups if index == expr_index]
        for expr_index in range(len(group_exprs))
    ]
