"""Ranking and row numbering that never send a skewed group, or a whole table, through a single task.

A row may represent several identical rows. In that case `weight_col` names the column with their count, and the row's
`rank` is that of the last occurrence. Key columns must not contain nulls.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    shiftright,
)
from pyspark.sql.internal import InternalFunction

from roadflow.scaling.crowds import (
    assign_range_slices,
    repartition_by_slice,
    split_skewed_groups,
)
from roadflow.scaling.lookup import Lookup
from roadflow.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits in which `monotonically_increasing_id` stores the row's index within its partition.
_ROW_INDEX_BITS = 33


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight_col: str | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based `rank` within its group and the `group_size`. `sizes` is passed to `split_skewed_groups`."""
    non_skewed_df, skewed_df = split_skewed_groups(df, keys, sizes)
    ranked_df = rank_in_small_groups(non_skewed_df, keys, order_by, weight_col)
    if skewed_df is None:
        return ranked_df

    # Range slicing scans its input twice, so materialize the skewed rows on their own first.
    sliced_df = assign_range_slices(materialize(skewed_df), [*keys, *order_by])
    sizes = sliced_df.groupBy(*keys, "slice").agg(
        _weighted_count(weight_col).alias("size")
    )
    offsets_df = rank_in_small_groups(sizes, keys, ["slice"], "size").select(
        *keys, "slice", "group_size", (col("rank") - col("size")).alias("rows_before")
    )
    return ranked_df.unionByName(
        _rank_across_slices(
            sliced_df, materialize(offsets_df), keys, order_by, weight_col
        )
    )


def rank_in_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight_col: str | None = None,
) -> DataFrame:
    """Like `rank_in_groups`, but in a single shuffle, for groups that are known not to be skewed."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.sum(weight_col) if weight_col else row_number()
    return df.withColumns(
        {
            "rank": rank.over(running_window).cast("bigint"),
            "group_size": _weighted_count(weight_col).over(full_window),
        }
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their `rank`.

    Spark pushes a small window group limit below the shuffle, so even a skewed group shuffles few rows.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = rank_in_groups(df, keys, order_by)
    return ranked_df.where(col("rank") <= n).select(
        *df.columns, col("rank").cast("int")
    )


def rank_globally(
    df: DataFrame, order_by: SortOrder, weight_col: str | None = None
) -> DataFrame:
    """Add each row's 1-based `rank` across the whole DataFrame."""
    sliced_df = assign_range_slices(df, order_by)
    offsets_df, _ = _compute_slice_offsets(sliced_df, weight_col)
    return _rank_across_slices(sliced_df, offsets_df, [], order_by, weight_col)


def add_distributed_sequence(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Add consecutive IDs from `start` as the first column, without materializing or shuffling the rows.

    This uses the sequence behind the pandas-on-Spark default index: Spark counts each partition and gives each task
    its own ID range. A retried task reuses its range, possibly in a different row order. The IDs therefore stay unique
    if each task writes its own rows, or if the rows are read directly from files.
    """
    row_id = InternalFunction.distributed_sequence_id() + start
    return df.drop(id_col).select(row_id.alias(id_col), "*")


def assign_sequential_ids(
    df: DataFrame, id_col: str, start: int
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs from `start`, in no particular order, and return the result with its row count.

    Unlike `add_distributed_sequence`, this gives each row a stable ID. Row indexes within each partition are
    materialized before the partitions are counted, so a task retry cannot produce duplicate IDs. No rows are shuffled.
    """
    indexed_df = materialize(df.withColumn(id_col, monotonically_increasing_id()))
    sliced_df = indexed_df.withColumn("slice", shiftright(id_col, _ROW_INDEX_BITS))
    offsets_df, row_count = _compute_slice_offsets(sliced_df, None)
    row_id = col(id_col) % 2**_ROW_INDEX_BITS + col("rows_before") + start
    return (
        Lookup(offsets_df, ["slice"])
        .join(sliced_df)
        .select(row_id.alias(id_col), *df.columns),
        row_count,
    )


def _weighted_count(weight_col: str | None) -> Column:
    return F.sum(weight_col) if weight_col else count("*")


def _compute_slice_offsets(
    sliced_df: DataFrame, weight_col: str | None
) -> tuple[DataFrame, int]:
    """Return each slice's offset (`rows_before`) and the total count. The driver collects only one count per task."""
    slice_sizes = sorted(
        sliced_df.groupBy("slice").agg(_weighted_count(weight_col)).collect()
    )
    *offsets, total = accumulate((size for _, size in slice_sizes), initial=0)
    offsets_table = pa.table(
        {
            "slice": pa.array([slice_id for slice_id, _ in slice_sizes], pa.int64()),
            "rows_before": pa.array(offsets, pa.int64()),
        }
    )
    return sliced_df.sparkSession.createDataFrame(offsets_table), total


def _rank_across_slices(
    sliced_df: DataFrame,
    offsets_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight_col: str | None,
) -> DataFrame:
    slice_keys = [*keys, "slice"]
    local_ranks_df = rank_in_small_groups(
        repartition_by_slice(sliced_df), slice_keys, order_by, weight_col
    ).drop("group_size")
    joined_df = Lookup(offsets_df, slice_keys).join(local_ranks_df)
    return joined_df.withColumn("rank", col("rank") + col("rows_before")).drop(
        "slice", "rows_before"
    )
