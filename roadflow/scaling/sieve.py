"""Bloom filter join of wide rows to a lookup table that is too large to broadcast and matches few of them.

A Bloom filter of the table's join keys is broadcast instead, at two bytes per key. Rows that the filter rejects skip
the shuffle, so only candidate matches are shuffled. The filter size is capped. Beyond the cap the false positive rate
rises, but the join result is unchanged.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from roadflow.scaling.lookup import (
    get_broadcast_row_limit,
    salted_join,
    get_unused_column_name,
)
from roadflow.sources.scratch import materialize

FILTER_BYTES_SETTING = "spark.roadflow.filterBytes"
DEFAULT_FILTER_BYTES = 256 * 2**20

# Each key sets four bits in one word, and each filter row holds a block of words. The false positive rate is under 1%.
_BYTES_PER_KEY = 2
_WORDS_PER_BLOCK = 64


def prefiltered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    is_narrow: bool = True,
    post_join: Callable[[DataFrame], DataFrame] = lambda joined_df: joined_df,
) -> DataFrame:
    """Join with the same semantics as `Lookup`. The row count only justifies a broadcast if the table `is_narrow`.

    When the table is not broadcast, a "left" or "anti" join scans `df` twice so that only candidate matches are
    shuffled. `post_join` is applied to those candidates after the join.
    """
    n_keys = lookup_df.count()
    if n_keys <= (get_broadcast_row_limit(df.sparkSession) if is_narrow else 0):
        return df.join(broadcast(lookup_df), list(join_keys), how)

    # Hashes depend on the data type, so the join key types must match on both sides.
    lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in join_keys}
    )
    max_bytes = int(
        df.sparkSession.conf.get(FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES))
    )
    n_blocks = math.ceil(
        min(n_keys * _BYTES_PER_KEY, max_bytes) / (8 * _WORDS_PER_BLOCK)
    )
    key_hash = f"xxhash64({', '.join(join_keys)})"
    block_index = f"pmod(shiftright({key_hash}, 30), {n_blocks})"
    word_index = f"int({key_hash} & {_WORDS_PER_BLOCK - 1})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (6, 12, 18, 24)
    )

    block_col = get_unused_column_name(df, "block")
    words_col = get_unused_column_name(df, "words")
    bloom_filter_df = materialize(
        lookup_df.groupBy(
            expr(f"{block_index} AS {block_col}"), expr(f"{word_index} AS word")
        )
        .agg(expr(f"bit_or({bit_mask}) AS bits"))
        .groupBy(block_col)
        .agg(expr("map_from_entries(collect_list((word, bits))) AS used"))
        .selectExpr(
            block_col,
            f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), at -> zeroifnull(used[at])) AS {words_col}",
        )
    )
    probe_df = df.withColumn(block_col, expr(block_index)).join(
        broadcast(bloom_filter_df), block_col, "left"
    )
    may_match = expr(f"({words_col}[{word_index}] & ({bit_mask})) <=> ({bit_mask})")
    joined_df = post_join(
        salted_join(
            probe_df.filter(may_match).drop(block_col, words_col),
            lookup_df,
            join_keys,
            how,
        )
    )
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(
        probe_df.filter(~may_match).drop(block_col, words_col), allowMissingColumns=True
    )
