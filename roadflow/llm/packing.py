"""Length-bucketed batching, with bucket boundaries chosen to minimize padding.

Every sequence is padded to the length of its bucket. The length histogram has at most `max_length` rows regardless
of corpus size, so the optimal boundaries can be computed from it exactly.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, xxhash64

from roadflow.scaling.ranking import rank_globally
from roadflow.sources.scratch import materialize


def pack_batches(
    token_counts: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Pack documents (`doc_id`, `n_tokens`) into batches of at most `batch_tokens` tokens, including padding.

    Long documents are split into sequences of `max_length` plus a remainder, so no tokens are dropped. Returns one row
    per sequence: `doc_id`, `piece`, `first_token`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and `slot`. All
    indices are zero-based. Only the last batch in a bucket can be partial. Sequences within a bucket are shuffled
    deterministically by `seed`.

    Documents with a null or zero token count produce no sequences. Duplicate rows and null IDs are packed like any
    other row. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not (0 < max_length <= batch_tokens and n_buckets > 0):
        raise ValueError(
            "there must be a bucket, and a batch must hold a sequence of the greatest length"
        )
    lengths = materialize(
        token_counts.selectExpr("doc_id", "bigint(n_tokens) AS length").filter(
            "length > 0"
        )
    )
    sequences = lengths.selectExpr(
        "doc_id",
        "length",
        f"posexplode(sequence(0L, length - 1, {max_length}L)) AS (piece, first_token)",
    ).selectExpr(
        "doc_id",
        "piece",
        "first_token",
        f"least(length - first_token, {max_length}) AS n_tokens",
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets) or [max_length]
    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    bucketed = sequences.withColumns(
        {"bucket": bucket, "lot": xxhash64("doc_id", "piece", lit(seed))}
    )
    ranked = rank_globally(bucketed, ["bucket", "lot", "doc_id", "piece", "n_tokens"])

    layout = _build_bucket_layouts(histogram, boundaries, batch_tokens)[col("bucket")]
    return ranked.withColumn("layout", layout).selectExpr(
        *sequences.columns,
        "bucket",
        "layout.padded_length",
        "layout.first_batch + (rank - layout.first_rank) div layout.batch_rows AS batch_id",
        "int((rank - layout.first_rank) % layout.batch_rows) AS slot",
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending, inclusive upper bounds of at most `n_buckets` buckets that minimize total padding."""
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # costs[n] is the minimum token count, including padding, for the n shortest lengths using the buckets added so far.
    costs = cumulative_counts * np.array([0, *lengths])
    splits = [np.zeros_like(costs)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        costs, split = _add_bucket(costs, lengths, cumulative_counts)
        splits.append(split)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = splits.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    costs: np.ndarray, lengths: list[int], cumulative_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost of each prefix with one more bucket, and the start index of that last bucket.

    Uses divide-and-conquer dynamic programming: the optimal start is non-decreasing in the end index, so solving the
    midpoint splits the search range for the remaining ends.
    """
    new_costs = np.zeros_like(costs)
    splits = np.zeros_like(costs)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        first_end, last_end, first_start, last_start = stack.pop()
        if first_end > last_end:
            continue
        end = (first_end + last_end) // 2
        starts = slice(first_start, min(last_start + 1, end))
        candidate_costs = (
            costs[starts]
            + (cumulative_counts[end] - cumulative_counts[starts]) * lengths[end - 1]
        )
        best_start = first_start + int(candidate_costs.argmin())
        new_costs[end], splits[end] = candidate_costs.min(), best_start
        stack += [
            (first_end, end - 1, first_start, best_start),
            (end + 1, last_end, best_start, last_start),
        ]
    return new_costs, splits


def _build_bucket_layouts(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> Column:
    """Build an array column with each bucket's padded length, rows per batch, first rank and first batch ID."""
    layouts, first_rank, first_batch = [], 1, 0
    for lower_bound, padded_length in pairwise([0, *boundaries]):
        batch_rows = batch_tokens // padded_length
        layouts.append(
            f"({padded_length}L, {batch_rows}L, {first_rank}L, {first_batch}L)"
        )
        n_sequences = sum(
            count
            for n_tokens, count in histogram.items()
            if lower_bound < n_tokens <= padded_length
        )
        first_rank += n_sequences
        first_batch += -(-n_sequences // batch_rows)
    fields = "padded_length: bigint, batch_rows: bigint, first_rank: bigint, first_batch: bigint"
    return expr(f"array({', '.join(layouts)})").cast(f"array<struct<{fields}>>")
