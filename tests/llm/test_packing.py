import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm import queries
from roadflow.llm.packing import find_optimal_boundaries, pack_batches
from tests.llm.samples import create_partitioned_df, add_conflicting_columns

TOKEN_COUNT_SCHEMA = "doc_id bigint, n_tokens bigint"


def count_padding_tokens(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        (min(bound for bound in boundaries if bound >= length) - length) * n
        for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        [*lower, max_length]
        for size in range(n_buckets)
        for lower in combinations(shorter_lengths, size)
    ]
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert boundaries in candidates
    assert count_padding_tokens(histogram, boundaries) == min(
        count_padding_tokens(histogram, candidate) for candidate in candidates
    )


def test_packs_each_token_once_into_full_batches_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, 40 if n % 3 == 0 else rng.randint(1, 150)) for n in range(600)]
    rows += [
        (600, 64),
        (601, 65),
        (602, 100_000),
        (603, 0),
        (604, None),
        (None, 9),
        (605, 7),
        (605, 7),
    ]
    counts_df = add_conflicting_columns(
        create_partitioned_df(rows, TOKEN_COUNT_SCHEMA),
        "bucket",
        "rank",
        "slice",
        "length",
    )
    packed_rows = pack_batches(
        counts_df, max_length=64, n_buckets=4, batch_tokens=500
    ).collect()

    expected_chunks = [
        (doc_id, start // 64, start, min(64, n - start))
        for doc_id, n in rows
        for start in range(0, n or 0, 64)
    ]
    assert Counter(row[:4] for row in packed_rows) == Counter(expected_chunks)
    histogram = Counter(row.n_tokens for row in packed_rows)
    assert sum(
        row.padded_length - row.n_tokens for row in packed_rows
    ) == count_padding_tokens(histogram, find_optimal_boundaries(histogram, 4))

    batches = defaultdict(list)
    for row in packed_rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 500 for (_, length), slots in batches.items())
    partial_batch_lengths = [
        length for (_, length), slots in batches.items() if len(slots) < 500 // length
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))
    assert Counter(
        pack_batches(counts_df.repartition(5), 64, 4, 500).collect()
    ) == Counter(packed_rows)


def test_handles_empty_input_and_rejects_token_budget_below_max_length(spark):
    assert pack_batches(create_partitioned_df([], TOKEN_COUNT_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="a batch must hold"):
        pack_batches(
            create_partitioned_df([], TOKEN_COUNT_SCHEMA),
            max_length=100,
            batch_tokens=99,
        )


def test_query_preserves_token_count_per_document(spark, small_dataset):
    totals_df = (
        queries.packed_batches(spark, small_dataset).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(totals_df.collect()) == dict(
        queries.token_counts(spark, small_dataset)
        .select("doc_id", "n_tokens")
        .collect()
    )


def test_query_padding_matches_exhaustive_search_minimum(spark, small_dataset):
    packed_rows = queries.packed_batches(spark, small_dataset).collect()
    lengths = sorted(row.n_tokens for row in packed_rows)

    @cache
    def min_padded_tokens(start: int, n_buckets: int) -> float:
        if start == len(lengths) or not n_buckets:
            return 0 if start == len(lengths) else math.inf
        ends = range(start + 1, len(lengths) + 1)
        return min(
            (end - start) * lengths[end - 1] + min_padded_tokens(end, n_buckets - 1)
            for end in ends
        )

    assert sum(row.padded_length for row in packed_rows) == min_padded_tokens(0, 16)
