import math
import random

import pytest
from pyspark.sql.functions import col, lit

from roadflow.llm.corpus import read_table
from roadflow.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.samples import create_partitioned_df, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def compute_reference_triplets(
    rows: list[tuple], anchor_stride: int, mining: MiningConfig
) -> list[tuple]:
    valid_rows = sorted(
        (vec_id, label, [math.floor(mining.scale * x) for x in embedding])
        for vec_id, embedding, label in rows
        if None not in (vec_id, embedding, label)
        and all(x is not None and math.isfinite(x) for x in embedding)
    )
    vectors = {
        vec_id: (label, vector) for vec_id, label, vector in reversed(valid_rows)
    }
    triplets = []
    for anchor_id, (label, anchor) in vectors.items():
        if anchor_id % anchor_stride:
            continue
        scores = {
            vec_id: sum(x * y for x, y in zip(anchor, vector))
            for vec_id, (_, vector) in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive_id in [
            vec_id for vec_id in ranked_ids if vectors[vec_id][0] == label
        ][: mining.n_positives]:
            low, high = (
                mining.lowest_percent * scores[positive_id],
                mining.highest_percent * scores[positive_id],
            )
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if vectors[vec_id][0] != label and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative_id in enumerate(negative_ids[: mining.n_negatives], 1):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        scores[positive_id],
                        scores[negative_id],
                    )
                )
    return sorted(triplets)


def collect_hard_negatives(
    rows: list[tuple], anchor_stride: int, mining: MiningConfig
) -> list[tuple]:
    embeddings_df = add_conflicting_columns(
        create_partitioned_df(rows, EMBEDDING_SCHEMA),
        "vector",
        "is_anchor",
        "slots",
        "score",
        "row",
    )
    return collect_sorted_rows(
        mine_hard_negatives(embeddings_df, col("vec_id") % anchor_stride == 0, mining)
    )


def generate_embeddings(count: int, levels: int) -> list[tuple]:
    """Generate quantized vectors so that scores tie. One label and one vector each cover about a third of the rows."""
    rng = random.Random(levels)

    def generate_vector() -> list[float]:
        return [rng.randint(-levels, levels) / 256 + 0.001 for _ in range(5)]

    shared_vector = generate_vector()
    return [
        (
            vec_id,
            shared_vector if vec_id % 3 == 1 else generate_vector(),
            rng.choice("aaabcdefg"),
        )
        for vec_id in rng.sample(range(-count, count), count)
    ]


@pytest.mark.parametrize(
    ("levels", "mining"),
    [
        (2, MiningConfig()),
        (90, MiningConfig(block_bytes=4000)),
        (
            90,
            MiningConfig(
                n_positives=12, n_negatives=7, lowest_percent=85, highest_percent=100
            ),
        ),
    ],
)
def test_triplets_match_brute_force(spark, levels, mining):
    rows = generate_embeddings(600, levels)
    assert (
        collect_hard_negatives(rows, 4, mining)
        == compute_reference_triplets(rows, 4, mining)
        != []
    )


def test_multi_block_plan_avoids_broadcast_and_cross_join(spark, at_scale):
    rows = generate_embeddings(200, 20)
    mining = MiningConfig(block_bytes=3000)
    result_df = mine_hard_negatives(
        create_partitioned_df(rows, EMBEDDING_SCHEMA), lit(True), mining
    )
    assert collect_sorted_rows(result_df) == compute_reference_triplets(rows, 1, mining)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Broadcast", "Cartesian")
    )


def test_score_bounds_are_inclusive_and_overlapping_ranges_share_negatives(spark):
    scores = {
        "same": [100, 99, 60, 0, -10],
        "other": [96, 95, 57, 50, 49, 30, 29, 0, -6],
    }
    labelled_scores = [(1, "same")] + [
        (score, label) for label in scores for score in scores[label]
    ]
    rows = [
        (vec_id, [float(score)], label)
        for vec_id, (score, label) in enumerate(labelled_scores)
    ]
    assert [
        triplet[-2:]
        for triplet in collect_hard_negatives(rows, 100, MiningConfig(scale=1))
    ] == [
        (100, 95),
        (100, 57),
        (100, 50),
        (99, 57),
        (99, 50),
        (60, 57),
        (60, 50),
        (60, 49),
        (0, 0),
    ]


def test_handles_invalid_ragged_and_duplicate_embeddings(spark):
    rows = generate_embeddings(60, 40)
    rows += [
        (100, None, "a"),
        (102, [1.0, None], "a"),
        (104, [math.nan], "b"),
        (106, [-math.inf, 1.0], "b"),
    ]
    rows += [
        (108, [0.3] * 5, None),
        (None, [0.3] * 5, "a"),
        (110, [], "a"),
        (112, [0.2], "b"),
        (114, [0.1] * 9, "c"),
    ]
    rows += [
        (116, [0.1] * 5, "alone"),
        (118, [0.1] * 5, "b"),
        (118, [0.2] * 5, "a"),
        *rows[:20],
    ]
    assert (
        collect_hard_negatives(rows, 2, MiningConfig())
        == compute_reference_triplets(rows, 2, MiningConfig())
        != []
    )


def test_scores_are_exact_beyond_float64_precision(spark):
    rng = random.Random(1)
    rows = [
        (n, [float(rng.randint(2**29, 2**30)) for _ in range(3)], "ab"[n % 2])
        for n in range(40)
    ]
    actual = collect_hard_negatives(rows, 5, MiningConfig(scale=1))
    assert actual == compute_reference_triplets(rows, 5, MiningConfig(scale=1))
    assert min(score for *_, score in actual) > 2**53


@pytest.mark.parametrize("size", [2300, 3000])
def test_scores_are_exact_around_float32_precision_limit(spark, size):
    rng = random.Random(size)
    rows = [
        (n, [float(rng.randint(size * 4 // 5, size)) for _ in range(3)], "ab"[n % 2])
        for n in range(400)
    ]
    assert (
        collect_hard_negatives(rows, 20, MiningConfig(scale=1))
        == compute_reference_triplets(rows, 20, MiningConfig(scale=1))
        != []
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(0, [1.0], "a"), (1, [1.0], "a")]]
)
def test_returns_no_rows_without_anchors_or_negatives(spark, rows):
    assert collect_hard_negatives(rows, 2, MiningConfig()) == []


def test_triplets_from_stored_embeddings_match_brute_force(spark, medium_dataset):
    embeddings_df = read_table(spark, medium_dataset, "embeddings")
    expected = compute_reference_triplets(
        embeddings_df.select("vec_id", "embedding", "label").collect(),
        20,
        MiningConfig(),
    )
    assert (
        collect_sorted_rows(mine_hard_negatives(embeddings_df, col("vec_id") % 20 == 0))
        == expected
        != []
    )
