"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Each of an anchor's positives defines a score window, and these windows overlap. Their upper limits partition the score
range into disjoint slots, so a candidate falls into at most one and a task only needs to keep the top k per slot. A
window's negatives are then selected by merging the top candidates from its own slot and the lower ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, struct

from roadflow.llm.slot_search import HIGHEST_SCORE, LOWEST_SCORE, SlotSearch
from roadflow.sources.scratch import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Settings for the number and difficulty of mined examples.

    Each anchor gets `n_positives` positives, each with `n_negatives` negatives that score between `lowest_percent` and
    `highest_percent` of the positive's score. Higher-scoring rows are more likely to be mislabelled positives.
    Each component x is quantized to floor(`scale` * x), so scores are integers and reproducible across machines.
    `block_bytes` is the size of the anchor block that a task holds in memory.
    """

    n_positives: int = 5
    n_negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256
    block_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "the counts must be positive, and the percentages in order from 0 to 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    The input has `vec_id`, `embedding` and `label` columns, and the `is_anchor` predicate selects the anchors. Scores
    are inner products with the anchor. Positives are the top-scoring other rows with the same label, and negatives are
    the top-scoring rows with a different label within a positive's score window. Ties are broken by the smaller id.
    A positive with an empty window, such as one with a negative score, produces no rows.

    Rows with a null id, label or embedding, or a null or non-finite component, are excluded. Shorter embeddings are
    zero-padded. Rows are deduplicated by id, keeping the smallest label and embedding. Other columns are ignored,
    empty input returns no rows, and a score that overflows 64 bits raises an error.
    """
    vectors = materialize(_quantize(embeddings, is_anchor, config.scale))
    search = SlotSearch(vectors, config.block_bytes)
    anchors = vectors.filter("is_anchor")

    full_score_range = expr(
        f"array(({LOWEST_SCORE}L AS lowest, {HIGHEST_SCORE}L AS highest))"
    )
    positives = search.leaders(
        anchors.withColumn("slots", full_score_range),
        1,
        config.n_positives,
        same_label=True,
    )
    windows = materialize(_build_score_windows(positives, config))

    anchors_with_slots = anchors.join(_build_score_slots(windows), "vec_id")
    top_candidates = search.leaders(
        anchors_with_slots, config.n_positives, config.n_negatives, same_label=False
    )
    return _select_window_negatives(windows, top_candidates, config.n_negatives)


def _quantize(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    valid_embeddings = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    vector = expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias(
        "vector"
    )
    row = struct("label", vector, is_anchor.eqNullSafe(True).alias("is_anchor")).alias(
        "row"
    )
    rows = valid_embeddings.select(col("vec_id").cast("bigint"), row)
    return (
        rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    )


def _build_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Compute the score limits for each positive's negatives. The positive's rank is its window's first `slot`."""
    return positives.selectExpr(
        "anchor_id",
        "rank AS slot",
        "vec_id AS positive_id",
        "score AS positive_score",
        f"bigint(ceil(score * {config.lowest_percent}BD / 100)) AS lower_limit",
        f"bigint(floor(score * {config.highest_percent}BD / 100)) AS upper_limit",
    )


def _build_score_slots(windows: DataFrame) -> DataFrame:
    """Build each anchor's disjoint `slots` in descending score order.

    A slot's lower bound is the greater of its window's lower limit and the next window's upper limit plus one.
    """
    slot_bounds = windows.selectExpr(
        "anchor_id AS vec_id",
        "slot",
        "greatest(lower_limit, lead(upper_limit) OVER (PARTITION BY anchor_id ORDER BY slot) + 1) AS lowest",
        "upper_limit AS highest",
    )
    return slot_bounds.groupBy("vec_id").agg(
        expr("sort_array(collect_list((slot, lowest, highest))) AS slots")
    )


def _select_window_negatives(
    windows: DataFrame, top_candidates: DataFrame, n_negatives: int
) -> DataFrame:
    """Select each window's top negatives. Slots are disjoint and descending, so concatenation preserves score order."""
    per_slot = top_candidates.groupBy("anchor_id", "slot").agg(
        expr("sort_array(collect_list((rank, vec_id, score))) AS leaders")
    )
    window_spec = (
        Window.partitionBy("anchor_id")
        .orderBy("slot")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    merged = F.slice(flatten(collect_list("leaders").over(window_spec)), 1, n_negatives)
    with_candidates = windows.join(per_slot, ["anchor_id", "slot"], "left").withColumn(
        "merged", merged
    )
    return with_candidates.selectExpr(
        "*", "posexplode(filter(merged, found -> found.score >= lower_limit))"
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "pos + 1 AS rank",
        "col.vec_id AS negative_id",
        "positive_score",
        "col.score AS negative_score",
    )
