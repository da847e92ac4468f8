"""Exact top-k vector search for many anchors, within given score ranges called slots.

Anchors are partitioned into blocks that fit in a task, and all vectors into shards. Each tile streams one shard
against one block and keeps only the top k per slot. As a result, no task holds more than one block, nothing is
broadcast, and the full pairwise scores never leave the task that computed them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, isnull, size

from roadflow.scaling.ranking import top_n_per_group

LOWEST_SCORE = -(2**63) + 1
HIGHEST_SCORE = 2**63 - 1
_NO_SCORE = LOWEST_SCORE - 1

# Shards are this many times larger than blocks, so that replicating the anchors adds little to the shuffle.
_BLOCKS_PER_SHARD = 8
# Labels are hashed into a fixed number of buckets, so that sizes can be collected regardless of label cardinality.
_NUM_LABEL_BUCKETS = 256
_LABEL_BUCKET_SQL = f"int(pmod(xxhash64(label), {_NUM_LABEL_BUCKETS}))"
# Score matrices are sized to fit in the CPU cache.
_MATRIX_SCORES, _MATRIX_VECTORS = 2**18, 1024
_INITIAL_VECTOR_BATCH_SIZE = 16


class SlotSearch:
    """Top-k search over rows of `vec_id`, `label`, integer `vector` and `is_anchor`. Scans the input several times."""

    def __init__(self, vectors: DataFrame, block_bytes: int):
        self._vectors = vectors
        self._block_bytes = block_bytes
        aggregates = F.count("*"), count_if("is_anchor"), F.max(size("vector"))
        self._sizes = np.zeros((2, _NUM_LABEL_BUCKETS), np.int64)
        self._width = 0
        for bucket, *sizes, width in (
            vectors.groupBy(expr(_LABEL_BUCKET_SQL)).agg(*aggregates).collect()
        ):
            self._sizes[:, bucket], self._width = sizes, max(self._width, width)

    def leaders(
        self, anchors: DataFrame, n_slots: int, count: int, same_label: bool
    ) -> DataFrame:
        """Return the top `count` vectors per slot as `anchor_id`, 1-based `slot` and `rank`, `vec_id` and `score`.

        `anchors` are vectors with up to `n_slots` disjoint `slots` in descending order, each bounded by a `lowest` and
        a `highest` score. Depending on `same_label`, an anchor is matched only within its own label or only with other
        labels, and never with itself. Results are ranked by descending score, then ascending id.
        """
        block_size = max(
            1, self._block_bytes // (8 * (self._width + 2 * n_slots * (count + 1)))
        )
        tiles, n_tiles = self._tiles(anchors, block_size, same_label)
        n_partitions = max(
            1,
            min(
                n_tiles,
                int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
        )
        partitioned = tiles.repartitionById(
            n_partitions, expr(f"int(tile % {n_partitions})")
        )
        candidates = partitioned.sortWithinPartitions(
            "tile", isnull("slots"), "vec_id"
        ).mapInArrow(
            partial(_search_tiles, self._width, n_slots, count, same_label),
            "anchor_id bigint, slot bigint, vec_id bigint, score bigint",
        )
        return top_n_per_group(
            candidates, ["anchor_id", "slot"], [desc("score"), "vec_id"], count
        )

    def _tiles(
        self, anchors: DataFrame, block_size: int, by_label: bool
    ) -> tuple[DataFrame, int]:
        """Replicate anchors and vectors to each `tile` they belong to. Return the rows and the number of tiles.

        With `by_label`, each label bucket gets its own blocks and shards, according to its size.
        """
        n_vectors, n_anchors = (
            self._sizes if by_label else self._sizes.sum(axis=1, keepdims=True)
        )
        n_blocks = -(-n_anchors // block_size)
        vectors_per_core = (
            n_vectors @ n_blocks // anchors.sparkSession.sparkContext.defaultParallelism
            + 1
        )
        n_shards = -(
            -n_vectors // min(vectors_per_core, block_size * _BLOCKS_PER_SHARD)
        )
        tile_offsets = np.cumsum([0, *(n_blocks * n_shards)])
        layout_columns = {
            name: expr(
                f"array({', '.join(f'{value}L' for value in values)})[{_LABEL_BUCKET_SQL if by_label else 0}]"
            )
            for name, values in {
                "n_blocks": n_blocks,
                "n_shards": n_shards,
                "first_tile": tile_offsets,
            }.items()
        }

        def replicate_to_tiles(
            df: DataFrame, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            return (
                df.withColumns(layout_columns)
                .filter("n_blocks > 0")
                .selectExpr(
                    "*",
                    f"pmod(xxhash64(vec_id), n_{hash_axis}s) AS {hash_axis}",
                    f"explode(sequence(0, n_{replica_axis}s - 1)) AS {replica_axis}",
                )
            )

        blocks = replicate_to_tiles(anchors, "block", "shard")
        shards = replicate_to_tiles(self._vectors, "shard", "block")
        tiles = blocks.unionByName(shards, allowMissingColumns=True).selectExpr(
            "first_tile + block * n_shards + shard AS tile",
            "vec_id",
            "label",
            "vector",
            "slots",
        )
        return tiles, int(tile_offsets[-1])


class _TopKCombiner:
    """Maintains the running top k per slot for a block of anchors. Vectors must arrive in ascending id order.

    The top-k scores quickly approach each slot's upper bound, so two comparisons prune nearly all scores and only
    the remainder are assigned to slots.
    """

    def __init__(
        self,
        anchors: pa.RecordBatch,
        width: int,
        n_slots: int,
        count: int,
        same_label: bool,
    ):
        self._anchor_ids = anchors["vec_id"].to_numpy()
        self._anchors = _pad_lists(
            anchors["vector"], anchors["vector"].flatten(), width, 0
        )
        self._greatest_sum = np.abs(self._anchors, dtype=float).sum(axis=1).max()
        self._known_labels = anchors["label"].unique()
        self._labels = self._label_codes(anchors)
        self._same_label = same_label
        slots = anchors["slots"]
        self._lowest = _pad_lists(
            slots, slots.flatten().field("lowest"), n_slots, HIGHEST_SCORE
        )
        self._highest = _pad_lists(
            slots, slots.flatten().field("highest"), n_slots, _NO_SCORE
        )
        self._scores = np.full((len(anchors), n_slots, count), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        self._n_offered = 0

    def offer(self, batch: pa.RecordBatch) -> None:
        # Cap each chunk at the number of vectors already seen, so that even early chunks add few scores to a slot.
        while len(batch):
            chunk = batch[: max(self._n_offered, _INITIAL_VECTOR_BATCH_SIZE)]
            self._score(chunk)
            self._n_offered, batch = self._n_offered + len(chunk), batch[len(chunk) :]

    def leaders(self) -> pa.RecordBatch:
        anchor_indices, slots, _ = filled = np.nonzero(self._scores != _NO_SCORE)
        columns = [
            self._anchor_ids[anchor_indices],
            slots + 1,
            self._ids[filled],
            self._scores[filled],
        ]
        return pa.record_batch(columns, ["anchor_id", "slot", "vec_id", "score"])

    def _score(self, batch: pa.RecordBatch) -> None:
        ids = batch["vec_id"].to_numpy()
        labels = self._label_codes(batch)
        vectors = _pad_lists(
            batch["vector"], batch["vector"].flatten(), self._anchors.shape[1], 0
        )
        exact_dtype = _select_exact_dtype(
            self._greatest_sum * np.abs(vectors, dtype=float).max(initial=0)
        )
        transposed = vectors.T.astype(exact_dtype)
        chunk_size = _MATRIX_SCORES // len(batch)
        for offset in range(0, len(self._anchors), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            matrix = self._anchors[chunk].astype(exact_dtype) @ transposed
            matrix = matrix.astype(np.int64) if exact_dtype is object else matrix
            # A new vector has a larger id and loses ties, so it must strictly exceed the k-th score.
            thresholds = np.maximum(self._lowest[chunk] - 1, self._scores[chunk, :, -1])
            highest = self._highest[chunk]
            min_threshold = thresholds.min(
                axis=1, keepdims=True, where=thresholds < highest, initial=HIGHEST_SCORE
            )
            in_range = (matrix > min_threshold.astype(matrix.dtype)) & (
                matrix <= highest[:, :1].astype(matrix.dtype)
            )
            anchor_indices, vector_indices = np.divmod(
                np.flatnonzero(in_range), len(batch)
            )

            labels_match = self._labels[chunk][anchor_indices] == labels[vector_indices]
            is_eligible = (labels_match == self._same_label) & (
                self._anchor_ids[chunk][anchor_indices] != ids[vector_indices]
            )
            anchor_indices = anchor_indices[is_eligible]
            vector_indices = vector_indices[is_eligible]
            scores = matrix[anchor_indices, vector_indices].astype(np.int64)
            slots = (highest[anchor_indices] >= scores[:, None]).sum(axis=1) - 1
            accepted = scores > thresholds[anchor_indices, slots]
            self._admit(
                offset + anchor_indices[accepted],
                slots[accepted],
                ids[vector_indices[accepted]],
                scores[accepted],
            )

    def _admit(
        self,
        anchor_indices: np.ndarray,
        slots: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        _, n_slots, count = self._scores.shape
        slot_keys = anchor_indices * n_slots + slots
        distinct_keys = np.unique(slot_keys)
        changed = np.divmod(distinct_keys, n_slots)
        slot_keys = np.append(np.repeat(distinct_keys, count), slot_keys)
        ids = np.append(self._ids[changed], ids)
        scores = np.append(self._scores[changed], scores)
        # The sort is stable, and tied scores are already in ascending id order.
        order = np.lexsort((~scores, slot_keys))
        top_k = order[
            np.searchsorted(slot_keys[order], distinct_keys)[:, None] + np.arange(count)
        ]
        self._ids[changed], self._scores[changed] = ids[top_k], scores[top_k]

    def _label_codes(self, batch: pa.RecordBatch) -> np.ndarray:
        return pc.index_in(batch["label"], self._known_labels).fill_null(-1).to_numpy()


def _search_tiles(
    width: int,
    n_slots: int,
    count: int,
    same_label: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(
        _split_into_runs(batches), lambda run: run["tile"][0].as_py()
    ):
        anchors, combiner = [], None
        for run in runs:
            if run["slots"][0].is_valid:
                anchors.append(run)
            elif anchors:
                combiner = combiner or _TopKCombiner(
                    pa.concat_batches(anchors), width, n_slots, count, same_label
                )
                combiner.offer(run)
        if combiner:
            yield combiner.leaders()


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into short runs, each containing only anchors or only vectors from a single tile."""
    for batch in batches:
        run_keys = 2 * batch["tile"].to_numpy() + batch["slots"].is_null().to_numpy(
            zero_copy_only=False
        )
        starts = np.union1d(
            np.flatnonzero(np.diff(run_keys)) + 1,
            np.arange(0, len(batch), _MATRIX_VECTORS),
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _pad_lists(
    lists: pa.Array, values: pa.Array, width: int, fill_value: int
) -> np.ndarray:
    """Arrange the flattened `values` into a matrix with one row per list, right-padded to `width`."""
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        values.to_numpy()
    )
    return matrix


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype for multiplication that exactly represents all integers up to `max_score`."""
    return (
        np.float32 if max_score < 2**24 else np.float64 if max_score < 2**52 else object
    )
