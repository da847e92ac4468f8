"""Candidate generation using the chosen-path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each tree node uses its hash
to select a MinHash signature position and partitions its documents by the token at that position. Two documents
collide with a probability equal to their similarity. Each node is then handled in one of three ways:

- a small node is compared exhaustively;
- a large node with high average similarity would barely shrink, so all its documents go to exact verification;
- any other large node is split again, along several paths so that similar documents still collide at any depth.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from roadflow.llm.batches import to_utf8_bytes, rebatch_by_group
from roadflow.llm.shingles import SIGNATURE_TOKENS, TOKEN_TYPE, signature_token_sql
from roadflow.scaling.lookup import Lookup, salted_join
from roadflow.sources.scratch import materialize

# Node sizes are counted only after this many levels, since each count requires a shuffle.
_ROOT_LEVELS = 4
_STEP_LEVELS = 3
# A node is dense if its documents' similarity to their common core reaches this fraction of the threshold.
_DENSE_SHARE = 0.9
_DENSITY_PROBES = 48


class CandidateGraph(NamedTuple):
    """Near-duplicate candidates generated by a `ChosenPathForest`.

    `edges` (`source`, `target`) connects documents that are likely to be similar. A node with n documents emits fewer
    than n edges, enough to connect its candidates without listing all pairs. `nodes` (`node`, `doc_id`) lists each
    document's terminal nodes; two documents that share no terminal node need no comparison.
    """

    edges: DataFrame
    nodes: DataFrame


class ChosenPathForest:
    """A forest of independent trees, sized to find a pair at the similarity threshold with probability `recall`."""

    def __init__(self, threshold: float, recall: float, leaf_size: int):
        if not (0.5 <= threshold <= 1 and 0 < recall < 1 and leaf_size >= 2):
            raise ValueError(
                "the threshold must be from 0.5 to 1, the recall between 0 and 1, and a leaf hold a pair"
            )
        self.leaf_size = leaf_size
        self.dense_agreement = _DENSE_SHARE * threshold

        # The number of matching tokens for a pair at the threshold is binomial. Allocate 10% of the false negative
        # budget to the signature comparison and the rest to the trees.
        n_matches = np.arange(SIGNATURE_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_TOKENS, k)) for k in n_matches]
        )
        pmf = (
            binomial_coeffs * threshold**n_matches * (1 - threshold) ** n_matches[::-1]
        )
        self.least_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10))
        # Use enough paths that the least similar pair passing that comparison has one expected collision per node.
        self.n_paths = math.ceil(
            (SIGNATURE_TOKENS / self.least_agreement) ** _STEP_LEVELS
        )
        miss_probs = np.where(
            n_matches < self.least_agreement,
            1,
            1 - self._survival(n_matches / SIGNATURE_TOKENS),
        )
        self.n_trees = next(
            n_trees for n_trees in count(1) if pmf @ miss_probs**n_trees <= 1 - recall
        )

    def candidates(self, signatures: DataFrame) -> CandidateGraph:
        """Build the trees from rows of `doc_id` and `signature`, and return the candidate graph."""
        assigned = _expand_nodes(
            signatures.withColumn("node", lit(0)), self.n_trees, _ROOT_LEVELS
        )
        is_small = col("size") <= self.leaf_size
        leaf_dfs = [assigned.filter(is_small)]
        dense_dfs = []
        while not assigned.filter(~is_small).isEmpty():
            oversized = assigned.filter(~is_small)
            dense = Lookup(
                materialize(self._dense_nodes(oversized.join(signatures, "doc_id"))),
                ["node"],
            )
            dense_dfs.append(dense.join(oversized))
            assigned = _expand_nodes(
                dense.join(oversized, "anti").join(signatures, "doc_id"),
                self.n_paths,
                _STEP_LEVELS,
            )
            leaf_dfs.append(assigned.filter(is_small))

        leaves = (
            reduce(DataFrame.union, leaf_dfs)
            .join(signatures, "doc_id")
            .select("node", "doc_id", "signature")
        )
        leaves = leaves.repartition("node").sortWithinPartitions("node", "doc_id")
        leaf_edges = leaves.mapInArrow(
            partial(_compare_leaves, self.least_agreement),
            "source bigint, target bigint",
        )
        edges = reduce(
            DataFrame.union,
            (df.select("first_id", "doc_id") for df in dense_dfs),
            leaf_edges,
        )
        nodes = reduce(
            DataFrame.union,
            (df.select("node", "doc_id") for df in leaf_dfs + dense_dfs),
        )
        return CandidateGraph(
            materialize(edges.filter("source <> target").distinct()), nodes
        )

    def _survival(self, similarity: np.ndarray) -> np.ndarray:
        """Return a pair's collision probability in one tree, assuming the worst-case depth for a trillion documents."""
        subtree_prob = np.ones_like(similarity)
        for _ in range(math.ceil(math.log(1e-12, self.dense_agreement) / _STEP_LEVELS)):
            subtree_prob = (
                1 - (1 - similarity**_STEP_LEVELS * subtree_prob) ** self.n_paths
            )
        return similarity**_ROOT_LEVELS * subtree_prob

    def _dense_nodes(self, members: DataFrame) -> DataFrame:
        """Return the nodes with high average similarity, each with its minimum document ID.

        Tokens are hashed to +1 or -1, so different tokens cancel out on average. The squared mean therefore estimates
        the fraction of matching pairs in a node without generating any pairs.
        """
        signs = [
            f"pmod(hash({signature_token_sql(position)}), 2) * 2 - 1"
            for position in range(_DENSITY_PROBES)
        ]
        similarity = f"({' + '.join(f'pow(avg({sign}), 2)' for sign in signs)}) / {_DENSITY_PROBES}"
        nodes = members.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), expr(similarity).alias("similarity")
        )
        return nodes.filter(col("similarity") >= self.dense_agreement**2)


def _expand_nodes(members: DataFrame, n_paths: int, n_levels: int) -> DataFrame:
    """Expand each node along `n_paths` paths. Return each member's new `node` and its `size`, dropping singletons."""
    paths = members.withColumn("path", expr(f"explode(sequence(1, {n_paths}))"))
    paths = paths.withColumn("node", xxhash64("node", "path"))
    token_sql = signature_token_sql(f"int(pmod(node, {SIGNATURE_TOKENS}))")
    for _ in range(n_levels):
        paths = paths.withColumn("node", expr(f"xxhash64(node, {token_sql})"))
    node_sizes = (
        paths.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(
        salted_join(paths.select("node", "doc_id"), node_sizes, ["node"])
    )


def _compare_leaves(
    least_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, offsets in rebatch_by_group(batches, ["node"]):
        doc_ids = table["doc_id"].to_numpy()
        sizes = np.diff(offsets)
        tokens = np.frombuffer(
            b"".join(to_utf8_bytes(table["signature"])), TOKEN_TYPE
        ).reshape(len(table), -1)
        for size in np.unique(sizes):
            leaves = offsets[:-1][sizes == size, None] + np.arange(size)
            endpoints = np.sort(
                doc_ids[_find_spanning_edges(leaves, tokens, least_agreement)], axis=0
            )
            yield pa.record_batch({"source": endpoints[0], "target": endpoints[1]})


def _find_spanning_edges(
    leaves: np.ndarray, tokens: np.ndarray, least_agreement: int
) -> np.ndarray:
    """Return the edges of each leaf's maximum spanning tree that have at least `least_agreement` matching tokens.

    Uses Prim's algorithm, vectorized across equal-sized leaves. Each leaf is a row of indices into `tokens`, and the
    returned edge endpoints use the same indices.
    """
    rows = np.arange(len(leaves))
    signatures = tokens[leaves]
    best = np.zeros(leaves.shape, np.int16)
    parents = np.zeros_like(leaves)
    vertex = np.zeros(len(leaves), np.int64)
    edges = [np.empty((2, 0), np.int64)]
    for _ in range(leaves.shape[1] - 1):
        best[rows, vertex] = -1
        n_matches = (signatures == signatures[rows, vertex, None]).sum(
            axis=2, dtype=np.int16
        )
        is_closer = (n_matches > best) & (best >= 0)
        best = np.where(is_closer, n_matches, best)
        parents = np.where(is_closer, leaves[rows, vertex, None], parents)
        vertex = best.argmax(axis=1)
        edges.append(
            np.stack([parents[rows, vertex], leaves[rows, vertex]])[
                :, best[rows, vertex] >= least_agreement
            ]
        )
    return np.hstack(edges)
