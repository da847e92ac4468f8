"""Exact Jaccard verification of near-duplicate candidates using their full shingle sets.

Each connected component of the candidate graph (a `neighbourhood`) is processed in one task. Each text is therefore
shuffled once, regardless of how many candidate pairs it is in, and only one label per document is returned.

A neighbourhood too large for one task is partitioned into blocks, each with a copy of its most representative
document, the anchor. Documents connected to the anchor within their block are marked `is_settled`: they belong to the
same cluster and need no comparison with each other. To resolve the rest, the neighbourhood is repartitioned in
signature order, which co-locates similar documents. A text is then replicated only to blocks with which it shares a
tree node, so a long chain of revisions needs only a few copies of each text, however many blocks it spans.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit

from roadflow.llm.batches import (
    SHARD_BYTES,
    to_utf8_bytes,
    split_by_weight,
    rebatch_by_group,
)
from roadflow.llm.chosen_path import CandidateGraph
from roadflow.llm.shingles import (
    SIGNATURE_TOKENS,
    compute_intersection_sizes,
    build_shingle_sets,
    signature_token_sql,
)
from roadflow.scaling.components import connected_components
from roadflow.scaling.lookup import Lookup
from roadflow.scaling.ranking import rank_in_groups
from roadflow.scaling.sieve import prefiltered_join
from roadflow.sources.scratch import materialize

# Each text counts as at least this many bytes, which also bounds the number of documents per block.
_MIN_DOC_WEIGHT = 4096
_TILE_KEYS = ["neighbourhood", "block", "other_block"]
_LABELS_SCHEMA = "neighbourhood bigint, doc_id bigint, label bigint, is_settled boolean"


class JaccardVerifier:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`."""

    def __init__(self, width: int, threshold: float, block_bytes: int):
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.block_bytes = block_bytes

    def components(
        self, docs: DataFrame, sketches: DataFrame, candidates: CandidateGraph
    ) -> DataFrame:
        """Return `doc_id` and `component_id` for each candidate connected to a smaller ID by verified edges.

        `docs` provides each document's `text`, and `sketches` provides its `n_bytes` and `signature`.
        """
        endpoints = connected_components(candidates.edges).selectExpr(
            "component AS neighbourhood", "explode(array(source, target)) AS doc_id"
        )
        weights = sketches.selectExpr(
            "doc_id",
            f"greatest(n_bytes, {_MIN_DOC_WEIGHT}) / {self.block_bytes} AS weight",
        )
        members = materialize(endpoints.distinct().join(weights, "doc_id"))
        block_counts = members.groupBy("neighbourhood").agg(
            expr("least(ceil(sum(weight)), count(*)) AS n_blocks")
        )
        oversized = materialize(block_counts.filter("n_blocks > 1"))
        oversized_lookup = Lookup(
            _with_anchors(oversized, members, sketches), ["neighbourhood"]
        )

        labels = self._compare(
            docs, _pair_blocks_with_anchor(oversized_lookup.join(members, "left"))
        )
        links = labels.filter("doc_id <> label")
        if oversized.isEmpty():
            return _get_min_labels(links)

        settled_flags = labels.groupBy("doc_id").agg(
            bool_or("is_settled").alias("is_settled")
        )
        block_members = oversized_lookup.join(members, "semi").join(
            settled_flags, "doc_id"
        )
        unresolved = materialize(
            block_members.filter("NOT is_settled").select("neighbourhood").distinct()
        )
        tile_links = oversized_lookup.join(links, "semi")
        if not unresolved.isEmpty():
            blocks = self._blocks_of_alike(
                Lookup(unresolved, ["neighbourhood"]).join(block_members, "semi"),
                sketches,
            )
            tile_links = tile_links.union(
                self._compare(
                    docs, _pair_docs_with_blocks(blocks, candidates.nodes)
                ).filter("doc_id <> label")
            )
        return _get_min_labels(oversized_lookup.join(links, "anti")).union(
            _merge_tile_labels(tile_links)
        )

    def _blocks_of_alike(self, members: DataFrame, sketches: DataFrame) -> DataFrame:
        """Assign documents to blocks in signature order: even block IDs if unsettled, odd block IDs if settled."""
        signatures = sketches.selectExpr(
            "doc_id", "signature", f"greatest(n_bytes, {_MIN_DOC_WEIGHT}) AS size"
        )
        keys = ["neighbourhood", "is_settled"]
        ranked = rank_in_groups(
            materialize(members.join(signatures, "doc_id")),
            keys,
            ["signature", "doc_id"],
            "size",
        )
        block_sql = (
            f"(rank - size) div {self.block_bytes} * 2 + int(is_settled) AS block"
        )
        return materialize(ranked.selectExpr(*keys, "doc_id", block_sql))

    def _compare(self, docs: DataFrame, assignments: DataFrame) -> DataFrame:
        """Replicate each text to its tiles (`block` and `partner` pairs) and label the components within each tile."""
        replicated_docs = prefiltered_join(docs, assignments, ["doc_id"])
        tiles = replicated_docs.selectExpr(
            "neighbourhood",
            "least(block, partner) AS block",
            "greatest(block, partner) AS other_block",
            "doc_id",
            "is_anchor",
            "text",
        )
        tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "doc_id"
        )
        return materialize(
            tiles.mapInArrow(
                partial(_label_tiles, self.width, self.threshold), _LABELS_SCHEMA
            )
        )


def _label_tiles(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, offsets in rebatch_by_group(batches, _TILE_KEYS):
        roots = np.empty(len(table), np.int64)
        tile_bytes = np.add.reduceat(
            pc.binary_length(table["text"]).fill_null(0).to_numpy(), offsets[:-1]
        )
        for shard in split_by_weight(tile_bytes, SHARD_BYTES):
            base = offsets[shard.start]
            end = offsets[shard.stop]
            shingle_sets = build_shingle_sets(
                to_utf8_bytes(table["text"][base:end]), width
            )
            for start, stop in pairwise(offsets[shard.start : shard.stop + 1]):
                roots[start:stop] = start + _find_component_roots(
                    _build_adjacency_matrix(
                        shingle_sets[start - base : stop - base], threshold
                    )
                )
        is_settled = np.isin(roots, roots[table["is_anchor"].to_numpy()])
        doc_ids = table["doc_id"].to_numpy()
        yield pa.record_batch(
            {
                "neighbourhood": table["neighbourhood"].to_numpy(),
                "doc_id": doc_ids,
                "label": doc_ids[roots],
                "is_settled": is_settled,
            }
        )


def _build_adjacency_matrix(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    intersection_sizes = compute_intersection_sizes(shingle_sets)
    union_sizes = np.add.outer(
        intersection_sizes.diagonal(), intersection_sizes.diagonal()
    )
    union_sizes -= intersection_sizes
    intersection_sizes *= threshold.denominator
    union_sizes *= threshold.numerator
    return (intersection_sizes >= union_sizes) & (intersection_sizes > 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _with_anchors(
    neighbourhoods: DataFrame, members: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Add `anchor`: the member whose signature matches the neighbourhood's most frequent token at the most positions.

    Edited copies are more similar to their original than to each other. Selecting the original resolves them all.
    """
    if neighbourhoods.isEmpty():
        return neighbourhoods.withColumn("anchor", lit(None).cast("bigint"))
    member_sketches = (
        Lookup(neighbourhoods, ["neighbourhood"])
        .join(members, "semi")
        .join(sketches, "doc_id")
    )
    signatures = materialize(
        member_sketches.select("neighbourhood", "doc_id", "signature")
    )
    tokens = signatures.selectExpr(
        "*", f"explode(sequence(0, {SIGNATURE_TOKENS - 1})) AS place"
    ).selectExpr(
        "neighbourhood", "doc_id", "place", f"{signature_token_sql('place')} AS token"
    )
    keys = ["neighbourhood", "place", "token"]
    token_counts = tokens.groupBy(*keys).count()
    top_tokens = token_counts.groupBy("neighbourhood", "place").agg(
        expr("max_by(token, (count, token)) AS token")
    )
    match_counts = (
        Lookup(materialize(top_tokens), keys)
        .join(tokens, "semi")
        .groupBy("neighbourhood", "doc_id")
        .count()
    )
    anchors = match_counts.groupBy("neighbourhood").agg(
        expr("max_by(doc_id, (count, doc_id)) AS anchor")
    )
    return materialize(neighbourhoods.join(anchors, "neighbourhood"))


def _pair_blocks_with_anchor(members: DataFrame) -> DataFrame:
    """Pair each block with the anchor, which is assigned its own block with ID -1."""
    return members.selectExpr(
        "*",
        "doc_id <=> anchor AS is_anchor",
        "pmod(xxhash64(doc_id), coalesce(n_blocks, 1)) AS own",
    ).selectExpr(
        "neighbourhood",
        "doc_id",
        "is_anchor",
        "if(is_anchor, -1, own) AS block",
        "explode(if(is_anchor, sequence(0, n_blocks - 1), array(-1))) AS partner",
    )


def _pair_docs_with_blocks(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each document with every block that shares one of its tree nodes, unless both are settled."""
    join_keys = ["neighbourhood", "node"]
    members = materialize(Lookup(blocks, ["doc_id"]).join(nodes))
    node_blocks = materialize(
        members.selectExpr(*join_keys, "block AS partner", "is_settled").distinct()
    )
    unsettled_blocks, settled_blocks = (
        Lookup(node_blocks.filter(cond).drop("is_settled"), join_keys)
        for cond in ("NOT is_settled", "is_settled")
    )
    pairs = unsettled_blocks.join(members).unionByName(
        settled_blocks.join(members.filter("NOT is_settled"))
    )
    return materialize(
        pairs.selectExpr(
            "neighbourhood", "doc_id", "false AS is_anchor", "block", "partner"
        ).distinct()
    )


def _get_min_labels(links: DataFrame) -> DataFrame:
    return links.groupBy("doc_id").agg(F.min("label").alias("component_id"))


def _merge_tile_labels(links: DataFrame) -> DataFrame:
    """Merge per-tile labels into global component IDs."""
    distinct_edges = materialize(
        links.selectExpr("label AS source", "doc_id AS target").distinct()
    )
    edges = materialize(connected_components(distinct_edges))
    endpoints = edges.selectExpr(
        "component", "explode(array(source, target)) AS doc_id"
    )
    component_labels = edges.groupBy("component").agg(F.min("source").alias("label"))
    return _get_min_labels(
        Lookup(component_labels, ["component"])
        .join(endpoints)
        .filter("doc_id <> label")
    )
