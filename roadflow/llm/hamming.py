"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012). Fingerprints are
split into segments, each the key of a hash table. Two close fingerprints must be closer still in one segment, so each
bucket probes only the keys in a small Hamming ball around its own. Candidates are then verified on all 64 bits.

Buckets are split into pages of bounded size, which are compared pairwise. This spreads a bucket skewed by a large
cluster of near-duplicates (a `family`) across tasks without materializing its pairs. Each page of a skewed bucket is
first compared with itself, which links most of the cluster. Those members are then assigned to dedicated pages, and
comparisons between pages of the same cluster are skipped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, lit

from roadflow.llm.batches import split_by_weight
from roadflow.scaling.components import connected_components
from roadflow.scaling.lookup import Lookup
from roadflow.sources.scratch import materialize
from roadflow.sources.table import create_empty_df

BITS = 64
PAGE_SIZE = 512

# A bucket id packs the segment index into the high bits and the segment key into the low bits.
_KEY_BITS = 32
_PAIRS_AT_ONCE = 2**19
# Page pairs with at least this many fingerprint pairs are compared individually, using a distance matrix.
_MATRIX_PAIRS = 2**14
# Include the bucket in the hash so that fingerprints are grouped into pages differently in each table.
_SCATTER = "xxhash64(fingerprint, bucket)"


class Segment(NamedTuple):
    """A `width`-bit slice of a fingerprint starting at bit `shift`, with its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most `radius` of the segment's bits."""
        flips = (
            bits
            for n_bits in range(self.radius + 1)
            for bits in combinations(range(self.width), n_bits)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]


def split_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Split the fingerprint bits into segments with the smallest radii that guarantee no false negatives.

    A pair outside every segment's Hamming ball differs in at least sum(radius + 1) = `max_distance` + 1 bits.
    """
    if not (0 <= max_distance < BITS and 2 <= n_segments <= BITS):
        raise ValueError(
            f"the distance must be from 0 to {BITS - 1}, and the segments from 2 to {BITS}"
        )
    boundaries = [
        BITS - BITS * remaining // n_segments for remaining in range(n_segments, -1, -1)
    ]
    segments = [
        Segment(start, end - start, (max_distance - index) // n_segments)
        for index, (start, end) in enumerate(pairwise(boundaries))
    ]
    return [segment for segment in segments if segment.radius >= 0]


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as all pairs within `max_distance` bits.

    The input must be unique on `fingerprint` and is scanned several times. `n_segments` and `page_size` do not affect
    the components. The default is three segments, or two if three would make the average bucket larger than a page.
    """
    n_segments = n_segments or (
        3 if fingerprints.count() <= page_size << BITS // 3 else 2
    )
    segments = split_segments(max_distance, n_segments)
    bucket_exprs = [
        f"{index << _KEY_BITS}L + (shiftrightunsigned(fingerprint, {shift}) & {2**width - 1}L)"
        for index, (shift, width, _) in enumerate(segments)
    ]
    explode_expr = f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    entries = fingerprints.selectExpr("fingerprint", explode_expr)
    sizes = materialize(
        entries.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > page_size)
    )
    clusters, layouts = _precluster_skewed_buckets(
        entries, sizes, max_distance, page_size
    )

    skewed_buckets = Lookup(layouts, ["bucket"])
    entries = (
        fingerprints.select("fingerprint")
        .join(clusters, "fingerprint", "left")
        .selectExpr("*", explode_expr)
    )
    pages = materialize(_build_pages(skewed_buckets.join(entries, "left")))
    page_pairs = _build_probes(pages, segments, skewed_buckets).join(
        pages, ["bucket", "page"]
    )
    cluster_edges = clusters.filter("family <> fingerprint").selectExpr(
        "family AS source", "fingerprint AS target"
    )
    return _verified(page_pairs, max_distance).distinct().union(cluster_edges)


def _precluster_skewed_buckets(
    entries: DataFrame, sizes: DataFrame, max_distance: int, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the clusters found by within-page comparisons in skewed buckets, and each skewed bucket's page layout.

    A cluster's id (`family`) is one of its fingerprints. Of a bucket's `n_pages` pages, those after the first `n_mixed`
    contain only its largest cluster, `main_family`.
    """
    if sizes.isEmpty():
        layout_schema = (
            "bucket bigint, main_family bigint, n_mixed bigint, n_pages bigint"
        )
        return create_empty_df(
            sizes.sparkSession, "fingerprint bigint, family bigint"
        ), create_empty_df(sizes.sparkSession, layout_schema)

    skewed_entries = Lookup(sizes, ["bucket"]).join(entries)
    pages = skewed_entries.groupBy(
        "bucket", expr(f"pmod({_SCATTER}, ceil(size / {page_size}))")
    ).agg(
        collect_list("fingerprint").alias("members"),
        lit(None).cast("bigint").alias("family"),
    )
    self_pairs = pages.selectExpr("*", "members AS probing", "family AS probing_family")
    edges = connected_components(materialize(_verified(self_pairs, max_distance)))
    clusters = materialize(
        edges.selectExpr(
            "explode(array(source, target)) AS fingerprint", "component AS family"
        ).distinct()
    )
    cluster_counts = (
        skewed_entries.join(clusters, "fingerprint").groupBy("bucket", "family").count()
    )
    largest_clusters = cluster_counts.groupBy("bucket").agg(
        expr("max((count, family)) AS main")
    )
    layouts = sizes.join(largest_clusters, "bucket", "left").selectExpr(
        "bucket",
        "main.family AS main_family",
        f"ceil((size - zeroifnull(main.count)) / {page_size}) AS n_mixed",
        f"n_mixed + ceil(zeroifnull(main.count) / {page_size}) AS n_pages",
    )
    return clusters, materialize(layouts)


def _build_pages(entries: DataFrame) -> DataFrame:
    """Collect the `members` of each (`bucket`, `page`). `family` is their cluster id, or null for a mixed page."""
    mixed_page = f"pmod({_SCATTER}, coalesce(n_mixed, 1))"
    dedicated_page = f"n_mixed + pmod({_SCATTER}, n_pages - n_mixed)"
    return entries.groupBy(
        "bucket",
        expr(f"if(family = main_family, {dedicated_page}, {mixed_page}) AS page"),
        expr("if(family = main_family, family, NULL) AS family"),
    ).agg(collect_list("fingerprint").alias("members"))


def _build_probes(
    pages: DataFrame, segments: list[Segment], skewed_buckets: Lookup
) -> DataFrame:
    """Build probes from each page to the pages in its Hamming ball. Distance is symmetric, so skip lower pages."""
    mask_arrays = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in segment.ball())})"
        for segment in segments
    )
    with_masks = pages.selectExpr(
        "*", f"explode(array({mask_arrays})[shiftright(bucket, {_KEY_BITS})]) AS mask"
    )
    bucket_probes = with_masks.filter("bucket ^ mask >= bucket").selectExpr(
        "bucket ^ mask AS bucket",
        "if(mask = 0, page, 0) AS first_page",
        "members AS probing",
        "family AS probing_family",
    )
    return (
        skewed_buckets.join(bucket_probes, "left")
        .withColumn(
            "last_page",
            expr("if(probing_family = main_family, n_mixed, coalesce(n_pages, 1)) - 1"),
        )
        .filter("first_page <= last_page")
        .selectExpr(
            "bucket",
            "explode(sequence(first_page, last_page)) AS page",
            "probing",
            "probing_family",
        )
    )


def _verified(page_pairs: DataFrame, max_distance: int) -> DataFrame:
    pages = page_pairs.select("probing", "probing_family", "members", "family")
    return pages.mapInArrow(
        partial(_verify_page_pairs, max_distance), "source bigint, target bigint"
    )


def _verify_page_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprints in each page pair, processing large pairs individually and small pairs in batches."""
    for batch in batches:
        n_pairs = np.prod(
            [pc.list_value_length(batch[side]) for side in ("probing", "members")],
            axis=0,
        )
        is_small = n_pairs < _MATRIX_PAIRS
        small_pairs = batch.filter(is_small)
        yield from (
            _find_page_pair_edges(small_pairs[rows], max_distance)
            for rows in split_by_weight(n_pairs[is_small], _PAIRS_AT_ONCE)
        )
        yield from (
            _find_page_pair_edges(batch.slice(row, 1), max_distance)
            for row in np.flatnonzero(~is_small)
        )


def _find_page_pair_edges(
    page_pairs: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Find matches in the page pairs and reduce them to at most one edge per fingerprint, preserving connectivity."""
    left, left_vertices, n_left = _flatten_pages(
        page_pairs["probing"], page_pairs["probing_family"]
    )
    right, right_vertices, n_right = _flatten_pages(
        page_pairs["members"], page_pairs["family"]
    )
    if len(page_pairs) == 1:
        is_match = np.bitwise_count(left[:, None] ^ right) <= max_distance
        sources, targets = np.divmod(np.flatnonzero(is_match), len(right))
    else:
        n_candidates = np.repeat(n_right, n_left)
        target_offsets = np.repeat(np.cumsum(n_right), n_left) - np.cumsum(n_candidates)
        sources = np.repeat(np.arange(len(left)), n_candidates)
        targets = np.arange(len(sources)) + target_offsets[sources]
        is_match = np.bitwise_count(left[sources] ^ right[targets]) <= max_distance
        sources = sources[is_match]
        targets = targets[is_match]
    return pa.record_batch(
        _build_star_edges(left_vertices[sources], right_vertices[targets]),
        ["source", "target"],
    )


def _flatten_pages(
    pages: pa.Array, cluster_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints, their vertex ids and the page sizes. A page's cluster id, if set, is the vertex id."""
    members = pages.flatten()
    vertices = pc.coalesce(cluster_ids.take(pc.list_parent_indices(pages)), members)
    return (
        members.to_numpy().view(np.uint64),
        vertices.to_numpy(),
        pc.list_value_length(pages).to_numpy(),
    )


def _build_star_edges(sources: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Return edges from the smallest vertex of each connected component to its other vertices."""
    vertices, endpoints = np.unique_inverse(np.stack([sources, targets]))
    roots = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(vertices))
    return [vertices[roots[is_leaf]], vertices[is_leaf]]
