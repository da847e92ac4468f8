"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). In each iteration, every
vertex merges into the vertex with the lowest hash among itself and its neighbours. This removes a constant fraction
of the vertices regardless of graph topology, so even a long chain takes only O(log n) iterations.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from roadflow.scaling.crowds import crowded_rows
from roadflow.scaling.lookup import Lookup
from roadflow.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Add a `component` label to undirected edges between the 64-bit vertex ids `source` and `target`."""
    merge_steps: list[DataFrame] = []
    # First reduce each partition to one edge per vertex, which needs no shuffle.
    remaining_edges = materialize(
        _label_local_components(edges.select("source", "target")).toDF(
            "source", "target"
        )
    )
    while remaining_edges.count() > crowded_rows(edges.sparkSession):
        merge_steps.append(
            materialize(
                _find_min_hash_neighbours(remaining_edges, seed=len(merge_steps))
            )
        )
        remaining_edges = materialize(_contract_edges(remaining_edges, merge_steps[-1]))

    # The count above guarantees that the remaining edges fit in a single partition.
    labels = _label_local_components(remaining_edges.coalesce(1))
    for merges in reversed(merge_steps):
        labels = _relabel_vertices(merges, ["label"], materialize(labels))
    return _relabel_vertices(
        edges.withColumn("component", col("source")), ["component"], materialize(labels)
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(source, target)) AS vertex", "source", "target"
    ).selectExpr(
        "vertex",
        f"if(xxhash64(source, {seed}) < xxhash64(target, {seed}), source, target) AS label",
    )
    return candidates.groupBy("vertex").agg(
        expr(f"min_by(label, xxhash64(label, {seed})) AS label")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        _relabel_vertices(edges, ["source", "target"], merges)
        .filter("source <> target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _relabel_vertices(
    df: DataFrame, columns: list[str], labels: DataFrame
) -> DataFrame:
    """Replace the vertex ids in `columns` with their labels, leaving unlabelled vertices unchanged."""
    label_lookup = Lookup(
        labels.selectExpr("vertex AS old_name", "label AS new_name"), ["old_name"]
    )
    for column in columns:
        joined = label_lookup.join(df.withColumn("old_name", col(column)), "left")
        df = joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
    return df


def _label_local_components(edges: DataFrame) -> DataFrame:
    """Run union-find on each partition's edges in bounded batches. Root vertices are omitted from the output."""
    max_edges_per_batch = crowded_rows(edges.sparkSession)

    def union_find(pairs: Iterable[tuple[int, int]]) -> pa.RecordBatch:
        parents: dict[int, int] = {}

        def find_root(vertex: int) -> int:
            while parents.setdefault(vertex, vertex) != vertex:
                parents[vertex] = parents[parents[vertex]]
                vertex = parents[vertex]
            return vertex

        for source, target in pairs:
            parents[find_root(source)] = find_root(target)
        vertices = [vertex for vertex, parent in parents.items() if parent != vertex]
        columns = {
            "vertex": vertices,
            "label": [find_root(vertex) for vertex in vertices],
        }
        return pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["source"].to_pylist(), batch["target"].to_pylist())
        )
        return map(union_find, batched(pairs, max_edges_per_batch))

    return edges.mapInArrow(label_partition, "vertex bigint, label bigint")
