"""Queries on raw and stored road network geometry."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs import links
from roadflow.operators import network, shapes
from roadflow.sources.dataset import Dataset
from roadflow.sources.scratch import new_scratch_path
from roadflow.sources.table import Table


def geometry_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's raw geometry variants with row counts, flagging the one selected for the link table."""
    return shapes.geometry_variants(
        shapes.geometry_candidates(Dataset(spark, data_dir).link_shapes)
    )


def best_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and repair each link's least escaped geometry, even if invalid, and title-case its borough."""
    return shapes.choose_shapes(Dataset(spark, data_dir).link_shapes)


def decode_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, decode and measure each distinct raw polyline, returning nulls for malformed ones."""
    return shapes.decode_distinct_polylines(Dataset(spark, data_dir).link_shapes)


def build_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table from the raw geometry."""
    root = new_scratch_path(spark, "build-links")
    return links.build_links(
        Dataset(spark, data_dir).link_shapes, f"{root}/links", f"{root}/rejected_links"
    )


def rejected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links in the raw geometry that fail validation, with their rejection reasons."""
    return shapes.rejected(shapes.vet_links(Dataset(spark, data_dir).link_shapes))


def upsert_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer raw geometry into a scratch copy of the link table and return the result."""
    data = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "upsert-links")
    Table(spark, f"{root}/links", links.LINKS_LAYOUT).replace(data.road_links)
    return links.upsert_links(
        data.link_shapes, f"{root}/links", f"{root}/rejected_links"
    )


def link_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's vertices in order, with the cumulative distance along the link."""
    return network.link_vertices(Dataset(spark, data_dir).road_links)


def link_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each link's stored length with the geodesic length computed from its vertices."""
    return network.link_lengths(Dataset(spark, data_dir).road_links)


def link_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's borough and the centroid used to centre its detail map."""
    return network.link_centroids(Dataset(spark, data_dir).road_links)


def borough_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's menu order and the centroid used to centre its map."""
    return network.borough_centroids(Dataset(spark, data_dir).road_links)


def connected_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group links that share endpoints into corridors (connected components) for road-level reporting."""
    return network.connected_corridors(Dataset(spark, data_dir).road_links)
