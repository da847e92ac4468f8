import pytest
from hypothesis import settings
from hypothesis import strategies as st

from roadflow import schemas
from roadflow.jobs.links import (
    LINKS_LAYOUT,
    REJECTED_LINKS_LAYOUT,
    build_links,
    upsert_links,
)
from roadflow.operators.integrity import (
    IntegrityError,
    audit_links,
    require_no_violations,
)
from roadflow.plans import geometry as plans
from roadflow.sources.dataset import Dataset
from roadflow.sources.table import Table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    create_df,
    links,
    collect_sorted_rows,
    stopping_before_publishing,
)

pytestmark = pytest.mark.usefixtures("spark")

# The brute-force length interpolates linearly in degrees; for roads, it matches the geodesic within this tolerance.
LENGTH_TOLERANCE = 1e-7

fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)
coordinate_strategy = st.tuples(
    st.integers(-9_000_000, 9_000_000), st.integers(-18_000_000, 18_000_000)
).map(lambda coords_e5: (coords_e5[0] / 1e5, coords_e5[1] / 1e5))
path_batch_strategy = st.lists(
    st.lists(coordinate_strategy, min_size=1, max_size=6), min_size=30, max_size=30
)


def test_distinct_polylines_match_brute_force(spark, dataset):
    decoded_rows = collect_sorted_rows(plans.decode_polylines(spark, dataset))
    shapes_df = Dataset(spark, dataset).link_shapes.dropna(subset="encoded_poly_line")
    assert [row[0] for row in decoded_rows] == sorted(
        set(collect_sorted_column(shapes_df, "encoded_poly_line"))
    )
    for encoded, repaired, points, distance in decoded_rows:
        expected = brute_force.decode(repaired)
        assert repaired == "\\".join(encoded.split("\\\\"))
        assert points == (expected and tuple(expected))
        assert distance == (
            expected
            and pytest.approx(brute_force.miles(expected), rel=LENGTH_TOLERANCE)
        )


def test_built_and_rejected_links_match_brute_force(spark, dataset):
    shapes = collect_sorted_rows(Dataset(spark, dataset).link_shapes)
    canonical_shapes = brute_force.select_canonical_shapes(shapes)
    expected_links = brute_force.build_expected_links(shapes)
    assert_rows_equal(plans.best_geometry(spark, dataset), canonical_shapes)
    assert_rows_equal(
        plans.build_links(spark, dataset), expected_links, LENGTH_TOLERANCE
    )
    rejected_shapes = [
        shape
        for shape in canonical_shapes
        if shape[0] not in {link[0] for link in expected_links}
    ]
    assert_rows_equal(
        plans.rejected_links(spark, dataset).drop("reason"), rejected_shapes
    )


def test_upserted_links_match_brute_force(spark, dataset):
    data = Dataset(spark, dataset)
    existing_links = collect_sorted_rows(data.road_links)
    expected = {link[0]: (*link, "kept") for link in existing_links}
    for link in brute_force.build_expected_links(
        collect_sorted_rows(data.link_shapes), existing_links
    ):
        existing = expected.get(link[0])
        is_unchanged = existing and (existing[1], existing[4]) == (link[1], link[4])
        expected[link[0]] = (
            (*existing[:5], "unchanged")
            if is_unchanged
            else (*link, "updated" if existing else "inserted")
        )
    assert_rows_equal(
        plans.upsert_links(spark, dataset), expected.values(), LENGTH_TOLERANCE
    )


def test_vertices_and_lengths_match_brute_force(spark, dataset):
    link_rows = collect_sorted_rows(
        Dataset(spark, dataset).road_links, "link_id", "points", "distance"
    )
    expected_vertices = [
        (link_id, i, *vertex, brute_force.miles(points[: i + 1]))
        for link_id, points, _ in link_rows
        for i, vertex in enumerate(points)
    ]
    assert_rows_equal(
        plans.link_vertices(spark, dataset), expected_vertices, LENGTH_TOLERANCE
    )
    lengths = [
        (link_id, recorded, brute_force.miles(points))
        for link_id, points, recorded in link_rows
    ]
    expected_lengths = [
        (link_id, recorded, miles, recorded / miles if miles else None)
        for link_id, recorded, miles in lengths
    ]
    assert_rows_equal(
        plans.link_lengths(spark, dataset), expected_lengths, LENGTH_TOLERANCE
    )


@pytest.mark.usefixtures("either_scale")
def test_rejected_links_are_stored_with_their_reason(spark, awkward_dataset, tmp_path):
    data = Dataset(spark, awkward_dataset)
    target_path = f"{tmp_path}/links"
    rejects_path = f"{tmp_path}/rejects"
    Table(spark, target_path, LINKS_LAYOUT).replace(data.road_links)
    upsert_links(data.link_shapes, target_path, rejects_path, trim_ids=[212])
    assert dict(
        collect_sorted_rows(
            Table(spark, rejects_path, REJECTED_LINKS_LAYOUT).read(),
            "link_id",
            "reason",
        )
    ) == {
        3: "polyline_of_stored_link",
        4: "borough_too_long",
        6: "polyline_too_long",
        **dict.fromkeys([5, 9, 184], "malformed_polyline"),
        **dict.fromkeys(range(301, 360), "polyline_of_lower_id"),
    }


def test_failed_upsert_leaves_previous_table_version_readable(spark, tmp_path):
    target_path = f"{tmp_path}/links"
    rejects_path = f"{tmp_path}/rejects"
    build_links(
        create_df(schemas.SHAPES_SCHEMA, [("1", "old", "??")]),
        target_path,
        rejects_path,
    )
    updates_df = create_df(schemas.SHAPES_SCHEMA, [("1", "new", "??")])
    with stopping_before_publishing(target_path):
        upsert_links(updates_df, target_path, rejects_path)
    assert collect_sorted_column(
        Table(spark, target_path, LINKS_LAYOUT).read(), "borough"
    ) == ["Old"]

    assert collect_sorted_column(
        upsert_links(updates_df, target_path, rejects_path), "action"
    ) == ["updated"]
    assert collect_sorted_column(
        Table(spark, target_path, LINKS_LAYOUT).read(), "borough"
    ) == ["New"]


def test_link_constraint_violations_raise_integrity_error():
    with pytest.raises(
        IntegrityError, match="borough_length.*primary_key.*polyline_unique"
    ):
        require_no_violations(
            audit_links(links("North").union(links("Far Outer Ring")))
        )
