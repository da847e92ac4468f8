from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import desc

from roadflow.jobs.models import CLUSTER_PROFILES_LAYOUT, cluster_links
from roadflow.operators import exploration, outliers
from roadflow.operators.clustering import cluster_profiles, compute_workday_profiles
from roadflow.operators.hourly import hourly_median
from roadflow.operators.selection import filter_calendar
from roadflow.plans import exploration as plans
from roadflow.plans.exploration_sql import EXPLORED_READINGS, WORKDAY_PROFILES
from roadflow.scaling.crowds import SKEW_THRESHOLD_ROWS_SETTING
from roadflow.sources.dataset import Dataset
from roadflow.sources.table import Table
from tests.brute_force import trim_outliers_iteratively
from tests.support import (
    assert_rows_equal,
    at,
    collect_sorted_column,
    readings,
    collect_sorted_rows,
    run_sql,
    settings,
)

pytestmark = pytest.mark.usefixtures("spark")

SINCE = date(2021, 1, 1)
NOW = at("2022-02-17 08:30")
SPEEDS = [5.0, 20.0, 20.0, 22.0, 25.0, 28.0, 30.0, 30.0, 45.0]


def history():
    varying_speed_rows = [
        (1, speed, f"2022-01-10 {15 + i}:30") for i, speed in enumerate(SPEEDS)
    ]
    return readings(*varying_speed_rows, *[(2, 7.0, "2022-01-10 08:00")] * 3)


def test_iqr_fences_use_interpolated_quartiles():
    counts_df = outliers.speed_counts(
        readings(*((1, speed, "2022-01-10") for speed in (10.0, 20.0, 30.0, 40.0)))
    )
    assert collect_sorted_rows(outliers.iqr_fences(counts_df)) == [
        (1, 4, 17.5, 32.5, -5.0, 55.0)
    ]


def test_explore_history_drops_speeds_on_fences_and_links_with_zero_iqr():
    inliers_df = exploration.explore_history(history(), SINCE, NOW)
    assert collect_sorted_rows(inliers_df, "link_id", "speed") == [
        (1, speed) for speed in SPEEDS[1:-1]
    ]
    assert collect_sorted_rows(exploration.compute_speed_histogram(inliers_df)) == [
        (1, 20.0, 3),
        (1, 25.0, 2),
        (1, 30.0, 2),
    ]
    assert collect_sorted_rows(
        exploration.compute_speed_histogram(inliers_df, 12.5)
    ) == [(1, 12.5, 3), (1, 25.0, 4)]


def test_calendar_filters_do_not_affect_iqr_fences():
    assert collect_sorted_column(
        exploration.explore_history(history(), SINCE, NOW, [1, 404], hour=16), "speed"
    ) == [20.0]


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ({}, [1, 2, 3, 4]),
        ({"hour": 23}, [1, 3]),
        ({"month": "March"}, [1, 4]),
        ({"year": 2022}, [2, 3, 4]),
        ({"year": 2022, "month": "February", "hour": 0}, [2]),
        ({"year": 2022, "month": "March"}, []),
    ],
)
def test_calendar_filters_combine_and_future_month_returns_no_rows(filters, ids):
    times = (
        "2021-03-01 23:30",
        "2022-02-01 00:00",
        "2022-02-28 23:59",
        "2022-03-01 12:00",
    )
    readings_df = readings(*((1, 9.0, time) for time in times))
    assert (
        collect_sorted_column(
            filter_calendar(readings_df, NOW, **filters), "id_measurement"
        )
        == ids
    )


@pytest.mark.parametrize("filters", [{"month": "Feb"}, {"hour": 24}])
def test_invalid_calendar_filters_are_rejected(filters):
    with pytest.raises(ValueError, match="must be"):
        filter_calendar(history(), NOW, **filters)


def test_hourly_median_omits_hours_without_readings():
    readings_df = readings(
        (1, 10.0, "2022-01-10 08:00"),
        (1, 20.0, "2022-01-10 08:59:59"),
        (1, 40.0, "2022-01-10 10:00"),
    )
    assert collect_sorted_rows(hourly_median(readings_df)) == [
        (1, at("2022-01-10 08:00"), 2, 15.0),
        (1, at("2022-01-10 10:00"), 1, 40.0),
    ]


def compute_expected_trim_stats(speeds_by_link):
    for link_id, speeds in speeds_by_link:
        n_rounds, inliers = trim_outliers_iteratively(speeds)
        yield link_id, len(speeds), n_rounds, len(inliers), min(
            inliers, default=None
        ), max(inliers, default=None)


def test_iterative_outlier_removal_matches_brute_force(spark, dataset):
    speeds_by_link = run_sql(
        dataset, f"SELECT link_id, list(speed) FROM ({EXPLORED_READINGS}) GROUP BY 1"
    ).fetchall()
    assert_rows_equal(
        plans.repeated_outlier_removal(spark, dataset),
        compute_expected_trim_stats(speeds_by_link),
    )


@pytest.mark.usefixtures("at_scale")
def test_iterative_outlier_removal_on_skewed_links_matches_brute_force():
    uniform_speeds = [30 + i / 10 for i in range(40)]
    speeds_by_link = {
        1: [*uniform_speeds, 36.1, 36.3, 50.0, 90.0],
        2: uniform_speeds,
        3: uniform_speeds + [31.0] * 200,
        4: SPEEDS,
    }
    readings_df = readings(
        *(
            (link_id, speed, "2022-01-10")
            for link_id, speeds in speeds_by_link.items()
            for speed in speeds
        )
    )
    assert_rows_equal(
        outliers.remove_outliers_iteratively(readings_df),
        compute_expected_trim_stats(speeds_by_link.items()),
    )


def test_plot_sample_is_representative_and_independent_of_row_order(spark, dataset):
    readings_df = plans.explored_readings(spark, dataset).drop("travel_time")
    sample = collect_sorted_rows(plans.history_plot_sample(spark, dataset))
    population = collect_sorted_rows(readings_df)
    assert sample == collect_sorted_rows(
        exploration.sample_for_plot(
            readings_df.repartition(5).sortWithinPartitions(desc("speed"))
        )
    )
    assert len(set(sample)) == len(sample)
    assert set(sample) <= set(population)
    for link_id in {row[1] for row in population}:
        for col_index in 2, 3:
            sample_values, all_values = (
                sorted(row[col_index] for row in rows if row[1] == link_id)
                for rows in (sample, population)
            )
            ecdfs = [
                np.searchsorted(values, all_values, "right") / len(values)
                for values in (sample_values, all_values)
            ]
            assert len(sample_values) == min(500, len(all_values))
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.15


def test_workday_profiles_match_sql(spark, dataset):
    assert_rows_equal(
        compute_workday_profiles(Dataset(spark, dataset).speed_history),
        run_sql(dataset, WORKDAY_PROFILES).fetchall(),
    )


def test_clusters_are_compact_deterministic_and_stored_with_centroids(
    spark, medium_dataset, tmp_path
):
    clustered_df = cluster_links(
        Dataset(spark, medium_dataset).speed_history, str(tmp_path)
    )
    _, profiles, labels = map(
        np.array, zip(*collect_sorted_rows(clustered_df), strict=True)
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )
    stored_df = Table(spark, str(tmp_path), CLUSTER_PROFILES_LAYOUT).read()
    assert_rows_equal(
        stored_df,
        [
            (label, (labels == label).sum(), list(centroids[label]))
            for label in range(4)
        ],
    )
    assert collect_sorted_rows(
        cluster_profiles(clustered_df.drop("cluster_id").repartition(3))
    ) == collect_sorted_rows(clustered_df)


def test_clustering_handles_fewer_links_than_clusters():
    single_link_df = readings(
        *((1, 30.0 + hour, f"2022-01-10 {hour:02}:00") for hour in range(24))
    )
    assert collect_sorted_column(
        cluster_profiles(compute_workday_profiles(single_link_df)), "cluster_id"
    ) == [0]
    assert cluster_profiles(compute_workday_profiles(history())).isEmpty()


@pytest.mark.parametrize("crowded_rows", ["5", "1000"])
def test_iqr_fence_rounding_tie_is_consistent_across_skew_thresholds(
    spark, crowded_rows
):
    readings_df = readings(
        *(
            (1, speed, "2022-01-10")
            for speed in (
                18.0,
                19.0,
                20.0,
                22.0,
                25.0,
                28.0,
                30.000007,
                31.0,
                45.000017,
            )
        )
    )
    with settings(spark, {SKEW_THRESHOLD_ROWS_SETTING: crowded_rows}):
        assert collect_sorted_rows(
            outliers.remove_outliers_iteratively(readings_df), "n_rounds", "n_kept"
        ) == [(0, 9)]
    assert collect_sorted_column(
        outliers.build_fence_report(readings_df), "n_outliers"
    ) == [0]
