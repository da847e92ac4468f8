"""Properties of the physical plans that keep the queries efficient on large data."""

import re
from unittest import mock

import pytest
from roadflow.operators.baselines import filter_same_slot
from roadflow.plans import (
    congestion,
    congestion_sql,
    exploration,
    exploration_sql,
    forecasts,
    geometry,
    quality,
    quality_sql,
)
from roadflow.scaling.crowds import SKEW_THRESHOLD_ROWS_SETTING, build_skew_condition
from roadflow.sources.dataset import Dataset
from tests.support import assert_rows_equal, get_physical_plan, run_sql, settings


@pytest.mark.parametrize(
    "query",
    [
        congestion.congestion_report,
        congestion.network_summary_by_filter,
        congestion.congestion_by_lookback,
        forecasts.forecast_report,
        forecasts.forecast_congestion,
        geometry.decode_polylines,
        quality.integrity_audit,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_dataset, query):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop",
        get_physical_plan(query(spark, small_dataset)),
    )


@pytest.mark.parametrize(
    "query",
    [
        exploration.hourly_median,
        congestion.weekly_baseline,
        congestion.congestion_episodes,
        quality.stuck_sensor_runs,
    ],
)
def test_non_skewed_links_are_scanned_and_shuffled_once(spark, small_dataset, query):
    plan = get_physical_plan(query(spark, small_dataset))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "travel_time" not in plan


@pytest.mark.parametrize(
    ("query", "sql", "scans"),
    [
        pytest.param(
            congestion.congestion_replay,
            congestion_sql.CONGESTION_REPLAY,
            2,
            id="replay",
        ),
        pytest.param(
            quality.stuck_sensor_runs, quality_sql.STUCK_SENSOR_RUNS, 2, id="runs"
        ),
        pytest.param(
            exploration.history_pages, exploration_sql.HISTORY_PAGES, 3, id="pages"
        ),
    ],
)
def test_skewed_history_scan_count_is_bounded_across_all_jobs(
    spark, small_dataset, query, sql, scans
):
    history_df = Dataset(spark, small_dataset).speed_history
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with settings(spark, {SKEW_THRESHOLD_ROWS_SETTING: "300"}):
        assert build_skew_condition(history_df, ["link_id"])
        with mock.patch.object(
            Dataset,
            "speed_history",
            history_df.mapInArrow(count_rows_read, history_df.schema),
        ):
            assert_rows_equal(
                query(spark, small_dataset), run_sql(small_dataset, sql).fetchall()
            )
    assert rows_read.value <= scans * history_df.count()


@pytest.mark.parametrize(
    "query", [exploration.history_plot_sample, congestion.worst_links_per_borough]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dataset, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, small_dataset))
    )
