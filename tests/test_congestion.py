import pytest
from roadflow.operators import baselines, replay
from roadflow.sources.scratch import materialize
from tests.support import (
    at,
    collect_sorted_column,
    links,
    readings,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")

THURSDAY = at("2022-02-17 08:30")
BASELINE_SPEEDS = {
    "2022-02-03 08:00": 10.0,
    "2022-02-03 08:59": 20.0,
    "2022-02-10 08:10": 30.0,
    "2022-02-10 08:20": 40.0,
}
OTHER_SLOTS = (
    "2022-02-09 08:10",
    "2022-02-10 09:00",
    "2022-01-27 08:10",
    "2022-02-17 08:31",
)
LIVE_SPEEDS = {
    1: [5.0, 9.0],
    2: [10.0],
    3: [5.0, 30.0, 60.0],
    4: [31.0, 35.0],
    5: [20.0],
    77: [20.0],
}


def history():
    speeds_by_time = BASELINE_SPEEDS | dict.fromkeys(OTHER_SLOTS, 99.0)
    return readings(
        *(
            (link_id, speed, time)
            for link_id in (1, 2, 3, 4)
            for time, speed in speeds_by_time.items()
        )
    )


def network():
    return links("North", "North", "South", "South", "South", "West")


def test_baseline_uses_only_observed_speeds_from_same_weekday_and_hour():
    baseline_df = baselines.compute_speed_baseline(
        baselines.filter_same_slot(history(), THURSDAY)
    )
    assert collect_sorted_rows(baseline_df) == [
        (link_id, 4, 25.0, 10.0, 20.0, 30.0) for link_id in (1, 2, 3, 4)
    ]


def test_baseline_includes_only_weeks_within_lookback_window():
    baselines_df = baselines.compute_baselines_by_lookback(
        history(), THURSDAY, [7, 14, 21]
    ).filter("link_id = 1")
    assert collect_sorted_rows(baselines_df, "days_ago", "n") == [
        (7, 2),
        (14, 4),
        (21, 5),
    ]


def test_lookback_window_start_is_exclusive():
    readings_df = readings(
        (1, 10.0, "2022-02-10 00:00"), (1, 20.0, "2022-02-10 00:00:01")
    )
    assert collect_sorted_column(
        baselines.filter_same_slot(readings_df, at("2022-02-17 00:30"), 7), "speed"
    ) == [20.0]


def test_replay_assigns_reading_on_hour_boundary_to_current_and_next_hour():
    replay_df = replay.congestion_replay(
        readings((1, 10.0, "2022-02-17 08:00"), (2, 10.0, "2022-02-17 08:00:01"))
    )
    assert [
        (link_id, ds.hour)
        for link_id, ds in collect_sorted_rows(replay_df, "link_id", "ds")
    ] == [(1, 8), (1, 9), (2, 9), (2, 10)]


def test_unclassified_hour_ends_congestion_episode():
    baseline_rows = [(1, 30.0, f"2022-02-10 {hour}:30") for hour in (10, 11, 13)]
    slow_rows = [(1, 5.0, f"2022-02-17 {hour}:00") for hour in (10, 11, 12, 13)]
    assert collect_sorted_rows(
        replay.find_congestion_episodes(
            replay.congestion_replay(readings(*baseline_rows, *slow_rows))
        )
    ) == [
        (1, at("2022-02-17 10:00"), at("2022-02-17 11:00"), 2, 5.0),
        (1, at("2022-02-17 13:00"), at("2022-02-17 13:00"), 1, 5.0),
    ]
