"""Tests that table maintenance jobs avoid redundant scans of large inputs."""

from datetime import date
from unittest import mock

import pytest

from roadflow import schemas
from roadflow.plans import loads
from tests.support import (
    at,
    with_read_counter,
    feed,
    create_df,
    links,
    readings,
    make_feed_record,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")

EIGHT_AM = at("2022-02-17 08:00")


def run_hourly_median_refresh(spark, history_df, feed_df):
    mock_dataset = mock.Mock(
        speed_history=history_df,
        feed_records=feed_df,
        road_links=links("North", "South"),
    )
    with mock.patch.object(loads, "Dataset", return_value=mock_dataset):
        return collect_sorted_rows(loads.refresh_hourly_medians(spark, "unused"))


@pytest.mark.usefixtures("at_scale")
def test_refresh_scans_history_once_after_hourly_table_is_built(spark):
    def build_and_reset_counter(*args):
        original_build(*args)
        rows_read.value = 0

    original_build = loads.rollups.build_hourly_medians
    history_df, rows_read = with_read_counter(
        readings(*[(1, 10.0, "2022-02-17 08:00")] * 3, (1, 9.0, "2022-02-16 08:00"))
    )
    with mock.patch.object(
        loads.rollups, "build_hourly_medians", build_and_reset_counter
    ):
        assert run_hourly_median_refresh(
            spark, history_df, feed(make_feed_record(1, 30, "2022-02-17 08:30"))
        ) == [(1, EIGHT_AM, 1, 4, 10.0, 10.0)]
    assert rows_read.value == 4


@pytest.mark.usefixtures("either_scale")
def test_refresh_counts_duplicates_and_skips_null_links_and_existing_readings(spark):
    history_df = create_df(
        schemas.NUMBERED_READING_SCHEMA,
        [(1, 1, 10.0, 60, EIGHT_AM)] * 40 + [(2, None, 99.0, None, EIGHT_AM)],
    )
    existing_record = make_feed_record(1, 77, "2022-02-17 08:00")
    late_record = make_feed_record(1, 30, "2022-02-17 08:30")
    feed_df = feed(
        existing_record,
        *[late_record] * 40,
        make_feed_record(2, 5, "2022-02-17 08:00"),
        (None, *late_record[1:])
    )
    assert run_hourly_median_refresh(spark, history_df, feed_df) == [
        (1, EIGHT_AM, 40, 80, 10.0, 20.0),
        (2, EIGHT_AM, 1, 1, None, 5.0),
    ]


@pytest.mark.parametrize("records", [[], [make_feed_record(1, 77, "2022-02-17 08:00")]])
def test_refresh_without_new_readings_returns_no_rows(spark, records):
    assert (
        run_hourly_median_refresh(
            spark, readings((1, 10.0, "2022-02-17 08:00")), feed(*records)
        )
        == []
    )
