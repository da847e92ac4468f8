import gzip
import json
import os
from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from roadflow import schemas
from roadflow.jobs import bootstrap, polling, rollups
from roadflow.operators.feed import get_feed_page
from roadflow.operators.hourly import hourly_median
from roadflow.plans import geometry, loads, loads_sql
from roadflow.sources.dataset import Dataset
from roadflow.sources.table import Table
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    collect_sorted_column,
    feed,
    links,
    make_feed_record,
    collect_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("spark")

EXPORT_CSV = """\
ID,SPEED,TRAVEL_TIME,STATUS,DATA_AS_OF,BOROUGH,ENCODED_POLY_LINE
1,20,60,0,02/16/2022 01:05:00 PM,north,??
1,20,60,0,02/16/2022 01:05:00 PM,north,??
2,30,60,-101,02/16/2022 01:05:00 PM,south,?A
3,40,60,0,02/16/2022 01:05:00 PM,south,_
"""


@pytest.fixture
def export_file(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT_CSV)
    return str(path)


def feed_around_watermark():
    times = ("07:59", "08:00", "08:01", "08:01", "08:02")
    records = [
        make_feed_record(1, 20 + index, f"2022-02-17 {time}")
        for index, time in enumerate(times)
    ]
    return feed(
        *records,
        make_feed_record(1, 50, "2022-02-17 08:03", status="1"),
        make_feed_record(2, 60, "2022-02-17 08:03"),
    )


def list_landed_files(landing_dir):
    return sorted(landing_dir.rglob("part-*.json"))


def test_backfill_stores_valid_readings_with_sequential_ids(spark, dataset):
    stored_df = loads.backfill_history(spark, dataset)
    expected = run_sql(dataset, loads_sql.BACKFILLED_READINGS).fetchall()
    assert_rows_equal(stored_df.drop("id_measurement"), expected)
    assert collect_sorted_column(stored_df, "id_measurement") == list(
        range(1, len(expected) + 1)
    )


def test_cold_start_matches_brute_force(spark, dataset):
    times_by_link = defaultdict(list)
    for link_id, *_, time in run_sql(dataset, loads_sql.BACKFILLED_READINGS).fetchall():
        times_by_link[link_id].append(time)
    geometry_rows = collect_sorted_rows(
        Dataset(spark, dataset).speed_export, "id", "borough", "encoded_poly_line"
    )
    expected = [
        (
            link_id,
            borough,
            miles,
            len(times_by_link[link_id]),
            min(times_by_link[link_id], default=None),
            max(times_by_link[link_id], default=None),
        )
        for link_id, borough, _, miles, _ in brute_force.build_expected_links(
            geometry_rows
        )
    ]
    assert_rows_equal(
        loads.cold_start_from_export(spark, dataset), expected, tolerance=1e-7
    )


def test_quarantine_stores_rejected_records_unchanged(spark, awkward_dataset, tmp_path):
    export_df = Dataset(spark, awkward_dataset).speed_export
    outcome_counts_df = bootstrap.quarantine_export(export_df, str(tmp_path))
    rejected_df = Table(spark, str(tmp_path), bootstrap.QUARANTINE_LAYOUT).read()
    assert (
        rejected_df.count()
        == sum(
            collect_sorted_column(outcome_counts_df.filter("outcome <> 'loaded'"), "n")
        )
        > 0
    )
    assert rejected_df.select(*schemas.EXPORT_FIELDS).exceptAll(export_df).isEmpty()


def test_catch_up_matches_sql_and_continues_from_max_stored_id(spark, dataset):
    appended_df = loads.catch_up_history(spark, dataset)
    expected = run_sql(dataset, loads_sql.CAUGHT_UP_READINGS).fetchall()
    first_id = (
        max(
            collect_sorted_column(
                Dataset(spark, dataset).speed_history, "id_measurement"
            )
        )
        + 1
    )
    assert_rows_equal(appended_df.drop("id_measurement"), expected)
    assert collect_sorted_column(appended_df, "id_measurement") == list(
        range(first_id, first_id + len(expected))
    )


def test_maintain_store_matches_link_upsert_and_sql_reading_stats(spark, dataset):
    stats_by_link = {
        link_id: stats
        for link_id, *stats in run_sql(
            dataset, loads_sql.MAINTAINED_READINGS
        ).fetchall()
    }
    upserted_links = collect_sorted_rows(
        geometry.upsert_links(spark, dataset),
        "link_id",
        "action",
        "borough",
        "distance",
    )
    expected = [
        (*link, *stats_by_link.get(link[0], [0, 0, 0, 0, 0, None, None]))
        for link in upserted_links
    ]
    assert_rows_equal(loads.maintain_store(spark, dataset), expected)


def test_each_distinct_poll_lands_one_file_unless_response_is_empty(tmp_path):
    polling.land_live_snapshot(
        feed_around_watermark(), at("2022-02-17 07:00"), str(tmp_path)
    )
    assert not list(tmp_path.iterdir())

    report_df = polling.land_live_snapshot(
        feed_around_watermark(), at("2022-02-17 08:02"), str(tmp_path), limit=2
    )
    assert collect_sorted_rows(report_df, "n_records", "n_left_out") == [(5, 3)]
    (first_file,) = list_landed_files(tmp_path)
    assert [
        json.loads(line)["speed"] for line in first_file.read_text().splitlines()
    ] == ["24", "22"]

    for poll_time in "08:02", "08:03":
        polling.land_live_snapshot(
            feed_around_watermark(), at(f"2022-02-17 {poll_time}"), str(tmp_path)
        )
    assert len(list_landed_files(tmp_path)) == 2
    assert first_file.exists()


def test_pagination_returns_all_records_when_duplicates_span_pages():
    feed_df = feed(
        *[make_feed_record(1, 10, "2022-02-17 08:00")] * 3,
        make_feed_record(0, 20, "2022-02-17 09:01"),
    )
    assert collect_sorted_rows(get_feed_page(feed_df, 1, 3), "position", "speed") == [
        (4, "20")
    ]
    pages = [
        collect_sorted_rows(get_feed_page(feed_df, 2, offset), "position", "speed")
        for offset in (0, 2, 4)
    ]
    assert pages == [[(1, "10"), (2, "10")], [(3, "10"), (4, "20")], []]
