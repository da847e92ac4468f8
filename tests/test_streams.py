import json
import os
from dataclasses import replace
from pathlib import Path

import pytest
from roadflow.jobs.links import LINKS_LAYOUT
from roadflow.jobs.rollups import HOURLY
from roadflow.plans import loads_sql, streams, streams_sql
from roadflow.sources.table import Table
from tests.support import (
    assert_rows_equal,
    at,
    collect_sorted_column,
    feed,
    links,
    readings,
    make_feed_record,
    run_sql,
)


def make_reading(link_id, speed, time, **kwargs):
    return make_feed_record(link_id, speed, f"2022-02-17 {time}", **kwargs)


def baseline_speeds():
    return readings(
        *((1, speed, "2022-02-10 08:15") for speed in (10.0, 20.0, 30.0, 40.0))
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(streams.stream_history_append, loads_sql.CLEAN_FEED, id="history"),
        pytest.param(
            streams.stream_live_snapshot,
            streams_sql.NEWEST_SNAPSHOT_READINGS,
            id="live",
        ),
    ],
)
def test_streamed_readings_match_sql_with_sequential_ids_from_one(
    spark, dataset, query, sql
):
    stored_df = query(spark, dataset)
    expected = run_sql(dataset, sql).fetchall()
    assert_rows_equal(stored_df.drop("id_measurement"), expected)
    assert collect_sorted_column(stored_df, "id_measurement") == list(
        range(1, len(expected) + 1)
    )
