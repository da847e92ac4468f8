import os
from unittest import mock

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from roadflow.plans import geometry, loads, loads_sql
from roadflow.sources.dataset import Dataset
from tests.support import (
    assert_rows_equal,
    at,
    collect_sorted_column,
    feed,
    links,
    readings,
    collect_sorted_rows,
    run_sql,
)

EXPORT_CSV = """\
ID,SPEED,TRAVEL_TIME,STATUS,DATA_AS_OF
1,20,60,0,02/16/2022 01:05:00 PM
1,20,60,0,02/16/2022 01:05:00 PM
9,20,60,0,02/16/2022 01:05:00 PM
9,20,60,0,02/16/2022 01:05:00 PM
"""


@pytest.fixture
def retried_writes():
    """Write every task's rows to the database twice to simulate a task retry after a successful commit."""
    original_save = DataFrameWriter.save
    with mock.patch.object(
        DataFrameWriter,
        "save",
        lambda writer: original_save(writer) or original_save(writer),
    ):
        yield


def test_history_load_reports_outcome_for_every_valid_record(spark, dataset):
    known_link_ids = set(
        collect_sorted_column(Dataset(spark, dataset).road_links, "link_id")
    )
    expected = [
        (source, "stored" if reading[0] in known_link_ids else "unknown_link", *reading)
        for source, sql in (
            ("export", loads_sql.BACKFILLED_READINGS),
            ("feed", loads_sql.CLEAN_FEED),
        )
        for reading in run_sql(dataset, sql).fetchall()
    ]
    outcomes_df = loads.database_history_load(spark, dataset)
    assert outcomes_df.dtypes[2:] == readings().dtypes
    assert_rows_equal(outcomes_df.drop("id_measurement"), expected)
    ids, sources = zip(
        *collect_sorted_rows(
            outcomes_df.filter("outcome = 'stored'"), "id_measurement", "source"
        ),
        strict=True
    )
    assert (ids[0] > 0, len(set(ids)), list(sources)) == (
        True,
        len(ids),
        sorted(sources),
    )
    assert set(
        collect_sorted_column(
            outcomes_df.filter("outcome <> 'stored'"), "id_measurement"
        )
    ) == {None}


def test_database_link_sync_matches_link_table_upsert(spark, dataset):
    synced_df = loads.database_link_sync(spark, dataset)
    expected_df = geometry.upsert_links(spark, dataset).drop("action")
    assert synced_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(synced_df) == collect_sorted_rows(expected_df)
