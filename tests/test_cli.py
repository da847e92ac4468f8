"""End-to-end CLI tests, from the initial load through to reporting."""

import json
import shlex

import pytest

from roadflow.cli import build_parser, run
from roadflow.commands import STREAMS
from roadflow.plans import congestion_sql, exploration_sql, forecasts_sql
from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def roadflow(spark, awkward_dataset, tmp_path):
    """Return a CLI runner that substitutes {data} (dataset), {root} (temp directory) and {now} (report time)."""
    placeholders = {
        "data": awkward_dataset,
        "root": tmp_path,
        "now": "2022-02-17T08:30",
    }

    def run_command(command):
        argv = [arg.format(**placeholders) for arg in shlex.split(command)]
        return run(spark, build_parser().parse_args(argv))

    return run_command


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        pytest.param(
            "congestion --history {data}/speed_history.parquet --live {data}/live_readings.parquet"
            " --links {data}/road_links.parquet --at {now} --view map",
            congestion_sql.TRAFFIC_MAP_LAYER,
            id="map",
        ),
        pytest.param(
            "explore --history {data}/speed_history.parquet --at {now} --bin-width 5",
            exploration_sql.SPEED_HISTOGRAM,
            id="histogram",
        ),
        pytest.param(
            "query --name event_hours --data {data}",
            forecasts_sql.EVENT_HOURS,
            id="ready-made",
        ),
    ],
)
def test_reports_read_plain_parquet_and_write_output(
    spark, awkward_dataset, tmp_path, roadflow, command, sql
):
    roadflow(command + " --output {root}/report")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report"),
        run_sql(awkward_dataset, sql).fetchall(),
    )


def test_readings_round_trip_through_database(awkward_dataset, tmp_path, roadflow):
    # Dummy credentials; the in-memory database accepts any user and password.
    connection = {
        "url": "jdbc:derby:memory:cli;create=true",
        "user": "analyst",
        "password": "not-a-secret",
    }
    (tmp_path / "connection.json").write_text(json.dumps(connection))
    db_args = "--connection {root}/connection.json"
    table_args = "--live {data}/live_readings.parquet --links {data}/road_links.parquet"
    published_df = roadflow(f"publish-live {table_args} {db_args}")
    assert_rows_equal(
        published_df, run_sql(awkward_dataset, congestion_sql.ENRICH_LIVE).fetchall()
    )

    for since in "2022-02-17", "2021-01-01":
        roadflow(
            f"publish-history --history {{data}}/live_readings.parquet --since {since} {db_args}"
        )
    imported_df = roadflow(
        f"import-history --source 'SELECT * FROM speed_history' --history {{root}}/history {db_args}"
    )
    assert collect_sorted_rows(imported_df.drop("day")) == collect_sorted_rows(
        published_df.drop("borough")
    )


def test_history_stream_writes_to_configured_database(tmp_path, roadflow):
    (tmp_path / "connection.json").write_text(
        json.dumps({"url": "jdbc:derby:memory:streamed;create=true"})
    )
    db_args = "--connection {root}/connection.json"
    link_args = "--links {data}/road_links.parquet"
    roadflow(f"publish-links {link_args} {db_args}")
    roadflow(
        "land-snapshot --feed {data}/feed_records.parquet --at {now} --folder {root}/feed"
    )
    roadflow(
        f"stream --job history --folder {{root}}/feed --checkpoint {{root}}/progress --once {db_args}"
    )
    assert roadflow(
        f"import-history --source 'SELECT * FROM speed_history' --history {{root}}/copy {db_args}"
    ).count()


def test_commands_support_database_only_storage(tmp_path, roadflow):
    (tmp_path / "connection.json").write_text(
        json.dumps({"url": "jdbc:derby:memory:only;create=true"})
    )
    db_args = "--connection {root}/connection.json"
    feed_args = "--feed {data}/feed_records.parquet"
    table_args = (
        "--history {data}/speed_history.parquet --live {data}/live_readings.parquet"
    )
    table_args += " --links {data}/road_links.parquet"
    roadflow(f"set-up-database {table_args} {db_args}")
    stored_link_ids = collect_sorted_column(
        roadflow(f"publish-links {db_args}"), "link_id"
    )
    expected = [
        row
        for row in collect_sorted_rows(
            roadflow(f"congestion {table_args} --at {{now}}")
        )
        if row[0] in stored_link_ids
    ]
    assert_rows_equal(roadflow(f"congestion {db_args} --at {{now}}"), expected)

    assert not roadflow(
        f"land-catch-up {feed_args} {db_args} --folder {{root}}/feed --cap 1"
    ).isEmpty()
    assert [
        roadflow(f"catch-up {feed_args} {db_args}").isEmpty() for _ in range(2)
    ] == [False, True]
    with pytest.raises(
        ValueError, match="either --connection or all of --links, --history"
    ):
        roadflow(f"catch-up {feed_args} --links {{root}}/links")


def test_report_rejects_existing_output_directory(roadflow):
    with pytest.raises(FileExistsError):
        roadflow("query --name event_hours --data {data} --output {root}")


def test_single_page_matches_full_pagination(awkward_dataset, roadflow):
    expected = run_sql(
        awkward_dataset, f"FROM ({exploration_sql.HISTORY_PAGES}) WHERE page = 2"
    ).fetchall()
    assert expected
    assert_rows_equal(
        roadflow("explore --history {data}/speed_history.parquet --at {now} --page 2"),
        expected,
    )


def test_import_does_not_overwrite_existing_history(roadflow):
    command = (
        "import-history --source {data}/live_readings.parquet --history {root}/history"
    )
    assert not roadflow(command).isEmpty()
    with pytest.raises(FileExistsError):
        roadflow(command)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_starts_without_input_files(roadflow, job):
    roadflow(
        f"stream --job {job} --once"
        " --folder {root}/landing --target {root}/target --checkpoint {root}/checkpoint"
        " --history {data}/speed_history.parquet --links {data}/road_links.parquet"
    )


def test_stream_reports_missing_required_option(roadflow):
    with pytest.raises(ValueError, match="needs --links"):
        roadflow(
            "stream --job borough-windows --folder {root} --target {root}/target --checkpoint {root}/checkpoint"
        )
