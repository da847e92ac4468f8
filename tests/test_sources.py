import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from roadflow.sources import scratch
from roadflow.sources.folders import Location
from roadflow.sources.table import (
    Layout,
    NotATableError,
    SideOutput,
    IdempotencyKey,
    Table,
    read_side_table,
    read_table_or_parquet,
)
from tests.support import (
    at,
    collect_sorted_column,
    create_df,
    collect_sorted_rows,
    stopping_before_publishing,
)

EVENT_SCHEMA = "name string, time timestamp_ntz"


def create_events_df(*rows):
    return create_df(EVENT_SCHEMA, [(name, at(time)) for name, time in rows])


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(
        spark, f"{tmp_path}/my table, v2", Layout.by_day(EVENT_SCHEMA, "time")
    )


def test_new_table_is_empty_with_expected_columns(open_table):
    assert open_table().read().columns == ["name", "time", "day"]
    assert open_table().read().isEmpty()


def test_append_commits_rows_and_metadata_once_per_idempotency_key(open_table):
    for key in (
        IdempotencyKey("a", 0),
        IdempotencyKey("a", 0),
        IdempotencyKey("a", 1),
        IdempotencyKey("b", 0),
        IdempotencyKey("a", 0),
    ):
        open_table().append(
            create_events_df((f"{key.writer}{key.number}", "2022-02-17")),
            key,
            last=key.writer,
        )
    assert collect_sorted_column(open_table().read(), "name") == ["a0", "a1", "b0"]
    assert open_table().note("last") == "b"


def test_upsert_rewrites_only_affected_partitions(open_table):
    table = open_table()
    table.append(
        create_events_df(
            ("other day", "2022-02-16 08:00"),
            ("old", "2022-02-17 08:00"),
            ("same day", "2022-02-17"),
        )
    )
    unaffected_files = table.read([date(2022, 2, 16)]).inputFiles()

    table.upsert(create_events_df(("new", "2022-02-17 08:00")), ["time"])
    assert collect_sorted_column(table.read(), "name") == [
        "new",
        "other day",
        "same day",
    ]
    assert table.read([date(2022, 2, 16)]).inputFiles() == unaffected_files


def test_expired_partitions_are_archived_for_retention_job(open_table):
    table = open_table()
    table.append(
        create_events_df(("old", "2022-02-16 23:59"), ("recent", "2022-02-17"))
    )
    table.forget_before(at("2022-02-17"))
    assert collect_sorted_column(table.read(), "name") == ["recent"]
    assert [
        file.parent.name for file in Path(table.path, "_replaced").rglob("*.parquet")
    ] == ["day=2022-02-16"]


def test_table_is_plain_parquet_with_constant_size_metadata(spark, open_table):
    table, metadata_sizes = open_table(), set()
    for batch_id in range(3):
        table.append(
            create_events_df(
                (f"a{batch_id}", "2022-02-16"), (f"b{batch_id}", "2022-02-17")
            ),
            IdempotencyKey("stream", batch_id),
        )
        metadata_sizes.add(Path(table.path, "_notes.json").stat().st_size)
    table.replace_periods(create_events_df(("c", "2022-02-17")), [date(2022, 2, 17)])
    assert collect_sorted_rows(spark.read.parquet(table.path)) == collect_sorted_rows(
        table.read()
    )
    assert (collect_sorted_column(table.read(), "name"), len(metadata_sizes)) == (
        ["a0", "a1", "a2", "c"],
        1,
    )


@pytest.mark.parametrize("renames", range(1, 11))
def test_interrupted_partition_swap_is_completed_by_next_writer(
    spark, open_table, renames
):
    def overwrite_partitions(*rows, step):
        side_output = SideOutput(
            "copy", create_events_df(*rows).coalesce(1), replace=True
        )
        open_table().replace_periods(
            create_events_df(*rows),
            [date(2022, 2, 15), date(2022, 2, 16)],
            IdempotencyKey("job", step),
            [side_output],
        )

    overwrite_partitions(
        ("gone", "2022-02-15"), ("old", "2022-02-16"), ("kept", "2022-02-17"), step=0
    )
    new_rows = ("new", "2022-02-16"), ("added", "2022-02-17")
    with stopping_before_publishing(open_table().path, after_renames=renames - 1):
        overwrite_partitions(*new_rows, step=1)
    overwrite_partitions(*new_rows, step=1)
    assert collect_sorted_column(open_table().read(), "name") == [
        "added",
        "kept",
        "new",
    ]
    assert collect_sorted_column(
        read_side_table(spark, open_table().path, "copy", EVENT_SCHEMA), "name"
    ) == ["added", "new"]


def test_uncommitted_rows_are_never_visible(open_table, tmp_path):
    with stopping_before_publishing(str(tmp_path)):
        open_table().append(create_events_df(("lost", "2022-02-17")))
    open_table().append(create_events_df(("kept", "2022-02-17")))
    assert collect_sorted_column(open_table().read(), "name") == ["kept"]


def test_concurrent_write_conflict_raises_instead_of_losing_rows(open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(create_events_df(("first", "2022-02-17")))
    with pytest.raises(FileExistsError):
        second_writer.append(create_events_df(("second", "2022-02-17")))


def test_plain_parquet_is_not_mistaken_for_an_empty_table(spark, tmp_path):
    create_events_df(("plain", "2022-02-17")).write.parquet(f"{tmp_path}/plain")
    assert collect_sorted_column(
        read_table_or_parquet(spark, f"{tmp_path}/plain", Layout(EVENT_SCHEMA)), "name"
    ) == ["plain"]
    with pytest.raises(NotATableError):
        Table(spark, f"{tmp_path}/plain", Layout(EVENT_SCHEMA))


def test_listing_skips_hidden_files(spark, tmp_path):
    for name in "b, c", "a", "_SUCCESS", ".hidden":
        (tmp_path / name).touch()
    assert Location(spark, str(tmp_path)).names() == ["a", "b, c"]
    assert Location(spark, f"{tmp_path}/missing").names() == []


def test_scratch_uses_shared_folder_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope():
        scoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
    assert (unscoped_file.exists(), scoped_file.exists()) == (True, False)
    assert unscoped_file.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
