"""Helpers for building test DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from itertools import count
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow import schemas
from roadflow.sources.folders import Location

at = datetime.fromisoformat


def create_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so downstream jobs do not need a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def readings(*rows: tuple[int, float, str]) -> DataFrame:
    """Create stored readings from (link, speed, time) tuples, with IDs from 1 and a travel time of 60."""
    rows_with_ids = [
        (row_id, link_id, speed, 60, at(time))
        for row_id, (link_id, speed, time) in enumerate(rows, 1)
    ]
    return create_df(schemas.NUMBERED_READING_SCHEMA, rows_with_ids)


def links(*boroughs: str) -> DataFrame:
    """Create a one-mile link for each given borough, with IDs from 1."""
    return create_df(
        schemas.LINK_SCHEMA,
        [
            (link, name, [], 1.0, f"shape{link}")
            for link, name in enumerate(boroughs, 1)
        ],
    )


def make_feed_record(
    link_id: Any,
    speed: Any,
    time: str,
    status: str = "0",
    published_at: str | None = None,
) -> tuple:
    """Build a feed record with a travel time of 60. The publish time defaults to the measurement time."""
    return str(link_id), str(speed), "60", status, at(time), at(published_at or time)


def feed(*records: tuple) -> DataFrame:
    return create_df(schemas.FEED_SCHEMA, records)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of plain tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order and within a float tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def run_sql(dataset: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the tables in a dataset directory."""
    return _get_duckdb_connection(dataset).sql(sql)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented each time a job reads a row."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before_publishing(table: str, after_renames: int = 0) -> Iterator[None]:
    """Inject a failure after the enclosed job writes a table's rows but before it has committed them all."""
    original_rename = Location.rename
    rename_counter = count()

    def rename_or_fail(source: Location, target: Location) -> None:
        if target.path.startswith(table) and next(rename_counter) >= after_renames:
            raise OSError("this stop is staged by the test")
        original_rename(source, target)

    with mock.patch.object(Location, "rename", rename_or_fail), pytest.raises(
        Exception, match="staged by the test"
    ):
        yield


@contextmanager
def after_each_rename(look: Callable[[], Any]) -> Iterator[list]:
    """Record the result of `look` after each rename, capturing every state a crash or reader could expose."""
    original_rename, snapshots = Location.rename, []

    def rename_and_snapshot(source: Location, target: Location) -> None:
        original_rename(source, target)
        snapshots.append(look())

    with mock.patch.object(Location, "rename", rename_and_snapshot):
        yield snapshots


def list_paths_recursively(directory: str | Path) -> set[Path]:
    """Return all files and subdirectories under a directory."""
    return set(Path(directory).rglob("*"))


@cache
def _get_duckdb_connection(dataset: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(dataset).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return 1, round(value, 6) if isinstance(value, float) else value


def _close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
