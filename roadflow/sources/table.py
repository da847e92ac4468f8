"""Plain Parquet tables with consistent snapshot reads and crash-safe commits.

    history/day=2022-02-17/part-....parquet    data files, readable by `spark.read.parquet` or any other reader
    history/_notes.json                        metadata, such as the last ID and each stream's last batch
    history/_replaced/                         files replaced by commits, for a retention job to remove

Spark's overwrite mode deletes before it writes, and its append mode duplicates rows when a job is rerun. Each
commit is therefore written to a staging folder and then swapped in. A table supports one writer at a time.

The `read_` functions never write. They return the previous snapshot until a commit is complete.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadflow.scaling.placement import repartition_for_write, divided_join
from roadflow.sources.folders import Location, partition_time
from roadflow.sources.scratch import materialize
from roadflow.sources.staging import (
    Swap,
    finish_pending_commit,
    new_staging_folder,
    commit_staged_files,
)

_METADATA_FILE = "_notes.json"


@dataclass(frozen=True)
class Layout:
    """A table's schema and, if it is time-partitioned, its partition column and the SQL that derives it."""

    schema: str
    period: str | None = None
    period_sql: str | None = None

    @classmethod
    def by_day(cls, schema: str, timestamp_col: str) -> "Layout":
        return cls(f"{schema}, day date", "day", f"to_date({timestamp_col})")

    @classmethod
    def by_poll(cls, schema: str) -> "Layout":
        return cls(f"polled_at timestamp_ntz, {schema}", "polled_at", "polled_at")

    def folders(self, partitions: Collection[date]) -> list[str]:
        """Return Spark's partition folder names for the given dates or timestamps."""
        if self.period == "day":
            return sorted({f"day={day.isoformat()[:10]}" for day in partitions})
        timestamps = {
            ts.isoformat(" ", "microseconds").rstrip("0").removesuffix(".")
            for ts in partitions
        }
        return sorted(f"{self.period}={ts.replace(':', '%3A')}" for ts in timestamps)


class IdempotencyKey(NamedTuple):
    """Identifies a commit that must be applied only once, such as one micro-batch of a stream."""

    writer: str
    number: int = 0


class SideOutput(NamedTuple):
    """Rows written to a hidden subfolder as part of a commit. They are appended unless `replace` is set."""

    name: str
    rows: DataFrame
    replace: bool = False


class NotATableError(ValueError):
    """Raised when a path contains files that this library did not write and must not manage."""


# The data to commit: a DataFrame, or a staging folder already written by `Table.stage`.
RowSource = DataFrame | Location


class Table:
    """A table opened for writing. Opening it completes any interrupted commit.

    A commit may include an idempotency key (`step`), which makes a replay a no-op, as well as `side_outputs` and
    `metadata`, which are committed with the rows. The "edition" metadata value is stable as long as rows are only appended.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = path
        self._layout = layout
        self._root = Location(spark, path)
        finish_pending_commit(self._root)
        self._notes = _read_metadata_before_swap(Swap(self._root))
        if not self._notes and self._root.names():
            raise NotATableError(f"{path} holds files that this library did not write")

    @property
    def version(self) -> int:
        """The number of commits to the table, or 0 if it has not been created yet."""
        return self.note("version", 0)

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest committed metadata value for `key`."""
        return self._notes.get(key, default)

    def has_done(self, step: IdempotencyKey | None) -> bool:
        """Return whether this step, or a later one from the same writer, has been committed."""
        return step is not None and self.note(step.writer, -1) >= step.number

    def periods(self) -> list[datetime]:
        """Return the start time of every stored partition, oldest first."""
        return sorted(map(partition_time, self._root.names()))

    def periods_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition values of `df`. Their number is bounded by the time range it covers."""
        return [
            partition
            for (partition,) in df.selectExpr(self._layout.period_sql)
            .distinct()
            .collect()
        ]

    def periods_larger_than(
        self, size_bytes: int, partitions: Collection[date]
    ) -> list[datetime]:
        """Return the start times of the given partitions that exceed `size_bytes`, without opening any files."""
        existing_folders = self._root.existing(self._layout.folders(partitions))
        return sorted(
            partition_time(name)
            for name in existing_folders
            if (self._root / name).size() > size_bytes
        )

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is valid until a commit replaces its files."""
        return (
            read_table(self.spark, self.path, self._layout, partitions)
            if self.version
            else self._no_rows()
        )

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.version:
            self.annotate()

    def stage(
        self,
        df: DataFrame,
        pre_write: Callable[
            [DataFrame], DataFrame
        ] = lambda partitioned_df: partitioned_df,
        is_partitioned: bool = False,
    ) -> Location:
        """Stage rows before a commit, so that side outputs and metadata can be derived from the staged files.

        `pre_write` is applied after the rows are repartitioned for writing. Set `is_partitioned` to skip that shuffle for
        rows already clustered by the partition column, such as those read from the table.
        """
        df = self._conform(df)
        partition_col = self._layout.period
        df = pre_write(
            repartition_for_write(df, partition_col)
            if partition_col and not is_partitioned
            else df
        )
        if partition_col:
            # The writer sorts by the partition column anyway. Adding link_id lets queries for a few links skip row groups.
            df = df.sortWithinPartitions(
                *(
                    [partition_col, "link_id"]
                    if "link_id" in df.columns
                    else [partition_col]
                )
            )
        staging_folder = new_staging_folder(self._root)
        df.write.parquet(staging_folder.path, partitionBy=partition_col)
        return staging_folder

    def stage_side(self, staging_folder: Location, side_output: SideOutput) -> None:
        """Stage a side output before its commit, so that `read_side_table` can read it from the staging folder."""
        if not (staging_folder / f"_{side_output.name}").exists():
            side_output.rows.write.parquet(f"{staging_folder.path}/_{side_output.name}")

    def annotate(
        self, side_outputs: Sequence[SideOutput] = (), **metadata: Any
    ) -> None:
        """Commit side outputs and metadata without adding rows."""
        self._change([], new_staging_folder(self._root), None, side_outputs, metadata)

    def append(
        self,
        source: RowSource,
        step: IdempotencyKey | None = None,
        side_outputs: Sequence[SideOutput] = (),
        **metadata: Any,
    ) -> None:
        """Append rows to the table."""
        self._change([], source, step, side_outputs, metadata)

    def replace(
        self,
        source: RowSource,
        step: IdempotencyKey | None = None,
        side_outputs: Sequence[SideOutput] = (),
        **metadata: Any,
    ) -> None:
        """Overwrite the whole table."""
        self._change(self._root.names(), source, step, side_outputs, metadata)

    def replace_periods(
        self,
        source: RowSource,
        partitions: Collection[date],
        step: IdempotencyKey | None = None,
        side_outputs: Sequence[SideOutput] = (),
        **metadata: Any,
    ) -> None:
        """Overwrite the given partitions."""
        self._change(
            self._layout.folders(partitions), source, step, side_outputs, metadata
        )

    def replace_by_each(
        self, source_folder: Location, partitions: Collection[datetime]
    ) -> None:
        """Overwrite the table with each staged partition, oldest first. The "period" metadata tracks the current one."""
        *earlier, latest = sorted(partitions)
        for partition in earlier:
            staging_folder = new_staging_folder(self._root)
            staging_folder.make_folder()
            for name in source_folder.existing(self._layout.folders([partition])):
                (source_folder / name).rename(staging_folder / name)
            self.replace(staging_folder, period=partition.isoformat())
        self.replace(source_folder, period=latest.isoformat())

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        step: IdempotencyKey | None = None,
        replacing: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert rows by `keys`, also removing existing rows whose key appears in `replacing`.

        Only affected partitions are rewritten, so the keys must determine the partition. The inputs are
        evaluated more than once.
        """
        affected_keys_df = df.select(*keys)
        if replacing is not None:
            affected_keys_df = affected_keys_df.unionByName(replacing.select(*keys))
        partitions = self.periods_of(affected_keys_df)
        if partitions:
            unchanged_df = divided_join(
                self.read(partitions), affected_keys_df, keys, "anti"
            )
            self.replace_periods(
                unchanged_df.unionByName(self._conform(df)),
                partitions,
                step,
                **metadata,
            )

    def forget_before(self, cutoff: datetime) -> None:
        """Move partitions that start before `cutoff` to `_replaced`."""
        self.replace_periods(
            new_staging_folder(self._root),
            [partition for partition in self.periods() if partition < cutoff],
        )

    def _change(
        self,
        outdated: list[str],
        source: RowSource,
        step: IdempotencyKey | None,
        side_outputs: Sequence[SideOutput],
        metadata: dict,
    ) -> None:
        if self.has_done(step):
            return
        staging_folder = source if isinstance(source, Location) else self.stage(source)
        for side_output in side_outputs:
            self.stage_side(staging_folder, side_output)
        if (
            _read_metadata_before_swap(Swap(self._root)).get("version", 0)
            != self.version
        ):
            raise FileExistsError(f"another writer has changed {self.path}")
        metadata = (
            self._notes
            | metadata
            | (dict([step]) if step else {})
            | {"version": self.version + 1}
        )
        if outdated or "edition" not in metadata:
            metadata["edition"] = uuid.uuid4().hex
        (staging_folder / _METADATA_FILE).write_text(json.dumps(metadata))
        commit_staged_files(
            self._root,
            staging_folder,
            [
                *outdated,
                *(
                    f"_{side_output.name}"
                    for side_output in side_outputs
                    if side_output.replace
                ),
                _METADATA_FILE,
            ],
        )
        self._notes = metadata

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.spark, self._layout.schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        if self._layout.period:
            df = df.withColumn(self._layout.period, expr(self._layout.period_sql))
        return df.to(self._no_rows().schema)


def read_table(
    spark: SparkSession,
    path: str,
    layout: Layout,
    partitions: Collection[date] | None = None,
) -> DataFrame:
    """Read a possibly empty table, or only the given partitions without listing the others.

    The result is a consistent snapshot that appends do not affect. If a commit replaces its files while it is in use,
    Spark fails instead of returning partial data; use `retry_on_concurrent_change` to retry.
    """
    return _read_consistent_listing(
        spark,
        path,
        lambda swap, _: _read_rows_before_swap(spark, swap, layout, partitions),
    )


def read_table_or_parquet(
    spark: SparkSession,
    path: str,
    layout: Layout,
    partitions: Collection[date] | None = None,
) -> DataFrame:
    """Like `read_table`, but external Parquet data, which may be unpartitioned, is read in full with its own schema."""
    return read_with_metadata(spark, path, layout, partitions)[0]


def read_table_copy(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Materialize a snapshot of the table in scratch storage, isolating it from later commits.

    Use this for the live table, which is overwritten every minute and could make a longer report fail on every retry.
    """
    return retry_on_concurrent_change(
        lambda: materialize(read_table_or_parquet(spark, path, layout))
    )


def read_with_metadata(
    spark: SparkSession,
    path: str,
    layout: Layout,
    partitions: Collection[date] | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `read_table_or_parquet`, but also return the metadata of the same snapshot."""

    def read_snapshot(swap: Swap, metadata: dict) -> tuple[DataFrame, dict]:
        is_table = metadata or swap.aside
        return (
            _read_rows_before_swap(spark, swap, layout, partitions)
            if is_table
            else spark.read.parquet(path)
        ), metadata

    return _read_consistent_listing(spark, path, read_snapshot)


def read_side_table(
    spark: SparkSession, path: str, name: str, schema: str
) -> DataFrame:
    """Read the rows committed to a table as the `SideOutput` with this name."""

    def read_snapshot(swap: Swap, _: dict) -> DataFrame:
        # Spark skips hidden folders, so pass the file paths explicitly.
        locations = swap.paths_before(f"_{name}")
        if locations and locations[0].path.endswith(f"/_{name}"):
            locations = [locations[0] / file for file in locations[0].names()]
        reader = spark.read.schema(schema).option("ignoreMissingFiles", False)
        return (
            reader.parquet(*(file.path for file in locations))
            if locations
            else create_empty_df(spark, schema)
        )

    return _read_consistent_listing(spark, path, read_snapshot)


def read_table_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return a table's metadata, which is empty before the first commit."""
    return _read_consistent_listing(spark, path, lambda _, metadata: metadata)


def retry_on_concurrent_change[Result](
    job: Callable[[], Result], max_attempts: int = 5
) -> Result:
    """Run a job that opens and consumes tables, retrying if a concurrent commit removes its input files."""
    for _ in range(max_attempts - 1):
        try:
            return job()
        except (Py4JJavaError, PySparkException) as error:
            if not any(
                marker in str(error)
                for marker in ("FILE_NOT_EXIST", "FileNotFoundException")
            ):
                raise
    return job()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one built from an empty list."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def _read_consistent_listing[Result](
    spark: SparkSession, path: str, read_snapshot: Callable[[Swap, dict], Result]
) -> Result:
    """Retry `read_snapshot` until its file listing completes without a concurrent rename."""

    def read_state() -> tuple[Swap, dict]:
        swap = Swap.at(root)
        return swap, _read_metadata_before_swap(swap)

    root = Location(spark, path)
    while True:
        initial_state = read_state()
        try:
            result = read_snapshot(*initial_state)
        except (Py4JJavaError, PySparkException):
            if read_state() == initial_state:
                raise
        else:
            if read_state() == initial_state:
                return result


def _read_metadata_before_swap(swap: Swap) -> dict[str, Any]:
    files = swap.paths_before(_METADATA_FILE)
    return json.loads(files and files[0].read_text() or "{}")


def _read_rows_before_swap(
    spark: SparkSession, swap: Swap, layout: Layout, partitions: Collection[date] | None
) -> DataFrame:
    locations_by_parent: dict[str, list[Location]] = {}
    if partitions is None and swap.aside is None:
        locations_by_parent[swap.root.path] = [swap.root]
    else:
        for name in (
            swap.names_before() if partitions is None else layout.folders(partitions)
        ):
            locations_by_parent.setdefault(swap.parent_of(name).path, []).extend(
                swap.paths_before(name)
            )

    empty_df = create_empty_df(spark, layout.schema)
    reader = spark.read.schema(layout.schema).option("ignoreMissingFiles", False)
    dfs = [
        reader.option("basePath", parent)
        .parquet(*(location.path for location in locations))
        .to(empty_df.schema)
        for parent, locations in locations_by_parent.items()
        if locations
    ]
    return reduce(DataFrame.union, dfs) if dfs else empty_df
