"""Intermediate results in the cluster's shared storage, where they survive executor loss.

Each application creates its own scratch folder under `spark.checkpoint.dir` and deletes it on exit.
These scratch folders are the only thing the library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import is_local_mode
from roadflow.sources.folders import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_scratch_paths: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder."""
    shared_folder = get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_folder
    if cache_key not in _application_folders:
        folder = Location(spark, shared_folder) / f"roadflow-{uuid.uuid4().hex}"
        folder.make_folder()
        folder.file_system.deleteOnExit(folder.hadoop_path)
        _application_folders[cache_key] = folder.path
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. It is required except in local mode, which falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Writing Parquet is several times faster than `checkpoint()`. It also enables column pruning downstream,
    and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    scratch_paths = _scoped_scratch_paths.get()
    if scratch_paths is not None:
        scratch_paths.append(Location(spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything `materialize` wrote inside the block, so that streams do not accumulate files."""
    scratch_paths: list[Location] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            folder.file_system.delete(folder.hadoop_path, True)
