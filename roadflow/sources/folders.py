"""Hadoop file system operations that Spark's readers and writers do not expose."""

import copy
import hashlib
from collections.abc import Collection, Iterable
from contextlib import closing
from datetime import date, datetime
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_FEW_NAMES = 64


def partition_time(folder: str) -> datetime:
    """Parse the date or timestamp from a partition folder name such as `day=2022-02-17`."""
    return datetime.fromisoformat(unquote(folder.rpartition("=")[2]))


def compute_day_fingerprints(
    df: DataFrame, days: Iterable[date]
) -> dict[date, str | None]:
    """Map each day to a hash of the input files that may contain it, or to None if `df` has no input files.

    Spark never reuses a file name within a day partition. Other files may be overwritten, so their mtime is hashed too.
    """
    spark, files = df.sparkSession, df.inputFiles()
    unpartitioned_files = [
        f"{file} {Location(spark, unquote(file)).modified_at()}"
        for file in files
        if "/day=" not in file
    ]

    def compute_fingerprint(day: date) -> str:
        partition_files = [file for file in files if f"/day={day}/" in file]
        return hashlib.sha256(
            "\n".join(sorted(unpartitioned_files + partition_files)).encode()
        ).hexdigest()

    return {day: compute_fingerprint(day) if files else None for day in days}


class Location:
    """A file or folder on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.path = str(path).rstrip("/")
        self._jvm = sc._jvm
        self.hadoop_path = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child.hadoop_path = f"{self.path}/{name}", self.hadoop_path.suffix(
            f"/{name}"
        )
        return child

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Location) and self.path == other.path

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def modified_at(self) -> int:
        """Return this file's modification time in epoch milliseconds."""
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet
        hadoop_conf = self.file_system.getConf()
        input_file = parquet.hadoop.util.HadoopInputFile.fromPath(
            self.hadoop_path, hadoop_conf
        )
        # Without explicit options, the reader would reload Hadoop's configuration files.
        options = parquet.HadoopReadOptions.builder(hadoop_conf).build()
        with closing(
            parquet.hadoop.ParquetFileReader.open(input_file, options)
        ) as reader:
            return reader.getRecordCount()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self, hidden: bool = False) -> list[str]:
        """List this folder's entries, sorted. Set `hidden` to include underscore-prefixed names, which Spark skips."""
        statuses = (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        )
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string, "{path,path}", to avoid several Py4J calls per entry.
        apache = self._jvm.org.apache
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        parent = statuses[0].getPath().getParent().toString()
        names = f",{listing[1:-1]}".split(f",{parent}/")[1:]
        return sorted(
            name for name in names if not name.startswith("." if hidden else ("_", "."))
        )

    def existing(self, names: Collection[str]) -> set[str]:
        """Return the subset of `names` that exist in this folder. Small inputs are checked without listing it."""
        if len(names) > _FEW_NAMES:
            return set(names).intersection(self.names(hidden=True))
        return {name for name in names if (self / name).exists()}

    def rename(self, target: "Location") -> None:
        """Move this file or folder to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def first_line(self) -> str | None:
        """Return the first non-blank line of a possibly compressed text file, or None if there is none."""
        java_io = self._jvm.java.io
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self.file_system.getConf()
        )
        codec = codec_factory.getCodec(self.hadoop_path)
        stream = self.file_system.open(self.hadoop_path)
        stream_reader = java_io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(java_io.BufferedReader(stream_reader)) as reader:
            lines = (
                line.removeprefix("\N{BYTE ORDER MARK}")
                for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip()), None)

    def read_text(self) -> str | None:
        """Read a small text file. Return None if it does not exist or is moved concurrently."""
        if not self.exists():
            return None
        try:
            with closing(self.file_system.open(self.hadoop_path)) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileNotFoundException"
            ):
                raise
            return None

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))
