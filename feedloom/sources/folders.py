"""Folder operations and atomic writes on Hadoop-compatible file systems.

Output is written to a hidden staging folder and then renamed. Like Spark's streaming checkpoints,
this requires atomic renames and a single writer per folder. Existing data is never overwritten,
and a run can delete only the folders it created.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.session import session_settings
from feedloom.sources.tables import create_small_df

# Name prefix for folders with a write in progress.
STAGING_PREFIX = "_staging-"


class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Return the number of files in the folder."""
        return self._files.getContentSummary(self._path).getFileCount()

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in the folder."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def publish(self, write_fn: Callable[["Folder"], None]) -> "OwnFolder":
        """Call ``write_fn`` on a hidden staging folder, then atomically rename it to this path."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        staging = Folder(
            self.spark,
            f"{self.uri.rpartition('/')[0]}/{STAGING_PREFIX}{uuid.uuid4().hex}",
        )
        try:
            write_fn(staging)
            staging.move_to(self)
        except Exception:
            self._files.delete(staging._path, True)
            raise
        return OwnFolder(self.spark, self.path)

    def publish_once(self, write_fn: Callable[["Folder"], None]) -> None:
        """Publish idempotently, skipping the write if an earlier attempt succeeded."""
        if not self.exists():
            self.publish(write_fn)


class OwnFolder(Folder):
    """A folder created by the current run."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def prune(self, referenced: Collection[str]) -> None:
        """Delete all of the folder's partitions except those in ``referenced``."""
        for partition in list(find_unreferenced_partitions(self, referenced)):
            self._files.delete((self / partition)._path, True)


class TemporaryFolder(OwnFolder):
    """A new folder under ``parent``, deleted on ``remove`` or at application exit."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def find_unreferenced_partitions(
    folder: Folder, referenced: Collection[str]
) -> Iterator[str]:
    """Yield partitions containing no ``referenced`` path. All paths are relative to ``folder``."""
    for name in folder.names():
        if subpaths := {
            path.partition("/")[2] for path in referenced if path.startswith(f"{name}/")
        }:
            yield from (
                f"{name}/{path}"
                for path in find_unreferenced_partitions(folder / name, subpaths)
            )
        elif "=" in name and name not in referenced:
            yield name


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads it."""
    spark = df.sparkSession
    Folder(spark, path).publish(lambda staging: df.write.parquet(staging.path))
    return spark.read.schema(df.schema).parquet(path)


def write_routed_lines(lines: DataFrame, folder: Folder, routes: Sequence[str]) -> None:
    """Write each ``value`` as a text line to the subfolder named by its ``route``.

    All subfolders are written in a single pass, which avoids reparsing or caching the input.
    Keeping one writer open per route also lets Spark skip sorting by route.
    """
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(len(routes) + 1)}
    with session_settings(lines.sparkSession, writer_settings):
        lines.select("route", "value").write.partitionBy("route").text(folder.path)
    for route in routes:
        partition_folder = folder / f"route={route}"
        if partition_folder.exists():
            partition_folder.move_to(folder / route)
        else:
            (folder / route).create()


def read_output(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> DataFrame:
    """Recursively read published output at ``path``; return an empty DataFrame if there is none."""
    if not Folder(spark, path).exists():
        return create_small_df(spark, [], schema)
    reader = spark.read.schema(schema).format(file_format)
    return reader.options(recursiveFileLookup="true", mode="FAILFAST").load(path)


def read_file_sink_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the batches that Spark's streaming file sink has committed to a Parquet folder."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )
