"""Versioned Parquet tables with atomic updates.

Plain Parquet has no ``MERGE``, and overwriting a partition in place loses data if the job fails
mid-write. Each update is therefore written to a new ``version=<n>`` directory, along with a small
manifest listing the directories that make up that version. Readers use the latest manifest. A job
deletes the versions it wrote once they have been unreferenced for a number of updates. Versions
from earlier runs are left in place; ``find_unused_paths`` lists them for a retention job.

An update can include a ``note``, which is stored as commit metadata. Jobs use it to detect input
that they have already applied.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedloom.sources.folders import (
    STAGING_PREFIX,
    Folder,
    OwnFolder,
    find_unreferenced_partitions,
)
from feedloom.sources.tables import create_small_df

_VERSION_PREFIX = "version="
_MANIFEST_FILE = "_manifest.json"

# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Retain an unreferenced version for this many updates so that in-flight reads can finish.
_GRACE_UPDATES = 32

# Push down up to roughly this many lookup keys as an IN filter; use a range filter for more.
_MAX_LITERAL_KEYS = 256

# Scans skip whole pages of a sorted file, so a single-key lookup reads about this many rows of it.
_PAGE_ROWS = 1000

# The partition column values of one partition, as strings.
PartitionKey = tuple[str | None, ...]


def find_unused_paths(spark: SparkSession, path: str) -> list[str]:
    """List unreferenced old versions and partitions of the tables at or directly under ``path``."""
    root = Folder(spark, path)
    tables = (
        [root]
        if root.names(_VERSION_PREFIX)
        else [root / name for name in root.names()]
    )
    return [
        f"{table.path}/{part}" for table in tables for part in _find_unused_parts(table)
    ]


def _find_unused_parts(table: Folder) -> Iterator[str]:
    latest, manifest = _read_latest_manifest(table)
    used = _group_parts_by_version(manifest)
    for name in (f"{_VERSION_PREFIX}{v}" for v in _list_versions(table) if v < latest):
        if name not in used:
            yield name
        else:
            yield from (
                f"{name}/{part}"
                for part in find_unreferenced_partitions(table / name, used[name])
            )


def _group_parts_by_version(manifest: dict) -> dict[str, set[str]]:
    parts_by_version: dict[str, set[str]] = {}
    for part in manifest["parts"]:
        version, _, subpath = part.partition("/")
        parts_by_version.setdefault(version, set()).add(subpath)
    return parts_by_version


def _list_versions(table: Folder) -> list[int]:
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX)) for name in table.names(_VERSION_PREFIX)
    )


def _read_latest_manifest(table: Folder) -> tuple[int, dict]:
    version = max(_list_versions(table), default=0)
    if version == 0:
        return version, {"parts": [], "note": None}
    return version, json.loads(
        table.read_text(f"{_VERSION_PREFIX}{version}/{_MANIFEST_FILE}")
    )


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._version, self._manifest = _read_latest_manifest(self._root)
        # Versions written by this instance, each with the last version that referenced it.
        self._written: dict[str, tuple[OwnFolder, int]] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._version > 0

    @property
    def note(self) -> str | None:
        """The note stored with the latest commit."""
        return self._manifest["note"]

    def remove_superseded(self) -> list[str]:
        """Delete unreferenced data written by this instance, with no grace period for readers.

        Returns the unreferenced and staging directories of other runs, which are left in place.
        """
        used = _group_parts_by_version(self._manifest)
        for name, (folder, _) in list(self._written.items()):
            if name in used:
                folder.prune(used[name])
            elif name != f"{_VERSION_PREFIX}{self._version}":
                folder.remove()
                del self._written[name]
        remaining = [*_find_unused_parts(self._root), *self._root.names(STAGING_PREFIX)]
        return [f"{self._root.path}/{part}" for part in remaining]

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        """Read the given directories, including the ``version`` that wrote each row."""
        schema = f"{self._schema}, version bigint"
        if not parts:
            return create_small_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(*(f"{self._root.path}/{part}" for part in parts))

    def _commit(
        self, write: Callable[[Folder, str], list[str]], note: str | None
    ) -> None:
        """Commit a new version.

        ``write`` takes the staging directory and version name, and returns the new list of parts.
        """
        version = self._version + 1
        name = f"{_VERSION_PREFIX}{version}"
        manifest = {"note": note}

        def write_version(staging: Folder) -> None:
            manifest["parts"] = write(staging, name)
            staging.write_text(_MANIFEST_FILE, json.dumps(manifest))

        self._written[name] = (self._root / name).publish(write_version), version
        self._version, self._manifest = version, manifest
        self._retire_own_versions()

    def _retire_own_versions(self) -> None:
        used = _group_parts_by_version(self._manifest)
        for name, (folder, last_used_version) in list(self._written.items()):
            if name in used:
                self._written[name] = folder, self._version
            elif self._version - last_used_version > _GRACE_UPDATES:
                folder.remove()
                del self._written[name]


class DatePartitionedTable(_VersionedTable):
    """A table partitioned by a date column. Updates overwrite only the affected partitions.

    Dates are passed as ISO strings, with ``None`` for the null partition.

    Args:
        in_date_order: Whether the input is roughly sorted by date, as with an ingestion date. If
            not, it is rebalanced so that a small partition becomes one file and a large one is
            split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        in_date_order: bool = False,
    ) -> None:
        super().__init__(spark, path, schema)
        self._date_column = date_column
        self._in_date_order = in_date_order

    def dates(self) -> set[str | None]:
        """Return the table's partition dates."""
        return {self._date_of(part) for part in self._manifest["parts"]}

    def dates_in(self, rows: DataFrame) -> set[str | None]:
        """Collect the distinct dates in ``rows``. Bounded by the date range, not the row count."""
        dates = rows.select(self._date_column).distinct()
        return {
            date
            for (date,) in dates.select(col(self._date_column).cast("string")).collect()
        }

    def read(self, dates: Iterable[str | None] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given dates."""
        selected = self.dates() if dates is None else set(dates)
        parts = [
            part for part in self._manifest["parts"] if self._date_of(part) in selected
        ]
        return self._scan(parts).select(*self._columns)

    def replace(
        self, rows: DataFrame, dates: Iterable[str | None] = (), note: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any others listed in ``dates``."""
        rows = rows.select(*self._columns)
        if not self._in_date_order:
            rows = rows.hint("rebalance", self._date_column)

        def write(staging: Folder, version: str) -> list[str]:
            rows.write.partitionBy(self._date_column).parquet(staging.path)
            written = [
                f"{version}/{name}" for name in staging.names(f"{self._date_column}=")
            ]
            replaced = {*dates, *map(self._date_of, written)}
            return written + [
                p for p in self._manifest["parts"] if self._date_of(p) not in replaced
            ]

        self._commit(write, note)

    @staticmethod
    def _date_of(part: str) -> str | None:
        date = part.rpartition("=")[2]
        return None if date == _NULL_PARTITION else date


class AppendTable(_VersionedTable):
    """A partitioned table that is appended to in small batches and periodically compacted.

    Partition columns must have low cardinality (e.g. topic and date), because the manifest lists
    every partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._scan(self._manifest["parts"]).select(*self._columns)

    def partitions_in(self, rows: DataFrame) -> set[PartitionKey]:
        """Collect the distinct partition keys in ``rows``."""
        keys = rows.select(*(col(key).cast("string") for key in self._keys))
        return set(map(tuple, keys.distinct().collect()))

    def sizes(self) -> dict[PartitionKey, tuple[int, int]]:
        """Return the file count and total size in bytes of each partition."""
        folders_by_key = defaultdict(list)
        for part in self._manifest["parts"]:
            folders_by_key[self._key_of(part)].append(self._root / part)
        return {
            key: (sum(map(Folder.file_count, folders)), sum(map(Folder.size, folders)))
            for key, folders in folders_by_key.items()
        }

    def append(self, rows: DataFrame, note: str | None = None) -> None:
        """Append the rows without a shuffle."""
        self._add(rows.select(*self._columns), set(), note)

    def compact(
        self, order: Sequence[str], file_bytes: int, to_drop: set[PartitionKey]
    ) -> None:
        """Drop the given partitions and compact small files in the rest, preserving the note.

        A partition with more than ``ceil(4 * size / file_bytes)`` files is rewritten with one task
        per output file. Rows are hash-partitioned and sorted within each file by ``order``.
        """
        if to_drop:
            self._add(self._scan([]).select(*self._columns), to_drop, self.note)
        # Tiny files are mostly overhead, so the first pass can overestimate a partition's size.
        while target_file_counts := {
            key: max(1, size // file_bytes)
            for key, (file_count, size) in self.sizes().items()
            if file_count > math.ceil(4 * size / file_bytes)
        }:
            self._add(
                self._in_files(target_file_counts, order),
                set(target_file_counts),
                self.note,
            )

    def _in_files(
        self, counts: dict[PartitionKey, int], order: Sequence[str]
    ) -> DataFrame:
        """Read the partitions in ``counts`` and repartition each to its target file count."""
        parts = [
            part for part in self._manifest["parts"] if self._key_of(part) in counts
        ]
        task_ranges = create_small_df(
            self._spark,
            zip(
                map(list, counts),
                counts.values(),
                accumulate(counts.values(), initial=0),
            ),
            "_key array<string>, _tasks int, _first_task int",
        )
        task_id = col("_first_task") + pmod(F.hash(*order), col("_tasks"))
        return (
            self._scan(parts)
            .withColumn("_key", array(*(col(key).cast("string") for key in self._keys)))
            .join(broadcast(task_ranges), "_key")
            .repartitionById(sum(counts.values()), task_id)
            .select(*self._columns)
            .sortWithinPartitions(*self._keys, *order)
        )

    def _add(
        self, rows: DataFrame, replaced: set[PartitionKey], note: str | None
    ) -> None:
        def write(staging: Folder, version: str) -> list[str]:
            rows.write.option("maxRecordsPerFile", 0).partitionBy(*self._keys).parquet(
                staging.path
            )
            written = [(version, staging)]
            for key in self._keys:
                written = [
                    (f"{part}/{name}", folder / name)
                    for part, folder in written
                    for name in folder.names(f"{key}=")
                ]
            retained = [
                p for p in self._manifest["parts"] if self._key_of(p) not in replaced
            ]
            return retained + [part for part, _ in written]

        self._commit(write, note)

    @staticmethod
    def _key_of(part: str) -> PartitionKey:
        values = (name.partition("=")[2] for name in part.split("/")[1:])
        return tuple(
            None if value == _NULL_PARTITION else unquote(value) for value in values
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, for small updates across the whole key range.

    Each upsert writes only its own rows as a new layer, sorted by key, and reads return the latest
    row per key. Once there are ``max_layers`` layers, the next upsert compacts the newest ones. It
    stops at a layer much larger than the newer ones combined, so write amplification is
    logarithmic.

    Null is a valid key. A row matching the SQL predicate ``deleted_when`` is a tombstone that
    deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        deleted_when: str = "false",
        max_layers: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._alive = f"NOT ({deleted_when})"
        self._max_layers = max_layers

    def read(
        self, keys_of: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered. Both filters are pushed down to the scan.

        Args:
            keys_of: The key values to look up, with some or all of the key columns.
            where: A monotonic predicate: once true for a row, it must be true for all later
                versions of that key.
        """
        layers = self._manifest["parts"]
        rows = self._scan(layers) if where is None else self._scan(layers).where(where)
        if layers and keys_of is not None:
            keys = [key for key in self._keys if key in keys_of.columns]
            rows = _filter_by_keys(rows, keys_of.select(*keys))
        return self._current(self._newest(rows) if len(layers) > 1 else rows)

    def upsert(self, rows: DataFrame, note: str | None = None) -> None:
        """Insert or update the given rows, which must have unique keys."""
        rows = rows.select(*self._columns)
        layers = self._manifest["parts"]
        if len(layers) >= self._max_layers:
            num_retained = self._unfolded(layers)
            updates = rows.withColumn("version", lit(self._version + 1))
            compacted = self._newest(
                updates.unionByName(self._scan(layers[num_retained:]))
            )
            # Tombstones must be kept as long as an older layer remains.
            rows = (
                compacted.select(*self._columns)
                if num_retained
                else self._current(compacted)
            )
            layers = layers[:num_retained]
        self._add_layer(rows, layers, note)

    def stored_rows(self) -> DataFrame:
        """Read all rows in the table's files, including superseded and deleted ones."""
        return self._scan(self._manifest["parts"]).select(*self._columns)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` as a single layer, preserving the note."""
        self._add_layer(rows.select(*self._columns), [], self.note)

    def _add_layer(
        self, rows: DataFrame, layers: Sequence[str], note: str | None
    ) -> None:
        def write(staging: Folder, version: str) -> list[str]:
            writer = rows.sortWithinPartitions(*self._keys).write
            writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
                staging.path
            )
            return [*layers, version]

        self._commit(write, note)

    def _unfolded(self, layers: Sequence[str]) -> int:
        """Return how many of the oldest layers to exclude from compaction."""
        sizes = [(self._root / layer).size() for layer in layers]
        num_retained = len(layers) - 1
        while num_retained and sizes[num_retained - 1] <= 2 * sum(sizes[num_retained:]):
            num_retained -= 1
        return num_retained

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("version"))
        )
        return rows.withColumn("_age", row_num).where("_age = 1")

    def _current(self, rows: DataFrame) -> DataFrame:
        return rows.where(self._alive).select(*self._columns)


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys_df``, first applying literal predicates to prune the scan."""
    keys = keys_df.columns
    min_max_exprs = (array(F.min(key), F.max(key)) for key in keys)
    count, *ranges = keys_df.agg(
        approx_count_distinct(xxhash64(*keys)), *min_max_exprs
    ).first()
    keys_df = keys_df.distinct()
    if count <= _MAX_LITERAL_KEYS:
        key_rows = keys_df.collect()
        predicates = {
            key: col(key).isin({row[key] for row in key_rows} - {None}) for key in keys
        }
        keys_df = create_small_df(rows.sparkSession, key_rows, keys_df.schema.toDDL())
    else:
        predicates = {
            key: col(key).between(*bounds) for key, bounds in zip(keys, ranges)
        }
    for key, predicate in predicates.items():
        rows = rows.where(predicate | isnull(key))
    key_structs = keys_df.select(struct(*keys).alias("_wanted"))
    return rows.join(key_structs, struct(*keys) == col("_wanted"), "left_semi")
