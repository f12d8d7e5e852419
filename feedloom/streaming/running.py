"""Helpers for starting streaming queries."""

import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom.session import session_settings
from feedloom.sources.folders import Folder
from feedloom.sources.scratch import short_lived_tables

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Keep state on executor disks instead of the heap, enable changelog checkpointing, and use one
# state store per task for joins instead of four.
_ROCKSDB_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Hadoop's local file system already writes checksums, and on it the default checkpoint file
# manager spawns about ten processes per file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Checkpoint, trigger and shuffle settings for a streaming job.

    Attributes:
        checkpoint: Durable checkpoint directory. The job resumes from it if it already exists.
        interval: Trigger interval in seconds. If None, the job drains its input and stops.
        shuffle_tasks: Number of shuffle and state partitions. Defaults to the session's setting.
            Spark fixes this value when the checkpoint is first used.
    """

    checkpoint: str
    interval: float | None = None
    shuffle_tasks: int | None = None


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier that stays the same when the batch is replayed after a failure.

    Attributes:
        stream: Query ID from the checkpoint. Needed because every stream numbers batches from zero.
        number: Batch ID within that stream.
    """

    stream: str
    number: int

    @property
    def name(self) -> str:
        """A batch name that is unique across all streams."""
        return f"batch-{self.stream}-{self.number:010d}"


def start_foreach_batch(
    df: DataFrame,
    schedule: Schedule,
    handler: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
    cache: bool = True,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each batch and commits only after it returns.

    With ``cache``, each batch is persisted so it is read and parsed only once. ``settings``
    override the session configuration for this query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = json.loads(Folder(spark, schedule.checkpoint).read_text("metadata"))[
            "id"
        ]
        try:
            with short_lived_tables():
                handler(
                    batch_df.persist() if cache else batch_df, Batch(query_id, batch_id)
                )
        finally:
            batch_df.unpersist()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, schedule, settings or {})


def start_file_sink(
    df: DataFrame, schedule: Schedule, path: str, *partition_by: str
) -> StreamingQuery:
    """Start a query that appends rows to Parquet exactly once using Spark's built-in file sink."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, schedule, {})


def append_idempotently(df: DataFrame, path: str, batch: Batch) -> None:
    """Append a batch to a Parquet directory unless an earlier attempt already wrote it."""
    folder = Folder(df.sparkSession, path) / batch.name
    folder.publish_once(lambda staging: df.write.parquet(staging.path))


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    schedule: Schedule,
    settings: Mapping[str, str],
) -> StreamingQuery:
    if schedule.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(schedule.interval * 1000)} milliseconds"
        )

    # A query copies the session config on start, so the original values can be restored right away.
    with _START_LOCK, session_settings(
        spark, {**_resolve_settings(spark, schedule), **settings}
    ):
        return writer.option("checkpointLocation", schedule.checkpoint).start()


def _resolve_settings(spark: SparkSession, schedule: Schedule) -> dict[str, str]:
    """Return the schedule's Spark settings plus any defaults the session does not override."""
    # Watermarks here lag by a day, so state eviction can wait for the next batch with data.
    defaults = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        defaults |= _ROCKSDB_DEFAULTS
    if Folder(spark, schedule.checkpoint).uri.startswith("file:"):
        defaults |= _LOCAL_DISK_DEFAULTS
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if schedule.shuffle_tasks:
        settings["spark.sql.shuffle.partitions"] = str(schedule.shuffle_tasks)
    return settings
