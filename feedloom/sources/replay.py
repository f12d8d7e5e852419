"""Replay stored messages through a streaming job for backfills and test runs."""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions import times
from feedloom.sources.folders import Folder
from feedloom.sources.scratch import create_temporary_folder
from feedloom.sources.topics import read_messages, stream_messages

_MIN_MESSAGES_PER_FILE = 2000

# Maximum on-disk bytes per core in a micro-batch, so that the batch fits in the cache.
_BATCH_BYTES_PER_CORE = 64 * 2**20

# Spark readers skip files with a leading underscore, so this pattern matches nothing.
_NO_FILES_PATTERN = "_none"


@dataclass
class Replay:
    """A streaming source that replays stored messages in micro-batches.

    Attributes:
        pattern: The path or glob pattern that the stream monitors.
        bytes_per_batch: Maximum on-disk bytes per micro-batch.
        waiting: (source, target) folder pairs for the chunks not yet visible to the stream.
    """

    spark: SparkSession
    pattern: str
    bytes_per_batch: int | None = None
    waiting: list[tuple[Folder, Folder]] = field(default_factory=list)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the released messages."""
        return stream_messages(
            self.spark, self.pattern, bytes_per_batch=self.bytes_per_batch
        )

    def release(self) -> None:
        """Atomically make the next pending chunk, if any, visible to the stream."""
        if self.waiting:
            source, target = self.waiting.pop(0)
            if source.exists():
                source.move_to(target)

    def feed(self, query: StreamingQuery) -> None:
        """Release each remaining chunk and block until the running query has processed it."""
        for _ in range(max(len(self.waiting), 1)):
            self.release()
            process_available_input(query)


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk bytes per micro-batch for this cluster."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def replay_in_place(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> Replay:
    """Replay a Parquet message table directly from its files, without copying."""
    # The streaming file source requires a directory or glob, so turn a file path into a glob.
    pattern = re.sub(r"(.)$", r"[\1]", path) if Folder(spark, path).is_file() else path
    return Replay(spark, pattern, bytes_per_batch)


def replay_in_batches(
    spark: SparkSession, path: str, min_batches: int, ordered: bool = False
) -> AbstractContextManager[Replay]:
    """Replay a Parquet message table in size-limited batches, by ``received_at`` if ``ordered``.

    The file source reads whole files, oldest first. The table is streamed in place unless a file
    is much larger than a batch or the files are not in the required order.
    """
    messages = read_messages(spark, path)
    received_epoch = times.to_epoch(col("received_at"))
    # Safe to collect: one row per file, and the stream keeps a list of the files anyway.
    files = (
        messages.select("_metadata.*", received_epoch.alias("received"))
        .groupBy("file_modification_time", "file_path", "file_size")
        .agg(F.min("received").alias("first"), F.max("received").alias("last"))
        .collect()
    )
    total_bytes = sum(file.file_size for file in files)
    num_batches = max(min_batches, math.ceil(total_bytes / batch_bytes(spark)))
    within_size_limit = all(
        file.file_size <= 2 * total_bytes / num_batches for file in files
    )
    is_ordered = all(
        a[0] < b[0] and a.last <= b.first for a, b in pairwise(sorted(files))
    )
    if within_size_limit and (is_ordered or not ordered):
        return nullcontext(
            replay_in_place(spark, path, math.ceil(total_bytes / num_batches))
        )
    return in_order(messages, num_batches)


def replay_with_cutoff(
    spark: SparkSession, path: str, cutoff: datetime, released: bool
) -> DataFrame:
    """Stream a table in place, including messages at or after ``cutoff`` only if ``released``.

    Both variants have the same sources, so one can resume from the other's checkpoint.
    """
    replay = replay_in_place(spark, path)
    before_cutoff = col("received_at") < times.timestamp_literal(cutoff)
    deferred = stream_messages(
        spark, replay.pattern, names=None if released else _NO_FILES_PATTERN
    )
    return replay.stream().where(before_cutoff).union(deferred.where(~before_cutoff))


@contextmanager
def in_order(
    messages: DataFrame, portions: int | Sequence[datetime]
) -> Iterator[Replay]:
    """Replay messages in ``received_at`` order, one chunk per micro-batch.

    ``portions`` is either the number of roughly equal chunks or the timestamps to split at.
    The messages are copied once, without a shuffle, and the copy is deleted on exit.
    """
    spark = messages.sparkSession
    received_epoch = times.to_epoch(col("received_at"))
    if isinstance(portions, int):
        quantiles = [i / portions for i in range(portions)]
        stats = messages.agg(
            count("*"), percentile_approx(received_epoch, quantiles, 100)
        ).first()
        row_count, bounds = stats[0], (stats[1] or [])[1:]
    else:
        row_count, bounds = messages.count(), [
            times.epoch_second(ts) for ts in portions
        ]
    partition_names = [f"portion={i}" for i in range(len(bounds) + 1)]
    chunk_index = sum(
        ((received_epoch >= bound).cast("int") for bound in bounds), lit(0)
    )
    # Write enough files per chunk to use all cores, even if the input is a single file.
    rows_per_file = math.ceil(
        row_count / len(partition_names) / spark.sparkContext.defaultParallelism
    )

    with create_temporary_folder(spark, "replay") as root:
        staging = root / "waiting"
        released = root / "released"
        # The glob must match at least one path when the stream starts.
        (released / "none").create()
        (
            messages.withColumn("portion", chunk_index)
            .write.partitionBy("portion")
            .option("maxRecordsPerFile", max(rows_per_file, _MIN_MESSAGES_PER_FILE))
            .option("parquet.enable.dictionary#value", "false")
            .parquet(staging.path)
        )
        moves = [
            (staging / name, released / name.replace("=", "-"))
            for name in partition_names
        ]
        yield Replay(spark, f"{released.path}/*", waiting=moves)


def process_available_input(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call can return early if a trigger polled for input before it began.
    query.processAllAvailable()
    query.processAllAvailable()
