"""The message topic interface and its file-based implementation.

All topics yield messages with the columns of ``tables.MESSAGE_SCHEMA``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader

from feedloom.functions import times
from feedloom.sources.folders import Folder, read_output
from feedloom.sources.offsets import Offsets, Partition, unread
from feedloom.sources.tables import MESSAGE_FIELDS, MESSAGE_SCHEMA, PARTITION_COLUMNS


class Topics(Protocol):
    """Source and sink for the streaming feed: ``FolderTopics`` or ``kafka.KafkaTopics``."""

    def partitions(self, spark: SparkSession, topics: Sequence[str]) -> set[Partition]:
        """Return all partitions of the given topics."""

    def expired(self, spark: SparkSession, offsets: Offsets) -> Offsets:
        """Return the earliest available offset of each partition whose given offset has expired."""

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], offsets: Offsets | None = None
    ) -> DataFrame:
        """Read the topics as one stream from ``offsets``, or from the earliest offsets if empty."""

    def publish(self, values: DataFrame, topic: str, batch: str) -> None:
        """Publish each ``value`` of a named batch to a topic, as a message without a key."""

    def published(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the ``msg_key`` and ``value`` of every message in a target topic."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by directories. Each batch is published exactly once, as JSON Lines files.

    Attributes:
        root: The parent directory of the topics. If empty, topic names are treated as full paths.
        file_format: The storage format of the input topics; see ``read_messages``.
        batch_limit: Maximum files per topic in a micro-batch; the rest go to later batches.
        batch_bytes: The same limit in stored bytes, as an alternative to ``batch_limit``.
    """

    root: str
    file_format: str = "parquet"
    batch_limit: int | None = None
    batch_bytes: int | None = None

    def partitions(self, spark: SparkSession, topics: Sequence[str]) -> set[Partition]:
        """Return all partitions that contain messages."""
        topic_dfs = (
            read_messages(spark, self.path(topic), self.file_format) for topic in topics
        )
        return partitions_in(reduce(DataFrame.unionByName, topic_dfs))

    def expired(self, spark: SparkSession, offsets: Offsets) -> Offsets:
        """Return no offsets, since messages in file-based topics never expire."""
        return {}

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], offsets: Offsets | None = None
    ) -> DataFrame:
        """Read the topics as one stream from ``offsets``, or from the earliest offsets if empty."""
        options = self.file_format, self.batch_limit, self.batch_bytes
        streams = (
            stream_messages(spark, self.path(topic), *options) for topic in topics
        )
        return unread(reduce(DataFrame.unionByName, streams), offsets)

    def publish(self, values: DataFrame, topic: str, batch: str) -> None:
        """Write each ``value`` as a line. Idempotent: a retried batch is not written twice."""
        folder = Folder(values.sparkSession, self.path(topic)) / batch
        folder.publish_once(
            lambda staging: values.select("value").write.text(staging.path)
        )

    def published(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read every published line as a ``value`` with a null ``msg_key``."""
        lines = read_output(spark, self.path(topic), "value string", "text")
        return lines.selectExpr("string(NULL) AS msg_key", "value")

    def path(self, topic: str) -> str:
        """Return the directory path of a topic."""
        return f"{self.root}/{topic}" if self.root else topic


def partitions_in(messages: DataFrame) -> set[Partition]:
    """Collect the distinct topic partitions in ``messages``.

    The result is bounded by the broker's partition count, not the row count.
    """
    return {
        tuple(row) for row in messages.select(*PARTITION_COLUMNS).distinct().collect()
    }


def read_messages(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read messages from a ``parquet`` table, or from ``text`` files with one payload per line.

    Text lines have no partition or offset. The file name is used as the topic, and the file's
    modification time as the arrival time.
    """
    return _load_messages(spark.read, path, file_format)


def stream_messages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    names: str | None = None,
) -> DataFrame:
    """Like ``read_messages``, but return a stream that also picks up new files.

    If ``names`` is given, only files whose names match that glob pattern are read.
    """
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
        "pathGlobFilter": names,
    }
    reader = spark.readStream.options(
        **{key: value for key, value in options.items() if value}
    )
    return _load_messages(reader, path, file_format)


def _load_messages(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    if file_format == "parquet":
        return reader.schema(MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_FIELDS)
    if file_format != "text":
        raise ValueError(
            f"messages are stored as parquet or text, not as {file_format!r}"
        )
    lines = reader.option("recursiveFileLookup", "true").text(path)
    return lines.select(
        col("_metadata.file_name").alias("topic"),
        expr("bigint(NULL) AS partition_id"),
        expr("bigint(NULL) AS msg_offset"),
        times.in_utc(col("_metadata.file_modification_time")).alias("received_at"),
        expr("string(NULL) AS msg_key"),
        "value",
    )
