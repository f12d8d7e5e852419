"""Committed consumer group offsets, which let a feed resume without a checkpoint."""

import math
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from feedloom.sources.stored import KeyedTable
from feedloom.sources.tables import PARTITION_COLUMNS, create_small_df

GROUP_PARTITION_COLUMNS = ("group_id", *PARTITION_COLUMNS)

# A (topic name, partition ID) pair.
Partition = tuple[str, int]

# One group's next offset per partition. Its size depends on partition count, not message volume.
Offsets = dict[Partition, int]

# Maximum offset lower bounds pushed down to a scan per topic; each covers a group of partitions.
_MAX_SCAN_BOUNDS = 16


class GroupOffsets(Protocol):
    """Consumer group offset storage, implemented by ``OffsetStore`` and ``kafka.BrokerOffsets``."""

    def saved(self, group_id: str) -> Offsets:
        """Return the group's committed offsets."""

    def save(self, group_id: str, messages: DataFrame, consumer: str) -> None:
        """Commit the offsets following the messages processed by one of the group's consumers."""


class OffsetStore:
    """A persisted table with one offset per consumer group and partition."""

    _SCHEMA = "group_id string, topic string, partition_id bigint, next_offset bigint, saved_by string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, self._SCHEMA, GROUP_PARTITION_COLUMNS)

    def load(self, commits: DataFrame) -> None:
        """Upsert the latest offsets from a commit log."""
        self._table.upsert(
            get_latest_commits(commits).withColumn("saved_by", expr("string(NULL)"))
        )

    def positions(self) -> DataFrame:
        """Return every group's ``next_offset`` per partition."""
        return self._table.read().drop("saved_by")

    def saved(self, group_id: str) -> Offsets:
        """Return the group's committed offsets."""
        return collect_offsets(self.positions().where(col("group_id") == group_id))

    def save(self, group_id: str, messages: DataFrame, consumer: str) -> None:
        """Commit the offset following the last of the given messages in each partition.

        A consumer's first commit to a partition overwrites the stored offset, since it may have
        started from an earlier one. Its later commits can only advance the offset, so duplicate
        and out-of-order batches are safe.
        """
        next_offsets = compute_next_offsets(messages)
        consumer_offsets = self._table.read().where(
            (col("group_id") == group_id) & (col("saved_by") == consumer)
        )
        self._table.upsert(
            next_offsets.unionByName(consumer_offsets.select(*next_offsets.columns))
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.max("next_offset").alias("next_offset"))
            .withColumns({"group_id": lit(group_id), "saved_by": lit(consumer)})
        )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest ``next_offset`` per group and partition, taking the highest on ties."""
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy(*GROUP_PARTITION_COLUMNS).agg(
        latest_offset.alias("next_offset")
    )


def get_committed_offsets(commits: DataFrame, group_id: str) -> Offsets:
    """Return the group's latest offsets from a commit log."""
    return collect_offsets(
        get_latest_commits(commits.where(col("group_id") == group_id))
    )


def compute_next_offsets(messages: DataFrame) -> DataFrame:
    """Compute each partition's ``next_offset`` as its highest message offset plus one."""
    return messages.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def collect_offsets(offsets_df: DataFrame) -> Offsets:
    """Collect a DataFrame with one ``next_offset`` per partition into a dict."""
    rows = offsets_df.select(*PARTITION_COLUMNS, "next_offset").collect()
    return {(topic, partition): offset for topic, partition, offset in rows}


def offsets_to_df(spark: SparkSession, offsets: Offsets) -> DataFrame:
    """Convert offsets to a DataFrame; the inverse of ``collect_offsets``."""
    rows = ((*partition, offset) for partition, offset in offsets.items())
    return create_small_df(
        spark, rows, "topic string, partition_id bigint, next_offset bigint"
    )


def resolve_start_offsets(committed: Offsets, partitions: set[Partition]) -> Offsets:
    """Return the committed offsets for the given partitions.

    If any partition lacks one, return an empty dict, meaning all are read from the beginning.
    """
    return (
        {key: committed[key] for key in partitions}
        if partitions <= committed.keys()
        else {}
    )


def unread(messages: DataFrame, offsets: Offsets | None) -> DataFrame:
    """Keep messages at or above their partition's offset. Partitions without one are unfiltered."""
    if not offsets:
        return messages
    # Literal bounds are pushed down to skip consumed data; the join applies the exact offsets.
    for topic in sorted({topic for topic, _ in offsets}):
        topic_offsets = sorted(
            (offset, p) for (name, p), offset in offsets.items() if name == topic
        )
        for chunk in batched(
            topic_offsets, math.ceil(len(topic_offsets) / _MAX_SCAN_BOUNDS)
        ):
            chunk_offsets, partition_ids = zip(*chunk)
            outside_chunk = (col("topic") != topic) | ~col("partition_id").isin(
                *partition_ids
            )
            messages = messages.where(
                outside_chunk | (col("msg_offset") >= chunk_offsets[0])
            )
    start_offsets = offsets_to_df(messages.sparkSession, offsets)
    # Safe to broadcast: there is only one row per topic partition.
    return (
        messages.join(broadcast(start_offsets), list(PARTITION_COLUMNS), "left")
        .where("next_offset IS NULL OR msg_offset >= next_offset")
        .select(*messages.columns)
    )


def filter_below_offsets(messages: DataFrame, offsets: Offsets) -> DataFrame:
    """Keep messages below their partition's offset. Partitions without one are dropped."""
    end_offsets = broadcast(offsets_to_df(messages.sparkSession, offsets))
    filtered = messages.join(end_offsets, list(PARTITION_COLUMNS)).where(
        "msg_offset < next_offset"
    )
    return filtered.select(*messages.columns)
