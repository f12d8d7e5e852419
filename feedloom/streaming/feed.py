"""Streaming feed that reads both topics and emits one JSON message per click or application."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.feed import records
from feedloom.feed.records import FeedRules
from feedloom.sources.folders import Folder
from feedloom.sources.offsets import GroupOffsets, Offsets, offsets_to_df
from feedloom.sources.tables import PARTITION_COLUMNS, POSITION_COLUMNS
from feedloom.sources.topics import Topics
from feedloom.streaming.running import (
    Batch,
    Schedule,
    append_idempotently,
    start_foreach_batch,
)

# A callback that receives the output of ``records.classify_messages`` for each micro-batch.
BatchSink = Callable[[DataFrame, Batch], None]

TRACED_SCHEMA = f"topic string, partition_id bigint, msg_offset bigint, {records.RECORD_SCHEMA}, run int"


def start_feed(
    messages: DataFrame,
    schedule: Schedule,
    outputs: Sequence[BatchSink],
    rules: FeedRules = FeedRules(),
) -> StreamingQuery:
    """Start the feed query on a stream of messages.

    Each batch is parsed once and passed to the sinks in order. If a sink fails, the remaining
    sinks are skipped and the batch is not committed, so it is replayed on restart.
    """
    classified_df = (
        records.classify_messages(messages, rules)
        .withColumn("value", when(records.is_reject(), col("value")))
        .drop("msg_key", "page", "atype")
    )

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        for sink in outputs:
            sink(rows, batch)

    return start_foreach_batch(
        classified_df, schedule, process_batch, cache=len(outputs) > 1
    )


def publish_to(topics: Topics, target: str) -> BatchSink:
    """Return a sink that publishes each record to the target topic as a keyless JSON message."""

    def sink(rows: DataFrame, batch: Batch) -> None:
        topics.publish(
            records.to_messages(records.select_records(rows)), target, batch.name
        )

    return sink


def publish_with_lineage(path: str, run_number: int = 1) -> BatchSink:
    """Return a sink that appends records to Parquet with their source offsets and run number.

    Published messages carry no lineage, so this sink records it for auditing.
    """

    def sink(rows: DataFrame, batch: Batch) -> None:
        append_idempotently(
            records.select_records(rows, POSITION_COLUMNS).withColumn(
                "run", lit(run_number)
            ),
            path,
            batch,
        )

    return sink


def quarantine_rejects(path: str) -> BatchSink:
    """Return a sink that appends rejected messages to Parquet with offset, reason and payload."""

    def sink(rows: DataFrame, batch: Batch) -> None:
        append_idempotently(records.select_rejects(rows).hint("rebalance"), path, batch)

    return sink


def save_offsets(
    store: GroupOffsets,
    group: str,
    get_start_offsets: Callable[[], Offsets] | None = None,
) -> BatchSink:
    """Return a sink that commits the consumer group's offsets. Place it after publishing sinks.

    On the first batch, idle partitions are initialized from ``get_start_offsets``. Otherwise a
    later run would find the offsets incomplete and reprocess everything.
    """

    def sink(rows: DataFrame, batch: Batch) -> None:
        if get_start_offsets and batch.number == 0:
            start_offsets_df = offsets_to_df(rows.sparkSession, get_start_offsets())
            rows = rows.select(*POSITION_COLUMNS).union(
                start_offsets_df.selectExpr(*PARTITION_COLUMNS, "next_offset - 1")
            )
        store.save(group, rows, consumer=batch.stream)

    return sink


class PreviewSink:
    """A sink that prints the first few records of each batch without truncation.

    Attributes:
        latest: The records printed for the latest batch.
    """

    def __init__(self, limit: int = 10) -> None:
        self._limit = limit
        self.latest: list[Row] = []

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        self.latest = records.select_records(rows).take(self._limit)
        lines = [
            json.dumps(record.asDict(), ensure_ascii=False) for record in self.latest
        ]
        print(f"--- batch {batch.number} ---", *lines, sep="\n", flush=True)


def pin_start_offsets(
    spark: SparkSession, schedule: Schedule, get_offsets: Callable[[], Offsets]
) -> Offsets:
    """Return the starting offsets for a checkpoint's stream.

    They are resolved on the first run and stored in the checkpoint, so a restart sees the same
    stream even after the group's committed offsets have advanced.
    """
    folder = Folder(spark, schedule.checkpoint) / "start"
    filename = "offsets.json"
    folder.publish_once(
        lambda staging: staging.write_text(
            filename, json.dumps([*get_offsets().items()])
        )
    )
    return {
        tuple(partition): offset
        for partition, offset in json.loads(folder.read_text(filename))
    }
