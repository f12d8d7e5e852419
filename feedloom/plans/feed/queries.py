"""End-to-end feed pipeline queries."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.feed import records, salvage
from feedloom.feed.events import HOME_PAGE
from feedloom.feed.records import RECORD_SCHEMA, FeedRules
from feedloom.functions.times import timestamp_literal
from feedloom.jobs import publishing
from feedloom.jobs.gate import QualityGate
from feedloom.plans.inputs import raw_messages
from feedloom.plans.replaying import replay_raw_messages, replay
from feedloom.sources.folders import Folder, read_output
from feedloom.sources.offsets import (
    GROUP_PARTITION_COLUMNS,
    OffsetStore,
    collect_offsets,
    filter_below_offsets,
    compute_next_offsets,
    resolve_start_offsets,
    unread,
)
from feedloom.sources.replay import batch_bytes, replay_with_cutoff, replay_in_place
from feedloom.sources.scratch import materialize, create_scratch_folder
from feedloom.sources.tables import read_table, create_small_df, table_path
from feedloom.sources.topics import FolderTopics, partitions_in
from feedloom.streaming import feed
from feedloom.streaming.handover import Deployments
from feedloom.streaming.running import Schedule
from feedloom.streaming.settings import (
    FOLDER_PREFIX,
    FeedSettings,
    start_configured_feed,
)
from feedloom.streaming.stopping import running

_TARGET_TOPIC = "interactions"


def interaction_feed(
    spark: SparkSession, data_dir: str, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Publish the batch feed of clicks and applications as JSON lines and read it back."""
    path = f"{create_scratch_folder(spark, 'feed')}/output"
    publishing.publish_feed(raw_messages(spark, data_dir), path, rules)
    return publishing.read_published_records(spark, path)


def strict_interaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch feed with only qualified home page clicks and actual inserts."""
    rules = FeedRules(click_page=HOME_PAGE, true_inserts_only=True)
    return interaction_feed(spark, data_dir, rules)


def json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact JSON payloads that the feed publishes."""
    return records.to_messages(records.feed_records(raw_messages(spark, data_dir)))


def feed_rejects(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return quarantined messages with rejection reasons. With ``strict``, fail on any reject."""
    path = f"{create_scratch_folder(spark, 'rejects')}/quarantine"
    return publishing.quarantine(raw_messages(spark, data_dir), path, strict)


def salvaged_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover clicks from truncated app logs in quarantine."""
    return salvage.salvaged_clicks(feed_rejects(spark, data_dir))


def feed_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly input, rejected and published counts with the quality gate result."""
    gate = QualityGate(spark, create_scratch_folder(spark, "gate"))
    gate.run(raw_messages(spark, data_dir))
    return gate.report()


def interaction_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming feed and return its published messages, one column per JSON field."""
    work_dir = Folder(spark, create_scratch_folder(spark, "live-feed"))
    target_path = f"{work_dir.path}/{_TARGET_TOPIC}"
    with replay_raw_messages(spark, data_dir) as source:
        # Both source topics are stored in the same table.
        topics = {
            "kafka.broker.list": FOLDER_PREFIX,
            "kafka.source.topic.appevlog": source.pattern,
            "kafka.source.topic.binlog": source.pattern,
            "kafka.target.topic": target_path,
            "feed.batch.bytes": source.bytes_per_batch or "",
        }
        with running(
            start_configured_feed(spark, _create_feed_settings(work_dir, topics))
        ) as query:
            source.feed(query)
    return read_output(spark, target_path, RECORD_SCHEMA, "json")


def feed_preview(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the streaming feed's console preview, with all messages in one micro-batch."""
    source = replay_in_place(spark, table_path(data_dir, "raw_messages"))
    preview = feed.PreviewSink(limit)
    schedule = Schedule(create_scratch_folder(spark, "checkpoint"))
    feed.start_feed(source.stream(), schedule, [preview]).awaitTermination()
    return create_small_df(spark, preview.latest, RECORD_SCHEMA)


def interaction_feed_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Run the feed three times on one checkpoint, tagging each output record with its ``run``.

    Run 1 sees the messages received before ``stop_at``, run 2 sees all, and run 3 has no new input.
    """
    schedule = Schedule(create_scratch_folder(spark, "checkpoint"))
    path = create_scratch_folder(spark, "feed")
    for run in (1, 2, 3):
        messages = replay_with_cutoff(
            spark, table_path(data_dir, "raw_messages"), stop_at, released=run > 1
        )
        feed.start_feed(
            messages, schedule, [feed.publish_with_lineage(path, run)]
        ).awaitTermination()
    return read_output(spark, path, feed.TRACED_SCHEMA, "parquet")


def feed_from_saved_offsets(
    spark: SparkSession, data_dir: str, group: str = "feed_main"
) -> DataFrame:
    """Run the streaming feed from a consumer group's committed offsets and return its output."""
    partitions = partitions_in(raw_messages(spark, data_dir))
    offsets = resolve_start_offsets(
        _create_offset_store(spark, data_dir).saved(group), partitions
    )
    messages = unread(
        replay_in_place(spark, table_path(data_dir, "raw_messages")).stream(), offsets
    )
    schedule = Schedule(create_scratch_folder(spark, "checkpoint"))
    path = create_scratch_folder(spark, "feed")
    feed.start_feed(
        messages, schedule, [feed.publish_with_lineage(path)]
    ).awaitTermination()
    return read_output(spark, path, feed.TRACED_SCHEMA, "parquet").drop("run")


def feed_commit_offsets(
    spark: SparkSession, data_dir: str, group: str = "feed_shadow"
) -> DataFrame:
    """Return the stored offsets before and after ``group`` runs the feed over all messages."""
    store = _create_offset_store(spark, data_dir)
    previous_offsets = materialize(store.positions()).withColumnRenamed(
        "next_offset", "previous_offset"
    )
    topics = FolderTopics(create_scratch_folder(spark, "topics"))
    sinks = [feed.publish_to(topics, _TARGET_TOPIC), feed.save_offsets(store, group)]
    replay(spark, data_dir, partial(feed.start_feed, outputs=sinks))
    return previous_offsets.join(
        store.positions(), list(GROUP_PARTITION_COLUMNS), "right"
    )


def feed_handover(
    spark: SparkSession,
    data_dir: str,
    group: str = "feed_shadow",
    cutover_at: datetime = datetime(2024, 3, 11),
) -> DataFrame:
    """Report what two consecutive deployments read and publish, sharing only committed offsets.

    The first sees each partition up to its last offset before ``cutover_at``; the second sees all.
    """
    messages = raw_messages(spark, data_dir)
    store = _create_offset_store(spark, data_dir)
    stream = replay_in_place(
        spark, table_path(data_dir, "raw_messages"), batch_bytes(spark)
    ).stream()
    pre_cutover_messages = messages.where(
        col("received_at") < timestamp_literal(cutover_at)
    )
    end_offsets = collect_offsets(compute_next_offsets(pre_cutover_messages))
    path = create_scratch_folder(spark, "handover")
    deployments = Deployments(spark, path, store, group, partitions_in(messages))
    first_report = deployments.run(
        1,
        filter_below_offsets(stream, end_offsets),
        filter_below_offsets(messages, end_offsets),
    )
    return first_report.union(deployments.run(2, stream, messages))


def _create_offset_store(spark: SparkSession, data_dir: str) -> OffsetStore:
    store = OffsetStore(spark, create_scratch_folder(spark, "offsets"))
    store.load(read_table(spark, data_dir, "offset_commits"))
    return store


def _create_feed_settings(
    work_dir: Folder, topics: Mapping[str, object]
) -> FeedSettings:
    """Write and load a properties file for a feed that stores all its files under ``work_dir``."""
    properties = {
        "streaming.checkpoint.path": f"{work_dir.path}/checkpoint",
        "streaming.interval": 0,
        "kafka.consumer.groupId": "feed_main",
        "auto.offset.reset.config": "earliest",
        **topics,
    }
    filename = "feed.properties"
    work_dir.write_text(
        filename, "".join(f"{key}={value}\n" for key, value in properties.items())
    )
    return FeedSettings.read(work_dir.spark, (work_dir / filename).uri)
