"""Tests for the feed's Kafka integration, using fakes and mocks instead of a real broker.

The host name and the client option are dummy values.
"""

import json
import sys
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from feedloom.sources.kafka import BrokerOffsets, KafkaTopics, from_kafka_records
from feedloom.sources.tables import create_small_df
from feedloom.streaming import feed
from feedloom.streaming.running import Schedule
from feedloom.streaming.settings import FeedSettings, start_configured_feed
from feedloom.streaming.stopping import running
from tests.building import MONDAY, app_log, messages, collect_sorted_rows

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
ARRIVAL_TIME = datetime(2024, 3, 10, 2, 30, 0, 123456, timezone.utc)
RECORDS = [
    (b"key", app_log("深").encode(), "a", 3, 5, ARRIVAL_TIME),
    (None, None, "b", 0, 6, ARRIVAL_TIME),
]


class FakeKafkaDataSource(DataSource):
    """Fake Kafka connector that serves two records and saves its options and output to files."""

    @classmethod
    def name(cls):
        return "recording_connector"

    def schema(self):
        return KAFKA_SCHEMA

    def simpleStreamReader(self, schema):
        self._file("reader").write_text(json.dumps(dict(self.options)))
        return FakeKafkaReader()

    def writer(self, schema, overwrite):
        self._file("writer").write_text(
            json.dumps({**self.options, "columns": schema.names})
        )
        return FakeKafkaWriter(self._file("sent"))

    def _file(self, name):
        return Path(self.options["kafka.notes"], name)


class FakeKafkaReader(SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        return iter(RECORDS[start["next"] :]), {"next": len(RECORDS)}

    def readBetweenOffsets(self, start, end):
        return iter(RECORDS[start["next"] : end["next"]])


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, output_path):
        self._file = output_path

    def write(self, rows):
        with self._file.open("a", encoding="utf-8") as output_file:
            output_file.writelines(row.value for row in rows)
        return WriterCommitMessage()


def test_converts_kafka_records_to_messages(spark):
    messages_df = from_kafka_records(create_small_df(spark, RECORDS, KAFKA_SCHEMA))
    arrival_time = ARRIVAL_TIME.replace(tzinfo=None)
    assert collect_sorted_rows(messages_df) == [
        ("a", 3, 5, arrival_time, "key", app_log("深")),
        ("b", 0, 6, arrival_time, None, None),
    ]


@pytest.fixture
def topics(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    client_options = {"notes": str(tmp_path)}
    return KafkaTopics(
        "broker.test:9092",
        "group",
        "latest",
        1000,
        client_options,
        FakeKafkaDataSource.name(),
    )


@pytest.fixture
def settings(topics, tmp_path, monkeypatch):
    """Return feed settings for two partitions, one of which is idle and starts at offset 40."""
    monkeypatch.setattr(
        KafkaTopics, "partitions", lambda *_: {("app_log", 0), ("b", 0)}
    )
    monkeypatch.setattr(KafkaTopics, "expired", lambda *_: {("app_log", 0): 40})
    schedule = Schedule(f"{tmp_path}/checkpoint", 0)
    storage_paths = (f"{tmp_path}/{name}" for name in "qo")
    return FeedSettings(
        topics, ("app_log", "b"), "target", "group", schedule, *storage_paths
    )


def test_incomplete_offsets_override_latest_with_earliest(spark, settings, tmp_path):
    settings.group_offsets(spark).save("group", messages(spark, ""), "earlier")
    with running(start_configured_feed(spark, settings)) as query:
        query.processAllAvailable()
    assert (
        json.loads((tmp_path / "reader").read_text())["startingoffsets"] == "earliest"
    )
    saved_offsets = settings.group_offsets(spark).saved("group")
    assert (saved_offsets["app_log", 0], saved_offsets["b", 0]) == (40, 7)


def test_expired_offset_raises_before_start_offsets_are_persisted(
    spark, settings, tmp_path
):
    both_topics_df = messages(spark, "").union(
        messages(spark, "").replace("app_log", "b")
    )
    settings.group_offsets(spark).save("group", both_topics_df, "earlier")
    with pytest.raises(ValueError, match="expired.*40"):
        start_configured_feed(spark, settings)
    assert not (tmp_path / "checkpoint" / "start").exists()


def test_feed_subscribes_with_group_id_and_publishes_without_keys(
    spark, topics, tmp_path
):
    stream = topics.subscribe(spark, ["a", "b"], {("a", 3): 5, ("b", 0): 0})
    schedule = Schedule(str(tmp_path / "checkpoint"), interval=0)
    with running(
        feed.start_feed(stream, schedule, [feed.publish_to(topics, "target")])
    ) as query:
        query.processAllAvailable()

    reader_options, writer_options, published_record = (
        json.loads((tmp_path / name).read_text("utf-8"))
        for name in ("reader", "writer", "sent")
    )
    assert (
        reader_options["kafka.bootstrap.servers"]
        == writer_options["kafka.bootstrap.servers"]
        == topics.brokers
    )
    assert (reader_options["subscribe"], reader_options["kafka.group.id"]) == (
        "a,b",
        "group",
    )
    assert json.loads(reader_options["startingoffsets"]) == {
        "a": {"3": 5},
        "b": {"0": 0},
    }
    assert reader_options["maxoffsetspertrigger"] == "1000"
    assert (writer_options["topic"], writer_options["columns"]) == ("target", ["value"])
    assert list(published_record.values()) == ["深", "7", "9", "click", str(MONDAY)]


@pytest.fixture
def kafka_classes():
    """Return a mock session exposing Kafka's JVM client classes, and its mock admin client."""
    session = MagicMock()
    kafka = session._jvm.org.apache.kafka
    kafka.common.TopicPartition = lambda *partition: partition
    kafka.clients.consumer.OffsetAndMetadata = int
    return session, kafka.clients.admin.AdminClient.create.return_value


def test_uncommitted_partition_has_no_saved_offset(kafka_classes):
    session, admin = kafka_classes
    partition_0, partition_1 = (
        MagicMock(**{"topic.return_value": "a", "partition.return_value": partition_id})
        for partition_id in range(2)
    )
    topic_descriptions = {
        "a": MagicMock(**{"partitions.return_value": [partition_0, partition_1]})
    }
    committed = {
        partition_0: MagicMock(**{"offset.return_value": 0}),
        partition_1: None,
    }
    admin.describeTopics().allTopicNames().get.return_value = topic_descriptions
    admin.listConsumerGroupOffsets().partitionsToOffsetAndMetadata().get.return_value = (
        committed
    )

    topics = KafkaTopics("broker.test:9092", "group")
    assert topics.partitions(session, ["a"]) == {("a", 0), ("a", 1)}
    assert BrokerOffsets(session, topics).saved("group") == {("a", 0): 0}


@pytest.mark.parametrize("saved, expected", [(39, {("a", 0): 40}), (40, {})])
def test_offset_below_log_start_offset_is_expired(kafka_classes, saved, expected):
    session, admin = kafka_classes
    partition = MagicMock(**{"topic.return_value": "a", "partition.return_value": 0})
    earliest_offset = MagicMock(**{"offset.return_value": 40})
    admin.listOffsets().all().get.return_value = {partition: earliest_offset}
    assert (
        KafkaTopics("broker.test:9092", "group").expired(session, {("a", 0): saved})
        == expected
    )


def test_commits_next_offset_after_batch(spark, kafka_classes):
    session, admin = kafka_classes
    offsets = BrokerOffsets(session, KafkaTopics("broker.test:9092", "group"))
    offsets.save("group", messages(spark, "", "", first_offset=5), "consumer")
    admin.alterConsumerGroupOffsets.assert_called_once_with(
        "group", {("app_log", 0): 7}
    )
    admin.close.assert_called_once()
