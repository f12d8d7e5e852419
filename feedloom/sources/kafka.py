"""Kafka topic I/O and consumer group offsets. Requires Spark's Kafka connector."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.functions import times
from feedloom.sources.offsets import (
    Offsets,
    Partition,
    collect_offsets,
    compute_next_offsets,
)

# A Kafka partition with more messages than this in one micro-batch is split across tasks.
_MESSAGES_PER_TASK = 500_000


@dataclass(frozen=True)
class KafkaTopics:
    """Reads and writes Kafka topics. Records are published with at-least-once delivery.

    Attributes:
        brokers: The bootstrap servers.
        group: The consumer group ID reported to the brokers.
        start: Starting offsets for jobs that do not use group offsets: ``earliest`` or ``latest``.
        batch_limit: Maximum messages per micro-batch; the rest are deferred to later batches.
        client: Additional Kafka client settings, such as ``security.protocol``.
        connector: The Spark data source format used to connect to the brokers.
    """

    brokers: str
    group: str
    start: str = "earliest"
    batch_limit: int | None = None
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def partitions(self, spark: SparkSession, topics: Sequence[str]) -> set[Partition]:
        """List all partitions of the given topics from broker metadata."""
        with closing(self.admin(spark)) as admin:
            metadata = admin.describeTopics(list(topics)).allTopicNames().get()
            return {
                (name, p.partition())
                for name in topics
                for p in metadata[name].partitions()
            }

    def expired(self, spark: SparkSession, offsets: Offsets) -> Offsets:
        """Return the earliest retained offset for each partition whose given offset has expired."""
        kafka = spark._jvm.org.apache.kafka
        earliest_spec = kafka.clients.admin.OffsetSpec.earliest()
        request = {
            kafka.common.TopicPartition(*partition): earliest_spec
            for partition in offsets
        }
        with closing(self.admin(spark)) as admin:
            response = admin.listOffsets(request).all().get()
            earliest = {
                (p.topic(), p.partition()): info.offset()
                for p, info in response.items()
            }
        return {p: offset for p, offset in earliest.items() if offset > offsets[p]}

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], offsets: Offsets | None = None
    ) -> DataFrame:
        """Read the topics as one stream starting at ``offsets``.

        An empty mapping starts from the earliest offsets; ``None`` falls back to ``start``.
        """
        default_start = self.start if offsets is None else "earliest"
        options = {
            **self._client_options(),
            "kafka.group.id": self.group,
            "subscribe": ",".join(topics),
            "startingOffsets": _offsets_to_json(offsets) if offsets else default_start,
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        }
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = self.batch_limit
        return from_kafka_records(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def publish(self, df: DataFrame, topic: str, batch_id: str) -> None:
        """Publish each ``value`` without a key. Retrying a batch produces duplicates."""
        writer = df.select("value").write.format(self.connector).mode("append")
        writer.options(**self._client_options(), topic=topic).save()

    def published(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the ``msg_key`` and ``value`` of every message retained in the topic."""
        reader = spark.read.format(self.connector).options(**self._client_options())
        return from_kafka_records(reader.load(subscribe=topic)).select(
            "msg_key", "value"
        )

    def admin(self, spark: SparkSession):
        """Create a Kafka ``AdminClient`` (bundled with the connector). The caller must close it."""
        return spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            self._client_settings()
        )

    def _client_settings(self) -> dict[str, str]:
        return {**self.client, "bootstrap.servers": self.brokers}

    def _client_options(self) -> dict[str, str]:
        return {f"kafka.{key}": value for key, value in self._client_settings().items()}


class BrokerOffsets:
    """Consumer group offsets stored on the brokers, where they are visible to lag monitors."""

    def __init__(self, spark: SparkSession, topics: KafkaTopics) -> None:
        self._spark = spark
        self._topics = topics

    def saved(self, group_id: str) -> Offsets:
        """Return the group's committed offsets."""
        with closing(self._topics.admin(self._spark)) as admin:
            commits = (
                admin.listConsumerGroupOffsets(group_id)
                .partitionsToOffsetAndMetadata()
                .get()
            )
            return {
                (p.topic(), p.partition()): info.offset()
                for p, info in commits.items()
                if info
            }

    def save(self, group_id: str, messages: DataFrame, consumer: str) -> None:
        """Commit the offset following the last of the given messages in each partition."""
        kafka = self._spark._jvm.org.apache.kafka
        commits = {
            kafka.common.TopicPartition(
                *partition
            ): kafka.clients.consumer.OffsetAndMetadata(offset)
            for partition, offset in collect_offsets(
                compute_next_offsets(messages)
            ).items()
        }
        if commits:
            with closing(self._topics.admin(self._spark)) as admin:
                admin.alterConsumerGroupOffsets(group_id, commits).all().get()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        times.in_utc(col("timestamp")).alias("received_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("value"),
    )


def _offsets_to_json(offsets: Offsets) -> str:
    by_topic = defaultdict(dict)
    for (topic, partition), offset in offsets.items():
        by_topic[topic][str(partition)] = offset
    return json.dumps(by_topic, sort_keys=True)
