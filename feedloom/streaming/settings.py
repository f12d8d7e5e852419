"""Configure and start the streaming feed from a properties file."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.feed.records import FeedRules
from feedloom.sources.folders import Folder
from feedloom.sources.kafka import BrokerOffsets, KafkaTopics
from feedloom.sources.offsets import (
    GroupOffsets,
    Offsets,
    OffsetStore,
    resolve_start_offsets,
)
from feedloom.sources.topics import FolderTopics, Topics
from feedloom.streaming import feed
from feedloom.streaming.running import Schedule

# Keys that every properties file must define.
REQUIRED_KEYS = (
    "streaming.checkpoint.path",
    "streaming.interval",
    "kafka.broker.list",
    "kafka.consumer.groupId",
    "kafka.source.topic.appevlog",
    "kafka.source.topic.binlog",
    "auto.offset.reset.config",
    "kafka.target.topic",
)

# Use this prefix and a path instead of a broker list to select file-based topics.
FOLDER_PREFIX = "folder:"

# Offset reset policies, including the aliases used by legacy Kafka consumers.
_START_POSITIONS = {
    "earliest": "earliest",
    "latest": "latest",
    "smallest": "earliest",
    "largest": "latest",
}

_CLIENT_PREFIX = "kafka.client."
_PROPERTY_PATTERN = re.compile(r"\s*([^#!=:\s][^=:\s]*)\s*[=:]?\s*(.*?)\s*")


@dataclass(frozen=True)
class FeedSettings:
    """Configuration for the streaming feed. See the README for the corresponding property keys."""

    topics: Topics
    sources: tuple[str, ...]
    target: str
    group: str
    schedule: Schedule
    quarantine: str
    offset_store: str | None = None
    rules: FeedRules = FeedRules()
    preview: int = 10

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "FeedSettings":
        """Load a properties file from a local path or a URI with a scheme such as ``hdfs:``."""
        if re.match(r"\w+:/", path):
            folder, _, filename = path.rpartition("/")
            return cls.from_properties(
                parse_properties(Folder(spark, folder).read_text(filename))
            )
        return cls.from_properties(
            parse_properties(Path(path).read_text(encoding="utf-8"))
        )

    @classmethod
    def from_properties(cls, properties: Mapping[str, str]) -> "FeedSettings":
        """Validate the properties and convert them to typed settings."""
        missing_keys = [key for key in REQUIRED_KEYS if not properties.get(key)]
        if missing_keys:
            raise ValueError(f"missing settings: {', '.join(missing_keys)}")
        (
            checkpoint,
            interval,
            brokers,
            group,
            app_topic,
            binlog_topic,
            offset_reset,
            target,
        ) = (properties[key] for key in REQUIRED_KEYS)
        if offset_reset not in _START_POSITIONS:
            raise ValueError(
                f"the start position is earliest or latest, not {offset_reset!r}"
            )
        return cls(
            topics=_topics(brokers, group, _START_POSITIONS[offset_reset], properties),
            sources=tuple(dict.fromkeys((app_topic, binlog_topic))),
            target=target,
            group=group,
            schedule=Schedule(checkpoint, float(interval)),
            quarantine=properties.get("feed.quarantine.path")
            or f"{checkpoint.rstrip('/')}-rejects",
            offset_store=properties.get("feed.offsets.path") or None,
            rules=FeedRules(
                zone=properties.get("feed.time.zone") or "UTC",
                click_page=properties.get("feed.click.page") or None,
                true_inserts_only=_parse_bool(properties, "feed.true.inserts.only"),
                fail_on_reject=_parse_bool(properties, "feed.fail.on.reject"),
            ),
            preview=int(properties.get("feed.preview.records") or cls.preview),
        )

    def group_offsets(self, spark: SparkSession) -> GroupOffsets | None:
        """Return the group's offset store: the configured table, else Kafka if used, else None."""
        if self.offset_store:
            return OffsetStore(spark, self.offset_store)
        return (
            BrokerOffsets(spark, self.topics)
            if isinstance(self.topics, KafkaTopics)
            else None
        )


def parse_properties(text: str) -> dict[str, str]:
    """Parse ``key=value`` lines, skipping comment lines that start with ``#`` or ``!``.

    A trailing backslash continues the line. A backslash before a non-word character escapes it.
    """
    lines = re.sub(r"(?m)^\s*[#!].*|\\\r?\n[ \t]*", "", text).splitlines()
    matches = filter(None, map(_PROPERTY_PATTERN.fullmatch, lines))
    return {match[1]: re.sub(r"\\(\W)", r"\1", match[2]) for match in matches}


def start_configured_feed(
    spark: SparkSession, settings: FeedSettings
) -> StreamingQuery:
    """Start the streaming feed.

    Resumes from the checkpoint if one exists. Otherwise starts from the group's committed offsets
    if every partition has one, falling back to the beginning of all partitions. Raises
    ``ValueError`` if the brokers have deleted messages that the group has not consumed.
    """
    topics = settings.topics
    sources = settings.sources
    group = settings.group
    sinks = [
        feed.publish_to(topics, settings.target),
        feed.quarantine_rejects(settings.quarantine),
    ]
    offsets = None
    if store := settings.group_offsets(spark):
        get_offsets = partial(_get_resumable_offsets, spark, settings, store)
        offsets = feed.pin_start_offsets(spark, settings.schedule, get_offsets)
        get_start_offsets = (
            None if offsets else partial(_get_earliest_offsets, spark, settings)
        )
        sinks.append(feed.save_offsets(store, group, get_start_offsets))
    if settings.preview:
        sinks.append(feed.PreviewSink(settings.preview))
    messages_df = topics.subscribe(spark, sources, offsets)
    return feed.start_feed(messages_df, settings.schedule, sinks, settings.rules)


def _get_resumable_offsets(
    spark: SparkSession, settings: FeedSettings, store: GroupOffsets
) -> Offsets:
    topics, group = settings.topics, settings.group
    offsets = resolve_start_offsets(
        store.saved(group), topics.partitions(spark, settings.sources)
    )
    if offsets and (earliest_offsets := topics.expired(spark, offsets)):
        raise ValueError(
            f"offsets of group {group} have expired; move them to at least {earliest_offsets}"
        )
    return offsets


def _get_earliest_offsets(spark: SparkSession, settings: FeedSettings) -> Offsets:
    zero_offsets = dict.fromkeys(settings.topics.partitions(spark, settings.sources), 0)
    return zero_offsets | settings.topics.expired(spark, zero_offsets)


def _topics(
    brokers: str, group: str, offset_reset: str, properties: Mapping[str, str]
) -> Topics:
    batch_limit = int(properties.get("feed.batch.limit") or 0) or None
    if not brokers.startswith(FOLDER_PREFIX):
        client_options = {
            key.removeprefix(_CLIENT_PREFIX): value
            for key, value in properties.items()
            if key.startswith(_CLIENT_PREFIX)
        }
        return KafkaTopics(brokers, group, offset_reset, batch_limit, client_options)
    if offset_reset != "earliest":
        raise ValueError(
            "topics in folders can only be read from the earliest position"
        )
    file_format = properties.get("feed.folder.format") or "parquet"
    if file_format == "text" and properties.get("feed.offsets.path"):
        raise ValueError("lines of text have no offsets to save")
    batch_bytes = int(properties.get("feed.batch.bytes") or 0) or None
    max_files = None if batch_bytes else batch_limit
    return FolderTopics(
        brokers.removeprefix(FOLDER_PREFIX), file_format, max_files, batch_bytes
    )


def _parse_bool(properties: Mapping[str, str], key: str) -> bool:
    value = (properties.get(key) or "false").lower()
    if value not in ("true", "false"):
        raise ValueError(f"{key} is true or false, not {value!r}")
    return value == "true"
