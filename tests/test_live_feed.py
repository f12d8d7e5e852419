"""Tests for the streaming feed's settings, restarts, offsets and preview, on synthetic messages."""

import json
import signal
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from feedloom.cli.main import main
from feedloom.feed.records import FeedRules
from feedloom.plans.feed import queries
from feedloom.session import session_settings
from feedloom.sources.folders import read_output
from feedloom.sources.kafka import KafkaTopics
from feedloom.sources.offsets import OffsetStore, resolve_start_offsets, unread
from feedloom.sources.tables import read_table
from feedloom.streaming import feed, stopping
from feedloom.streaming.running import Schedule
from feedloom.streaming.settings import (
    FeedSettings,
    parse_properties,
    start_configured_feed,
)
from feedloom.streaming.stopping import request_stop, run_until_stopped
from tests.building import app_log, make_change_record, messages, collect_sorted_rows
from tests.comparing import physical_plan
from tests.test_live_jobs import delete_last_commit

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "conf" / "feed.properties"
TOPIC_PARTITION = ("app_log", 0)


@pytest.fixture
def settings(tmp_path):
    """Return feed settings for two empty topic directories.

    The feed processes all available input and then terminates.
    """
    for topic in ("app_log", "db_change"):
        (tmp_path / topic).mkdir()
    overrides = {
        "kafka.broker.list": f"folder:{tmp_path}",
        "feed.quarantine.path": f"{tmp_path}/rejects",
        "feed.offsets.path": f"{tmp_path}/offsets",
    }
    base_settings = FeedSettings.from_properties(
        parse_properties(EXAMPLE_CONFIG_PATH.read_text()) | overrides
    )
    return replace(base_settings, schedule=Schedule(f"{tmp_path}/checkpoint"))


def append_to_topic(spark, settings, topic, *payloads, first_offset=0):
    messages_df = messages(spark, *payloads, first_offset=first_offset)
    messages_df.write.mode("append").parquet(settings.topics.path(topic))


def read_published_user_ids(spark, settings):
    published_messages = settings.topics.published(spark, settings.target).collect()
    return sorted(
        json.loads(message.value)["user_id"] for message in published_messages
    )


def test_loads_example_config(spark):
    loaded = FeedSettings.read(spark, str(EXAMPLE_CONFIG_PATH))
    assert loaded == FeedSettings.read(spark, EXAMPLE_CONFIG_PATH.as_uri())
    assert isinstance(loaded.topics, KafkaTopics)
    assert (loaded.sources, loaded.target) == (("app_log", "db_change"), "interactions")
    assert (loaded.schedule, loaded.rules) == (
        Schedule("hdfs:///feed/checkpoint", 10),
        FeedRules(),
    )


def test_parses_properties_syntax():
    text = "# note\\\n a = 1 \n! other\nb:host\\:9092,\\\n    next\n\nc\nd=x=y\n"
    assert parse_properties(text) == {
        "a": "1",
        "b": "host:9092,next",
        "c": "",
        "d": "x=y",
    }


@pytest.mark.parametrize(
    "wrong, complaint",
    [
        ({"kafka.target.topic": ""}, "missing settings: kafka.target.topic"),
        ({"auto.offset.reset.config": "soon"}, "earliest or latest"),
        ({"feed.fail.on.reject": "yes"}, "true or false"),
        (
            {"kafka.broker.list": "folder:/t", "auto.offset.reset.config": "largest"},
            "earliest",
        ),
    ],
)
def test_rejects_invalid_settings(wrong, complaint):
    with pytest.raises(ValueError, match=complaint):
        FeedSettings.from_properties(
            parse_properties(EXAMPLE_CONFIG_PATH.read_text()) | wrong
        )


def test_saved_offsets_are_used_only_if_every_partition_has_one():
    saved = {("a", 0): 5, ("a", 1): 0, ("gone", 0): 9}
    assert resolve_start_offsets(saved, {("a", 0), ("a", 1)}) == {
        ("a", 0): 5,
        ("a", 1): 0,
    }
    assert resolve_start_offsets(saved, {("a", 0), ("b", 0)}) == {}


def test_offset_filter_is_pushed_down_to_scan(spark, awkward_tables):
    unread_df = unread(
        read_table(spark, awkward_tables, "raw_messages"), {TOPIC_PARTITION: 4321}
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(msg_offset,4321)" in physical_plan(unread_df)


def test_resumes_from_saved_offsets_and_recovers_from_crash(spark, settings):
    OffsetStore(spark, settings.offset_store).save(
        settings.group, messages(spark, ""), "earlier"
    )
    append_to_topic(spark, settings, "app_log", app_log(user=1), app_log(user=2), None)
    append_to_topic(
        spark, settings, "db_change", make_change_record(user_id=3), first_offset=3
    )
    start_configured_feed(spark, settings).awaitTermination()
    assert read_published_user_ids(spark, settings) == ["2", "3"]

    delete_last_commit(Path(settings.schedule.checkpoint))
    append_to_topic(
        spark, settings, "app_log", app_log(user=4), "heartbeat", first_offset=7
    )
    for _ in range(2):
        start_configured_feed(spark, settings).awaitTermination()
        assert read_published_user_ids(spark, settings) == ["2", "3", "4"]
    rejected_df = read_output(
        spark, settings.quarantine, "msg_offset bigint, reason string", "parquet"
    )
    assert collect_sorted_rows(rejected_df) == [(2, "null_message")]
    assert OffsetStore(spark, settings.offset_store).saved(settings.group) == {
        TOPIC_PARTITION: 9
    }


def test_failed_publish_does_not_commit_offsets(spark, settings):
    append_to_topic(spark, settings, "app_log", app_log(user=1), None)
    with pytest.raises(Exception, match="rejected as null_message"):
        strict_settings = replace(settings, rules=FeedRules(fail_on_reject=True))
        start_configured_feed(spark, strict_settings).awaitTermination()
    assert OffsetStore(spark, settings.offset_store).saved(settings.group) == {}

    start_configured_feed(spark, settings).awaitTermination()
    assert read_published_user_ids(spark, settings) == ["1"]


def test_consumer_can_rewind_offsets_only_on_first_commit(spark, tmp_path):
    store = OffsetStore(spark, str(tmp_path))
    for consumer, offset, expected in [
        ("a", 50, 51),
        ("b", 9, 10),
        ("b", 19, 20),
        ("b", 9, 20),
    ]:
        store.save("group", messages(spark, "", first_offset=offset), consumer)
        assert store.saved("group") == {TOPIC_PARTITION: expected}


@pytest.mark.parametrize("by_signal", [True, False])
def test_graceful_shutdown_completes_current_batch(spark, settings, by_signal):
    def trigger_shutdown(*_):
        if by_signal:
            signal.raise_signal(signal.SIGTERM)
        else:
            request_stop(spark, settings.schedule.checkpoint)

    append_to_topic(spark, settings, "app_log", app_log(user=1))
    stream = settings.topics.subscribe(spark, settings.sources)
    batch_handlers = [
        trigger_shutdown,
        feed.publish_to(settings.topics, settings.target),
    ]
    schedule = replace(settings.schedule, interval=0.1)
    run_until_stopped(
        spark, schedule, lambda: feed.start_feed(stream, schedule, batch_handlers)
    )
    assert read_published_user_ids(spark, settings) == ["1"]
    assert Path(schedule.checkpoint, "commits", "0").exists()
    assert not spark.streams.active


def test_graceful_shutdown_waits_for_batch_without_timeout(monkeypatch):
    query = MagicMock(lastProgress=None)
    sleep_durations = []

    def advance_one_hour(_):
        sleep_durations.append(3600)
        query.lastProgress = MagicMock() if len(sleep_durations) == 48 else None

    mock_time = MagicMock(
        sleep=advance_one_hour, monotonic=lambda: sum(sleep_durations)
    )
    monkeypatch.setattr(stopping, "time", mock_time)
    stopping.stop_when_idle(query)
    assert len(sleep_durations) == 48 and query.stop.called


def test_stop_command_requires_checkpoint(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["stop", str(tmp_path)])


def test_preview_prints_ten_untruncated_records(spark, tmp_path, capsys):
    logs = [app_log("深" * 500, user) for user in range(12)]
    messages(spark, None, *logs).write.parquet(str(tmp_path / "raw_messages.parquet"))
    preview_records = queries.feed_preview(spark, str(tmp_path)).collect()

    header, *lines = capsys.readouterr().out.splitlines()
    assert header == "--- batch 0 ---"
    assert [json.loads(line) for line in lines] == [
        record.asDict() for record in preview_records
    ]
    assert len({record.user_id for record in preview_records}) == 10
    assert {record.uuid for record in preview_records} == {"深" * 500}
