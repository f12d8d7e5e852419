"""Batch jobs are idempotent, safe to retry and accept out-of-order input. All data is synthetic."""

import json
from pathlib import Path

import pytest

from feedloom.analytics.audiences import PostReach
from feedloom.feed.events import app_events
from feedloom.functions.times import DAY, HOUR
from feedloom.jobs.applications import ApplicationTable
from feedloom.jobs.event_files import Backfill, export_event_lines
from feedloom.jobs.event_table import EventTable
from feedloom.jobs.gate import QualityGate
from feedloom.jobs.history import InteractionHistory
from feedloom.jobs.post_stats import DailyPostStats
from feedloom.sources.stored import DatePartitionedTable
from feedloom.sources.tables import SCHEMAS, create_small_df
from tests.building import (
    MONDAY,
    app_log,
    archive,
    make_change_record,
    make_feed_message,
    interactions,
    messages,
    collect_sorted_rows,
)


def list_partition_files(df, partition_date):
    files = {file for file in df.inputFiles() if partition_date in file}
    assert files
    return files


def test_history_counts_each_message_once(spark, tmp_path):
    history = InteractionHistory(spark, str(tmp_path))
    archive_df = archive(
        spark, make_feed_message(), make_feed_message(time=MONDAY - DAY), "{", None
    )
    history.load(archive_df.union(archive_df))
    assert collect_sorted_rows(history.quarantined(), "msg_offset", "value") == [
        (2, "{"),
        (3, None),
    ]
    unaffected_files = list_partition_files(history.read(), "2024-03-03")

    history.merge(messages(spark, app_log(), app_log(), first_offset=62))
    history.merge(messages(spark, app_log(), app_log(), first_offset=62))
    overlapping_df = messages(
        spark, app_log(), app_log(), app_log(time="never"), first_offset=63
    )
    InteractionHistory(spark, str(tmp_path)).merge(overlapping_df)

    merged_df = InteractionHistory(spark, str(tmp_path)).read()
    assert collect_sorted_rows(merged_df, "event_time", "copies") == [
        (None, 1),
        (MONDAY - DAY, 1),
        (MONDAY, 4),
    ]
    assert list_partition_files(merged_df, "2024-03-03") == unaffected_files


def test_manifest_size_is_constant_across_merges(spark, tmp_path):
    history = InteractionHistory(spark, str(tmp_path))
    batches = [
        messages(spark, app_log(), received=MONDAY + hour * HOUR, first_offset=hour)
        for hour in (0, 3, 1, 2)
    ]
    for batch_df in batches + batches[:2]:
        history.merge(batch_df)
    assert collect_sorted_rows(history.read(), "copies") == [(4,)]
    manifests = list(tmp_path.glob("interactions/*/_manifest.json"))
    assert len(manifests) == len(list(tmp_path.glob("ledger/page-*"))) == 4
    assert len({manifest.stat().st_size for manifest in manifests}) == 1


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    def simulate_failure(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "replace", simulate_failure)
        InteractionHistory(spark, str(tmp_path)).merge(messages(spark, app_log()))
    history = InteractionHistory(spark, str(tmp_path))
    history.merge(messages(spark, app_log()))
    assert collect_sorted_rows(history.read(), "copies") == [(1,)]


def test_stale_change_does_not_restore_deleted_application(spark, tmp_path):
    table = ApplicationTable(spark, str(tmp_path))
    snapshot = [
        (application_id, 7, 9, "sent", 1, MONDAY + DAY, None)
        for application_id in (1, 2, 3)
    ]
    table.load(create_small_df(spark, snapshot, SCHEMAS["applications"]))
    newer_df = messages(
        spark,
        make_change_record("delete", modify_at=20),
        make_change_record("update", id=2, status=None, modify_at=20),
        make_change_record("ddl"),
        make_change_record(id="x"),
    )
    older_df = messages(
        spark,
        make_change_record(modify_at=10),
        make_change_record(id=2, modify_at=10),
        first_offset=9,
    )
    for batch_df in (newer_df, older_df, newer_df):
        table.merge(batch_df)
        assert collect_sorted_rows(table.read(), "id", "status") == [
            (2, None),
            (3, "sent"),
        ]
    assert collect_sorted_rows(table.unusable(), "msg_offset") == [(2,), (3,)]


def test_daily_stats_deduplicate_users_across_loads(spark, tmp_path):
    stats = DailyPostStats(spark, str(tmp_path))
    stats.update(
        archive(spark, make_feed_message(), make_feed_message(time=MONDAY + DAY))
    )
    unaffected_files = list_partition_files(stats.read(), "2024-03-05")
    for _ in range(2):
        stats.update(
            archive(
                spark, make_feed_message(), make_feed_message("other"), first_offset=2
            )
        )
        assert collect_sorted_rows(stats.read(), "clicks", "users", "devices") == [
            (1, 1, 1),
            (2, 1, 2),
        ]
    assert list_partition_files(stats.read(), "2024-03-05") == unaffected_files


def test_reach_sketches_merge_across_loads(spark, tmp_path):
    reach = PostReach(spark, str(tmp_path))
    for devices, day in (("ab", 0), ("bc", 0), ("cd", 7)):
        reach.add(
            interactions(
                spark, [(d, None, 9, "click", MONDAY + day * DAY) for d in devices]
            )
        )
    assert collect_sorted_rows(reach.weekly(), "days", "devices") == [
        (1, 2),
        (1, 3),
        (2, 4),
    ]


def test_repair_rewrites_only_affected_partitions(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    encoded_logs = [
        app_log(time="2024-03-04+00%3A00%3a00"),
        app_log(time="2024-03-04%252000:00:00"),
    ]
    table.store(
        messages(spark, *encoded_logs).union(
            messages(spark, app_log(), received=MONDAY + DAY)
        )
    )
    unaffected_files = list_partition_files(table.read(), "2024-03-05")

    table.repair_encoded_times()
    files_after_repair = set(table.read().inputFiles())
    table.repair_encoded_times()
    assert unaffected_files < files_after_repair == set(table.read().inputFiles())
    expected = [("-", False), (str(MONDAY), False), (str(MONDAY), True)]
    assert collect_sorted_rows(table.read(), "time", "repaired") == expected


def test_quality_gate_quarantines_failing_hour_until_corrected(spark, tmp_path):
    gate = QualityGate(spark, str(tmp_path))
    at_threshold_df = messages(spark, None, *[app_log()] * 19)
    over_threshold_df = messages(
        spark, None, *[app_log()] * 18, received=MONDAY + HOUR, first_offset=20
    )
    for _ in range(2):
        gate.run(at_threshold_df.union(over_threshold_df))
        assert collect_sorted_rows(gate.report(), "passed", "published") == [
            (False, 0),
            (True, 19),
        ]
        assert collect_sorted_rows(
            gate.held(), *over_threshold_df.columns
        ) == collect_sorted_rows(over_threshold_df)

    gate.run(gate.held().where("value IS NOT NULL"), shrink=True)
    assert collect_sorted_rows(gate.report(), "passed", "published") == [
        (True, 18),
        (True, 19),
    ]
    assert gate.held().isEmpty()


def test_quality_gate_accepts_corrected_hour_and_rejects_partial_hour(spark, tmp_path):
    gate = QualityGate(spark, str(tmp_path))
    late_df = messages(spark, app_log(), first_offset=3)
    for user_ids in ("123", "456"):
        hour_df = messages(spark, *(app_log(user=user_id) for user_id in user_ids))
        gate.run(hour_df)
    with pytest.raises(ValueError, match="pass it whole"):
        gate.run(late_df)
    assert collect_sorted_rows(gate.published(), "user_id") == list(zip("456"))

    gate.run(hour_df.union(late_df))
    files = gate.published().inputFiles()
    gate.run(late_df.union(hour_df))
    assert collect_sorted_rows(gate.published(), "user_id") == list(zip("4567"))
    assert gate.published().inputFiles() == files


def test_backfill_loads_each_file_once(spark, tmp_path):
    old_rows = [("old", 1, "d\t7\t1\t/p\t9\tview\t"), ("old", 2, "cut\toff")]
    new_rows = [("new", 1, "d\t7\t1\t/p\t9\tview")]
    backfill = Backfill(spark, str(tmp_path))
    for batch_rows in (old_rows + old_rows, old_rows, old_rows + new_rows):
        backfill.load(create_small_df(spark, batch_rows, SCHEMAS["event_lines"]))
    assert (
        collect_sorted_rows(backfill.messages()) == [("d", "7", "9", "click", "1")] * 2
    )
    assert collect_sorted_rows(backfill.quarantined()) == old_rows[1:]


def test_export_writes_unsafe_events_separately(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_event_lines(
        app_events(messages(spark, app_log('深"'), app_log("a\tb"))), str(export_dir)
    )

    def read_output(subdir: str) -> str:
        return "".join(
            file.read_text("utf-8") for file in Path(export_dir, subdir).glob("part-*")
        )

    assert read_output("lines") == f'深"\t7\t{MONDAY}\t/jianzhi/index/\t9\tclick\t\n'
    assert json.loads(read_output("unsafe"))["uuid"] == "a\tb"
