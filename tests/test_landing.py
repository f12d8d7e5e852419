"""Tests that landing store maintenance compacts files, expires days and keeps unread messages."""

import math
from datetime import date, datetime

import pytest

from feedloom.cli.main import main
from feedloom.functions.times import DAY
from feedloom.plans.statements import load_statement
from feedloom.plans.warehouse.queries import landing_compaction
from feedloom.sources.folders import Folder
from feedloom.sources.replay import process_available_input, in_order
from feedloom.sources.stored import AppendTable
from feedloom.sources.tables import SCHEMAS, create_small_df, table_path
from feedloom.streaming.landing import LandingStore
from feedloom.streaming.running import Schedule
from feedloom.streaming.stopping import running
from tests.building import MONDAY, messages, moment, collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.test_live_jobs import delete_last_commit


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_each_day_is_compacted_to_one_file_or_expired(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = landing_compaction(spark, data_dir)
    assert_matches_sql(
        report.drop("files", "stored_bytes"), data_dir, load_statement("retained_days")
    )
    for day in report.collect():
        assert (
            day.files == (day.state != "expired") == math.ceil(day.stored_bytes / 2**25)
        )


def test_landing_resumes_after_maintenance_and_crash(spark, tmp_path):
    daily_dfs = [
        messages(spark, "é", None, received=MONDAY + day * DAY, first_offset=2 * day)
        for day in range(3)
    ]
    store_dir = tmp_path / "store"
    schedule = Schedule(f"{tmp_path}/checkpoint", 0, 1)
    store = LandingStore(spark, str(store_dir))
    with in_order(
        daily_dfs[0].union(daily_dfs[1]).union(daily_dfs[2]), [datetime(2024, 3, 6)]
    ) as source:
        with running(store.start(source.stream(), schedule)) as query:
            source.release()
            process_available_input(query)
            report = store.tend(date(2024, 3, 6), {("app_log", 0): 3})
        counts = collect_sorted_rows(
            report, "state", "landed", "messages", "payload_bytes", "files"
        )
        assert counts == [("expired", 2, 0, 0, 0), ("unread", 2, 2, 2, 1)]
        (data_file,) = store_dir.rglob("*.parquet")
        assert collect_sorted_rows(report, "stored_bytes") == [
            (0,),
            (data_file.stat().st_size,),
        ]

        paths_before = set(store_dir.rglob("*"))
        store.tend(date(2024, 3, 6), {("app_log", 0): 3})
        assert set(store_dir.rglob("*")) == paths_before

        delete_last_commit(tmp_path / "checkpoint")
        store = LandingStore(spark, str(store_dir))
        with running(store.start(source.stream(), schedule)) as query:
            source.feed(query)
    assert collect_sorted_rows(store.read(), "msg_offset") == [(2,), (3,), (4,), (5,)]


def test_large_partition_compaction_is_parallel_and_atomic(
    spark, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("made up for the test")

    input_df = spark.range(0, 30_000, 1, 20).selectExpr(
        "IF(id % 99 > 0, 'a/b %', NULL) AS kind", "id"
    )
    table = AppendTable(spark, str(tmp_path), "kind string, id bigint", ["kind"])
    table.append(input_df, "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", raise_os_error)
        table.compact(["id"], 40_000, set())
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(input_df)

    table.compact(["id"], 40_000, set())
    assert table.remove_superseded() == [] and table.note == "first"
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(input_df)
    file_counts = {kind: count for (kind,), (count, _) in table.sizes().items()}
    assert file_counts[None] == 1 and 1 < file_counts["a/b %"] < 6
    assert len(list(tmp_path.rglob("*.parquet"))) == sum(file_counts.values())


def test_tend_command_lists_superseded_directories_without_deleting_them(
    spark, tmp_path, capsys
):
    store_dir = f"{tmp_path}/store"
    schedule = Schedule(f"{tmp_path}/checkpoint", 0, 1)
    with in_order(messages(spark, "read"), 1) as source:
        with running(
            LandingStore(spark, store_dir).start(source.stream(), schedule)
        ) as query:
            source.feed(query)
    commits_df = create_small_df(
        spark, [("g", "app_log", 0, 1, moment(0))], SCHEMAS["offset_commits"]
    )
    commits_df.write.parquet(table_path(str(tmp_path), "offset_commits"))
    main(["tend", store_dir, str(tmp_path), "2024-03-05", "g"])
    assert capsys.readouterr().out.split() == [f"{store_dir}/version=1"]
    assert (
        LandingStore(spark, store_dir).read().isEmpty()
        and (tmp_path / "store/version=1").exists()
    )
