"""Erasure deletes users from stored tables and data files, and prevents their re-ingestion."""

import pyarrow.parquet as pq
import pytest

from feedloom.cli.main import main
from feedloom.functions.times import DAY
from feedloom.jobs.applications import ApplicationTable
from feedloom.jobs.erasure import UserStores
from feedloom.jobs.history import InteractionHistory
from feedloom.sources.replay import in_order
from feedloom.sources.scratch import create_scratch_folder
from feedloom.sources.stored import KeyedTable
from feedloom.sources.tables import SCHEMAS, create_small_df, table_path
from feedloom.streaming.running import Schedule
from feedloom.streaming.stopping import running
from feedloom.streaming.visitors import RecentPosts
from tests.building import (
    MONDAY,
    app_log,
    archive,
    make_change_record,
    make_feed_message,
    messages,
    collect_sorted_rows,
)

# Users 7 and 8 share a device, and application 1 has a null user_id until its second change record.
PAYLOADS = [
    app_log(user=7),
    app_log(user=8),
    app_log(user="-"),
    make_change_record(id=1, user_id=None, modify_at=MONDAY),
    make_change_record("update", id=1, user_id=7, modify_at=MONDAY + 1),
    make_change_record(id=2, user_id=8),
    make_change_record("delete", id=3, user_id=7),
]


def create_user_stores(spark, folder):
    table_classes = (InteractionHistory, ApplicationTable, RecentPosts)
    return UserStores(
        *(
            table_cls(spark, f"{folder}/{table_cls.__name__}")
            for table_cls in table_classes
        )
    )


def load(spark, stores, messages_df):
    stores.history.merge(messages_df)
    stores.applications.merge(messages_df)
    schedule = Schedule(create_scratch_folder(spark, "checkpoint"), 0, 1)
    with in_order(messages_df, 1) as source:
        with running(stores.recent_posts.start(source.stream(), schedule)) as query:
            source.feed(query)


def requests(spark, *user_ids):
    rows = [(request_id, user_id, None) for request_id, user_id in enumerate(user_ids)]
    return create_small_df(spark, rows, SCHEMAS["erasure_requests"])


def read_user_ids_from_files(folder):
    files = (
        file for file in folder.rglob("part-*.parquet") if "erased" not in file.parts
    )
    return {
        row.get("user_id")
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    }


def test_erased_user_is_removed_from_all_files_and_not_reingested(
    spark, tmp_path, either_size, scratch_tables
):
    stores = create_user_stores(spark, tmp_path)
    archived_payloads = [
        make_feed_message(user=user_id, time=MONDAY - user_id * DAY)
        for user_id in (7, 8)
    ]
    stores.history.load(archive(spark, *archived_payloads))
    load(spark, stores, messages(spark, *PAYLOADS))
    retained_rows = collect_sorted_rows(stores.read().where("NOT user_id <=> 7"))
    (unaffected_file,) = tmp_path.rglob("event_date=2024-02-25/*.parquet")
    assert read_user_ids_from_files(tmp_path) == {None, 7, 8}

    assert stores.erase(requests(spark, 7, 7, 99, None)) == []
    assert collect_sorted_rows(stores.read()) == retained_rows
    assert read_user_ids_from_files(tmp_path) == {None, 8} and unaffected_file.exists()

    files = set(tmp_path.rglob("*"))
    assert stores.erase(requests(spark, 7)) == [] and set(tmp_path.rglob("*")) == files

    reopened_stores = create_user_stores(spark, tmp_path)
    load(
        spark,
        reopened_stores,
        messages(spark, *PAYLOADS, app_log(user=7, post=5), make_change_record(id=4)),
    )
    assert collect_sorted_rows(reopened_stores.read()) == retained_rows
    assert read_user_ids_from_files(tmp_path) == {None, 8}
    assert not any(
        folder.exists() for columns, folder in scratch_tables if "user_id" in columns
    )


def test_interrupted_erasure_can_be_retried(spark, tmp_path, monkeypatch):
    def simulate_failure(*_):
        raise OSError("made up for the test")

    stores = create_user_stores(spark, tmp_path)
    load(spark, stores, messages(spark, *PAYLOADS))
    retained_rows = collect_sorted_rows(stores.read().where("NOT user_id <=> 7"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "rewrite", simulate_failure)
        stores.erase(requests(spark, 7))
    assert (
        collect_sorted_rows(
            create_user_stores(spark, tmp_path).read().where("NOT user_id <=> 7")
        )
        == retained_rows
    )

    assert stores.erase(requests(spark, 7)) == []
    assert collect_sorted_rows(
        stores.read()
    ) == retained_rows and 7 not in read_user_ids_from_files(tmp_path)


def test_erasure_request_applies_to_later_loads(spark, tmp_path):
    stores = create_user_stores(spark, tmp_path)
    assert stores.erase(requests(spark)) == stores.erase(requests(spark, 7)) == []
    stores.history.load(
        archive(spark, make_feed_message(user=7), make_feed_message(user=8))
    )
    snapshot = [
        (user_id, user_id, 9, "sent", MONDAY, MONDAY, None) for user_id in (7, 8)
    ]
    stores.applications.load(create_small_df(spark, snapshot, SCHEMAS["applications"]))
    assert collect_sorted_rows(stores.read(), "store", "user_id") == [
        ("applications", 8),
        ("history", 8),
    ]


def test_erase_command_reports_versions_from_earlier_runs_without_deleting_them(
    spark, tmp_path
):
    table_dir = tmp_path / "table"
    ApplicationTable(spark, str(table_dir)).merge(messages(spark, *PAYLOADS))
    requests(spark, 7).write.parquet(table_path(str(tmp_path), "erasure_requests"))
    with pytest.raises(SystemExit) as exc_info:
        main(["erase", "applications", str(table_dir), str(tmp_path)])
    assert str(exc_info.value).splitlines()[1:] == [f"{table_dir}/rows/version=1"]
    assert 7 in read_user_ids_from_files(table_dir / "rows/version=1")
    assert collect_sorted_rows(
        ApplicationTable(spark, str(table_dir)).read(), "user_id"
    ) == [(8,)]
