"""Test that folder and table updates are atomic and non-destructive."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from feedloom.sources import stored
from feedloom.sources.folders import Folder
from feedloom.sources.scratch import CHECKPOINT_SETTING, materialize, short_lived_tables
from feedloom.sources.stored import DatePartitionedTable, KeyedTable, find_unused_paths
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows

DATED_SCHEMA = "number int, day date"
KEYED_SCHEMA = "key int, number int"
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def test_replace_changes_only_written_and_specified_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    assert collect_sorted_rows(table.read()) == []
    table.replace(
        create_small_df(spark, [(1, FIRST), (2, SECOND), (3, None)], DATED_SCHEMA)
    )
    null_partition_files = table.read([None]).inputFiles()

    table.replace(
        create_small_df(spark, [(4, FIRST)], DATED_SCHEMA),
        [SECOND.isoformat()],
        note="second",
    )
    reopened = DatePartitionedTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    assert collect_sorted_rows(reopened.read()) == [(3, None), (4, FIRST)]
    assert reopened.read([None]).inputFiles() == null_partition_files
    assert reopened.note == "second"


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.upsert(create_small_df(spark, [(1, 1)], KEYED_SCHEMA))
    with pytest.raises(Exception, match="halfway"):
        table.upsert(
            table.read().withColumn("number", raise_error("halfway").cast("int"))
        )
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["version=1"]


def test_stale_writer_fails_on_version_conflict(spark, tmp_path):
    first_writer, stale_writer = (
        KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"]) for _ in range(2)
    )
    first_writer.upsert(create_small_df(spark, [(1, 1)], KEYED_SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.upsert(create_small_df(spark, [(1, 2)], KEYED_SCHEMA))


def test_upserts_deletes_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], "number = 0", max_layers=2
    )
    for rows, expected in [
        ([(1, 1), (2, 2), (None, 3)], [(None, 3), (1, 1), (2, 2)]),
        ([(1, 0), (None, 4)], [(None, 4), (2, 2)]),
        ([(3, 5)], [(None, 4), (2, 2), (3, 5)]),
        ([(1, 6), (2, 0)], [(None, 4), (1, 6), (3, 5)]),
    ]:
        table.upsert(create_small_df(spark, rows, KEYED_SCHEMA))
        assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(
        table.read(create_small_df(spark, [(None, 0), (2, 0)], KEYED_SCHEMA))
    ) == [(None, 4)]
    assert find_unused_paths(spark, str(tmp_path)) == [
        f"{tmp_path}/version={n}" for n in (1, 2)
    ]


def test_compaction_skips_large_layer_and_writer_expires_only_own_versions(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), KEYED_SCHEMA, ["key"], "number = 0", max_layers=3
        )

    monkeypatch.setattr(stored, "_GRACE_UPDATES", 1)
    open_table().upsert(spark.range(50_000).selectExpr("int(id) AS key", "1 AS number"))
    open_table().upsert(create_small_df(spark, [(0, 0)], KEYED_SCHEMA))
    table = open_table()
    for key in range(1, 9):
        table.upsert(create_small_df(spark, [(key, 0)], KEYED_SCHEMA))

    assert collect_sorted_rows(table.read().agg(F.min("key"), count("*"))) == [
        (9, 49_991)
    ]
    assert any("version=1/" in file for file in table.read().inputFiles())
    assert (tmp_path / "version=2").exists() and len(list(tmp_path.iterdir())) <= 5


def test_unused_paths_exclude_current_table_data(spark, tmp_path):
    path = f"{tmp_path}/table"
    table = DatePartitionedTable(spark, path, DATED_SCHEMA, "day")
    for rows in ([(1, FIRST), (2, SECOND)], [(3, FIRST)], [(4, FIRST)]):
        table.replace(create_small_df(spark, rows, DATED_SCHEMA))
    expected = [f"{path}/version=1/day={FIRST}", f"{path}/version=2"]
    assert (
        find_unused_paths(spark, path)
        == find_unused_paths(spark, str(tmp_path))
        == expected
    )


def test_publish_once_keeps_first_write(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "batch"))
    for text in ("first", "second"):
        folder.publish_once(lambda staging: staging.write_text("file", text))
    assert folder.read_text("file") == "first"


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    with short_lived_tables():
        scoped_df = materialize(spark.range(1).coalesce(1))
    unscoped_df = materialize(spark.range(1).coalesce(1))
    assert not Folder(spark, *scoped_df.inputFiles()).exists()
    assert Folder(spark, *unscoped_df.inputFiles()).exists()
