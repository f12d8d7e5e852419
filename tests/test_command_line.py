"""In-process tests of the CLI commands, using synthetic messages."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feedloom.cli.main import main
from feedloom.cli.tables import UPDATES
from feedloom.functions.times import HOUR
from feedloom.jobs.publishing import read_published_records
from feedloom.plans.catalog import get_all_queries
from feedloom.plans.statements import load_statement
from feedloom.session import session_settings
from feedloom.sources.tables import read_table
from feedloom.sources.topics import FolderTopics
from feedloom.streaming.visitors import RecentPosts
from tests.building import (
    MONDAY,
    app_log,
    archive,
    make_change_record,
    make_feed_message,
    interactions,
    collect_sorted_rows,
)
from tests.comparing import assert_matches_sql
from tests.test_live_feed import EXAMPLE_CONFIG_PATH


@pytest.fixture
def topics(tmp_path):
    for topic, payloads in {
        "app_log": [app_log()],
        "db_change": [make_change_record("reinsert")],
    }.items():
        (tmp_path / "topics" / topic).mkdir(parents=True)
        (tmp_path / "topics" / topic / "messages.txt").write_text("\n".join(payloads))
    return str(tmp_path / "topics")


def test_list_command_and_readme_include_every_query(capsys):
    main(["list"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert set(get_all_queries()) <= set(readme.split("`"))


def test_batch_command(spark, topics, tmp_path):
    options = ["--format", "text", "--zone", "Asia/Shanghai", "--true-inserts-only"]
    main(["batch", topics, f"{tmp_path}/feed", *options])
    output_df = read_published_records(spark, f"{tmp_path}/feed")
    assert collect_sorted_rows(output_df) == [
        ("d", "7", "9", "click", str(MONDAY - 8 * HOUR))
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path, nothing_is_small):
    files = {
        "big.tsv": [f'深"\t{i}\t' for i in range(3000)],
        "small.tsv": ["a", "", "b"],
    }
    (tmp_path / "files").mkdir()
    for name, lines in files.items():
        (tmp_path / "files" / name).write_text("\n".join(lines), "utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5k"}):
        main(["lines", f"{tmp_path}/files", f"{tmp_path}/event_lines.parquet"])

    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path), "event_lines")) == expected
    )


def test_stream_and_live_commands(spark, topics, tmp_path):
    config_path = tmp_path / "feed.properties"
    config_path.write_text(f"""{EXAMPLE_CONFIG_PATH.read_text()}
        streaming.checkpoint.path={tmp_path}/checkpoint
        kafka.broker.list=folder:{topics}
        feed.folder.format=text
        feed.quarantine.path=
        """)
    main(["stream", str(config_path), "--drain"])
    assert FolderTopics(topics).published(spark, "interactions").count() == 2

    main(["live", "recent-posts", str(config_path), f"{tmp_path}/recent", "--drain"])
    recent_posts = RecentPosts(spark, f"{tmp_path}/recent/output")
    assert collect_sorted_rows(recent_posts.read()) == [(7, 1, 9, MONDAY, "apply")]


def test_query_reads_exported_history(spark, awkward_tables, tmp_path):
    main(["update", "load-history", f"{tmp_path}/stored", awkward_tables])
    main(["export", "history", f"{tmp_path}/stored", f"{tmp_path}/export"])
    options = ["--history", f"{tmp_path}/export", "--output", f"{tmp_path}/sessions"]
    main(["query", "device_sessions", str(tmp_path), *options])
    output_df = spark.read.parquet(f"{tmp_path}/sessions")
    assert_matches_sql(output_df, awkward_tables, load_statement("device_sessions"))


def test_query_ignores_exported_history_unless_specified(spark, tmp_path):
    archive(spark, make_feed_message("archived")).write.parquet(
        f"{tmp_path}/feed_archive.parquet"
    )
    stale_df = interactions(spark, [("exported", 7, 9, "click", MONDAY)])
    stale_df.write.parquet(f"{tmp_path}/interaction_history.parquet")
    assert collect_sorted_rows(
        get_all_queries()["device_sessions"](spark, tmp_path), "uuid"
    ) == [("archived",)]


def test_every_update_writes_its_table(spark, awkward_tables, tmp_path):
    def run_update(job: str) -> None:
        main(["update", job, str(tmp_path / job), awkward_tables])
        assert any((tmp_path / job).rglob("part-*"))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_update, UPDATES))
