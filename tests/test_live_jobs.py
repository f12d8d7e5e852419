"""Tests that every streaming job recovers from a crash between writing and committing a batch."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from feedloom.cli.streams import JOBS, StreamingJob
from feedloom.feed.records import RECORD_SCHEMA, FeedRules, feed_records
from feedloom.functions.times import DAY, WEEK
from feedloom.plans.statements import load_statement
from feedloom.sources.folders import read_file_sink_output, read_output
from feedloom.sources.replay import (
    process_available_input,
    replay_in_batches,
    in_order,
    replay_in_place,
)
from feedloom.sources.tables import read_table, table_path
from feedloom.sources.topics import read_messages, stream_messages
from feedloom.streaming import conversions, copies
from feedloom.streaming.applications import ApplicationCounts
from feedloom.streaming.landing import LandingStore
from feedloom.streaming.posts import PostCounts, TrendingPosts
from feedloom.streaming.running import Schedule
from feedloom.streaming.stopping import running
from feedloom.streaming.visitors import DeviceSessions, RecentPosts
from tests.building import (
    MONDAY,
    app_log,
    make_change_record,
    messages,
    moment,
    collect_sorted_rows,
)
from tests.comparing import assert_matches_sql, row_counts


def stored(table_cls):
    return lambda spark, path: table_cls(spark, path).read()


def make_append_reader(schema):
    return lambda spark, path: read_file_sink_output(spark, path, schema)


def published(schema, file_format="parquet"):
    return lambda spark, path: read_output(spark, path, schema, file_format)


# Maps each job to the name of its reference SQL statement and a reader for its output.
JOB_OUTPUTS = {
    "landing": ("raw_message_landing", make_append_reader(copies.LANDED_SCHEMA)),
    "landing-store": ("raw_message_landing", stored(LandingStore)),
    "deduplicated-feed": ("stream_dedup_feed", published(RECORD_SCHEMA, "json")),
    "enriched-feed": ("stream_enriched_feed", published(copies.ENRICHED_SCHEMA)),
    "post-counts": ("stream_post_counts", stored(PostCounts)),
    "trending-posts": ("stream_trending_posts", stored(TrendingPosts)),
    "device-sessions": ("stream_device_sessions", stored(DeviceSessions)),
    "recent-posts": ("stream_user_recent_posts", stored(RecentPosts)),
    "application-counts": ("stream_application_counts", stored(ApplicationCounts)),
    "click-apply-pairs": (
        "stream_click_apply_pairs",
        published(conversions.PAIR_SCHEMA),
    ),
    "abandoned-clicks": (
        "stream_abandoned_clicks",
        published(conversions.ABANDONED_SCHEMA),
    ),
}


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before it was written."""
    last_batch_id = max(int(file.name) for file in checkpoint.glob("commits/[0-9]*"))
    (checkpoint / "commits" / str(last_batch_id)).unlink()
    (checkpoint / "commits" / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_restart_after_crash_does_not_change_output(
    spark, awkward_tables, tmp_path, name
):
    checkpoint = tmp_path / "checkpoint"
    output = str(tmp_path / "output")
    schedule = Schedule(str(checkpoint), interval=0)
    # Both batch boundaries fall in busy hours so that sessions, windows and pairs span batches.
    batch_boundaries = [datetime(2024, 3, 4, 1, 0), datetime(2024, 3, 5, 1, 30)]
    with in_order(
        read_table(spark, awkward_tables, "raw_messages"), batch_boundaries
    ) as source:
        job = StreamingJob(
            spark, source.stream(), schedule, FeedRules(), output, awkward_tables
        )
        with running(JOBS[name](job)) as query:
            for _ in batch_boundaries:
                source.release()
                process_available_input(query)
        delete_last_commit(checkpoint)
        with running(JOBS[name](job)) as query:
            source.feed(query)
            if name == "abandoned-clicks":
                conversions.end_input(spark, query, schedule)

    statement_name, read_result = JOB_OUTPUTS[name]
    assert_matches_sql(
        read_result(spark, output), awkward_tables, load_statement(statement_name)
    )


@pytest.mark.parametrize("name", ["click-apply-pairs", "abandoned-clicks"])
def test_watermarks_evict_state_without_dropping_records(
    spark, awkward_tables, tmp_path, name
):
    schedule = Schedule(f"{tmp_path}/checkpoint", interval=0)
    with in_order(read_table(spark, awkward_tables, "raw_messages"), 3) as source:
        job = StreamingJob(
            spark, source.stream(), schedule, FeedRules(), f"{tmp_path}/output"
        )
        with running(JOBS[name](job)) as query:
            source.feed(query)

    operators_by_batch = [
        progress.stateOperators
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert not any(
        op.numRowsDroppedByWatermark for ops in operators_by_batch for op in ops
    )
    assert operators_by_batch[-1] and all(
        op.numRowsRemoved for op in operators_by_batch[-1]
    )


def create_live_job(spark, tmp_path, **options):
    """Return a job on an empty input directory and a function that sends a query one batch."""
    (tmp_path / "in").mkdir()

    def send_batch(query, batch_df):
        batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        process_available_input(query)

    stream = stream_messages(spark, f"{tmp_path}/in")
    schedule = Schedule(f"{tmp_path}/state", 0, 1)
    return (
        StreamingJob(
            spark, stream, schedule, FeedRules(), f"{tmp_path}/out", **options
        ),
        send_batch,
    )


def test_deduplication_state_stores_only_digests_and_labels(spark, tmp_path):
    job, send_batch = create_live_job(spark, tmp_path)
    with running(JOBS["deduplicated-feed"](job)) as query:
        send_batch(query, messages(spark, *[app_log()] * 2000))
        send_batch(
            query, messages(spark, app_log(), make_change_record(), first_offset=2000)
        )
    published_df = JOB_OUTPUTS["deduplicated-feed"][1](spark, job.output)
    assert collect_sorted_rows(published_df, "click_or_apply") == [
        ("apply",),
        ("click",),
    ]
    for operator_id in (0, 1):
        reader = spark.read.format("statestore").option("operatorId", operator_id)
        key_columns = reader.load(job.schedule.checkpoint).schema["key"].dataType.names
        assert set(key_columns) - {"lane"} == {"payload", "click_or_apply"}


def with_change_topic(batch_df):
    return batch_df.withColumn("topic", lit("db_change"))


@pytest.mark.parametrize(
    "name, expected",
    [
        ("click-apply-pairs", (7, 9, MONDAY, MONDAY + 60, 60)),
        ("abandoned-clicks", (8, 9, MONDAY)),
    ],
)
def test_apply_event_from_lagging_partition_is_not_dropped(
    spark, tmp_path, name, expected
):
    job, send_batch = create_live_job(
        spark, tmp_path, partitions=lambda: {("app_log", 0), ("db_change", 0)}
    )
    latest_time = MONDAY + 3 * DAY
    latest_df = messages(spark, app_log(user=1, time=latest_time), received=latest_time)
    apply_df = messages(
        spark, make_change_record(create_at=MONDAY + 60), received=MONDAY + 60
    )
    with running(JOBS[name](job)) as query:
        send_batch(query, messages(spark, app_log(), app_log(user=8)).union(latest_df))
        for batch_df in (
            latest_df,
            latest_df,
            with_change_topic(apply_df.union(latest_df)),
            latest_df,
            latest_df,
        ):
            send_batch(query, batch_df)
    assert collect_sorted_rows(JOB_OUTPUTS[name][1](spark, job.output)) == [expected]


def test_record_behind_watermark_fails_job(spark, tmp_path):
    job, send_batch = create_live_job(
        spark, tmp_path, partitions=lambda: {("app_log", 0)}
    )
    latest_df = messages(spark, "heartbeat", received=MONDAY + 3 * DAY)
    with pytest.raises(Exception, match="dropped rec"), running(
        job.click_apply_pairs()
    ) as query:
        for batch_df in (
            latest_df,
            latest_df,
            latest_df,
            with_change_topic(messages(spark, make_change_record())),
            latest_df,
        ):
            send_batch(query, batch_df)


@pytest.mark.parametrize(
    "name, keys",
    [
        ("post-counts", 1),
        ("trending-posts", 7),
        ("device-sessions", 1),
        ("recent-posts", 1),
        ("application-counts", 2),
    ],
)
def test_small_batch_reads_one_page_per_key_and_writes_few_rows(
    spark, awkward_tables, tmp_path, name, keys
):
    def make_batch(ids):
        logs = (app_log(f"d{n}", n, n) for n in ids)
        return messages(
            spark, *logs, *(make_change_record(id=n, user_id=n, post_id=n) for n in ids)
        )

    job, send_batch = create_live_job(spark, tmp_path, tables=awkward_tables)
    with running(JOBS[name](job)) as query:
        send_batch(query, make_batch(range(100, 30_100, 2)))
        with row_counts(spark) as get_row_count:
            send_batch(query, make_batch([7777]))
            assert 0 < get_row_count("Scan parquet") < 1100 * keys
            assert 0 < get_row_count("InsertInto") < 12 * keys


def test_enrichment_does_not_materialize_posts_or_batch(
    spark, awkward_tables, tmp_path, nothing_is_small, scratch_tables
):
    job, send_batch = create_live_job(spark, tmp_path, tables=awkward_tables)
    with running(job.enriched_feed()) as query:
        send_batch(query, messages(spark, app_log()))
    assert (
        JOB_OUTPUTS["enriched-feed"][1](spark, job.output).count() == 1
        and not scratch_tables
    )


@pytest.mark.parametrize("days, copied", [((0, 1, 2), False), ((1, 0, 2), True)])
def test_time_ordered_table_is_streamed_in_place(spark, tmp_path, days, copied):
    for day in days:
        daily_df = messages(spark, app_log(), received=MONDAY + day * DAY)
        daily_df.write.mode("append").parquet(str(tmp_path))
    with replay_in_batches(spark, str(tmp_path), min_batches=3, ordered=True) as source:
        assert (
            (source.pattern != str(tmp_path))
            == copied
            == (source.bytes_per_batch is None)
        )


def test_future_event_time_is_quarantined_without_dropping_other_records(
    spark, tmp_path
):
    first_df = messages(
        spark, app_log(time=MONDAY + 500 * WEEK), app_log(time="never"), app_log()
    )
    late_df = messages(
        spark, app_log(), app_log(time=MONDAY - 1), received=MONDAY + DAY
    )
    counts = PostCounts(spark, str(tmp_path / "counts"))
    quarantine_path = str(tmp_path / "untimely")
    schedule = Schedule(str(tmp_path / "checkpoint"), interval=0)
    with in_order(first_df.union(late_df), [moment(MONDAY + 1)]) as source:
        with running(counts.start(source.stream(), schedule, quarantine_path)) as query:
            source.feed(query)

    assert collect_sorted_rows(counts.read()) == [(9, MONDAY, 2, 0)]
    quarantined_df = read_output(spark, quarantine_path, "event_time bigint", "parquet")
    assert collect_sorted_rows(quarantined_df) == [
        (None,),
        (MONDAY - 1,),
        (MONDAY + 500 * WEEK,),
    ]


def test_landed_messages_can_be_replayed(spark, awkward_tables, tmp_path):
    source_path = table_path(awkward_tables, "raw_messages")
    for sink_path in (f"{tmp_path}/landed", f"{tmp_path}/landed-again"):
        stream = replay_in_place(spark, source_path).stream()
        copies.start_landing(
            stream, Schedule(f"{sink_path}-checkpoint"), sink_path
        ).awaitTermination()
        source_path = sink_path
    replayed_df = feed_records(read_messages(spark, source_path))
    assert_matches_sql(replayed_df, awkward_tables, load_statement("interaction_feed"))


def test_starting_job_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    with in_order(messages(spark, app_log()), 1) as source:
        schedule = Schedule(str(tmp_path / "checkpoint"), shuffle_tasks=3)
        copies.start_landing(
            source.stream(), schedule, str(tmp_path / "out")
        ).awaitTermination()
    assert spark.conf.getAll == original_conf
