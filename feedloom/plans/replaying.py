"""Replay stored raw messages through a streaming job."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.sizes import estimate_task_count
from feedloom.plans.inputs import raw_messages
from feedloom.sources.replay import Replay, replay_in_batches
from feedloom.sources.scratch import create_scratch_folder
from feedloom.sources.tables import table_path
from feedloom.streaming.running import Schedule
from feedloom.streaming.stopping import running

StartCallback = Callable[[DataFrame, Schedule], StreamingQuery]
FinishCallback = Callable[[SparkSession, StreamingQuery, Schedule], None]

MIN_BATCHES = 3


def replay_raw_messages(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> AbstractContextManager[Replay]:
    """Create a micro-batch replay source for all raw messages, in arrival order if ``ordered``."""
    return replay_in_batches(
        spark, table_path(data_dir, "raw_messages"), MIN_BATCHES, ordered
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    start: StartCallback,
    ordered: bool = False,
    finish: FinishCallback | None = None,
) -> None:
    """Start a streaming job, replay all raw messages, call ``finish`` if given, then stop it."""
    schedule = Schedule(
        create_scratch_folder(spark, "checkpoint"),
        interval=0,
        shuffle_tasks=estimate_task_count(raw_messages(spark, data_dir)),
    )
    with (
        replay_raw_messages(spark, data_dir, ordered) as source,
        running(start(source.stream(), schedule)) as query,
    ):
        source.feed(query)
        if finish:
            finish(spark, query, schedule)
