"""Hand over the feed between deployments using only the committed offsets."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from feedloom.feed.interactions import label_counts
from feedloom.sources.folders import read_output
from feedloom.sources.offsets import (
    OffsetStore,
    Partition,
    resolve_start_offsets,
    unread,
)
from feedloom.sources.tables import PARTITION_COLUMNS, create_small_df
from feedloom.sources.topics import FolderTopics
from feedloom.streaming import feed
from feedloom.streaming.running import Batch, Schedule
from feedloom.streaming.stopping import running


class Deployments:
    """Feed runs for one consumer group that share an output and offset store, but no checkpoint.

    Args:
        path: Output root. JSON messages go to ``messages/`` and record lineage to ``traced/``.
        partitions: All partitions of the input topics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store: OffsetStore,
        group: str,
        partitions: set[Partition],
    ) -> None:
        self._spark, self._path = spark, path
        self._store = store
        self._group = group
        self._partitions = partitions

    def run(
        self, run_number: int, stream_df: DataFrame, backlog_df: DataFrame
    ) -> DataFrame:
        """Publish the group's unread messages, initiating shutdown during the final batch.

        ``backlog_df`` holds the stream's messages as a static DataFrame. Returns one row per
        partition with the start and end offsets and counts of messages read and records published.
        """
        saved_offsets = resolve_start_offsets(
            self._store.saved(self._group), self._partitions
        )
        start_offsets = saved_offsets or dict.fromkeys(self._partitions, 0)
        pending_count = unread(backlog_df, saved_offsets).count()
        last_batch_reached = threading.Event()
        read_counts = dict.fromkeys(start_offsets, 0)

        def count_messages(batch_df: DataFrame, _: Batch) -> None:
            counts_df = batch_df.groupBy(*PARTITION_COLUMNS).agg(
                count_distinct("msg_offset")
            )
            for *partition, message_count in counts_df.collect():
                read_counts[tuple(partition)] += message_count
            if sum(read_counts.values()) >= pending_count:
                last_batch_reached.set()

        sinks = [
            count_messages,
            feed.publish_to(FolderTopics(self._path), "messages"),
            feed.publish_with_lineage(f"{self._path}/traced", run_number),
            feed.save_offsets(self._store, self._group, lambda: start_offsets),
        ]
        schedule = Schedule(f"{self._path}/checkpoint-{run_number}", interval=0)
        with running(
            feed.start_feed(unread(stream_df, saved_offsets), schedule, sinks)
        ) as query:
            while (
                start_offsets
                and not last_batch_reached.is_set()
                and not query.awaitTermination(0.05)
            ):
                pass
        # Propagate any exception from the final batch.
        query.awaitTermination()
        end_offsets = self._store.saved(self._group)
        return self._report(
            run_number,
            from_offset=start_offsets,
            next_offset=end_offsets,
            messages=read_counts,
        )

    def _report(self, run_number: int, **metrics: dict[Partition, int]) -> DataFrame:
        rows = (
            (
                run_number,
                *partition,
                *(metric[partition] for metric in metrics.values()),
            )
            for partition in self._partitions
        )
        bigint_fields = ", ".join(
            f"{name} bigint" for name in ("partition_id", *metrics)
        )
        lineage_df = read_output(
            self._spark, f"{self._path}/traced", feed.TRACED_SCHEMA, "parquet"
        )
        published_df = (
            lineage_df.where(col("run") == run_number)
            .groupBy(*PARTITION_COLUMNS)
            .agg(*label_counts())
        )
        report_df = create_small_df(
            self._spark, rows, f"run int, topic string, {bigint_fields}"
        )
        joined_df = report_df.join(
            published_df, list(PARTITION_COLUMNS), "left"
        ).fillna(0)
        return joined_df.select(*report_df.columns, "clicks", "applies")
