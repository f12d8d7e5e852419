"""Landing store for raw messages, with file compaction and date-based retention."""

import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, to_date, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.sources.offsets import Offsets, unread
from feedloom.sources.scratch import materialize, release
from feedloom.sources.stored import AppendTable
from feedloom.sources.tables import create_small_df
from feedloom.streaming.copies import LANDED_SCHEMA, with_received_date
from feedloom.streaming.running import Batch, Schedule, start_foreach_batch

_LANDING_PARTITION_COLUMNS = ["topic", "received_date"]


class LandingStore:
    """Raw messages, partitioned by topic and received date.

    Holds the same rows that ``copies.start_landing`` writes. That output can be streamed by other
    jobs but never compacted, because Spark's file sink log references each file permanently.

    Args:
        target_file_bytes: Target size of compacted files. A partition is skipped while it has at
            most ``ceil(partition_bytes / (target_file_bytes / 4))`` files.
    """

    def __init__(
        self, spark: SparkSession, path: str, target_file_bytes: int = 128 * 2**20
    ) -> None:
        self._spark = spark
        self._table = AppendTable(
            spark, path, LANDED_SCHEMA, _LANDING_PARTITION_COLUMNS
        )
        self._file_bytes = target_file_bytes
        self._writing = threading.Lock()

    def read(self) -> DataFrame:
        """Return each stored message exactly once."""
        return self._table.read()

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that appends each batch exactly once, even if replayed after a failure."""
        return start_foreach_batch(
            with_received_date(messages), schedule, self._append, cache=False
        )

    def tend(self, cutoff_date: date, offsets: Offsets) -> DataFrame:
        """Expire fully consumed date partitions older than ``cutoff_date`` and compact the rest.

        ``offsets`` are the consumer's committed offsets; a topic partition without one counts as
        entirely unread. Appends from queries started by this instance block until this returns.
        Expired and superseded files written by this instance are deleted; ``find_unused_paths``
        lists those left by other runs.

        Returns one row per topic and date with its ``state`` (``recent``, ``unread`` or
        ``expired``), its message count before maintenance (``landed``), and its message, byte and
        file counts afterwards.
        """
        with self._writing:
            partition_states_df = materialize(self._days(cutoff_date, offsets))
            expired_partitions = self._table.partitions_in(
                partition_states_df.where("state = 'expired'")
            )
            self._table.compact(
                ["partition_id", "msg_offset"], self._file_bytes, expired_partitions
            )
            self._table.remove_superseded()
            report_df = materialize(
                partition_states_df.join(
                    self._contents(), _LANDING_PARTITION_COLUMNS, "left"
                ).fillna(0)
            )
            release(partition_states_df)
            return report_df

    def _append(self, messages: DataFrame, batch: Batch) -> None:
        with self._writing:
            if self._table.note != batch.name:
                self._table.append(messages, batch.name)

    def _days(self, cutoff_date: date, offsets: Offsets) -> DataFrame:
        is_recent = col("received_date") >= cutoff_date
        unread_counts_df = (
            unread(self.read().where(~is_recent), offsets)
            .groupBy(*_LANDING_PARTITION_COLUMNS)
            .count()
        )
        state = (
            when(is_recent, "recent")
            .when(col("count") > 0, "unread")
            .otherwise("expired")
        )
        landed_counts_df = (
            self.read()
            .groupBy(*_LANDING_PARTITION_COLUMNS)
            .agg(count("*").alias("landed"))
        )
        return landed_counts_df.join(
            unread_counts_df, _LANDING_PARTITION_COLUMNS, "left"
        ).select(*_LANDING_PARTITION_COLUMNS, state.alias("state"), "landed")

    def _contents(self) -> DataFrame:
        sizes_df = create_small_df(
            self._spark,
            ((*partition, *size) for partition, size in self._table.sizes().items()),
            "topic string, received_date string, files bigint, stored_bytes bigint",
        )
        return (
            self.read()
            .groupBy(*_LANDING_PARTITION_COLUMNS)
            .agg(
                count("*").alias("messages"),
                F.sum(octet_length("value")).alias("payload_bytes"),
            )
            .join(
                sizes_df.withColumn("received_date", to_date("received_date")),
                _LANDING_PARTITION_COLUMNS,
            )
        )
