"""Streaming counts of applications per post and status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from feedloom.feed.changes import parse_change_records, to_typed_changes
from feedloom.jobs.applications import ApplicationTable
from feedloom.sources.scratch import materialize
from feedloom.sources.stored import KeyedTable
from feedloom.streaming.running import Batch, Schedule, start_foreach_batch

_KEYS = ("post_id", "status")


class ApplicationCounts:
    """A count table updated incrementally from the CDC topic, retracting superseded states.

    The latest state of every application, including deleted ones, is stored alongside the counts.
    It identifies what each change replaces, and lets stale and redelivered changes be ignored.
    """

    _SCHEMA = "post_id bigint, status string, applications bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._applications = ApplicationTable(spark, f"{path}/applications")
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            self._SCHEMA,
            _KEYS,
            deleted_when="applications = 0",
        )

    def read(self) -> DataFrame:
        """Read the current non-zero counts."""
        return self._counts.read()

    def start(
        self, messages: DataFrame, schedule: Schedule, snapshot: DataFrame
    ) -> StreamingQuery:
        """Apply each micro-batch's changes. The first run bootstraps state from the snapshot."""
        self._applications.load(snapshot)
        if not self._counts.exists():
            self._counts.upsert(
                snapshot.groupBy(*_KEYS).agg(count("*").alias("applications"))
            )
        return start_foreach_batch(
            to_typed_changes(parse_change_records(messages)), schedule, self._apply
        )

    def _apply(self, changes: DataFrame, batch: Batch) -> None:
        """Apply one batch, committing counts first so a retry still sees the previous states."""
        if self._applications.note == batch.name:
            return
        effective = materialize(self._applications.effective(changes))
        if self._counts.note != batch.name:
            retractions = effective.where("NOT replaced.deleted").selectExpr(
                "replaced.post_id", "replaced.status", "-1L AS applications"
            )
            additions = effective.where("NOT deleted").selectExpr(
                *_KEYS, "1L AS applications"
            )
            deltas = retractions.unionByName(additions)
            totals = (
                self._counts.read(keys_of=deltas).unionByName(deltas).groupBy(*_KEYS)
            )
            self._counts.upsert(
                totals.agg(F.sum("applications").alias("applications")), batch.name
            )
        self._applications.save(effective, batch.name)
