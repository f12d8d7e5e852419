"""A watermark that tracks the slowest partition.

Spark's built-in watermark tracks the latest event time, so it drops records from a partition that
lags far behind the others, as in a backlog. Here, events never advance the watermark. The job
tracks the latest arrival time in each partition and feeds the minimum back into the query as a
tick (a control record), which advances the watermark instead.
"""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    struct,
    timestamp_seconds,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.clocks import MAX_EVENT_TIME
from feedloom.functions.times import DAY, HOUR, to_epoch
from feedloom.functions.values import floor_to
from feedloom.sources.folders import Folder
from feedloom.sources.offsets import Partition
from feedloom.sources.replay import process_available_input
from feedloom.streaming.running import Batch, Schedule, start_foreach_batch
from feedloom.streaming.timeliness import EventTimeTolerance

_END_OF_TIME = 2 * MAX_EVENT_TIME
_ARRIVALS_OBSERVATION = "arrivals"
_TICK_PREFIX = "tick-"

_MAX_WATERMARK_SETTINGS = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}


class ArrivalClock:
    """Tracks the latest ``received_at`` hour that a job has reached in all of its partitions.

    An idle partition stalls the clock, which delays results but does not lose any.

    Args:
        partitions: Partitions to wait for from the start; others are tracked once seen. If empty,
            the clock waits until it has seen two topics.
    """

    def __init__(
        self,
        spark: SparkSession,
        schedule: Schedule,
        timeliness: EventTimeTolerance = EventTimeTolerance(),
        partitions: Collection[Partition] = (),
    ) -> None:
        self._spark, self._schedule = spark, schedule
        self._delay = timeliness.late + timeliness.disorder
        # Text input has no partition IDs and is treated as a single partition.
        self._awaited = {"" if n is None else f"{topic}/{n}" for topic, n in partitions}
        self._ticks = Folder(spark, schedule.checkpoint) / "clock"
        self._ticks.create()
        self._time, self._reached = 0, {}
        for name in self._ticks.names(_TICK_PREFIX)[-1:]:
            tick = json.loads(self._ticks.read_text(f"{name}/tick.json"))
            self._time = tick["time"]
            self._reached = tick["reached"]

    def watching(self, messages: DataFrame) -> DataFrame:
        """Attach an observed metric that reports arrival hours without rereading the messages."""
        partition = expr("coalesce(concat(topic, '/', partition_id), '')")
        hour = floor_to(to_epoch(col("received_at")), HOUR)
        tagged = messages.withColumn("_arrival", struct(partition, hour))
        return tagged.observe(
            _ARRIVALS_OBSERVATION, to_json(collect_set("_arrival"))
        ).drop("_arrival")

    def watermarked(self, on_time_records: DataFrame) -> DataFrame:
        """Add ``moment``, the watermarked ``event_time``, and union with the tick stream.

        Tick rows are null in every other column.
        """
        ticks = self._spark.readStream.json(
            self._ticks.path, "time long", recursiveFileLookup=True
        )
        ticks = ticks.select(timestamp_seconds("time").alias("moment"))
        records = on_time_records.withColumn("moment", timestamp_seconds("event_time"))
        return records.withWatermark(
            "moment", f"{_END_OF_TIME // DAY} days"
        ).unionByName(
            ticks.withWatermark("moment", f"{self._delay} seconds"),
            allowMissingColumns=True,
        )

    def start(
        self,
        rows: DataFrame,
        output_mode: str,
        handler: Callable[[DataFrame, Batch], None],
    ) -> StreamingQuery:
        """Like ``start_foreach_batch``, but the query fails if the watermark drops a record."""

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._advance(self._spark.streams.get(batch.stream))
            # State is committed only if the whole batch is computed, which ``handler`` may skip.
            batch_df.count()
            handler(batch_df, batch)

        return start_foreach_batch(
            rows,
            self._schedule,
            process_batch,
            output_mode,
            settings=_MAX_WATERMARK_SETTINGS,
        )

    def run_out(self, query: StreamingQuery) -> None:
        """Advance the watermark past all event times and wait for pending results to flush.

        This takes two ticks: the first advances the watermark, and the second applies it.
        """
        process_available_input(query)
        for step in range(2):
            self._tick(_END_OF_TIME + step)
            process_available_input(query)

    def _advance(self, query: StreamingQuery) -> None:
        """Advance the clock using only committed batches, so it is never ahead after a restart."""
        for progress in _get_latest_batch_progress(query):
            if any(
                state["numRowsDroppedByWatermark"]
                for state in progress["stateOperators"]
            ):
                raise RuntimeError(
                    f"batch {progress['batchId']} dropped records of a partition that is new or out"
                    " of order; name all partitions, or allow more disorder"
                )
            for arrival in json.loads(
                progress["observedMetrics"].get(_ARRIVALS_OBSERVATION, ["[]"])[0]
            ):
                partition, hour = arrival.values()
                self._reached[partition] = max(hour, self._reached.get(partition, hour))

        topics = {partition.rpartition("/")[0] for partition in self._reached}
        is_complete = (
            self._awaited <= self._reached.keys() if self._awaited else len(topics) > 1
        )
        if is_complete and min(self._reached.values()) > self._time:
            self._tick(min(self._reached.values()))

    def _tick(self, time: int) -> None:
        self._time, payload = time, json.dumps({"time": time, "reached": self._reached})
        folder = self._ticks / f"{_TICK_PREFIX}{time:012d}"
        folder.publish_once(lambda staging: staging.write_text("tick.json", payload))


def _get_latest_batch_progress(query: StreamingQuery) -> list[dict]:
    """Return the progress of the latest non-empty batch, if any, skipping idle progress reports."""
    last = query.lastProgress
    reports = [last] if last is None or last["numInputRows"] else query.recentProgress
    return [report for report in reports if report and report["numInputRows"]][-1:]
