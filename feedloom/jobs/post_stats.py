"""Daily click, application and audience counts per post, updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from feedloom.feed.interactions import (
    INTERACTION_SCHEMA,
    archived_interactions,
    drop_nulls,
    label_counts,
)
from feedloom.sources.scratch import materialize
from feedloom.sources.stored import DatePartitionedTable


class DailyPostStats:
    """Aggregated metrics with one row per post and ``event_date``.

    Distinct user and device counts are not additive across loads, so the underlying interactions
    are also stored and used to recompute each affected date.
    """

    _SCHEMA = (
        "post_id bigint, event_date date, clicks bigint, applies bigint, users bigint,"
        " devices bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._stats = DatePartitionedTable(
            spark, f"{path}/stats", self._SCHEMA, "event_date"
        )
        self._interactions = DatePartitionedTable(
            spark,
            f"{path}/interactions",
            f"{INTERACTION_SCHEMA}, event_date date",
            "event_date",
        )

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self._stats.read()

    def update(self, archive: DataFrame) -> None:
        """Idempotently update the metrics from published feed messages, including any late data."""
        incoming = materialize(
            drop_nulls(archived_interactions(archive), "post_id", "event_time")
        )
        dates = self._interactions.dates_in(incoming)
        if not dates:
            return
        self._interactions.replace(
            self._interactions.read(dates).unionByName(incoming).distinct()
        )
        by_post_and_date = self._interactions.read(dates).groupBy(
            "post_id", "event_date"
        )
        self._stats.replace(
            by_post_and_date.agg(
                *label_counts(),
                count_distinct("user_id").alias("users"),
                count_distinct("uuid").alias("devices"),
            )
        )
