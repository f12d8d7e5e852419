"""A data quality gate that publishes an hour of messages only if its reject rate is acceptable."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)

from feedloom.feed import records
from feedloom.feed.records import FeedRules
from feedloom.functions import times
from feedloom.operators.joins import lookup_join
from feedloom.sources.scratch import materialize
from feedloom.sources.stored import DatePartitionedTable, KeyedTable
from feedloom.sources.tables import MESSAGE_FIELDS, MESSAGE_SCHEMA, PARTITION_COLUMNS

_HOUR_COLUMN = "hour_start"
_DATE_COLUMN = "received_date"

# Whether an hour's offset range and message count cover the previous run's in every partition.
_COVERS_EARLIER = """forall(earlier, old -> exists(extents, new ->
    new.topic <=> old.topic AND new.partition_id <=> old.partition_id AND new.size >= old.size
    AND (new.first > old.first OR new.last < old.last) IS NOT TRUE
))"""


class QualityGate:
    """Validates each clock hour of ``received_at`` as a batch before publishing any of it.

    Args:
        max_reject_rate: The maximum fraction of rejected messages allowed for an hour to pass.
    """

    _VERDICT_SCHEMA = (
        f"{_HOUR_COLUMN} timestamp_ntz, messages bigint, rejects bigint, passed boolean, digest bigint,"
        " extents array<struct<"
        "topic: string, partition_id: bigint, first: bigint, last: bigint, size: bigint>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_reject_rate: Fraction = Fraction(5, 100),
    ) -> None:
        def make_table(name: str, schema: str) -> DatePartitionedTable:
            schema = f"{schema}, {_HOUR_COLUMN} timestamp_ntz, {_DATE_COLUMN} date"
            return DatePartitionedTable(
                spark, f"{path}/{name}", schema, _DATE_COLUMN, in_date_order=True
            )

        self._published = make_table("published", records.RECORD_SCHEMA)
        self._held = make_table("held", MESSAGE_SCHEMA)
        self._verdicts = KeyedTable(
            spark, f"{path}/verdicts", self._VERDICT_SCHEMA, [_HOUR_COLUMN]
        )
        self._tolerance = max_reject_rate

    def run(
        self, messages: DataFrame, rules: FeedRules = FeedRules(), shrink: bool = False
    ) -> None:
        """Publish records from passing hours and quarantine all messages from failing hours.

        The input must contain complete hours. Hours whose messages and rules are unchanged since
        the previous run are skipped; all others are overwritten. If an hour is missing previously
        seen messages, nothing is written and ``ValueError`` is raised, unless ``shrink`` is set to
        indicate that they were removed intentionally.
        """
        received_at = col("received_at")
        hourly = messages.withColumns(
            {
                _HOUR_COLUMN: times.hour_start(received_at),
                _DATE_COLUMN: received_at.cast("date"),
            }
        )
        classified = materialize(
            records.classify_messages(hourly, rules).select(
                _HOUR_COLUMN,
                _DATE_COLUMN,
                "outcome",
                "uuid",
                "user_id",
                "post_id",
                "time",
            )
        )
        previous_results = self._verdicts.read().selectExpr(
            _HOUR_COLUMN, "digest AS known", "extents AS earlier"
        )
        results = self._judge(hourly, classified, rules).join(
            previous_results, _HOUR_COLUMN, "left"
        )
        changed = materialize(results.where("NOT digest <=> known"))
        if not shrink and (
            incomplete_hour := changed.where(f"NOT {_COVERS_EARLIER}")
            .select(_HOUR_COLUMN)
            .first()
        ):
            raise ValueError(
                f"the hour from {incomplete_hour[0]} lacks earlier messages: pass it whole"
            )
        dates = self._published.dates_in(changed)
        if not dates:
            return

        changed_hours = changed.select(_HOUR_COLUMN)
        for table, df, condition in (
            (self._held, hourly, "NOT passed"),
            (
                self._published,
                records.select_records(classified, [_HOUR_COLUMN, _DATE_COLUMN]),
                "passed",
            ),
        ):
            unchanged_rows = lookup_join(
                table.read(dates), changed_hours, [_HOUR_COLUMN], "left_anti"
            )
            new_rows = lookup_join(
                df,
                changed.where(condition).select(_HOUR_COLUMN),
                [_HOUR_COLUMN],
                "left_semi",
            )
            table.replace(unchanged_rows.unionByName(new_rows), dates)
        self._verdicts.upsert(changed)

    def _judge(
        self, hourly: DataFrame, classified: DataFrame, rules: FeedRules
    ) -> DataFrame:
        partition_stats = hourly.groupBy(
            _HOUR_COLUMN, _DATE_COLUMN, *PARTITION_COLUMNS
        ).agg(
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            count("*").alias("size"),
            F.sum(xxhash64(*MESSAGE_FIELDS).cast("decimal(20,0)")).alias("digest"),
        )
        hourly_stats = partition_stats.groupBy(_HOUR_COLUMN, _DATE_COLUMN).agg(
            F.sum("size").alias("messages"),
            xxhash64(F.sum("digest"), lit(f"{rules} {self._tolerance}")).alias(
                "digest"
            ),
            collect_list(struct(*PARTITION_COLUMNS, "first", "last", "size")).alias(
                "extents"
            ),
        )
        reject_counts = classified.groupBy(_HOUR_COLUMN).agg(
            count_if(records.is_reject()).alias("rejects")
        )
        numerator, denominator = self._tolerance.as_integer_ratio()
        passed = col("rejects") * denominator <= col("messages") * numerator
        return hourly_stats.join(reject_counts, _HOUR_COLUMN).withColumn(
            "passed", passed
        )

    def published(self) -> DataFrame:
        """Return the feed records from hours that passed."""
        return self._published.read()

    def held(self) -> DataFrame:
        """Return the raw messages from hours that failed, ready for replay."""
        return self._held.read()

    def report(self) -> DataFrame:
        """Return each hour's validation result and its record count in the published output."""
        published_counts = (
            self.published().groupBy(_HOUR_COLUMN).agg(count("*").alias("published"))
        )
        results = self._verdicts.read().drop("digest", "extents")
        return results.join(published_counts, _HOUR_COLUMN, "left").fillna(
            {"published": 0}
        )
