"""Store app events and repair timestamps that failed to parse because of URL encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from feedloom.feed.events import EVENT_FIELDS, app_events
from feedloom.functions.clocks import parse_local_time
from feedloom.functions.values import MISSING, try_url_decode
from feedloom.operators.columns import with_pushdown_barrier
from feedloom.sources.stored import DatePartitionedTable


class EventTable:
    """App events partitioned by ``received_date``.

    Events with an unparseable timestamp retain the raw string sent by the device, so they can be
    repaired later from this table alone.

    Args:
        zone: The time zone of the devices' clocks.
    """

    _SCHEMA = (
        "topic string, partition_id bigint, msg_offset bigint, received_date date, "
        + "".join(f"{field} string, " for field in EVENT_FIELDS)
        + "repaired boolean, unread_time string"
    )

    def __init__(self, spark: SparkSession, path: str, zone: str = "UTC") -> None:
        self._table = DatePartitionedTable(
            spark, path, self._SCHEMA, "received_date", in_date_order=True
        )
        self._zone = zone

    def read(self) -> DataFrame:
        """Return the stored events."""
        return self._table.read().drop("unread_time")

    def store(self, messages: DataFrame) -> None:
        """Parse events and overwrite their date partitions. The input must cover complete days."""
        columns = {
            "received_date": col("received_at").cast("date"),
            "repaired": lit(False),
            "unread_time": when(col("time") == MISSING, col("time_text")),
        }
        self._table.replace(app_events(messages, self._zone).withColumns(columns))

    def repair_encoded_times(self) -> None:
        """Fill in timestamps that parse after URL decoding, rewriting only affected partitions."""
        unparsed = self._table.read().where("unread_time IS NOT NULL")
        dates = self._table.dates_in(
            self._with_decoded(unparsed).where("decoded IS NOT NULL")
        )
        if not dates:
            return
        updates = {
            "time": coalesce("decoded", "time"),
            "repaired": expr("repaired OR decoded IS NOT NULL"),
            "unread_time": expr("IF(decoded IS NULL, unread_time, NULL)"),
        }
        self._table.replace(
            self._with_decoded(self._table.read(dates)).withColumns(updates)
        )

    def _with_decoded(self, events: DataFrame) -> DataFrame:
        decoded = with_pushdown_barrier(
            events.withColumn("decoded", try_url_decode(col("unread_time"))), "decoded"
        )
        return decoded.withColumn(
            "decoded", parse_local_time("decoded", self._zone).cast("string")
        )
