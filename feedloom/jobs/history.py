"""The interaction history table: typed, validated and deduplicated."""

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_distinct, when

from feedloom.feed.interactions import (
    INTERACTION_FIELDS,
    INTERACTION_SCHEMA,
    parse_archive,
    typed_feed,
    with_event_date,
)
from feedloom.feed.records import FeedRules
from feedloom.functions import times
from feedloom.operators.joins import lookup_join
from feedloom.sources.erased import ErasedUsers
from feedloom.sources.folders import Folder, read_output, write_table
from feedloom.sources.scratch import materialize, short_lived_tables
from feedloom.sources.stored import DatePartitionedTable
from feedloom.sources.tables import PARTITION_COLUMNS, POSITION_COLUMNS, SCHEMAS

# Each ledger row is a bitmap of 64 consecutive offsets, with one bit per offset.
_BLOCK_KEY = (*PARTITION_COLUMNS, "block")

# File in each ledger page that stores the table's previous commit note.
_EARLIER_FILE = "_earlier.json"


class InteractionHistory:
    """One row per distinct interaction, partitioned by ``event_date``.

    ``copies`` counts a row's source messages, and ``first_seen_at`` is their earliest arrival time.
    A ledger tracks merged offsets, so incremental batches can safely be replayed or overlap.
    """

    _SCHEMA = f"{INTERACTION_SCHEMA}, event_date date, copies bigint, first_seen_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._ledger = Folder(spark, f"{path}/ledger")
        self._table = DatePartitionedTable(
            spark, f"{path}/interactions", self._SCHEMA, "event_date"
        )
        self._erased = ErasedUsers(spark, path)

    def read(self) -> DataFrame:
        """Return the current history."""
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the archived messages that are not valid feed records, with their positions."""
        path = f"{self._path}/quarantine"
        return read_output(self._spark, path, SCHEMAS["feed_archive"], "parquet")

    @short_lived_tables()
    def load(self, archive: DataFrame) -> None:
        """Initialize the history from published feed messages. No-op if it already exists."""
        if self._table.exists():
            return
        is_valid = col("click_or_apply").isNotNull()
        invalid_payload = when(~is_valid, col("value"))
        messages = materialize(
            parse_archive(archive).withColumn("value", invalid_payload)
        )
        rejected = messages.where(~is_valid).select(*archive.columns).distinct()
        Folder(self._spark, f"{self._path}/quarantine").publish_once(
            lambda staging: rejected.write.parquet(staging.path)
        )
        deduplicated = (
            messages.where(is_valid)
            .groupBy(*INTERACTION_FIELDS)
            .agg(
                count_distinct("partition_id", "msg_offset").alias("copies"),
                F.min("published_at").alias("first_seen_at"),
            )
        )
        self._table.replace(with_event_date(self._erased.without(deduplicated)))

    @short_lived_tables()
    def merge(self, messages: DataFrame, rules: FeedRules = FeedRules()) -> None:
        """Merge feed records from raw messages, rewriting only the affected date partitions.

        The batch's ledger page is written first, but takes effect only once the table's commit
        note references it. An interrupted merge therefore has no effect and is safe to retry.
        """
        arrival_bounds = (
            times.to_epoch(agg_func("received_at")) for agg_func in (F.min, F.max)
        )
        first_arrival, last_arrival = messages.agg(*arrival_bounds).first()
        if first_arrival is None:
            return

        overlapping_pages = list(self._pages_since(first_arrival))
        records = self._erased.without(
            typed_feed(messages, rules, [*POSITION_COLUMNS, "received_at"])
        )
        new_records = materialize(
            with_event_date(self._not_in_ledger(records, overlapping_pages)).selectExpr(
                *INTERACTION_FIELDS,
                "event_date",
                "1L AS copies",
                "received_at AS first_seen_at",
            )
        )
        dates = self._table.dates_in(new_records)
        if not dates:
            return
        merged = (
            self._table.read(dates)
            .unionByName(new_records)
            .groupBy(*INTERACTION_FIELDS, "event_date")
            .agg(
                F.sum("copies").alias("copies"),
                F.min("first_seen_at").alias("first_seen_at"),
            )
        )
        self._table.replace(merged, note=self._add_page(messages, last_arrival))

    @short_lived_tables()
    def erase(self, requests: DataFrame) -> list[str]:
        """Permanently delete each ``user_id``'s rows, rewriting only the affected date partitions.

        Quarantined messages have no known user and are retained. See ``erasure.UserStores.erase``.
        """
        self._erased.add(requests)
        if dates := self._table.dates_in(self._erased.among(self.read())):
            remaining = self._erased.without(self._table.read(dates))
            self._table.replace(remaining, dates, self._table.note)
        return self._table.remove_superseded()

    def _add_page(self, messages: DataFrame, last_arrival: int) -> str:
        """Write a ledger page and return the commit note that makes it the head of the ledger."""
        page = f"page-{uuid.uuid4().hex}"
        previous_note = json.loads(self._table.note or "{}")
        write_table(_ledger_entries(messages), (self._ledger / page).path)
        (self._ledger / page).write_text(_EARLIER_FILE, json.dumps(previous_note))
        high_watermark = max(last_arrival, previous_note.get("until", last_arrival))
        return json.dumps({"page": page, "until": high_watermark})

    def _pages_since(self, epoch_seconds: int) -> Iterator[str]:
        """Yield pages that may cover messages received at or after the given time; usually none."""
        note = json.loads(self._table.note or "{}")
        while note and note["until"] >= epoch_seconds:
            yield note["page"]
            note = json.loads((self._ledger / note["page"]).read_text(_EARLIER_FILE))

    def _not_in_ledger(self, records: DataFrame, pages: list[str]) -> DataFrame:
        if not pages:
            return records
        ledger = self._spark.read.parquet(
            *((self._ledger / page).path for page in pages)
        )
        bitmaps = ledger.groupBy(*_BLOCK_KEY).agg(bit_or("bits").alias("bits"))
        joined = lookup_join(_with_ledger_bit(records), bitmaps, _BLOCK_KEY, "left")
        return joined.where("bits IS NULL OR bits & bit = 0")


def _ledger_entries(messages: DataFrame) -> DataFrame:
    return (
        _with_ledger_bit(messages).groupBy(*_BLOCK_KEY).agg(bit_or("bit").alias("bits"))
    )


def _with_ledger_bit(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "shiftright(msg_offset, 6) AS block",
        "shiftleft(1L, int(msg_offset & 63)) AS bit",
    )
