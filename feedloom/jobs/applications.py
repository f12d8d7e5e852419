"""Rebuild the applications table and its history from a snapshot and the CDC topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, struct, when

from feedloom.feed.changes import (
    CHANGE_ORDER,
    ROW_FIELDS,
    parse_change_records,
    is_valid_change,
    to_typed_changes,
)
from feedloom.operators.ranking import top_k
from feedloom.operators.sequences import Sequences, lead_row, lag_row, running_sum
from feedloom.sources.erased import ErasedUsers
from feedloom.sources.scratch import materialize, short_lived_tables
from feedloom.sources.stored import KeyedTable
from feedloom.sources.tables import POSITION_COLUMNS, SCHEMAS


class ApplicationTable:
    """A replica of the applications table, maintained by merging CDC records.

    Each row stores the ordering key of its latest change, and deleted rows remain as tombstones.
    Merges are therefore idempotent and tolerate out-of-order changes.
    """

    _SCHEMA = (
        f"{SCHEMAS['applications']}, deleted boolean, changed_at bigint, action_order int,"
        " received_at timestamp_ntz, topic string, partition_id bigint, msg_offset bigint"
    )
    _UNUSABLE_SCHEMA = (
        "topic string, partition_id bigint, msg_offset bigint, value string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = KeyedTable(spark, f"{path}/rows", self._SCHEMA, ["id"])
        self._unusable = KeyedTable(
            spark, f"{path}/unusable", self._UNUSABLE_SCHEMA, POSITION_COLUMNS
        )
        self._erased = ErasedUsers(spark, path)

    @property
    def note(self) -> str | None:
        """The commit note from the latest ``save``."""
        return self._rows.note

    def read(self) -> DataFrame:
        """Return the current applications, excluding tombstones."""
        return self._rows.read().where("NOT deleted").select(*ROW_FIELDS)

    def unusable(self) -> DataFrame:
        """Return the change records quarantined for lacking a known action or a numeric ID."""
        return self._unusable.read()

    def load(self, snapshot: DataFrame) -> None:
        """Initialize from a snapshot, which any change supersedes. No-op if the table exists."""
        if not self._rows.exists():
            initial_rows = self._screened(snapshot.withColumn("deleted", lit(False)))
            self._rows.upsert(
                self._rows.read().unionByName(initial_rows, allowMissingColumns=True)
            )

    @short_lived_tables()
    def merge(self, messages: DataFrame) -> None:
        """Atomically apply the inserts, updates and deletes in the raw messages."""
        invalid_payload = when(~is_valid_change(), col("value"))
        records = materialize(
            parse_change_records(messages).withColumn("value", invalid_payload)
        )
        self._unusable.upsert(records.where("value IS NOT NULL"))
        self.save(self.effective(to_typed_changes(records)))

    def effective(self, changes: DataFrame) -> DataFrame:
        """Return each ID's latest change if newer than the stored row, included as ``replaced``."""
        latest = top_k(changes, ["id"], [desc(name) for name in CHANGE_ORDER], 1).drop(
            "rank"
        )
        stored = self._rows.read(keys_of=changes).select(
            "id", struct("*").alias("replaced")
        )
        stored_order = struct(
            *(col("replaced")[name].alias(name) for name in CHANGE_ORDER)
        )
        # Nulls sort first, so any change compares as newer than a missing row or a snapshot row.
        newer = latest.join(stored, "id", "left").where(
            struct(*CHANGE_ORDER) > stored_order
        )
        return self._screened(newer)

    def save(self, changes: DataFrame, note: str | None = None) -> None:
        """Upsert the changes returned by ``effective``."""
        self._rows.upsert(changes, note)

    @short_lived_tables()
    def erase(self, requests: DataFrame) -> list[str]:
        """Permanently delete each ``user_id``'s applications. See ``erasure.UserStores.erase``.

        Each leaves a tombstone with its ID and latest ordering key, so an older change, which may
        have no user ID, cannot restore it. Quarantined change records are retained.
        """
        self._erased.add(requests)
        if not self._erased.among(self._rows.stored_rows()).isEmpty():
            self._rows.rewrite(self._screened(self._rows.read()))
        return self._rows.remove_superseded()

    def _screened(self, df: DataFrame) -> DataFrame:
        """Replace erased users' rows with tombstones whose data columns are null."""
        is_erased = col("erased")
        masked_columns = {
            name: when(~is_erased, col(name)) for name in ROW_FIELDS if name != "id"
        }
        tombstone_columns = {**masked_columns, "deleted": col("deleted") | is_erased}
        return (
            self._erased.marked(df).withColumns(tombstone_columns).select(*df.columns)
        )


def status_history(snapshot: DataFrame, messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of application statuses; deletes get the status ``deleted``.

    ``valid_from`` and ``valid_to`` are epoch seconds as recorded, and ``version`` numbers each
    application's status periods starting at 1.
    """
    status = when(col("deleted"), "deleted").otherwise(col("status"))
    changes = to_typed_changes(parse_change_records(messages)).select(
        "id",
        status.alias("status"),
        col("changed_at").alias("valid_from"),
        *CHANGE_ORDER,
    )
    # Snapshot rows have null ordering columns, so they sort before all changes.
    initial_rows = snapshot.select("id", "status", col("modify_at").alias("valid_from"))
    entries = changes.unionByName(initial_rows, allowMissingColumns=True)
    periods = (
        Sequences.of(entries, ["id"], CHANGE_ORDER)
        .add(before=lag_row("status"))
        .where(expr("before IS NULL OR NOT before.status <=> status"))
        .add(version=running_sum(lit(1)), after=lead_row("valid_from"))
    )
    return periods.rows.selectExpr(
        "id",
        "int(version) AS version",
        "status",
        "valid_from",
        "after.valid_from AS valid_to",
        "after IS NULL AS is_current",
    )
