"""Jobs that export and load files of tab-separated app events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from feedloom.feed import lines
from feedloom.feed.events import EVENT_FIELDS
from feedloom.feed.records import CLICK, RECORD_FIELDS, RECORD_SCHEMA
from feedloom.functions import payloads
from feedloom.operators.joins import lookup_join
from feedloom.operators.sequences import Sequences, running_sum
from feedloom.sources.folders import Folder, write_routed_lines
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import POSITION_COLUMNS, SCHEMAS, create_small_df


def export_event_lines(events: DataFrame, path: str) -> DataFrame:
    """Write app events to a new directory: ``lines/`` as UTF-8 text and ``unsafe/`` as JSON Lines.

    An event is unsafe if a field contains a tab or line break that would break parsing. Returns
    each event's position columns, ``line`` and ``safe``.
    """
    serialized = materialize(
        lines.with_event_line(events.select(*POSITION_COLUMNS, *EVENT_FIELDS))
    )
    is_safe = col("safe")
    event_json = payloads.message(*POSITION_COLUMNS, *EVENT_FIELDS)
    routed = serialized.select(
        when(is_safe, "lines").otherwise("unsafe").alias("route"),
        when(is_safe, col("line")).otherwise(event_json).alias("value"),
    )
    Folder(events.sparkSession, path).publish(
        lambda staging: write_routed_lines(routed, staging, ["lines", "unsafe"])
    )
    return serialized.select(*POSITION_COLUMNS, "line", "safe")


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as ``file_name``, 1-based ``line_no`` and ``line``.

    Large files are read and numbered in parallel across tasks.
    """
    raw_lines = spark.read.text(path).select(
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    lines_by_file = Sequences.of(
        materialize(raw_lines), ["file_name"], ["block", "place"]
    )
    return lines_by_file.add(line_no=running_sum(lit(1))).rows.select(
        "file_name", "line_no", "line"
    )


class Backfill:
    """Publishes historical event files as click messages, loading each file exactly once.

    Each run atomically adds a ``load-<n>`` directory containing ``messages/``, malformed lines in
    ``quarantine/`` and a manifest of the loaded files in ``files/``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)

    def load(self, event_lines: DataFrame) -> None:
        """Load lines from files not yet loaded. The input must contain complete files."""
        loaded_files = self._read("files", "file_name string", "parquet")
        file_names = event_lines.select("file_name").distinct()
        new_files = materialize(file_names.join(loaded_files, "file_name", "left_anti"))
        if new_files.isEmpty():
            return
        is_valid = col("well_formed")
        click_json = payloads.message(*RECORD_FIELDS)
        quarantine_json = payloads.message("file_name", "line_no", "line")
        routed = (
            lines.import_lines(
                lookup_join(event_lines, new_files, ["file_name"], "left_semi")
            )
            .withColumn("click_or_apply", lit(CLICK))
            .select(
                when(is_valid, "messages").otherwise("quarantine").alias("route"),
                when(is_valid, click_json).otherwise(quarantine_json).alias("value"),
            )
        )

        def write_outputs(staging: Folder) -> None:
            write_routed_lines(routed, staging, ["messages", "quarantine"])
            new_files.write.parquet((staging / "files").path)

        (self._root / f"load-{len(self._root.names('load-')) + 1:06d}").publish(
            write_outputs
        )

    def messages(self) -> DataFrame:
        """Return the published messages, with one column per JSON field."""
        return self._read("messages", RECORD_SCHEMA, "json")

    def quarantined(self) -> DataFrame:
        """Return the malformed lines with their file names and line numbers."""
        return self._read("quarantine", SCHEMAS["event_lines"], "json")

    def _read(self, subdir: str, schema: str, file_format: str) -> DataFrame:
        paths = [
            f"{self._root.path}/{load_dir}/{subdir}"
            for load_dir in self._root.names("load-")
        ]
        if not paths:
            return create_small_df(self._root.spark, [], schema)
        return self._root.spark.read.schema(schema).format(file_format).load(paths)
