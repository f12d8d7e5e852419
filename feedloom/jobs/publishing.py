"""Batch jobs that publish the feed from stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedloom.feed import records
from feedloom.feed.records import FeedRules
from feedloom.functions import payloads
from feedloom.sources.folders import (
    Folder,
    read_output,
    write_routed_lines,
    write_table,
)

_RECORDS = "records"
_REJECTS = "rejects"


def publish_feed(
    messages: DataFrame, path: str, rules: FeedRules = FeedRules()
) -> None:
    """Write ``records/`` and ``rejects/`` (with reasons) to a new directory as JSON Lines.

    The input is read and parsed once, without a shuffle.
    """
    outcome = col("outcome")
    classified = (
        records.classify_messages(messages, rules)
        .where(outcome != records.IGNORED)
        .withColumns({"click_or_apply": outcome, "reason": outcome})
    )
    record_json = payloads.message(*records.RECORD_FIELDS)
    reject_json = payloads.message(*records.REJECT_FIELDS)
    routed = classified.select(
        when(records.is_record(), _RECORDS).otherwise(_REJECTS).alias("route"),
        when(records.is_record(), record_json).otherwise(reject_json).alias("value"),
    )
    Folder(messages.sparkSession, path).publish(
        lambda staging: write_routed_lines(routed, staging, [_RECORDS, _REJECTS])
    )


def read_published_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by ``publish_feed``."""
    return read_output(spark, f"{path}/{_RECORDS}", records.RECORD_SCHEMA, "json")


def read_published_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages rejected by ``publish_feed``."""
    return read_output(spark, f"{path}/{_REJECTS}", records.REJECT_SCHEMA, "json")


def quarantine(messages: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write rejected messages to a new table and return it.

    With ``strict``, any rejected message fails the job instead and nothing is written.
    """
    classified = records.classify_messages(messages, FeedRules(fail_on_reject=strict))
    return write_table(records.select_rejects(classified).hint("rebalance"), path)
