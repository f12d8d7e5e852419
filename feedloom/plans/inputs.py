"""Input table readers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.feed.interactions import (
    INTERACTION_SCHEMA,
    archived_interactions,
    distinct_interactions,
)
from feedloom.sources.tables import read_table


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages of both input topics."""
    return read_table(spark, data_dir, "raw_messages")


def job_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job posts referenced by clicks and applications."""
    return read_table(spark, data_dir, "job_posts")


def interactions(
    spark: SparkSession, data_dir: str, history: str | None, repeats_matter: bool = True
) -> DataFrame:
    """Read typed interactions from the feed archive, or from the ``history`` export if given.

    Queries unaffected by duplicates can pass ``repeats_matter=False`` to skip the deduplication
    shuffle.
    """
    if history:
        return spark.read.schema(f"{INTERACTION_SCHEMA}, event_date date").parquet(
            history
        )
    archive = read_table(spark, data_dir, "feed_archive")
    return (
        distinct_interactions(archive)
        if repeats_matter
        else archived_interactions(archive)
    )
