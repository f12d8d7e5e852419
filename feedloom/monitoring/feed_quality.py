"""Data quality checks on the published feed: data loss, duplicates, latency and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from feedloom.feed.interactions import drop_nulls, is_apply, parse_archive, typed_feed
from feedloom.feed.records import APPLY
from feedloom.functions import times
from feedloom.functions.values import MISSING, digest
from feedloom.operators.joins import lookup_join
from feedloom.operators.sequences import Sequences, running_sum
from feedloom.sources.scratch import materialize

# Sketches from the scan tasks are merged into this many buckets before the final merge.
_MERGE_BUCKETS = 256


def apply_reconciliation(archive: DataFrame, applications: DataFrame) -> DataFrame:
    """Reconcile the stored and published counts of each application and classify any mismatch.

    ``outcome`` is ``matched``, ``not_stored``, ``repeated``, ``before_archive`` or ``lost``.
    """
    keys = ("user_id", "post_id", "create_at")
    # The label appears in JSON either literally or escaped, so most clicks can skip parsing.
    value = col("value")
    may_be_apply = (
        value.contains(f'"{APPLY}"') | value.contains("\\") | value.contains("'")
    )
    published = (
        parse_archive(archive.where(may_be_apply).distinct())
        .where(is_apply())
        .selectExpr(
            "user_id", "post_id", "event_time AS create_at", "false AS is_stored"
        )
    )
    stored = applications.selectExpr(*keys, "true AS is_stored")
    earliest = F.min("published_at")
    archive_start = archive.agg(
        times.to_epoch(earliest)
        + (times.to_timestamp(times.to_epoch(earliest)) < earliest).cast("int")
    ).scalar()
    outcome = (
        when(col("stored") == col("published"), "matched")
        .when(col("stored") == 0, "not_stored")
        .when(col("published") > col("stored"), "repeated")
        .when(col("create_at") < archive_start, "before_archive")
        .otherwise("lost")
    )
    return (
        drop_nulls(stored.unionByName(published), *keys)
        .groupBy(*keys)
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("published"),
        )
        .withColumn("outcome", outcome)
    )


def republished_runs(archive: DataFrame, min_length: int = 3) -> DataFrame:
    """Find ranges of consecutive offsets in which every message duplicates an earlier one.

    An isolated duplicate is usually a redelivered input. A run of duplicates is a batch replayed
    after a restart, which archive consumers can skip by offset.
    """
    position_cols = ("published_at", "partition_id", "msg_offset")
    messages = materialize(
        drop_nulls(archive, "value").select(
            *position_cols, digest(col("value")).alias("payload")
        )
    )
    originals = (
        messages.groupBy("payload")
        .agg(
            F.min(struct(*position_cols)).alias("original"), count("*").alias("copies")
        )
        .where("copies > 1")
    )
    duplicates = (
        lookup_join(messages, originals, ["payload"])
        .where(struct(*position_cols) != col("original"))
        .select(*position_cols, col("original.published_at").alias("original_at"))
        .distinct()
    )
    # Gaps and islands: the offset minus the row number is constant within a run.
    return (
        Sequences.of(duplicates, ["partition_id"], ["msg_offset"])
        .add(number=running_sum(lit(1)))
        .rows.groupBy("partition_id", expr("msg_offset - number AS run"))
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            F.min("original_at").alias("original_at"),
            F.min("published_at").alias("republished_at"),
        )
        .where(col("messages") >= min_length)
        .drop("run")
    )


def estimate_delay_quantiles(
    messages: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles of the event-to-arrival delay in seconds, per arrival date and label.

    The count, minimum and maximum are exact. The median, 90th and 99th percentiles are observed
    delays within ``rank_error`` of the target rank.
    """
    delay = times.to_epoch(col("received_at")) - col("event_time")
    quantiles = percentile_approx(delay, [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        drop_nulls(typed_feed(messages, keep=["received_at"]), "event_time")
        .groupBy(
            col("received_at").cast("date").alias("received_date"), "click_or_apply"
        )
        .agg(
            count("*").alias("records"),
            F.min(delay).alias("min_delay"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
            F.max(delay).alias("max_delay"),
        )
    )


def find_heavy_hitters(records: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the devices, users and posts that each account for at least ``share`` of feed records.

    There are no false negatives, and no value below half that share is returned. Counts come from
    fixed-size frequent-items sketches, so the shuffle size does not grow with cardinality. The
    count error is at most a quarter of ``share`` times the exact ``total``.
    """
    # The error of a sketch with m counters is at most 3.5 / m of its input size.
    num_counters = round(16 / share)
    field_values = records.unpivot([], ["uuid", "user_id", "post_id"], "field", "value")
    partial_sketches = (
        field_values.where(col("value") != MISSING)
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("field", "lane")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        )
    )
    sketches = partial_sketches.groupBy("field").agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {round(2 / share)})) AS (value, records)"
    )
    return sketches.selectExpr("field", top_k_expr, "total").where(
        col("records") >= 0.75 * share * col("total")
    )
