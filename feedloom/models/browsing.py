"""Post rankings and embeddings derived from the click transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from feedloom.analytics.devices import SESSION_GAP
from feedloom.feed.interactions import drop_nulls, is_click
from feedloom.operators.graphs import compute_diffusion_embeddings, page_rank
from feedloom.operators.sequences import Sequences, lead_row


def post_moves(interactions: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Count click transitions between different posts within ``gap_seconds``, as edge ``weight``."""
    columns = ("user_id", "event_time", "post_id")
    clicks = (
        drop_nulls(interactions.where(is_click()), *columns).select(*columns).distinct()
    )
    return (
        Sequences.of(clicks, ["user_id"], ["event_time", "post_id"])
        .add(after=lead_row("event_time", "post_id"))
        .rows.where(
            f"after.post_id != post_id AND after.event_time - event_time < {gap_seconds}"
        )
        .groupBy(col("post_id").alias("source"), col("after.post_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_post_rank(interactions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each post's inbound and outbound transition counts and its PageRank score."""
    ranks = page_rank(post_moves(interactions), iterations)
    return ranks.toDF("post_id", "moves_in", "moves_out", "score")


def compute_post_embeddings(interactions: DataFrame, dimensions: int = 16) -> DataFrame:
    """Compute a unit-length embedding for each post, such that co-viewed posts are close."""
    embeddings = compute_diffusion_embeddings(post_moves(interactions), dimensions)
    return embeddings.toDF("post_id", "moves", "embedding")
