"""Community detection on a bipartite graph, without building a one-mode projection."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, max_by, xxhash64

from feedloom.operators.joins import RepeatedLookup, lookup_join
from feedloom.operators.ranking import top_k
from feedloom.sources.scratch import materialize, materialize_step, release


def detect_bipartite_communities(
    edges: DataFrame, merge_threshold: float = 0.06, tolerance: float = 0.005
) -> DataFrame:
    """Return each ``item`` with its ``degree`` and ``community``, identified by its smallest item.

    ``edges`` is a materialized table of distinct ``member`` and ``item`` pairs. Label propagation
    alternates between the two sides: every node joins the community where it has the most edges in
    excess of those expected by chance, which increases Barber's bipartite modularity (Physical
    Review E 76, 2007). This correction stops a hub item's label from spreading to the whole graph.

    Single-node moves can get stuck in small, tightly connected communities. So between sweeps, a
    community's members are merged into a larger one if the excess edges between the two are at
    least ``merge_threshold`` of its total degree. This ratio is independent of the graph's size.

    Iteration stops when the fraction of items that change label in a sweep is at most
    ``tolerance``, or when the labels repeat an earlier state, which indicates a cycle.
    """
    total = edges.count()
    edges = materialize_step(_with_degrees, edges)
    with RepeatedLookup(edges, ["member"]) as by_member, RepeatedLookup(
        edges, ["item"]
    ) as by_item:

        def propagate_labels(items: DataFrame) -> DataFrame:
            members = materialize(_update_labels(by_item, items, "member", total))
            members = materialize(
                _merge(by_member, members, items, total, merge_threshold)
            )
            return _update_labels(by_member, members, "item", total)

        seeds = materialize(_seeds(edges, total))
        items, seen_hashes = (
            materialize_step(_update_labels, by_member, seeds, "item", total),
            set(),
        )
        release(seeds)
        while True:
            previous, items = items, materialize_step(propagate_labels, items)
            changed_fraction, state_hash = _measure_convergence(previous, items)
            release(previous)
            if changed_fraction <= tolerance or state_hash in seen_hashes:
                break
            seen_hashes.add(state_hash)
    release(edges)
    community_ids = items.groupBy("label").agg(F.min("item").alias("community"))
    return lookup_join(items, community_ids, ["label"]).select(
        "item", "degree", "community"
    )


def _with_degrees(edges: DataFrame) -> DataFrame:
    enriched = edges
    for side in ("item", "member"):
        degrees = edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        enriched = lookup_join(enriched, degrees, [side])
    return enriched


def _seeds(edges: DataFrame, total: int) -> DataFrame:
    """Label each member with its highest-degree item, ranking global hubs last."""
    priority = expr(
        f"struct(IF(item_degree > {math.isqrt(total)}, 0, item_degree), item)"
    )
    return edges.groupBy("member").agg(
        count("*").alias("degree"), max_by("item", priority).alias("label")
    )


def _measure_convergence(
    previous: DataFrame, current: DataFrame
) -> tuple[float, int | None]:
    """Return the fraction of items that changed label and a hash of the current assignments."""
    joined = current.join(previous.selectExpr("item", "label AS earlier"), "item")
    return joined.selectExpr(
        "zeroifnull(avg(int(label != earlier)))", "bit_xor(xxhash64(item, label))"
    ).first()


def _update_labels(
    edges: RepeatedLookup, fixed: DataFrame, node: str, total: int
) -> DataFrame:
    """Relabel one side with the other fixed. Each has a node column, ``degree`` and ``label``."""
    votes = (
        edges.join(fixed.drop("degree"))
        .groupBy(node, col(f"{node}_degree").alias("degree"), "label")
        .agg(count("*").alias("edges"))
    )
    volumes = fixed.groupBy("label").agg(F.sum("degree").alias("volume"))
    excess = expr(f"edges - degree * (volume / {total})")
    best = top_k(
        lookup_join(votes, volumes, ["label"]),
        [node],
        [excess.desc(), xxhash64("label")],
        1,
    )
    return best.select(node, "degree", "label")


def _merge(
    by_member: RepeatedLookup,
    members: DataFrame,
    items: DataFrame,
    total: int,
    threshold: float,
) -> DataFrame:
    """Reassign members to the best-connected larger community that meets ``threshold``, if any."""
    volumes = materialize(
        members.selectExpr("label", "degree AS members", "0L AS items")
        .unionByName(items.selectExpr("label", "0L AS members", "degree AS items"))
        .groupBy("label")
        .agg(F.sum("members").alias("members"), F.sum("items").alias("items"))
    )
    item_labels = items.selectExpr("item", "label AS other")
    cross_edges = (
        lookup_join(by_member.join(members.drop("degree")), item_labels, ["item"])
        .where("label != other")
        .selectExpr("stack(2, label, other, other, label) AS (label, other)")
        .groupBy("label", "other")
        .agg(count("*").alias("edges"))
    )
    other_volumes = volumes.toDF("other", "other_members", "other_items")
    expected_edges = (
        f"members * (other_items / {total}) + items * (other_members / {total})"
    )
    candidates = (
        lookup_join(
            lookup_join(cross_edges, volumes, ["label"]), other_volumes, ["other"]
        )
        .withColumn("excess", expr(f"edges - ({expected_edges})"))
        .where(f"excess >= {threshold} * (members + items)")
        .where(
            "array(other_members + other_items, other) > array(members + items, label)"
        )
    )
    targets = top_k(candidates, ["label"], [desc("excess"), "other"], 1).select(
        "label", "other"
    )
    return lookup_join(members, targets, ["label"], "left").selectExpr(
        "member", "degree", "coalesce(other, label) AS label"
    )
