"""Iterative graph algorithms built on joins and aggregations, materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, zeroifnull

from feedloom.operators.joins import RepeatedLookup, lookup_join
from feedloom.sources.scratch import materialize, materialize_step, release
from feedloom.sources.tables import create_small_df

# A longer interval would cost more in query planning than it saves in writes.
_CHECKPOINT_INTERVAL = 5

# Sentinel ID representing all nodes in PageRank. Real node IDs are never negative.
_ALL_NODES = -1


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` has two node columns. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
    grows, and even a long chain converges in a logarithmic number of steps.
    """
    edges = materialize(
        links.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            previous = edges
            edges = materialize_step(step, edges)
            release(previous)
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("max(points_down) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and weighted PageRank ``score``.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. Scores are initialized uniformly,
    and dangling nodes distribute their score evenly to all nodes, so the scores always sum to 1.

    The base score shared by all nodes is stored once, as the ``own`` score of a sentinel node. Each
    iteration then reads the previous one only once and needs no global sum, so several iterations
    run as one query.
    """
    edges = materialize(edges)
    nodes = materialize(compute_node_weights(edges))
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("score", lit(0.0))

    outgoing = lookup_join(
        edges, nodes.selectExpr("node AS source", "weight_out"), ["source"]
    )
    links = outgoing.selectExpr(
        "source AS node", "target", "weight / weight_out AS share"
    ).union(
        nodes.where("weight_out = 0").selectExpr(
            "node", f"{_ALL_NODES}L", f"{1 / num_nodes}D"
        )
    )
    # The base score propagates along all links. A zero-weight self-loop retains the sentinel node.
    spark = edges.sparkSession
    self_loop = create_small_df(
        spark, [(_ALL_NODES, _ALL_NODES, 0.0)], links.schema.toDDL()
    )
    base_links = (
        links.union(self_loop)
        .groupBy(lit(_ALL_NODES).alias("node"), "target")
        .sum("share")
    )
    teleport = f"IF(target = {_ALL_NODES}, {(1 - damping) / num_nodes}D, 0D)"
    updated_score = expr(f"{damping}D * sum(share * own) + {teleport} AS own")

    scores = create_small_df(
        spark, [(_ALL_NODES, 1 / num_nodes)], "node bigint, own double"
    )
    checkpoints = []
    with RepeatedLookup(materialize(links.union(base_links)), ["node"]) as by_source:
        for iteration in range(1, iterations + 1):
            contributions = by_source.join(scores, sized_like=nodes)
            scores = (
                contributions.groupBy("target").agg(updated_score).toDF("node", "own")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
                release(*checkpoints)
                checkpoints = [scores]
    base_score = scores.where(col("node") == _ALL_NODES).select("own").scalar()
    scored_nodes = nodes.join(scores, "node", "left")
    return scored_nodes.select(
        *nodes.columns, (zeroifnull("own") + base_score).alias("score")
    )


def compute_node_weights(edges: DataFrame) -> DataFrame:
    """Sum the edge weights of each ``node`` into ``weight_in`` and ``weight_out``."""
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, `in`, out)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("in").alias("weight_in"), F.sum("out").alias("weight_out")
    )


def compute_diffusion_embeddings(
    edges: DataFrame,
    dimensions: int = 16,
    iterations: int = 4,
    self_weight: float = 0.25,
) -> DataFrame:
    """Return each ``node`` with its total ``weight`` and a unit embedding close to its neighbours'.

    Vectors are initialized from a hash of the node ID, then repeatedly updated to the weighted mean
    of their neighbours, including a self-loop of ``self_weight``. Edges are treated as undirected
    and normalized by the weights of both endpoints, so that hubs do not collapse the embeddings.
    Unlike word2vec, this never holds all vectors on a single machine.
    """
    edges = materialize(edges)
    nodes = materialize(
        compute_node_weights(edges).selectExpr(
            "node", "weight_in + weight_out AS weight"
        )
    )
    undirected_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, target)", "weight"
    )
    with_source_weight = lookup_join(
        undirected_edges, nodes.toDF("node", "here"), ["node"]
    )
    normalized_edges = (
        lookup_join(with_source_weight, nodes.toDF("target", "there"), ["target"])
        .selectExpr("node", "target", "weight / sqrt(here) / sqrt(there) AS pull")
        .unionByName(
            nodes.selectExpr("node", "node AS target", f"{self_weight}D AS pull")
        )
    )
    vector_cols = [f"x{i}" for i in range(dimensions)]

    def normalize(vectors: DataFrame) -> DataFrame:
        norm = expr(f"sqrt({' + '.join(f'{x} * {x}' for x in vector_cols)})")
        scaled = (f"{x} / length AS {x}" for x in vector_cols)
        return materialize(
            vectors.withColumn("length", norm).selectExpr("node", *scaled)
        )

    init_exprs = (f"double(xxhash64(node, '{x}')) AS {x}" for x in vector_cols)
    vectors = normalize(nodes.selectExpr("node", *init_exprs))
    weighted_sums = [expr(f"sum(pull * {x}) AS {x}") for x in vector_cols]
    with RepeatedLookup(materialize(normalized_edges), ["node"]) as by_source:
        for _ in range(iterations):
            grouped = by_source.join(vectors).groupBy(col("target").alias("node"))
            previous, vectors = vectors, normalize(grouped.agg(*weighted_sums))
            release(previous)
    return nodes.join(
        vectors.select("node", array(*vector_cols).alias("embedding")), "node"
    )
