"""Connected components within document groups, computed without materializing all pairs."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedloom.llm.batches import Columns, map_batches, map_groups
from feedloom.llm.ragged import run_offsets
from feedloom.operators.graphs import connected_components
from feedloom.operators.joins import lookup_join
from feedloom.sources.scratch import materialize

# Takes two arrays of row indices into a chunk and returns whether each pair is linked. Both rows of
# a pair share a ``tile``, and within one call the first array references only one row per tile.
LinkTest = Callable[[np.ndarray, np.ndarray], np.ndarray]

_LINK_COLUMNS = ("doc_id", "root")

# Approximate number of members of a split group that are replicated to all of its blocks.
_NUM_PIVOTS = 12

# A split group is fragmented if the members outside its largest component fill more than this
# many blocks.
_PROBE_BLOCK_THRESHOLD = 2

_LINKS_PER_CONTRACTION = 2**20


def components_within_groups(
    members: DataFrame,
    features: DataFrame,
    test_for: Callable[[pa.RecordBatch], LinkTest],
    block_weight: int,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest ID in its component; roots are omitted.

    The result is equivalent to testing every pair within each group. Each task processes whole
    blocks, returns one row per member, and skips pairs already known to be connected.

    Groups heavier than ``block_weight`` are split into blocks. A few pivots are replicated to every
    block, which connects most of a group of duplicates in linear time. Only the outliers, the
    members left outside the group's largest component, are then tested against the other blocks.

    Args:
        members: The ``doc_id`` and ``weight`` of the members of each ``group``.
        features: The columns required by the link test, keyed by ``doc_id``.
        test_for: Factory that builds the link test for a chunk of features.
        block_weight: Total member weight that a task holds at once.
        fallback_linker: Handles groups with so many outliers that testing them would be
            quadratic. Takes each member's ``group``, ``weight`` and features, and returns links.
    """
    size, weight = count("*"), F.sum("weight")
    num_blocks = least(size, greatest(ceil(weight / block_weight), lit(1)))
    group_sizes = members.groupBy("group").agg(
        size.alias("size"), num_blocks.alias("blocks")
    )
    group_sizes = materialize(group_sizes.where("size > 1"))
    member_hash = xxhash64("doc_id", "group")
    assignments = (
        lookup_join(members, group_sizes, ["group"])
        .withColumn("block", pmod(member_hash, col("blocks")))
        .withColumn(
            "scout",
            (col("blocks") > 1) & (pmod(F.hash(member_hash), "size") < _NUM_PIVOTS),
        )
        .join(features, "doc_id")
    )
    resolve = partial(_resolve_tiles, columns=features.columns, test_for=test_for)
    if group_sizes.where("blocks > 1").isEmpty():
        return _merge_components(resolve(_build_intra_block_tiles(assignments)))

    assignments = materialize(assignments)
    components = materialize(resolve(_build_intra_block_tiles(assignments)))
    split_members = assignments.where("blocks > 1 AND NOT scout")
    outlier_rows = split_members.join(
        _exclude_largest_component(components), ["group", "doc_id"], "left_semi"
    )
    outliers = materialize(outlier_rows.select("group", "doc_id", "blocks", "size"))
    probe_block_counts = outliers.groupBy("group").agg(
        expr("ceil(count(*) * max(blocks / size)) AS squads")
    )
    probe_block_counts = materialize(probe_block_counts)

    links = components.select(*_LINK_COLUMNS)
    fragmented_groups = probe_block_counts.where(col("squads") > _PROBE_BLOCK_THRESHOLD)
    if fallback_linker and not fragmented_groups.isEmpty():
        links = links.union(
            fallback_linker(
                lookup_join(assignments, fragmented_groups, ["group"], "left_semi")
            )
        )
        probe_block_counts = probe_block_counts.where(
            col("squads") <= _PROBE_BLOCK_THRESHOLD
        )
    return _merge_components(
        links.union(
            resolve(
                _build_cross_block_tiles(split_members, outliers, probe_block_counts)
            ).select(*_LINK_COLUMNS)
        )
    )


def _build_intra_block_tiles(assignments: DataFrame) -> DataFrame:
    blocks = when(col("scout"), _index_sequence("blocks")).otherwise(array("block"))
    return assignments.withColumn("block", explode(blocks)).withColumns(
        {"tile": xxhash64("group", "block"), "late": ~col("scout"), "probes": lit(True)}
    )


def _exclude_largest_component(parts: DataFrame) -> DataFrame:
    parts = parts.where("blocks > 1")
    counts = parts.groupBy("group", "root").count()
    largest = counts.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    return lookup_join(parts, largest, ["group", "root"], "left_anti")


def _build_cross_block_tiles(
    split_members: DataFrame, outliers: DataFrame, probe_block_counts: DataFrame
) -> DataFrame:
    """Hash each group's outliers into probe blocks and build a tile per (block, probe block)."""
    split_members = lookup_join(split_members, probe_block_counts, ["group"])
    probe_rows = (
        split_members.join(outliers, ["group", "doc_id"], "left_semi")
        .withColumn("squad", pmod(xxhash64("doc_id"), "squads"))
        .withColumn("block", explode(_index_sequence("blocks")))
        .withColumn("probes", lit(True))
    )
    target_rows = split_members.withColumns(
        {"squad": explode(_index_sequence("squads")), "probes": lit(False)}
    )
    tile = xxhash64("group", "block", "squad")
    return probe_rows.unionByName(target_rows).withColumns(
        {"tile": tile, "late": ~col("probes")}
    )


def _index_sequence(count_col: str) -> Column:
    return expr(f"sequence(0L, {count_col} - 1)")


def _resolve_tiles(
    tiles: DataFrame, columns: list[str], test_for: Callable[[pa.RecordBatch], LinkTest]
) -> DataFrame:
    """Label each row with ``root``, the first document of its component within the tile."""

    def resolve_chunk(chunk: pa.RecordBatch) -> Columns:
        probes = chunk["probes"].to_numpy(zero_copy_only=False)
        roots = _find_tile_roots(
            run_offsets(chunk["tile"].to_numpy()), probes, test_for(chunk)
        )
        return (
            chunk["group"],
            chunk["blocks"],
            chunk["doc_id"],
            chunk["doc_id"].take(roots),
        )

    projected = tiles.select("tile", "late", "probes", "group", "blocks", *columns)
    schema = "group bigint, blocks bigint, doc_id bigint, root bigint"
    return map_groups(
        projected, "tile", resolve_chunk, schema, order=["late", "doc_id"]
    )


def _find_tile_roots(
    tile_offsets: np.ndarray, probes: np.ndarray, linked: LinkTest
) -> np.ndarray:
    """Find each row's root. Round n tests a tile's n-th probe against later, unconnected rows."""
    roots = rows = np.arange(len(probes))
    pivots = np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
    while len(rows):
        is_pending = (rows > pivots) & probes[pivots]
        rows = rows[is_pending]
        pivots = pivots[is_pending]
        is_unconnected = roots[rows] != roots[pivots]
        left = pivots[is_unconnected]
        right = rows[is_unconnected]
        if len(left) and (is_match := linked(left, right)).any():
            roots = _min_reachable_nodes(
                len(roots), roots[left[is_match]], roots[right[is_match]]
            )[roots]
        pivots = pivots + 1
    return roots


def _min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable over the links from each node 0 to ``num_nodes - 1``."""
    parents = np.arange(num_nodes)
    while not np.array_equal(left, right):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _merge_components(parts: DataFrame) -> DataFrame:
    links = parts.where("doc_id != root").select(*_LINK_COLUMNS).distinct()
    return connected_components(map_batches(links, _contract_links, links.schema))


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract a partition's links into star graphs to reduce work in the global iterations."""
    for first_batch in batches:
        buffered, num_links = [first_batch], len(first_batch)
        while (
            num_links < _LINKS_PER_CONTRACTION
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            num_links += len(batch)
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(buffered).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield nodes, nodes[
            _min_reachable_nodes(len(nodes), indices[:num_links], indices[num_links:])
        ]
