"""Test that skew-resistant operators match standard ones and spread hot keys across tasks."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    spark_partition_id,
    struct,
)

from feedloom.operators import graphs, sequences
from feedloom.operators.communities import detect_bipartite_communities
from feedloom.operators.joins import lookup_join, tiled_join, with_follow_up_flag
from feedloom.operators.ranking import top_k
from feedloom.operators.sequences import Sequences
from feedloom.operators.skew import HotKeys
from feedloom.session import session_settings
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows, physical_plan

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 97 + 1 END AS key"
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            key_expr, "id", "pmod(hash(id), 1000) AS value"
        )
    )


@pytest.fixture
def sixteen_tasks(spark, nothing_is_small):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def get_max_partition_size(df):
    return max(
        Counter(df.select(spark_partition_id(), "*").toArrow()[0].to_pylist()).values()
    )


def test_key_that_fits_in_one_task_is_not_hot(skewed):
    assert not HotKeys.of(skewed, ["key"])


def test_detects_hot_keys(skewed, nothing_is_small):
    hot_keys = HotKeys.of(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.where(hot_keys.matches()).select("key").distinct()
    ) == [(None,), (0,)]
    assert not HotKeys.of(skewed, ["id"])
    assert not HotKeys.of(skewed.limit(0), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_size, how):
    lookup_df = spark.range(60).selectExpr("id DIV 2 * 2 AS key", "id AS detail")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_identical_hot_key_rows(spark, skewed, sixteen_tasks):
    lookup_df = spark.range(100).selectExpr("id AS key", "1 AS one")
    joined_df = lookup_join(skewed.select("key"), lookup_df, ["key"], "left")
    assert "Broadcast" not in physical_plan(joined_df)
    assert get_max_partition_size(joined_df) < NUM_ROWS / 5


@pytest.mark.parametrize("backwards", [False, True])
def test_sequences_match_window_functions(skewed, either_size, backwards):
    ordered = Sequences.of(skewed, ["key"], ["id"])
    actual = (
        (ordered.backwards() if backwards else ordered)
        # This filter empties entire slices, which lag and lead must then skip.
        .where(~col("id").between(1000, 4000)).add(
            before=sequences.lag_row("value"),
            after=sequences.lead_row("value"),
            so_far=sequences.running_sum("value"),
            highest=sequences.running_max("value"),
            lowest=sequences.running_min("value"),
            whole=sequences.total("value"),
        )
    )
    window = Window.partitionBy("key").orderBy(desc("id") if backwards else "id")
    expected_df = skewed.where("id NOT BETWEEN 1000 AND 4000").select(
        "*",
        *(offset_fn(struct("value")).over(window) for offset_fn in (lag, lead)),
        *(agg_fn("value").over(window) for agg_fn in (F.sum, F.max, F.min)),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert_same_rows(actual.rows, expected_df)


def test_sequences_distribute_hot_keys(skewed, sixteen_tasks):
    running_totals = Sequences.of(skewed, ["key"], ["id"]).add(
        so_far=sequences.running_sum("value")
    )
    assert get_max_partition_size(running_totals.rows) < NUM_ROWS / 5


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_df = top_k(skewed, ["key"], [desc("id")], 2)
    assert collect_sorted_rows(top_df.where("key = 0"), "rank", "id") == [
        (1, NUM_ROWS - 2),
        (2, NUM_ROWS - 4),
    ]
    assert "Partial" in physical_plan(top_df).partition("Exchange")[2]


def test_lookup_join_does_not_materialize_computed_facts_or_stored_lookup(
    spark, skewed, nothing_is_small, scratch_tables
):
    facts_df = skewed.repartition(16)
    lookup_df = skewed.selectExpr("id AS key", "value AS detail")
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_join_settings):
        totals_df = (
            lookup_join(facts_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(count("id"), F.max("value"))
        )
        assert (0, NUM_ROWS // 2) in [row[:2] for row in totals_df.collect()]
    assert "skew=true" in physical_plan(totals_df) and not scratch_tables


def test_tiled_join_distributes_hot_key_pairs(skewed, sixteen_tasks):
    left_df = skewed.where("id < 400")
    right_df = skewed.where("id < 300").toDF("key", "other", "more")
    joined_df = tiled_join(left_df, right_df, "key", tile=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_size(joined_df) < 200 * 150 / 4


def test_follow_up_window_bounds_are_inclusive(spark):
    schema = "key int, event_time bigint"
    follow_up_times = [15, 40, 41]
    events_df = create_small_df(
        spark, [(1, time) for time in [None, *range(50)]], schema
    )
    follow_ups_df = create_small_df(
        spark, [(2, 25), *((1, time) for time in follow_up_times)], schema
    )
    actual_df = with_follow_up_flag(events_df, follow_ups_df, ["key"], 10, "followed")
    expected = [
        (time, any(0 <= follow_up - time <= 10 for follow_up in follow_up_times))
        for time in range(50)
    ]
    assert collect_sorted_rows(actual_df, "event_time", "followed") == [
        (None, False),
        *expected,
    ]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
    ]
    actual_df = graphs.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
    assert collect_sorted_rows(actual_df) == sorted(expected.items())


def compute_dense_page_rank(edges, iterations):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_to_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_to_index[source], node_to_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return dict(zip(nodes, scores))


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 3, 2), (4, 0, 1), (2, 0, 1), (5, 6, 1)],
        [(0, 1, 1), (1, 0, 2), (1, 2, 1), (2, 0, 1), (3, 0, 5)],
    ],
    ids=["dead ends", "no dead ends"],
)
def test_page_rank_matches_dense_power_iteration(spark, either_size, edges):
    edges_df = create_small_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    actual = dict(
        collect_sorted_rows(graphs.page_rank(edges_df, iterations=7), "node", "score")
    )
    assert actual == pytest.approx(compute_dense_page_rank(edges, 7), rel=1e-12)


def test_hub_item_does_not_merge_communities(spark):
    rng = random.Random(1)
    edges = [(member, 999) for member in range(300)]
    for member in range(300):
        community_items = range(member % 3 * 20, member % 3 * 20 + 20)
        edges += [(member, item) for item in rng.sample(community_items, 5)]
    actual_df = detect_bipartite_communities(
        create_small_df(spark, edges, "member bigint, item bigint")
    )
    expected = [(item, item // 20 * 20) for item in range(60)]
    assert (
        collect_sorted_rows(actual_df.where("item != 999"), "item", "community")
        == expected
    )
