"""Tests for the models: against brute force when deterministic, otherwise on held-out data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from feedloom.feed.interactions import distinct_interactions
from feedloom.functions.times import DAY, WEEK
from feedloom.models import (
    click_model,
    job_markets,
    lookalikes,
    neighbours,
    propensity,
    segments,
)
from feedloom.operators.joins import tiled_join
from feedloom.plans.models import queries
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import read_table, create_small_df
from tests.building import MONDAY, collect_sorted_rows
from tests.comparing import assert_same_rows, run_reference_sql, row_counts
from tests.test_operators import compute_dense_page_rank

CUTOFF_TIME = MONDAY - WEEK

NON_NULL_INTERACTIONS_SQL = (
    "(FROM {{clean_interactions}} WHERE user_id + post_id + event_time NOTNULL)"
)


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def generate_user_histories(
    users: int, posts: int, longest: int
) -> set[tuple[int, int]]:
    """Generate (user, post) pairs in which most users have interacted with post 0.

    Every third user has a long history, and the rest have short ones.
    """
    rng = random.Random(users)
    return {
        (user, post)
        for user in range(users)
        for post in [
            user % 4 // 3,
            *rng.sample(range(posts), 2 if user % 3 else longest),
        ]
    }


def create_interactions_df(spark, pairs):
    return materialize(create_small_df(spark, pairs, "user_id bigint, post_id bigint"))


def compute_expected_similar_posts(pairs, top_k):
    users_by_post = group_by_key((post, user) for user, post in pairs)
    for post, users in users_by_post.items():
        overlaps = {
            other: len(users & other_users)
            for other, other_users in users_by_post.items()
            if other != post
        }
        candidates = sorted(
            (-Fraction(overlap**2, len(users_by_post[other])), other, overlap)
            for other, overlap in overlaps.items()
            if overlap >= 2
        )
        yield from (
            (post, rank, *candidate[1:])
            for rank, candidate in enumerate(candidates[:top_k], 1)
        )


def compute_expected_similar_users(pairs):
    histories = {
        user: posts for user, posts in group_by_key(pairs).items() if len(posts) >= 5
    }
    for (user_a, posts_a), (user_b, posts_b) in combinations(
        sorted(histories.items()), 2
    ):
        if len(shared := posts_a & posts_b) > 1 and 5 * len(shared) >= 2 * len(
            posts_a | posts_b
        ):
            yield user_a, user_b, len(shared), len(shared) / len(posts_a | posts_b)


@pytest.mark.parametrize(
    "users, longest",
    [(3, 35), (30, 35), (1800, 35), (240, 60)],
    ids=["one crawler", "a few", "more than bits", "each sees everything"],
)
def test_similar_posts_include_full_crawler_histories(spark, users, longest):
    pairs = generate_user_histories(users, posts=60, longest=longest)
    result_df = neighbours.find_similar_posts(
        create_interactions_df(spark, pairs), places=4, tile=8
    )
    assert_same_rows(
        result_df.drop("similarity"), compute_expected_similar_posts(pairs, 4)
    )


def test_many_distinct_long_histories_do_not_cause_join_explosion(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MASKS_PER_BLOCK", 200)
    pairs = generate_user_histories(600, posts=500, longest=300)
    with row_counts(spark) as get_row_count:
        result_df = neighbours.find_similar_posts(create_interactions_df(spark, pairs))
        assert_same_rows(
            result_df.drop("similarity"), compute_expected_similar_posts(pairs, 10)
        )
        assert 0 < get_row_count("Join") < len(pairs)


def test_identical_long_histories_are_deduplicated_before_join(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(neighbours, "_MASK_BITS", 1)
    pairs = {
        (user, post)
        for user in range(300)
        for post in range(user % 3, 60, user % 3 + 1)
    }
    with row_counts(spark) as get_row_count:
        result_df = neighbours.find_similar_posts(
            create_interactions_df(spark, pairs), tile=16
        )
        assert_same_rows(
            result_df.drop("similarity"), compute_expected_similar_posts(pairs, 10)
        )
        assert 0 < get_row_count("Join") < 4 * len(pairs)


def test_lookalikes_match_brute_force(spark, either_size):
    pairs = generate_user_histories(150, posts=16, longest=7)
    pairs |= {(user, post) for user in range(200, 220) for post in range(user % 2, 6)}
    pairs |= {(user, post) for user in (300, 301) for post in range(user - 300, 900)}
    pairs |= {
        (400 + size, post) for size in (15, 16, 17, 40, 41, 42) for post in range(size)
    }
    assert_same_rows(
        lookalikes.find_lookalike_users(create_interactions_df(spark, pairs)),
        compute_expected_similar_users(pairs),
    )


def test_lookalikes_do_not_join_users_on_single_popular_post(spark, monkeypatch):
    join_row_counts = []

    def tiled_join_spy(left, right, key):
        join_row_counts.append(left.join(right, key).count())
        return tiled_join(left, right, key)

    monkeypatch.setattr(lookalikes, "tiled_join", tiled_join_spy)
    rng = random.Random(0)
    pairs = {(user, post) for user in range(2000) for post in rng.sample(range(200), 6)}
    assert_same_rows(
        lookalikes.find_lookalike_users(create_interactions_df(spark, pairs)),
        compute_expected_similar_users(pairs),
    )
    assert sum(join_row_counts) < 3 * len(pairs)


def test_position_bias_materializes_input_once_and_keeps_only_last_iteration(
    spark, nothing_is_small, scratch_tables
):
    click_stats = spark.range(40).selectExpr("id", "id % 3", "5L", "1L")
    click_model.estimate_position_bias(
        click_stats.toDF("post_id", "pn", "shows", "clicks"), iterations=4
    )
    assert sum("clicks" in columns for columns, _ in scratch_tables) == 1
    assert [path.exists() for _, path in scratch_tables] == [False] * 4 + [True]


def test_post_rank_matches_dense_page_rank(spark, awkward_tables):
    transitions = run_reference_sql(
        awkward_tables, "SELECT source, target FROM {{post_moves}}"
    )
    out_degree, in_degree = map(Counter, zip(*transitions))
    scores = compute_dense_page_rank(
        [(*edge, count) for edge, count in Counter(transitions).items()], 20
    )
    expected = [
        (post, in_degree[post], out_degree[post], score)
        for post, score in scores.items()
    ]
    assert_same_rows(queries.post_rank(spark, awkward_tables), expected)


def test_position_bias_matches_pandas_reference(spark, tables, either_size):
    sql = """
        SELECT post_id::BIGINT, pn::BIGINT, count(*) FILTER (atype = 'show') AS n,
               least(n, count(*) FILTER (atype = 'click'))
        FROM {{app_events}} JOIN {{param_columns}} USING (topic, partition_id, msg_offset)
        WHERE post_id ~ '[0-9]{1,18}' AND pn ~ '[0-9]{1,18}' GROUP BY 1, 2 HAVING n > 0
    """
    click_stats = pd.DataFrame(
        run_reference_sql(tables, sql), columns=["post", "pn", "shows", "clicks"]
    )
    weights = {"post": 0.5, "pn": 0.5}
    for _ in range(10):
        scaled_non_clicks = (click_stats.shows - click_stats.clicks) / (
            1 - weights["post"] * weights["pn"]
        )
        weights = {
            factor: (
                click_stats.clicks
                + (scaled_non_clicks * weights[factor] * (1 - weights[other])).fillna(0)
            )
            .groupby(click_stats[factor])
            .transform("sum")
            / click_stats.groupby(factor).shows.transform("sum")
            for factor, other in (("post", "pn"), ("pn", "post"))
        }
    expected = [
        (factor, int(key), int(group.shows.sum()), weights[factor][group.index[0]])
        for factor in weights
        for key, group in click_stats.groupby(factor)
    ]
    assert_same_rows(queries.position_bias(spark, tables), expected)


def test_co_viewed_posts_have_similar_embeddings(spark, large_tables):
    transitions = run_reference_sql(
        large_tables, "SELECT source, target FROM {{post_moves}}"
    )
    result_rows = queries.post_embeddings(spark, large_tables).collect()
    assert {row.post_id: row.moves for row in result_rows} == Counter(
        p for edge in transitions for p in edge
    )

    vectors = {row.post_id: np.array(row.embedding) for row in result_rows}
    matrix = np.array(list(vectors.values()))
    assert matrix.shape[1] == 16 and np.allclose(np.linalg.norm(matrix, axis=1), 1)
    baseline_similarity = (
        ((matrix @ matrix.T).sum() - len(matrix)) / len(matrix) / (len(matrix) - 1)
    )
    assert (
        np.mean([vectors[a] @ vectors[b] for a, b in transitions])
        > baseline_similarity + 0.3
    )


def test_communities_recover_cities_without_labels(spark, large_tables):
    result_df = queries.post_communities(spark, large_tables).toPandas()
    city_by_post = dict(
        run_reference_sql(large_tables, "SELECT post_id, city FROM job_posts")
    )
    communities = result_df.groupby("community_id").post_id
    assert (result_df.community_id == communities.transform("min")).all()
    assert (result_df.community_posts == communities.transform("size")).all()
    assert 10 <= communities.ngroups <= len(result_df) / 10

    contingency_table = pd.crosstab(
        result_df.community_id, result_df.post_id.map(city_by_post)
    )
    assert (
        contingency_table.max(axis=1).sum() / contingency_table.to_numpy().sum() > 0.8
    )


def test_learned_recommendations_beat_popularity_baseline(spark, large_tables, capsys):
    rows = run_reference_sql(
        large_tables,
        f"SELECT user_id, post_id, event_time < {CUTOFF_TIME} FROM {NON_NULL_INTERACTIONS_SQL}",
    )
    train = group_by_key(row[:2] for row in rows if row[2])
    holdout = group_by_key(row[:2] for row in rows if not row[2] and row[0] in train)
    user_counts = Counter(post for posts in train.values() for post in posts)
    by_popularity = sorted(user_counts, key=lambda post: (-user_counts[post], post))

    result_rows = queries.learned_recommendations(spark, large_tables).collect()
    assert sorted(result_rows) == sorted(
        result_rows, key=lambda row: (row.user_id, -row.score, row.post_id)
    )
    learned_recs = group_by_key((row.user_id, row.post_id) for row in result_rows)
    assert all(len(learned_recs[user] - posts) == 10 for user, posts in train.items())

    eval_users = [
        user
        for user, posts in holdout.items()
        if (posts - train[user]) & user_counts.keys()
    ]
    popular_recs = {
        user: [p for p in by_popularity if p not in train[user]][:10]
        for user in eval_users
    }
    hit_rates = {
        f"{name}_hit_rate": np.mean(
            [not holdout[user].isdisjoint(recs[user]) for user in eval_users]
        )
        for name, recs in (("learned", learned_recs), ("popular", popular_recs))
    }
    assert hit_rates["learned_hit_rate"] > 1.5 * hit_rates["popular_hit_rate"]
    report = capsys.readouterr().out
    assert all(f'"{name}": {rate}' in report for name, rate in hit_rates.items())


def test_new_post_audiences_beat_most_active_users_baseline(
    spark, large_tables, capsys
):
    result_rows = queries.new_post_audiences(spark, large_tables).collect()
    assert sorted(result_rows) == sorted(
        result_rows, key=lambda row: (row.post_id, -row.score, row.user_id)
    )
    audiences = group_by_key((row.post_id, row.user_id) for row in result_rows)
    expected_sizes_sql = (
        "SELECT post_id, 50 FROM job_posts WHERE published_at >= '2024-03-04'"
    )
    sizes = [(post, len(users)) for post, users in audiences.items()]
    assert_same_rows(sizes, run_reference_sql(large_tables, expected_sizes_sql))

    holdout = set(
        run_reference_sql(large_tables, "SELECT post_id, user_id FROM {{typed_feed}}")
    )
    most_active_sql = "SELECT user_id FROM {{user_histories}} GROUP BY 1 ORDER BY -count(*), 1 LIMIT 50"
    most_active_users = [
        user for (user,) in run_reference_sql(large_tables, most_active_sql)
    ]
    hits = sum((row.post_id, row.user_id) in holdout for row in result_rows)
    baseline_hits = sum(
        (post, user) in holdout for post in audiences for user in most_active_users
    )
    assert hits >= 2 * baseline_hits
    assert (
        f'"hits": {hits}, "most_active_hits": {baseline_hits}'
        in capsys.readouterr().out
    )


def test_recommends_all_unseen_posts_when_few_remain(spark):
    pairs = generate_user_histories(30, posts=14, longest=9) | {
        (99, post) for post in range(14)
    }
    result_df = job_markets.MarketRecommender(
        create_interactions_df(spark, pairs)
    ).recommend()
    recommended = group_by_key(collect_sorted_rows(result_df, "user_id", "post_id"))
    for user, posts in group_by_key(pairs).items():
        assert len(recommended.get(user, set()) - posts) == min(10, 14 - len(posts))


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, large_tables):
    sql = f"""
        WITH timed AS {NON_NULL_INTERACTIONS_SQL}
        SELECT *, EXISTS (
            FROM timed a
            WHERE (a.user_id, a.post_id, click_or_apply) = (c.user_id, c.post_id, 'apply')
              AND event_time - click_time BETWEEN 0 AND {DAY}
        )
        FROM (
            SELECT user_id, post_id, min(event_time) AS click_time
            FROM timed WHERE click_or_apply = 'click' GROUP BY ALL
        ) c
        WHERE click_time >= {CUTOFF_TIME}
    """
    result_df = queries.apply_propensity(spark, large_tables)
    assert_same_rows(
        result_df.drop("probability"), run_reference_sql(large_tables, sql)
    )

    predictions = result_df.toPandas()
    positive_scores, negative_scores = (
        predictions.probability[predictions.applied == y].to_numpy()
        for y in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.57
    assert predictions.probability.between(0, 1).all()
    assert predictions.probability.mean() == pytest.approx(
        predictions.applied.mean(), abs=0.05
    )


def test_propensity_has_no_future_data_leakage(spark, tables):
    interactions_df = materialize(
        distinct_interactions(read_table(spark, tables, "feed_archive"))
    )
    posts_df = read_table(spark, tables, "job_posts")
    as_of_time = CUTOFF_TIME + 3 * DAY
    with_future, without_future = (
        propensity.predict_apply_propensity(df, posts_df, CUTOFF_TIME)
        .where(f"click_time < {as_of_time}")
        .drop("applied")
        for df in (interactions_df, interactions_df.where(f"event_time < {as_of_time}"))
    )
    assert np.allclose(
        collect_sorted_rows(with_future),
        collect_sorted_rows(without_future),
        rtol=0,
        atol=1e-6,
    )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, large_tables):
    sql = "SELECT user_id, category FROM {{user_histories}} JOIN job_posts USING (post_id)"
    counts = pd.crosstab(*map(pd.Series, zip(*run_reference_sql(large_tables, sql))))
    counts = counts[counts.sum(axis=1) >= 3]
    result_df = (
        queries.user_segments(spark, large_tables)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert result_df.posts.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(result_df.posts, axis=0)
    centroids = profiles.groupby(result_df.segment).mean()
    assert list(centroids.index) == list(range(8))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances[np.arange(len(result_df)), result_df.segment],
        result_df.distance,
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) == result_df.segment) >= 0.95
    assert (result_df.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_segments_use_all_categories_at_high_cardinality(spark):
    rng = random.Random(0)
    preferences = {
        user: range(user % 8 * 25, user % 8 * 25 + 25) for user in range(600)
    }
    pairs = {
        (user, post)
        for user, preferred_posts in preferences.items()
        for post in rng.sample(preferred_posts, 12)
    }
    posts_df = spark.range(200).selectExpr("id AS post_id", "string(id) AS category")
    result_df = segments.segment_users(create_interactions_df(spark, pairs), posts_df)
    result_df = result_df.toPandas().set_index("user_id").sort_index()

    profiles = pd.crosstab(*map(pd.Series, zip(*pairs)), normalize="index")
    centroids = profiles.groupby(result_df.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(result_df)), result_df.segment],
        result_df.distance,
        atol=1e-7,
    )
    assert np.mean(distances.argmin(axis=1) == result_df.segment) >= 0.95
