"""Recommendations and top-k against exact solves, and the physical plans the jobs rely on."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.joins import join_small
from kestrel.plans import follows, ratings
from kestrel.sources import tables
from test_graph import exact_pagerank, vertices


def exact_all_pairs(pairs, alpha=0.85):
    vs = vertices(pairs)
    ix = {v: i for i, v in enumerate(vs)}
    out = {}
    for s, _ in pairs:
        out[s] = out.get(s, 0) + 1
    m = np.zeros((len(vs), len(vs)))
    for s, d in pairs:
        m[ix[d], ix[s]] += 1.0 / out[s]
    p = np.linalg.inv(np.eye(len(vs)) - alpha * m)
    return vs, ix, p / p.sum(axis=0, keepdims=True)


def check_recommendations(rec, pairs):
    vs, ix, p = exact_all_pairs(pairs)
    for v in vs:
        col = p[:, ix[v]].copy()
        col[ix[v]] = -1.0
        best = col.max()
        name, score = rec[v]
        if best <= 1e-12:
            assert name is None and score == 0.0
        else:
            assert name is not None and p[ix[name], ix[v]] >= 0.99 * best, v
            assert score == pytest.approx(p[ix[name], ix[v]], rel=0.01)


@pytest.mark.parametrize("held_pairs", [100, 0])
def test_recommend_small_graph(spark, held_pairs):
    # Made-up follows: a cycle, a dead end, a user nobody reaches, and a self-loop.
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a"), ("f", "f"), ("f", "d")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    rec = {r.name: (r.recommended, r.score) for r in follows.recommend_user(edges, held_pairs).collect()}
    assert rec["d"] == (None, 0.0)
    check_recommendations(rec, pairs)
    assert follows.recommend_user(edges.limit(0), held_pairs).count() == 0


def test_many_small_shares_add_up(spark):
    # Made-up follows: one user follows 5,000 accounts that all follow the same one.
    ids = spark.range(5000).select(F.format_string("m%d", "id").alias("m"))
    edges = ids.select(F.lit("s").alias("src"), F.col("m").alias("dst")).union(ids.select("m", F.lit("t")))
    best = follows.recommend_user(edges).filter("name = 's'").first()
    assert best.recommended == "t"
    assert best.score == pytest.approx(0.85**2 / (1 + 0.85 + 0.85**2))


def test_recommend_on_smallest_log(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pairs = [(r.src, r.dst) for r in follows.parse_follow_lines(tables.follow_lines(spark, data)).collect()]
    rec = {r.name: (r.recommended, r.score) for r in follows.recommend_user_job(spark, data).collect()}
    check_recommendations(rec, pairs)


def test_top_pagerank_users(spark, sf001):
    pairs = [(r.src, r.dst) for r in follows.parse_follow_lines(tables.follow_lines(spark, sf001)).collect()]
    exact = exact_pagerank(pairs)
    got = follows.top_pagerank_users_job(spark, sf001).collect()
    assert [r.position for r in got] == list(range(1, 101))
    cutoff = sorted(exact.values(), reverse=True)[99]
    assert all(exact[r.name] >= 0.99 * cutoff for r in got)
    assert all(a.rank >= b.rank for a, b in zip(got, got[1:]))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimension_is_broadcast(spark, sf001):
    r = tables.ratings(spark, sf001)
    joined = join_small(r, tables.movies(spark, sf001).select("movie_id"), "movie_id")
    joined.count()
    assert "BroadcastHashJoin" in plan_of(joined)


def test_dimension_over_the_bound_is_not_broadcast(spark, sf001):
    r = tables.ratings(spark, sf001)
    joined = join_small(r, tables.movies(spark, sf001).select("movie_id"), "movie_id", max_rows=10)
    assert "strategy=broadcast" not in joined._jdf.queryExecution().analyzed().toString()


def test_top_k_plans_as_take_ordered(spark, sf001):
    df = ratings.controversial_movies(tables.ratings(spark, sf001), tables.movies(spark, sf001))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_scans_are_pruned_and_filters_pushed(spark, sf001):
    df = ratings.movie_avg_rating(tables.ratings(spark, sf001), 2762)
    plan = plan_of(df)
    assert "EqualTo(movie_id,2762)" in plan.split("PushedFilters: ")[1].split("]")[0]
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


@pytest.mark.parametrize(
    "job",
    [ratings.movie_rating_summary_job, ratings.occupation_top_genre_job, ratings.genre_avg_rating_job,
     follows.follower_counts_job, follows.mutual_follows_job],
)
def test_no_python_in_plans(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
