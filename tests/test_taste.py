"""Recommendations against later ratings; similar movies and prior reception against reference SQL."""

from __future__ import annotations

import re
from collections import defaultdict
from statistics import mean

import pytest
from sql_comparison import compare_with_sql

from kestrel.operators.time_ranges import totals_before
from kestrel.plans import bias_model, taste
from kestrel.sources import tables


def test_recommended_movies_are_liked_later(spark, sf001, tmp_path):
    rows = taste.recommend_movies_job(spark, sf001, str(tmp_path / "model")).collect()
    train, test = ([tuple(r) for r in part.select("user_id", "movie_id", "rating").collect()] for part in bias_model.split(tables.ratings(spark, sf001)))
    later = defaultdict(list)
    for _, movie, rating in test:
        later[movie].append(rating)
    liked = mean(mean(later[r.movie_id]) for r in rows if r.movie_id in later)
    assert liked >= 0.6 + mean(r for _, _, r in test)

    seen = {(u, m) for u, m, _ in train}
    by_user = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.position):
        assert (r.user_id, r.movie_id) not in seen and r.title
        by_user[r.user_id].append(r)
    assert set(by_user) == {u for u, _ in seen}
    for picks in by_user.values():
        assert [p.position for p in picks] == list(range(1, 11))
        assert len({p.movie_id for p in picks}) == 10
        assert all(a.score >= b.score for a, b in zip(picks, picks[1:]))


def test_few_movies_and_blocks(spark, monkeypatch):
    # Made-up ratings: user 1 knows all movies but 4 and 5; nobody rated movie 5.
    ratings = spark.createDataFrame([(1, 1, 5.0), (1, 2, 1.0), (1, 3, 5.0), (1, 3, 4.0), (2**40, 1, 5.0), (2**40, 4, 5.0)], "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(m, f"film {m}") for m in range(1, 6)], "movie_id long, title string")
    model = taste.fit_taste(ratings)
    picks = lambda: sorted(tuple(r) for r in taste.recommend_movies(model, ratings, movies).collect())
    whole = picks()
    assert [(u, p, m) for u, p, m, _, _ in whole if u == 1] == [(1, 1, 4), (1, 2, 5)]
    assert {m for u, _, m, _, _ in whole if u == 2**40} == {2, 3, 5}
    monkeypatch.setattr(taste, "MOVIES_AT_A_TIME", 2)
    assert [r[:4] for r in picks()] == [r[:4] for r in whole]


@pytest.mark.parametrize("tile, users", [(taste.MOVIES_IN_A_TILE, taste.USERS_IN_A_SLICE), (700, 100)])
def test_similar_movies(spark, sf001, odd, monkeypatch, tile, users):
    monkeypatch.setattr(taste, "MOVIES_IN_A_TILE", tile)
    monkeypatch.setattr(taste, "USERS_IN_A_SLICE", users)
    data = sf001 if tile == 700 else odd
    compare_with_sql(taste.similar_movies_job(spark, data), data, taste.SIMILAR_MOVIES_SQL)


def test_similar_movies_without_users_or_movies(spark, monkeypatch):
    """Ratings without a user lengthen a movie's norm but link no movies; each task gets only what it multiplies."""
    monkeypatch.setattr(taste, "MOVIES_IN_A_TILE", 2)
    monkeypatch.setattr(taste, "USERS_IN_A_PRODUCT", 2)
    rows = [(1, 1, 5.0), (1, 2, 4.0), (1, 2, 4.0), (2, 1, 3.0), (2, 2, 2.0), (3, 2, 5.0), (3, 3, 1.0), (None, 1, 4.0), (None, 3, 5.0), (3, None, 2.0), (4, 3, None)]
    ratings = spark.createDataFrame([(u, m, r, 7) for u, m, r in rows], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(1, "one"), (2, "two")], "movie_id long, title string")
    found = taste.similar_movies(ratings, movies)
    sent = re.search(r"FlatMapGroupsInPandas.*?multiply\((.*?)\)", found._jdf.queryExecution().executedPlan().toString()).group(1)
    assert [c.split("#")[0].strip() for c in sent.split(",")] == ["slice", "a", "b", "user_id", "place", "rating"]
    near, far = 26 / (50 * 45) ** 0.5, 5 / (45 * 26) ** 0.5
    assert sorted((r.movie_id, r.position, r.similar_id, r.similar_title, round(r.similarity, 9), r.n_common) for r in found.collect()) == [
        (1, 1, 2, "two", round(near, 9), 2), (2, 1, 1, "one", round(near, 9), 2), (2, 2, 3, None, round(far, 9), 1), (3, 1, 2, "two", round(far, 9), 1),
    ]
    assert taste.similar_movies(ratings.limit(0), movies).count() == 0


def test_prior_reception(spark, sf001, odd):
    for data in (sf001, odd):
        compare_with_sql(taste.rating_prior_reception_job(spark, data), data, taste.RATING_PRIOR_RECEPTION_SQL)


@pytest.mark.parametrize("most", [3, 1000])
def test_totals_before_with_busy_missing_and_repeated_keys(spark, most):
    times = [-21, -11, -1, 0, 0, 9, 10, 10, 11, 20, 21, 55]
    rows = [(1, t, float(i)) for i, t in enumerate(times)] + [(2, 5, 1.0), (2, 15, None), (2, 16, 4.0), (None, 5, 2.0), (2, None, 3.0), (2, 16, 4.0)]
    found = totals_before(spark.createDataFrame(rows, "k long, t long, v double"), "k", "t", "v", 10, most)
    expected = []
    for k, t, v in (r for r in rows if None not in r[:2]):
        prior = [y or 0.0 for a, b, y in rows if a == k and b is not None and t - 10 <= b < t]
        expected.append((k, t, v, len(prior), sum(prior)))
    order = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r) for r in found.collect()), key=order) == sorted(expected, key=order)


def test_prior_reception_moves_each_rating_once(spark, sf001):
    plan = taste.rating_prior_reception_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
