"""Rating jobs whose results are estimates or model outputs, checked against exact values and held-out error."""

from __future__ import annotations

from collections import defaultdict

import pytest

from kestrel.plans import bias_model, ratings
from kestrel.sources import tables
from kestrel.sources.text import read_delimited

VALID = {1.0, 2.0, 3.0, 4.0, 5.0}


@pytest.fixture(scope="module")
def valid_rows(spark, sf001):
    rows = tables.ratings(spark, sf001).collect()
    return [r for r in rows if r.rating in VALID]


def test_approx_distinct_raters(spark, sf001, valid_rows):
    users = defaultdict(set)
    n = defaultdict(int)
    for r in valid_rows:
        n[r.movie_id] += 1
        if r.user_id is not None:
            users[r.movie_id].add(r.user_id)
    got = {r.movie_id: (r.n_ratings, r.raters_est) for r in ratings.approx_distinct_raters_job(spark, sf001).collect()}
    assert set(got) == set(n)
    for m, (cnt, est) in got.items():
        assert cnt == n[m]
        assert abs(est - len(users[m])) <= 0.05 * len(users[m])
        assert est <= 1.05 * cnt


def test_approx_movie_median(spark, sf001, valid_rows):
    by_movie = defaultdict(list)
    for r in valid_rows:
        by_movie[r.movie_id].append(r.rating)
    got = ratings.approx_movie_median_rating_job(spark, sf001).collect()
    assert {r.movie_id for r in got} == set(by_movie)
    for r in got:
        values = sorted(by_movie[r.movie_id])
        n = len(values)
        assert r.n == n
        positions = [p for p, v in enumerate(values, start=1) if v == r.median_est]
        assert any(abs(p - n / 2) <= 0.01 * n + 1 for p in positions)


def test_bias_model_beats_mean(spark, sf001):
    scored = bias_model.rating_bias_model_job(spark, sf001)
    train, test = bias_model.split(tables.ratings(spark, sf001))
    assert scored.count() == test.count()
    row = bias_model.rmse_report(scored, train).first()
    assert row.rmse_model <= 0.9 * row.rmse_mean
    bounds = scored.agg({"prediction": "min"}).first()[0], scored.agg({"prediction": "max"}).first()[0]
    assert 1.0 <= bounds[0] and bounds[1] <= 5.0


def test_bias_model_round_trip(spark, sf001, tmp_path):
    train, test = bias_model.split(tables.ratings(spark, sf001))
    model = bias_model.fit(train)
    model.save(str(tmp_path / "model"))
    again = bias_model.BiasModel.load(spark, str(tmp_path / "model"))
    a = sorted(tuple(r) for r in model.predict(test).collect())
    b = sorted(tuple(r) for r in again.predict(test).collect())
    assert a == b


def test_latest_ratings_merge_replaces_older_values(spark, tmp_path):
    # Made-up rating events: a re-rating, a redelivery, and a later batch that overrides one pair.
    first = spark.createDataFrame(
        [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (1, 10, 4.0, 200), (2, 10, 5.0, 50), (2, 11, 3.5, 60)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    second = spark.createDataFrame([(2, 10, 1.0, 70), (1, 10, 2.0, 150)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    table = str(tmp_path / "current")
    v1 = ratings.merge_latest_ratings(spark, ratings.latest_user_ratings(first), table)
    assert sorted(tuple(r) for r in v1.collect()) == [(1, 10, 4.0, 200, 3), (2, 10, 5.0, 50, 1)]
    v2 = ratings.merge_latest_ratings(spark, ratings.latest_user_ratings(second), table)
    assert sorted(tuple(r) for r in v2.collect()) == [(1, 10, 4.0, 200, 4), (2, 10, 1.0, 70, 2)]


def test_repeated_merge_changes_nothing(spark, sf001, tmp_path):
    table = str(tmp_path / "current")
    runs = [sorted(tuple(r) for r in ratings.latest_user_ratings_job(spark, sf001, table).collect()) for _ in range(2)]
    assert runs[0] == runs[1]
    plan = ratings.latest_user_ratings(tables.ratings(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_a_grown_log_counts_each_event_once(spark, tmp_path):
    table, schema = str(tmp_path / "current"), "user_id bigint, movie_id bigint, rating double, ts bigint"
    log = [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (2, 10, 5.0, 50)]
    for events in (log[:2], log):
        spark.createDataFrame(events, schema).write.mode("overwrite").parquet(f"{tmp_path}/ratings.parquet")
        merged = ratings.latest_user_ratings_job(spark, str(tmp_path), table).collect()
    assert sorted(tuple(r) for r in merged) == [(1, 10, 4.0, 200, 2), (2, 10, 5.0, 50, 1)]


def test_equal_ratings_have_no_deviation(spark):
    rows = spark.createDataFrame([(1, 4.1)] * 700, "movie_id bigint, rating double")
    assert ratings.movie_rating_stddev(rows).first()["stddev"] == 0.0


@pytest.mark.parametrize("n", [13, 999, 60_000])
def test_distinct_estimates_small_and_large(spark, n):
    from kestrel.operators.sketches import distinct_count_estimate

    rows = spark.range(3 * n).selectExpr("1 AS k", f"id % {n} AS v")
    assert distinct_count_estimate(rows, "k", "v", "est").first()["est"] == pytest.approx(n, rel=0.05)


def test_lowest_rating_from_nested_raw_files(spark, tmp_path):
    # Made-up rating and movie files in the '::' layout, the titles in Latin-1.
    for folder, lines in (("a", "1::10::4::5\n2::10::2::6\n"), ("a/b", "3::11::5::7\n")):
        (tmp_path / "ratings" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "ratings" / folder / "part.dat").write_text(lines)
    (tmp_path / "movies.dat").write_bytes("10::Amélie::Drama\n11::Brazil::Comedy\n".encode("latin-1"))
    raw = read_delimited(spark, str(tmp_path / "ratings"), "user_id long, movie_id long, rating double, ts long", "::", recursive=True)
    titles = read_delimited(spark, str(tmp_path / "movies.dat"), "movie_id long, title string, genres string", "::", encoding="ISO-8859-1")
    assert [tuple(r) for r in ratings.lowest_rating(raw, titles).collect()] == [(11, "Brazil", 5.0), (10, "Amélie", 2.0)]
