"""Loading landed ratings twice, and the quality of estimates for suppressed tonnage."""

from __future__ import annotations

import math
from statistics import mean, median

import pytest

from kestrel.functions.parsing import TON_MARKERS
from kestrel.plans import landing, suppressed
from kestrel.sources import tables

FREIGHT = "geo_id string, naics string, mode string, value string, ton_miles string, tons string"


def test_landed_ratings_replace_older_ones_once(spark):
    # Made-up lines: a tie, a malformed line, a rating out of range and a hidden file.
    files = spark.createDataFrame(
        [("a.dat", "1::1::4::10\r\n1::1::5::10\n2::1::3::5\nx::1::3::5\n3::1::9::5"), ("b.dat", "4::1::2::7\n"), ("_c.dat", "5::1::5::5"), ("d.dat", None)],
        "name string, body string",
    )
    current = spark.createDataFrame([(1, 1, 4.0, 10), (2, 1, 5.0, 6), (2, 1, 1.0, 2), (9, 9, 3.0, 1), (4, 1, 0.0, 99)], "user_id long, movie_id long, rating double, ts long")
    merged, report = landing.load_landed_ratings(files, current)
    assert {(r.user_id, r.landed_rating, r.current_rating, r.change) for r in report.collect()} == {(1, 5.0, 4.0, "replaced"), (2, 3.0, 5.0, "kept"), (4, 2.0, None, "new")}
    assert {tuple(r) for r in merged.collect()} == {(1, 1, 5.0, 10), (2, 1, 5.0, 6), (4, 1, 2.0, 7), (9, 9, 3.0, 1)}
    again, second = landing.load_landed_ratings(files.repartition(3), merged)
    assert {r.change for r in second.collect()} == {"kept"}
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_estimates_beat_the_median(spark, sf001, tmp_path):
    freight = tables.cfs_freight(spark, sf001)
    path = str(tmp_path / "model")
    rows = suppressed.estimate_suppressed_tons_job(spark, sf001, path).collect()
    hidden = [r for r in rows if r.tons in TON_MARKERS]
    tested = [r for r in rows if r.tons not in TON_MARKERS]
    assert len(hidden) == freight.filter(freight.geo_id.startswith("0400000US") & freight.tons.isin(TON_MARKERS)).count()
    assert all(r.estimate > 0 for r in rows)
    usual = median(float(r.tons) for r in tested)
    off = mean(abs(math.log(r.estimate / float(r.tons))) for r in tested)
    assert off <= 0.25 * mean(abs(math.log(usual / float(r.tons))) for r in tested)
    loaded = suppressed.TonsModel.load(spark, path)
    reread = loaded.predict(suppressed.with_logs(freight).filter("tons = 'S'")).agg({"estimate": "sum"}).first()[0]
    assert reread == pytest.approx(sum(r.estimate for r in rows if r.tons == "S"))


def test_held_out_tons_do_not_influence_estimates(spark):
    row = lambda geo, tons, value="8", miles="90": (f"0400000US{geo}", "31", None, value, miles, tons)
    learned = [row("01", "2"), row("03", "5", "21", "170"), row("02", "S"), row("02", "X", "S", "S"), row("02", "D", "0", None)]
    results = []
    for tons in ("3", "99999"):
        got = suppressed.estimate_suppressed_tons(spark.createDataFrame([*learned, row("04", tons), row("04", tons)], FREIGHT)).collect()
        assert len(got) == 5
        results.append(sorted(r.estimate for r in got))
    assert results[0] == results[1] and results[0][0] > 0


def test_nothing_to_learn_from_gives_one_ton(spark):
    only = spark.createDataFrame([("0400000US02", "31", "3", "8", "90", "S")], FREIGHT)
    assert [r.estimate for r in suppressed.estimate_suppressed_tons(only).collect()] == [1.0]
    assert suppressed.estimate_suppressed_tons(only.limit(0)).collect() == []
