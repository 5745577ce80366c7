"""Landing-file jobs against brute force, and round trips through every file format the jobs write."""

from __future__ import annotations

from collections import defaultdict

import pytest

from kestrel.plans import census, job_outputs, landing
from kestrel.sinks.text import write_lines, write_sequence_file
from kestrel.sources import tables
from kestrel.sources.text import read_delimited, read_key_values, read_sequence_file


@pytest.fixture(scope="module")
def landed(spark, sf001):
    return tables.landing_files(spark, sf001).collect()


def is_data(r):
    return not r.name.startswith(("_", ".")) and r.length > 0


def lines_of(body):
    if body.endswith("\n"):
        body = body[:-1]
    return [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]


def test_first_n_files_brute_force(spark, sf001, landed):
    folder = "/landing/ratings/drop_00000"
    files = sorted((r for r in landed if r.folder == folder and is_data(r)), key=lambda r: r.name)
    for n in (1, 5, len(files)):
        expected = [(f"{folder}/{f.name}", i, ln) for f in files[:n] for i, ln in enumerate(lines_of(f.body), 1)]
        got = [tuple(r) for r in landing.first_n_files(tables.landing_files(spark, sf001), folder, n).collect()]
        assert sorted(got) == sorted(expected)


def test_first_n_files_errors(spark, sf001, landed):
    files = tables.landing_files(spark, sf001)
    folder = "/landing/ratings/drop_00000"
    count = sum(1 for r in landed if r.folder == folder and is_data(r))
    for n in (0, count + 1):
        with pytest.raises(landing.LandingError):
            landing.first_n_files(files, folder, n)
    with pytest.raises(landing.LandingError):
        landing.first_n_files(files, "/landing/missing", 1)
    with pytest.raises(landing.LandingError):
        landing.file_manifest_job(spark, sf001, root="/nowhere")


def test_first_n_files_refuses_existing_output(spark, sf001, tmp_path):
    out = str(tmp_path / "first")
    landing.first_n_files_job(spark, sf001, out=out).collect()
    with pytest.raises(Exception):
        landing.first_n_files_job(spark, sf001, out=out)


def test_batch_laws_and_written_contents(spark, sf001, landed, tmp_path):
    out = str(tmp_path / "batches")
    got = landing.batch_files_job(spark, sf001, n=10, out=out).collect()
    per_folder = defaultdict(list)
    for r in got:
        per_folder[r.folder].append(r)
    data = [r for r in landed if is_data(r)]
    assert len(got) == len(data)
    for folder, rows in per_folder.items():
        rows.sort(key=lambda r: r.name)
        assert [r.batch for r in rows] == [i // 10 + 1 for i in range(len(rows))]
    written = spark.read.parquet(out)
    assert written.count() == sum(len(lines_of(r.body)) for r in data)


def test_batch_numbering_with_a_dominant_folder(spark):
    # Made-up listing: one folder holds most files; names mix padded and unpadded numbers.
    names = [f"f{i}" for i in range(250)] + ["part-00001", "_SUCCESS", ".x.crc"]
    rows = [(i, "/landing/big", n, 0 if n.startswith("_") else 3, "a\n") for i, n in enumerate(names)]
    rows += [(1000 + i, "/landing/small", f"f{i}", 3, "b\n") for i in range(3)]
    files = spark.createDataFrame(rows, "file_id bigint, folder string, name string, length bigint, body string")
    got = {(r.folder, r.name): r.batch for r in landing.batch_files(files.repartition(7), 4).collect()}
    big = sorted(n for n in names if not n.startswith(("_", ".")))
    assert all(got[("/landing/big", n)] == i // 4 + 1 for i, n in enumerate(big))
    assert [got[("/landing/small", f"f{i}")] for i in range(3)] == [1, 1, 1]


def test_parse_rating_files_counts(spark, sf001, landed, tmp_path):
    out = str(tmp_path / "parsed")
    parsed = landing.parse_rating_files_job(spark, sf001, out=out)
    quarantine = spark.read.parquet(out).filter("outcome = 'quarantine'")
    assert quarantine.filter("text is null").isEmpty()
    total = skipped = 0
    for r in landed:
        if is_data(r) and r.folder.startswith("/landing/ratings/"):
            for ln in lines_of(r.body):
                total += 1
                skipped += ln.strip(" ") == ""
    assert parsed.count() + quarantine.count() + skipped == total


def test_text_lines_round_trip_with_nulls(spark, tmp_path):
    df = spark.createDataFrame([("k1", None, 3), ("k2", "x y", None)], "k string, a string, b bigint")
    path = str(tmp_path / "lines")
    write_lines(df, path, compression="deflate")
    got = sorted(tuple(r) for r in read_key_values(spark, path).collect())
    assert got == [("k1", "\t3"), ("k2", "x y\t")]


def test_deflate_to_table_round_trip(spark, sf001):
    left = census.population_tons_left(tables.acs_population(spark, sf001), tables.cfs_freight(spark, sf001))
    expected = sorted((r.geo_id, f"{'' if r.population is None else r.population}\t{r.total_tons}") for r in left.collect())
    got = sorted(tuple(r) for r in job_outputs.deflate_to_table_job(spark, sf001).collect())
    assert got == expected


def test_sequencefile_to_text_round_trip(spark, sf001):
    full = census.population_tons_full(tables.acs_population(spark, sf001), tables.cfs_freight(spark, sf001))
    expected = sorted(f"{r.geo_id}\t{'' if r.population is None else r.population}\t{r.total_tons}" for r in full.collect())
    got = sorted(r.line for r in job_outputs.sequencefile_to_text_job(spark, sf001).collect())
    assert got == expected


def test_double_sequence_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1.5, 2.25), (3.0, 1e12)], "population double, total_tons double")
    path = str(tmp_path / "seq")
    write_sequence_file(df, "population", "total_tons", path)
    got = sorted(tuple(r) for r in read_sequence_file(spark, path, "key double, value double").collect())
    assert got == [(1.5, 2.25), (3.0, 1e12)]


def test_read_delimited_double_colon(spark, tmp_path):
    path = tmp_path / "ratings.dat"
    # Made-up rating lines with the '::' delimiter.
    path.write_text("1::10::5::100\n2::20::3::200\n")
    df = read_delimited(spark, str(path), "user_id bigint, movie_id bigint, rating double, ts bigint", "::")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 10, 5.0, 100), (2, 20, 3.0, 200)]


def test_line_styles(spark):
    from kestrel.sinks.text import to_lines

    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, v double")
    assert [r.value for r in to_lines(df).collect()] == ["a\t1.5", "b\t"]
    assert [r.value for r in to_lines(df, style="tuple").collect()] == ["(a,1.5)", "(b,)"]
    assert [r.value for r in to_lines(df, style="row").collect()] == ["[a,1.5]", "[b,]"]
    with pytest.raises(ValueError):
        to_lines(df, style="csv")


def test_parsers_can_fail_on_malformed_input(spark, sf001):
    from kestrel.plans import follows

    with pytest.raises(ValueError):
        landing.parse_rating_files_job(spark, sf001, on_malformed="fail")
    with pytest.raises(ValueError):
        follows.parse_follow_lines_job(spark, sf001, on_malformed="fail")


def test_folders_that_differ_in_slashes_stay_apart(spark, tmp_path):
    # Made-up listing: joined with underscores, both folders would have one name.
    files = spark.createDataFrame(
        [(i, f, f"part-{i}", 2, "x\n") for i, f in enumerate(["/l/a_b", "/l/a/b", "/l/a/b"])], "file_id long, folder string, name string, length long, body string"
    )
    landing.write_batches(files, landing.batch_files(files, 1), str(tmp_path / "out"))
    got = spark.read.parquet(str(tmp_path / "out")).groupBy("folder").count().collect()
    assert {r["folder"]: r["count"] for r in got} == {"/l/a_b": 1, "/l/a/b": 2}


def test_each_row_of_a_split_job_lands_on_one_side(spark, sf001, tmp_path):
    from kestrel.plans import ratings

    def sides(job, name):
        returned = job(spark, sf001, out=str(tmp_path / name)).count()
        counts = spark.read.parquet(str(tmp_path / name)).groupBy("outcome").count().collect()
        return returned, {r["outcome"]: r["count"] for r in counts}

    returned, n = sides(ratings.ratings_validation_job, "ratings")
    assert returned == n["quarantine"]
    assert n["clean"] + n["quarantine"] == tables.ratings(spark, sf001).count()

    returned, n = sides(census.clean_state_freight_job, "freight")
    assert returned == n["kept"]
    assert n["kept"] + n["rejected"] == census.state_freight(tables.cfs_freight(spark, sf001)).count()


def test_split_output_of_an_empty_table(spark, tmp_path):
    from kestrel.sinks.text import write_by_outcome

    rows = spark.createDataFrame([], "a long, outcome string")
    assert write_by_outcome(rows, str(tmp_path / "none")).filter("outcome = 'kept'").count() == 0
