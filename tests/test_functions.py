"""Column expressions and parsers on small rows built here, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.functions.parsing import is_state, is_valid_rating, plain_decimal, plain_int, tons_class
from kestrel.functions.text import char_sum, classify_label, file_lines, first_parity, length_parity, movie_genres, tokens
from kestrel.plans import follows


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_plain_int(spark):
    vals = ["12", "-7", " 5", "5.0", "2.5", "", None, "99999999999999999999", "3(r38)", "007"]
    got = [r[0] for r in one_col(spark, vals).select(plain_int("v")).collect()]
    assert got == [12, -7, None, None, None, None, None, None, None, 7]


def test_plain_decimal(spark):
    vals = ["12.5", "3", "-2.5", "S", "", None, "1e3", ".5"]
    got = [r[0] for r in one_col(spark, vals).select(plain_decimal("v")).collect()]
    assert got == [12.5, 3.0, None, None, None, None, None, None]


def test_tons_class(spark):
    vals = ["12", "12.5", "S", "X", "Z", "D", "", None, "TON", "s"]
    got = [r[0] for r in one_col(spark, vals).select(tons_class("v")).collect()]
    assert got == ["integer", "decimal", "marker", "marker", "marker", "marker", "missing", "missing", "other", "other"]


def test_valid_rating_and_state(spark):
    got = [r[0] for r in one_col(spark, [1.0, 5.0, 3.5, 0.0, 6.0, None], "double").select(is_valid_rating("v")).collect()]
    assert got == [True, True, False, False, False, False]
    ids = ["0400000US01", " 0400000US01", "0100000US", "GEO.id", None]
    assert [r[0] for r in one_col(spark, ids).select(is_state("v")).collect()] == [True, False, False, False, False]


def test_tokens_and_parity(spark):
    # Made-up feed lines: doubled, leading and trailing spaces, a tab inside a token, accents and emoji.
    lines = ["ab cat  be", " dog été ", "", "   ", "a\tb x", "😀z"]
    df = one_col(spark, lines).select(F.explode(tokens("v")).alias("word"))
    rows = [(r.word, r.f, r.l, r.label) for r in df.select(
        "word", first_parity("word").alias("f"), length_parity("word").alias("l"), classify_label("word").alias("label")
    ).collect()]
    assert [w for w, *_ in rows] == ["ab", "cat", "be", "dog", "été", "a\tb", "x", "😀z"]
    labels = {w: (f, ln) for w, f, ln, _ in rows}
    assert labels["ab"] == ("ODD", "EVEN") and labels["cat"] == ("ODD", "ODD")
    assert labels["be"] == ("EVEN", "EVEN") and labels["dog"] == ("EVEN", "ODD")
    assert labels["été"] == ("ODD", "ODD")
    assert labels["😀z"] == ("EVEN", "EVEN")  # U+1F600 is even; two code points
    assert rows[1][3] == "cat :: ODD :: ODD LENGTH"


def test_file_lines(spark):
    bodies = ["a\r\nb\n", "\n", "a\n\n", "x\r", "a\r\r\nb", "one"]
    got = [list(r[0]) for r in one_col(spark, bodies).select(file_lines("v")).collect()]
    assert got == [["a", "b"], [""], ["a", ""], ["x\r"], ["a\r", "b"], ["one"]]


def test_char_sum(spark):
    got = [r[0] for r in one_col(spark, ["ab", "ba", "😀", ""]).select(char_sum("v")).collect()]
    assert got == [195, 195, 0x1F600, 0]


def test_movie_genres(spark):
    movies = spark.createDataFrame(
        [(1, " Drama|War|"), (2, "Comedy||comedy|Comedy"), (3, None), (4, "(no genres listed)")],
        "movie_id bigint, genres string",
    )
    got = sorted((r.movie_id, r.genre) for r in movie_genres(movies).collect())
    assert got == [(1, "Drama"), (1, "War"), (2, "Comedy"), (2, "comedy"), (4, "(no genres listed)")]


def test_follow_line_parsing(spark):
    # Made-up follow log lines covering every malformed shape.
    lines = spark.createDataFrame(
        [
            (1, "100,ann\tbob"),
            (2, "101,ann\tbob,retweeted"),
            (3, "102,N/A\tbob"),
            (4, "103,ann bob"),
            (5, ""),
            (6, "104,\tbob"),
            (7, "105,cat\tcat\textra"),
            (8, "nocomma"),
        ],
        "line_id bigint, value string",
    )
    edges = [(1, "ann", "bob"), (2, "ann", "bob"), (7, "cat", "cat")]
    assert sorted(tuple(r) for r in follows.parse_follow_lines(lines).collect()) == edges
    checked = follows.checked_follow_lines(lines).collect()
    assert sorted((r.line_id, r.src, r.dst) for r in checked if r.outcome == "edge") == edges
    assert sorted((r.line_id, r.text) for r in checked if r.outcome == "malformed") == [
        (4, "103,ann bob"), (5, ""), (6, "104,\tbob"), (8, "nocomma")
    ]
    report = follows.edge_quality_report(lines).first()
    assert (report.n_lines, report.n_na, report.n_malformed, report.n_edges) == (8, 1, 4, 3)
    assert (report.n_self_loops, report.n_repeated, report.n_vertices) == (1, 1, 3)


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("4",), ("4\n",), ("4\r",)], "v string")
    assert [r.n for r in rows.select(plain_int("v").alias("n")).collect()] == [4, None, None]
