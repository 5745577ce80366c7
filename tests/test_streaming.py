"""Streams equal the batch backfill, also when a query restarts from its checkpoint after new input arrives."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sql_comparison import assert_same_rows, duck

from kestrel.streaming import feeds, words


@pytest.fixture()
def feed(sf001, tmp_path):
    """A feed folder that first holds the first half of the stored lines; ``add_rest`` drops in the rest."""
    # Lines arrive in line_id order; the second file holds the lines that arrive later.
    table = pq.read_table(os.path.join(sf001, "stream_lines.parquet")).sort_by("line_id")
    half = table.num_rows // 2
    folder = tmp_path / "feed"
    folder.mkdir()
    pq.write_table(table.slice(0, half), folder / "lines-1.parquet")

    def add_rest():
        pq.write_table(table.slice(half), folder / "lines-2.parquet")

    return str(folder), add_rest


def batch_words(spark, sf001):
    from kestrel.sources import tables

    return words.classify(tables.stream_lines(spark, sf001))


def as_counter(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_classify_stream_restart_equals_batch(spark, sf001, feed, tmp_path):
    folder, add_rest = feed
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    cols = ["line_id", "word", "first_parity", "length_parity"]
    for step in (None, add_rest):
        if step:
            step()
        q = words.start_classify_words(words.read_line_stream(spark, folder, "lines-*"), out, ckpt, words.AVAILABLE_NOW, preview=0)
        q.awaitTermination()
    got = as_counter(spark.read.parquet(f"{out}/rows"), cols)
    assert got == as_counter(batch_words(spark, sf001), cols)
    texts = spark.read.text(f"{out}/text").count()
    assert texts == sum(got.values())


def test_running_counts_survive_restart(spark, sf001, feed, tmp_path):
    folder, add_rest = feed
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for step in (None, add_rest):
        if step:
            step()
        words.start_class_counts(words.read_line_stream(spark, folder, "lines-*"), out, ckpt, words.AVAILABLE_NOW).awaitTermination()
    got = as_counter(spark.read.parquet(f"{out}/counts"), ["first_parity", "length_parity", "n"])
    expected = as_counter(words.class_counts(batch_words(spark, sf001)), ["first_parity", "length_parity", "n"])
    assert got == expected


def test_per_minute_counts_survive_restart(spark, sf001, feed, tmp_path):
    from kestrel.sources import tables

    folder, add_rest = feed
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for step in (None, add_rest):
        if step:
            step()
        words.start_class_counts_per_minute(
            words.read_line_stream(spark, folder, "lines-*"), out, ckpt, words.AVAILABLE_NOW
        ).awaitTermination()
    cols = ["window_start", "first_parity", "length_parity", "n"]
    got = as_counter(words.latest_window_counts(spark, out), cols)
    expected = as_counter(words.class_counts_per_minute(words._classify_timed(tables.stream_lines(spark, sf001))), cols)
    assert got == expected


def test_batch_folders_hold_every_word_once(spark, sf001, tmp_path):
    got = words.stream_batch_folders_job(spark, sf001, out=str(tmp_path / "folders"))
    cols = ["line_id", "word", "first_parity", "length_parity"]
    assert as_counter(got, cols) == as_counter(batch_words(spark, sf001), cols)
    assert got.select("folder").distinct().count() >= 1


def test_one_second_batches_over_a_folder_table_in_reverse_time_order(spark, sf001, tmp_path):
    from kestrel.sources import tables

    lines = pq.read_table(os.path.join(sf001, "stream_lines.parquet")).sort_by([("received_at", "descending")])
    folder = tmp_path / "stream_lines.parquet"
    folder.mkdir()
    third = -(-lines.num_rows // 3)
    for i in range(3):
        pq.write_table(lines.slice(i * third, third), folder / f"part-{i}.parquet")
    cols = ["window_start", "first_parity", "length_parity", "n"]
    expected = as_counter(words.class_counts_per_minute(words._classify_timed(tables.stream_lines(spark, sf001))), cols)
    assert as_counter(words.stream_class_counts_per_minute_job(spark, str(tmp_path)), cols) == expected


def test_batch_folders_of_an_empty_feed_hold_no_row(spark, tmp_path):
    spark.createDataFrame([], words.STREAM_LINES_SCHEMA).write.parquet(f"{tmp_path}/stream_lines.parquet")
    assert words.stream_batch_folders_job(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("start, read, sql", [
    (feeds.start_word_totals, feeds.trending_words, feeds.STREAM_TRENDING_WORDS_SQL),
    (feeds.start_feed_sessions, lambda spark, out: spark.read.parquet(out), feeds.STREAM_FEED_SESSIONS_SQL),
])
def test_second_delivery_and_restart_change_nothing(spark, sf001, feed, tmp_path, start, read, sql):
    folder, add_rest = feed
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def deliver_again():
        # The whole feed once more, the newest lines first.
        table = pq.read_table(os.path.join(sf001, "stream_lines.parquet")).sort_by([("line_id", "descending")])
        pq.write_table(table, os.path.join(folder, "lines-3.parquet"))

    for step in (lambda: None, add_rest, deliver_again):
        step()
        start(words.read_line_stream(spark, folder, "lines-*"), out, ckpt, words.AVAILABLE_NOW).awaitTermination()
    assert_same_rows(read(spark, out).collect(), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job", [feeds.stream_trending_words_job, feeds.stream_feed_sessions_job])
def test_empty_feed_gives_no_row(spark, tmp_path, job):
    spark.createDataFrame([], words.STREAM_LINES_SCHEMA).write.parquet(f"{tmp_path}/stream_lines.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_sessions_end_after_more_than_the_gap(spark, tmp_path):
    # Made-up lines: exactly five minutes apart, then one microsecond more; the last one comes late and joins two sessions.
    times = ["10:00:00", "10:05:00", "10:10:00.000001", "11:00:00", "11:08:00", "11:04:00"]
    rows = spark.createDataFrame([(i, f"2026-06-01 {t}", "f", "") for i, t in enumerate(times)], "line_id long, t string, source string, value string")
    rows.selectExpr("line_id", "CAST(t AS TIMESTAMP) AS received_at", "source", "value").write.parquet(f"{tmp_path}/stream_lines.parquet")
    got = feeds.stream_feed_sessions_job(spark, str(tmp_path)).selectExpr("date_format(session_start, 'HH:mm')", "date_format(session_end, 'HH:mm')", "n_lines")
    assert sorted(tuple(r) for r in got.collect()) == [("10:00", "10:05", 2), ("10:10", "10:10", 1), ("11:00", "11:08", 3)]
