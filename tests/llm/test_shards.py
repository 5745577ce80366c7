"""Shards depend on the key alone, grow by moving rows into the new shard only, and number their rows without gaps."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm import shards as S


def test_appended_shards_take_an_equal_part_of_each_other(spark):
    keys = spark.range(60_000).withColumn("key", F.col("id").cast("string"))
    counts = [r["count"] for r in keys.groupBy(S.jump_shard("key", 12)).count().collect()]
    assert len(counts) == 12 and max(counts) < 1.08 * 5000 and min(counts) > 0.92 * 5000
    moved = S.moved_rows(keys, "key", 12, 15).groupBy("from_shard", "to_shard").count().collect()
    assert {r.to_shard for r in moved} == {12, 13, 14} and len({r.from_shard for r in moved}) == 12
    assert sum(r["count"] for r in moved) == pytest.approx(60_000 * 3 / 15, rel=0.05)


def test_long_walks_end_in_the_same_shard(spark, monkeypatch):
    keys = spark.range(2000)
    usual = keys.select(S.jump_shard("id", 40)).collect()
    monkeypatch.setattr(S, "USUAL_JUMPS", 2)
    assert keys.select(S.jump_shard("id", 40)).collect() == usual
    assert {r[0] for r in keys.select(S.jump_shard("id", 1)).collect()} == {0}
    with pytest.raises(ValueError):
        S.jump_shard("id", 0)


@pytest.mark.parametrize("piece", [3, S.ROWS_IN_A_PIECE])
def test_texts_with_odd_rows(spark, odd_docs, odd_texts, no_docs, monkeypatch, piece):
    monkeypatch.setattr(S, "ROWS_IN_A_PIECE", piece)
    nameless = odd_docs.filter("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long"))
    rows = S.shard_documents(odd_docs.unionAll(odd_docs).unionAll(nameless), 3).collect()
    assert Counter(r.doc_id for r in rows) == {**dict.fromkeys(odd_texts, 2), None: 1}
    slots = defaultdict(list)
    for r in rows:
        data = (odd_texts[r.doc_id or 4] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 3)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert S.shard_documents(no_docs).count() == 0


def test_written_shards_hold_every_row(spark, odd_docs, tmp_path):
    S.write_shards(odd_docs, "doc_id", str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == odd_docs.count()
    assert back.filter(F.col("shard") != S.jump_shard("doc_id", 4)).isEmpty()
