"""Web archives read back as they were written; vector search measured against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm.vector_forest import Forest, nearest_vectors
from kestrel.llm.web_archive import add_chunked_framing, payload_digest, read_archive, remove_chunked_framing, restored, write_archive


def test_archive_round_trip_with_segments_and_revisits(spark, tmp_path):
    pages = {1: "same", 2: "long é\r\n\r\nWARC/1.1\r\n" * 200, 3: None, 4: "same", 5: "", 6: "same", 7: "x" * 20_000}
    rows = spark.createDataFrame([(i, f"https://example.org/{i} ä\n", h, "clash") for i, h in pages.items()], "page_id long, url string, html string, record string")
    write_archive(rows, str(tmp_path / "w"), segment_bytes=1000)
    got = {int(r.record_id.split(":")[2]): r for r in read_archive(spark, str(tmp_path / "w")).collect()}
    assert got.keys() == pages.keys()
    for i, html in pages.items():
        payload, latest = (html or "").encode(), {1: 6, 4: 6, 3: 5}.get(i)
        assert got[i].payload_bytes == len(payload) and got[i].payload_digest == payload_digest(payload) and got[i].complete
        assert got[i].record_type == ("revisit" if latest else "response")
        assert latest is None or int(got[i].refers_to.split(":")[2]) == latest
        assert latest is not None or bytes(got[i].payload) == payload
    write_archive(rows.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_missing_segments_are_noticed():
    first = {"number": 1, "total": None, "fields": [("warc-type", "response"), ("warc-segment-number", "1")], "block": b"HTTP/1.1 200 OK\r\n\r\nab"}
    last = {"number": 3, "total": 30, "fields": [("warc-type", "continuation")], "block": b"cd"}
    assert [r[-1] for r in restored([last, first])] == [False]
    assert restored([last]) == []


def test_chunked_framing():
    for payload in (b"", b"a", b"x" * 9000, b"\r\n0\r\n\r\n"):
        assert remove_chunked_framing(add_chunked_framing(payload, 7)) == payload


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[100]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_vectors(rows, F.col("vec_id") % 20 == 0, block_rows=1000, block_queries=64).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == set(range(0, 3000, 20))
    hits = []
    for q, got in found.items():
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != q][:20]
        hits.append(len(set(order) & {i for i, _ in got}) / 20)
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0])) and np.allclose([s for _, s in got], scores[[i for i, _ in got]])
    assert np.mean(hits) >= 0.9
    assert [i for i, _ in found[100]] == list(range(101, 121))
    assert nearest_vectors(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_search_that_may_miss_nothing_finds_the_nearest():
    vectors = np.random.default_rng(5).integers(-3, 4, (300, 6)).astype(float)
    vectors[:40], vectors[:, 0] = vectors[0], 1
    ids = np.arange(300) * 7
    forest = Forest(ids, vectors)
    for k in (1, 20, 299, 20_000):
        expected = []
        for i in (0, 39, 40, 299):
            scores = vectors @ vectors[i]
            expected += [(ids[i], ids[j], scores[j]) for j in [j for j in np.lexsort((ids, -scores)) if j != i][:k]]
        assert forest.search(ids[[0, 39, 40, 299]], vectors[[0, 39, 40, 299]], k, miss=0) == expected
