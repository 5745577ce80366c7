"""Runs of repeating words equal those that comparing every word at every distance finds."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from kestrel.llm.periodic_runs import find_runs, periodic_runs, run_report, split_by_frequency


def runs_by_comparison(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period), found by walking along every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(least, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("seed", range(300))
def test_equals_comparison_at_every_distance(seed):
    rng = random.Random(seed)
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(80))]
    if seed % 2 and words:
        period, start = rng.randrange(1, len(words) // 2 + 2), rng.randrange(len(words))
        words[start:] = [words[start:][i % period % (len(words) - start)] for i in range(len(words) - start)]
    got = [(int(s), int(e - s), int(q)) for s, e, q in find_runs(np.array([*words, 99]))]
    assert sorted(got) == runs_by_comparison(words)


def test_rare_words_split_until_nothing_changes():
    # The 7 splits the row; only then does each 5 stand alone in its piece and split it again.
    words = np.array([1, 2] * 7 + [5] + [3, 4] * 7 + [7] + [1, 2] * 3 + [5, 8])
    assert [x.tolist() for x in split_by_frequency(words)] == [[0, 15], [14, 29]]


def test_texts_with_odd_rows(spark, odd_docs, odd_texts):
    got = {r.doc_id: r for r in periodic_runs(odd_docs.unionAll(odd_docs)).collect()}
    assert set(got) == set(odd_texts)
    for i, text in odd_texts.items():
        if i == 7:
            continue
        words = (text or "").encode().split()
        runs = runs_by_comparison(words)
        repeats = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].kept.encode() == b" ".join(w for j, w in enumerate(words) if j not in repeats)
    assert got[9].kept == "word"


def test_report(spark, no_docs):
    # A made-up text with two equally long runs; the first one is reported.
    text = "a b " * 7 + "x " + "c d e f g h i " * 2 + "y"
    rows = spark.createDataFrame([(1, text), (2, "no run here"), (2, None)], "doc_id int, text string")
    first, *others = sorted(run_report(rows).collect(), key=lambda r: r.doc_id)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(first) == (1, 2, 0, 14, 2, 7000, digest("0,14,2\n15,14,7\n"), digest("a b x c d e f g h i y"))
    assert all(tuple(r)[1:7] == (0, None, None, None, None, digest("")) for r in others)
    assert run_report(no_docs).count() == 0
