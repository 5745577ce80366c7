"""Stretches of text that repeat the same words over and over, found exactly.

A run is a longest stretch of consecutive words with a smallest period: words
one period apart are equal, and the stretch holds at least two periods and
``LEAST_WORDS`` words.  Every word of a run occurs in it twice or more, so a
word that occurs once within a segment of the text can lie in no run there.
Such words split the segment; the pieces are counted again, until none of
them loses a word.  What survives is scanned lag by lag.  A run with period q
holds two places q apart that are multiples of q from the segment's start, so
a lag needs few comparisons: n log n for all lags of n words.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import sized_batches

LEAST_WORDS = 12
# Pairs of places that are compared at a time.
PAIRS_AT_A_TIME = 1 << 20


def split_by_frequency(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the longest segments in which every word occurs at least twice.

    ``words`` holds a number for each word.  Segments of fewer than ``least`` words are left out.
    """
    at, segment = np.arange(len(words)), np.zeros(len(words), np.int64)
    starts, ends = [], []
    while len(at):
        _, group, count = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        rare = count[group] < 2
        stable = np.bincount(segment, rare)[segment] == 0
        starts.append(at[stable][np.diff(segment[stable], prepend=-1) != 0])
        ends.append(at[stable][np.diff(segment[stable], append=-1) != 0] + 1)
        # The pieces between rare words are the next segments.
        at, segment = at[~(stable | rare)], segment[~(stable | rare)]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)) - 1
        long = np.bincount(segment)[segment] >= least if len(segment) else np.zeros(0, bool)
        at, segment = at[long], segment[long]
    starts, ends = (np.sort(np.concatenate([*x, np.zeros(0, np.int64)])) for x in (starts, ends))
    long = ends - starts >= least
    return starts[long].astype(np.int64), ends[long].astype(np.int64)


def window_numbers(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number for the window of that many words at each place; equal windows share it."""
    levels = [words]
    while len(levels[-1]) > (width := 1 << (len(levels) - 1)):
        last = levels[-1]
        values, numbers = np.unique(last[:-width] * (last.max() + 1) + last[width:], return_inverse=True)
        if len(values) == len(numbers):
            break
        levels.append(numbers)
    return levels


def _equal_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words are equal from places ``a`` and later places ``b`` on, or before them."""
    n = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        numbers, width = levels[k], 1 << k
        x, y = (a + n, b + n) if ahead else (a - n - width, b - n - width)
        inside = (x >= 0) & (y < len(numbers))
        same = np.zeros(len(a), bool)
        same[inside] = numbers[x[inside]] == numbers[y[inside]]
        n += same * width
    return n


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, end, period) of every run in a row of word numbers, in that order.

    The last word must occur once only, as an end mark.
    """
    starts, ends = split_by_frequency(words, least)
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    # The surviving segments side by side, each with the rare word behind it as a mark that equals nothing.
    sizes = ends - starts + 1
    offsets = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
    kept = words[places]
    kept[offsets + sizes - 1] = words.max() + 1 + np.arange(len(sizes))
    levels = window_numbers(np.unique(kept, return_inverse=True)[1])
    kept = levels[0]

    lags = (ends - starts) // 2
    segment = np.repeat(np.arange(len(lags)), lags)
    lag = np.arange(len(segment)) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    pairs = (ends - starts - 1)[segment] // lag
    found = []
    cuts = np.searchsorted(np.cumsum(pairs), np.arange(PAIRS_AT_A_TIME, pairs.sum(), PAIRS_AT_A_TIME)) + 1
    for part in np.split(np.arange(len(lag)), np.unique(cuts)):
        n, q = pairs[part], np.repeat(lag[part], pairs[part])
        step = np.arange(len(q)) - np.repeat(np.cumsum(n) - n, n)
        a = np.repeat(offsets[segment[part]], n) + step * q
        same = kept[a] == kept[a + q]
        a, q = a[same], q[same]
        before, after = (_equal_words(levels, a, a + q, ahead) for ahead in (False, True))
        long = before + after >= np.maximum(q, least - q)
        a, q, before, after = (x[long] for x in (a, q, before, after))
        found.append(np.stack([places[a - before], places[a - before] + before + q + after, q], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch shows at every multiple of its period too; the smallest one comes first.
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)]] if len(runs) else runs


def _scan(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    texts = [(t or "").encode("utf-8", "replace").split() for t in batch.column(1).to_pylist()]
    # Each text ends with a word of its own, so the texts of a batch are scanned as one.
    flat = list(chain.from_iterable((*words, i) for i, words in enumerate(texts)))
    numbers = {word: i for i, word in enumerate(flat)}
    first = np.cumsum([0, *(len(words) + 1 for words in texts)])
    runs = find_runs(np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat)), least)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(first, runs[:, 0], "right") - 1

    repeated = np.zeros(len(flat) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    repeated = np.cumsum(repeated) > 0
    kept = []
    for i, words in enumerate(texts):
        drop = repeated[first[i] : first[i + 1] - 1]
        kept.append(b" ".join([w for w, d in zip(words, drop.tolist()) if not d] if drop.any() else words))
    fields = {"start": runs[:, 0] - first[text], "length": runs[:, 1] - runs[:, 0], "period": runs[:, 2]}
    values = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], list(fields))
    of_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), values)
    return pa.RecordBatch.from_arrays([batch.column(0), of_text, pa.array(kept, pa.binary()).cast(pa.string())], ["id", "runs", "kept"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """(id, runs, kept) for each row: its runs as (start, length, period) by start, then period, and the text without repeats.

    Words are divided by ASCII white space and numbered from 0.  ``kept`` holds
    the words, joined by one space, that are in no run or only in the first
    period of runs.  Null and blank texts have no run and an empty ``kept``.
    Repeated rows stay repeated, and further columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        for batch in sized_batches(batches, 1):
            yield _scan(batch, least)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string"
    ).withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each text: its number of runs, the longest one, and digests of all runs and of the kept words.

    Of equally long runs the first one counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return periodic_runs(docs, id_col).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        id_col, "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
