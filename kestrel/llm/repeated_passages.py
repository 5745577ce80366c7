"""Remove long passages that occur more than once in a corpus, byte for byte.

A passage counts from ``length`` bytes on.  Every window of that length holds
an anchor: the stretch with the smallest hash in it.  Equal windows have
equal anchors at the same place, so only windows around anchors that occur
twice can repeat.  Consecutive windows with the same anchor form one
stretch of text:

1. Stretches that equal another one repeat as a whole; counting hashes finds them.
2. Different stretches around one anchor can still share some windows, at the
   ends of a repeated passage.  Their suffixes are sorted, and the neighbour
   with a smaller position in suffix order gives each window's earlier match
   (the longest-previous-factor array, cut off at ``length``).

One stretch stands for all that equal it in the second step.  If an anchor
has too many different stretches for one task, their windows are counted by
hash across tasks instead.

Passages can be measured in words too: a text then is a row of word hashes,
and the same steps run on these instead of on bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import RangeHashes, read_documents, small_batches
from kestrel.operators.iterate import cut_lineage
from kestrel.operators.joins import join_small
from kestrel.session import checkpoint_root

LENGTH = 400
ANCHOR_BYTES = 64
ANCHOR_WORDS = 8
# Windows of one text that are handled at a time, so that positions fit the low bits of a key.
BLOCK = 1 << 22
_PLACE = np.uint64((1 << 23) - 1)
# Text that one suffix sort holds, and the different stretches of an anchor beyond which they are counted by hash.
SORTED_BYTES = 2_000_000
SORTED_STRETCHES = 3000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where the words of a UTF-8 text begin.

    ASCII white space parts words.  Scripts that are written without spaces
    (Chinese, Japanese, Thai, Lao, Burmese, Khmer) have one word for each
    character.
    """
    space = (data == 32) | (data >= 9) & (data <= 13)
    second = np.r_[data[1:], np.zeros(min(1, len(data)), np.uint8)]
    alone = (data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    alone |= (data == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second >= 0x9E) & (second <= 0x9F))
    begins = alone.copy()
    begins[:1] = True
    begins[1:] |= space[:-1]
    begins[3:] |= alone[:-3]
    return np.flatnonzero(begins & ~space)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each word of a UTF-8 text, whatever white space follows it."""
    starts = word_starts(data)
    space = np.flatnonzero((data == 32) | (data >= 9) & (data <= 13))
    following = np.r_[space, len(data)][np.searchsorted(space, starts)]
    return RangeHashes(data).of(starts, np.minimum(following, np.r_[starts[1:], len(data)][: len(starts)]))


def stretches(data: np.ndarray, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, content hash, first window, number of windows) for each run of windows with one anchor."""
    hashes = RangeHashes(data)
    anchors = hashes.windows(anchor_bytes)
    parts = []
    for start in range(0, len(data) - length + 1, BLOCK):
        stop = min(start + BLOCK, len(data) - length + 1)
        near = anchors[start : stop + length - anchor_bytes]
        smallest = _sliding_minimum(near & ~_PLACE | np.arange(len(near), dtype=np.uint64), length - anchor_bytes + 1)
        place = (smallest & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.diff(np.r_[first, len(place)])
        parts.append((near[place[first]], hashes.of(start + first, start + first + count - 1 + length), start + first, count))
    if not parts:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    anchor, content, first, count = (np.concatenate(p) for p in zip(*parts))
    return anchor.view(np.int64), content.view(np.int64), first, count


def _fold_repeats(anchor: np.ndarray, content: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same stretches with equal neighbours as one, and how often each follows itself.

    A short phrase that is repeated over and over gives one stretch for each repeat.
    """
    same = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]) & (count[1:] == count[:-1])
    kept = np.flatnonzero(np.r_[True, ~same][: len(anchor)])
    return anchor[kept], content[kept], first[kept], count[kept], np.diff(np.r_[kept, len(anchor)])


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The rank of each position in the order of the ``depth`` bytes or word hashes that begin there (8 bytes or more).

    Ranks of short prefixes are joined in pairs, doubling the length that is
    sorted.  Positions too near the end are left out.
    """
    known, keys = 1, text
    if text.dtype == np.uint8:
        known = 8
        keys = np.lib.stride_tricks.sliding_window_view(text, known).copy().view(">u8")[:, 0].astype(np.uint64)
    ranks = np.unique(keys, return_inverse=True)[1]
    while known < depth:
        step = min(known, depth - known)
        ranks = np.unique(ranks[:-step] * np.int64(len(text)) + ranks[step:], return_inverse=True)[1]
        known += step
    return ranks


def matched_windows(text: np.ndarray, starts: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which of the windows at ``starts`` (ascending) equal another one, or an earlier one if the first is kept."""
    ranks = suffix_ranks(text, length)[starts]
    order = np.argsort(ranks, kind="stable")
    # Equal windows are neighbours in suffix order and sorted by position, so the one before has the smaller position.
    same = ranks[order][1:] == ranks[order][:-1]
    matched = np.zeros(len(starts), bool)
    matched[order[1:]] = same
    if not keep_first:
        matched[order[:-1]] |= same
    return matched


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def _matches_in_groups(batches, length: int, keep_first: bool, unit: np.dtype):
    """Sort the suffixes of whole anchor groups, as many at a time as fit, and return runs of matched windows."""
    held: list[tuple] = []
    size = 0

    def settle_groups():
        text = np.frombuffer(b"".join(r[3] for r in held), unit)
        offsets = np.cumsum([0, *(len(r[3]) // unit.itemsize for r in held)])
        counts = np.diff(offsets) - length + 1
        starts = np.concatenate([np.arange(o, o + c) for o, c in zip(offsets, counts)])
        matched = matched_windows(text, starts, length, keep_first)
        rows = []
        for (_, doc, first, _), part in zip(held, np.split(matched, counts.cumsum()[:-1])):
            if part.any():
                rows += [(doc, first + int(s), int(n)) for s, n in zip(*_runs(part))]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2))], ["id", "first", "windows"])

    for batch in small_batches(batches):
        id_type = batch.schema.field(1).type
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SORTED_BYTES and row[0] != held[-1][0]:
                yield settle_groups()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield settle_groups()


def repeated_windows(rows: DataFrame, length: int = LENGTH, keep_first: bool = False, sorted_stretches: int = SORTED_STRETCHES, *, in_words: bool = False) -> DataFrame:
    """(id, first, windows): runs of windows of ``length`` bytes that occur elsewhere in ``rows`` (id, data).

    With ``keep_first``, windows without an earlier occurrence (by id, then
    position) are left out.  With ``in_words``, all figures count words.
    """
    unit = np.dtype(np.uint64 if in_words else np.uint8)
    anchor_length = ANCHOR_WORDS if in_words else ANCHOR_BYTES
    kind = rows.schema["id"].dataType.simpleString()

    def units(data: bytes) -> np.ndarray:
        text = np.frombuffer(data, np.uint8)
        return word_hashes(text) if in_words else text

    # Words are hashed where their hashes are used: a step of its own would take a second Python worker for each task.
    def find(batches):
        for batch in small_batches(batches):
            found = [_fold_repeats(*stretches(units(d), length, anchor_length)) for d in batch.column(1).to_pylist()]
            ids = np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids)), *(pa.array(np.concatenate(c)) for c in zip(*found))], ["id", "anchor", "content", "first", "windows", "times"]
            )

    def hash_words(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([units(d).tobytes() for d in batch.column(1).to_pylist()], pa.binary())], ["id", "data"])

    all_stretches = rows.mapInArrow(find, f"id {kind}, anchor long, content long, first long, windows long, times long")
    twice = all_stretches.groupBy("anchor").agg(F.sum("times").alias("n")).filter("n > 1").select("anchor")
    candidates = cut_lineage(join_small(all_stretches, twice, "anchor", "left_semi"))
    contents = cut_lineage(
        candidates.groupBy("anchor", "content").agg(F.sum("times").alias("n"), F.min(F.struct("id", "first", "windows")).alias("one"))
    )
    # The very first of equal stretches stays if asked for, but not those that follow it at once.
    stays = (F.struct("id", "first") == F.struct("one.id", "one.first")).cast("long") if keep_first else F.lit(0).cast("long")
    whole = candidates.join(contents.filter("n > 1"), ["anchor", "content"]).withColumn("stays", stays).filter("times > stays").select(
        "id", (F.col("first") + F.col("stays") * F.col("windows")).alias("first"), (F.col("windows") * (F.col("times") - F.col("stays"))).alias("windows")
    )

    several = contents.groupBy("anchor").agg(F.count("*").alias("different")).filter("different > 1")
    parts = contents.join(several, "anchor").select("one.id", F.struct("anchor", "one.first", "one.windows", (F.col("different") > sorted_stretches).alias("many")).alias("part"))
    by_text = cut_lineage(parts.groupBy("id").agg(F.collect_list("part").alias("parts")))
    searched = join_small(rows, by_text.select("id"), "id", "left_semi")
    if in_words:
        searched = searched.mapInArrow(hash_words, f"id {kind}, data binary")
    texts = searched.join(by_text, "id").select("id", "data", F.explode("parts").alias("part"))
    cut = cut_lineage(texts.select(
        F.col("part.anchor").alias("anchor"), "id", F.col("part.first").alias("first"),
        F.expr(f"substring(data, cast(part.first * {unit.itemsize} + 1 as int), cast((part.windows + {length - 1}) * {unit.itemsize} as int))").alias("data"), "part.many",
    ))

    few = cut.filter("not many").select("anchor", "id", "first", "data")
    sorted_matches = few.repartition("anchor").sortWithinPartitions("anchor", "id", "first").mapInArrow(
        lambda batches: _matches_in_groups(batches, length, keep_first, unit), f"id {kind}, first long, windows long"
    )

    def hashed(batches):
        for batch in small_batches(batches):
            anchor, ids, first, data = batch.columns
            hashes = [RangeHashes(np.frombuffer(d, unit)).windows(length).view(np.int64) for d in data.to_pylist()]
            row = np.repeat(np.arange(batch.num_rows), [len(h) for h in hashes])
            places = np.concatenate([np.arange(f, f + len(h)) for f, h in zip(first.to_pylist(), hashes)])
            yield pa.RecordBatch.from_arrays(
                [anchor.take(pa.array(row)), ids.take(pa.array(row)), pa.array(places), pa.array(np.concatenate(hashes))], ["anchor", "id", "first", "hash"]
            )

    windows = cut.filter("many").select("anchor", "id", "first", "data").mapInArrow(hashed, f"anchor long, id {kind}, first long, hash long")
    again = windows.groupBy("anchor", "hash").agg(F.count("*").alias("n"), F.min(F.struct("id", "first")).alias("one")).filter("n > 1")
    counted = windows.join(again, ["anchor", "hash"])
    if keep_first:
        counted = counted.filter(F.struct("id", "first") != F.col("one"))
    return whole.unionAll(sorted_matches).unionAll(counted.select("id", "first", F.lit(1).cast("long").alias("windows")))


def _within_characters(data: bytes, span: dict) -> dict:
    """Shrink a range of UTF-8 bytes to the characters that lie in it whole."""
    start, end = span["start"], span["end"]
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return {"start": start, "end": end}


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, whole_characters: bool = False,
                             id_col: str = "doc_id", text_col: str = "text", in_words: bool = False) -> DataFrame:
    """(id, n_bytes, spans, kept) for each row: the removed byte ranges and the bytes that stay.

    A byte goes if a repeated window of ``length`` bytes covers it; whether it
    repeats is judged on the input.  With ``keep_first`` a passage's first
    occurrence, by id and position, stays; without it all occurrences go.
    With ``whole_characters``, characters that a range covers only in part stay.
    With ``in_words``, ``length`` counts words: passages with the same words are
    equal whatever white space parts them, and go with the white space that
    follows them.
    Texts are taken as UTF-8, null ones as empty, and matches never reach over
    the end of a text.  Rows without an id are left out.  Rows of equal id are
    taken to repeat one text.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")
    )
    kind = rows.schema["id"].dataType.simpleString()

    runs = repeated_windows(rows, length, keep_first, in_words=in_words).groupBy("id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    def remove(batches):
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in small_batches(batches):
            all_spans, kept = [], []
            for data, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                spans: list[dict] = []
                ranges = [(r["first"], r["first"] + r["windows"] - 1 + length) for r in found or []]
                if in_words and ranges:
                    places = [*word_starts(np.frombuffer(data, np.uint8)).tolist(), len(data)]
                    ranges = [(places[first], places[end]) for first, end in ranges]
                for first, end in sorted((first, min(len(data), end)) for first, end in ranges):
                    if spans and first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": first, "end": end})
                if whole_characters:
                    spans = [_within_characters(data, s) for s in spans]
                edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                all_spans.append(spans)
            lengths = [len(d) for d in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(all_spans, pa.list_(span)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "spans", "kept"],
            )

    return rows.join(runs, "id", "left").mapInArrow(
        remove, f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    ).withColumnRenamed("id", id_col)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without any 400-byte string that occurs more than once.

    ``text`` is the rest as text; a character that lost some of its bytes shows as a replacement mark.
    """
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_passages(read_documents(spark, data_dir), keep_first=False).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
