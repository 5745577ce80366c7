"""Near-duplicate documents by order min-hash sketches, verified by banded alignment.

A document's five-word shingles are labelled with their occurrence number.
Texts that repeat shingles are also sketched by the first occurrences alone,
as these are what the alignment compares.  Each sketch takes the few labelled shingles with the smallest hashes and
keeps them in text order, so two texts share it only if they share those
shingles in the same order.  Texts with a common sketch are candidates; an
alignment of their shingles within a band decides.

Equal texts are merged first.  In a small group of texts with a common sketch
all meet.  In a large one every text meets the most central one, so the
number of pairs stays in proportion to the group.  Texts that share a template
can be unlike its centre and still near copies of each other.  The texts that
met one centre are its crowd.  Where some are unlike the centre, these are
compared with the whole crowd, in chunks that fit a task.  A very large crowd
is first parted by single shingles, chosen so that near copies always share
one.  No text or sketch is left out for being too common.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import RangeHashes, mix, read_documents, release_worker_memory, small_batches
from kestrel.operators.iterate import cut_lineage, settle
from kestrel.operators.joins import join_small
from kestrel.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
SHINGLES_PER_SKETCH = 4
# Texts of a group up to this size are all compared with each other.
SMALL_GROUP = 4
# Texts and shingles in a chunk of a crowd on average.  A task compares two chunks.
CHUNK_TEXTS = 1000
CHUNK_SHINGLES = 500_000
# Crowds of more chunks are parted by shingles first.
MOST_CHUNKS = 16
_KEY_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's shingles in order.

    A text of fewer words is one shingle; a text without a word has none.
    """
    data = np.frombuffer(" ".join(text.split()).encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    n = min(words, len(starts))
    return RangeHashes(data).of(starts[: len(starts) - n + 1], ends[n - 1 :])


def labelled(hashes: np.ndarray) -> np.ndarray:
    """The same hashes, equal ones told apart by their occurrence number."""
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    place = np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.r_[True, in_order[1:] != in_order[:-1]], place, 0)) if len(hashes) else place
    out = np.empty_like(hashes)
    out[order] = mix(in_order + (place - first).astype(np.uint64))
    return out


def distinct_in_order(hashes: np.ndarray) -> np.ndarray:
    """The first occurrence of each hash, in text order."""
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def sketch(hashes: np.ndarray, sketches: int = SKETCHES, size: int = SHINGLES_PER_SKETCH) -> np.ndarray:
    """One key per sketch: the smallest shingles under its hash function, hashed in text order."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    size = min(size, len(hashes))
    chosen = np.empty((sketches, size), np.uint64)
    for i, seed in enumerate(mix(np.arange(1, sketches + 1, dtype=np.uint64))):
        chosen[i] = hashes[np.sort(np.argpartition(mix(hashes ^ seed), size - 1)[:size])]
    keys = np.arange(1, sketches + 1, dtype=np.uint64)
    for column in chosen.T:
        keys = mix(keys * _KEY_STEP + column)
    return keys.view(np.int64)


def meeting_shingles(text: np.ndarray, centre: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """The shingles by which a text meets each of its near copies that met the same centre.

    Both arguments are distinct shingles.  Those that the centre lacks come
    first, in one order for all texts.  A near copy lacks at most
    1 - ``similarity`` of a text's shingles, so two near copies have one
    in common among so many of their first ones.
    """
    in_order = np.r_[np.setdiff1d(text, centre, assume_unique=True), np.intersect1d(text, centre, assume_unique=True)]
    return in_order[: len(text) - ceil(similarity * len(text) - 1e-6) + 1]


def text_sketches(text: str) -> np.ndarray:
    """The sketches of all shingles and of the distinct ones, which are the same if none repeats."""
    hashes = shingles(text)
    once = distinct_in_order(hashes)
    keys = sketch(labelled(once))
    return keys if len(once) == len(hashes) else np.union1d(keys, sketch(labelled(hashes)))


def ordered_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Distinct shingles that align in order, as a share of those of both texts; 0 if below ``least``.

    Each shingle can match at most one of the other text, and the longest increasing run of matched places
    is the best alignment.  Places may differ by no more than the unmatched
    shingles that ``least`` allows.
    """
    both = len(a) + len(b)
    if not both:
        return 1.0
    needed = least * both / (1 + least)
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(in_a) < needed - 1e-9:
        return 0.0
    places = in_b[np.argsort(in_a)]
    band = both - 2 * needed + 1
    places = places[np.abs(places - np.sort(in_a)) <= band]
    if (np.diff(places) > 0).all():
        aligned = len(places)
    else:
        ends: list[int] = []
        for p in places.tolist():
            at = bisect_left(ends, p)
            ends[at : at + 1] = [p]
        aligned = len(ends)
    similarity = aligned / (both - aligned)
    return similarity if similarity >= least - 1e-9 else 0.0


def connected_classes(links: DataFrame) -> DataFrame:
    """(id, class): the smallest id of the component of each id in ``links`` (columns a and b).

    Each round takes the smallest class among an id's neighbours and then
    that class's own class, so long chains shorten quickly.
    """
    edges = cut_lineage(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    classes = cut_lineage(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).select("id", F.least("id", "least").alias("class")))
    while True:
        near = edges.join(classes.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("class").alias("near"))
        lower = classes.join(near, "id").select("id", F.least("class", "near").alias("class"), F.col("class").alias("old"))
        jump = classes.select(F.col("id").alias("class"), F.col("class").alias("next"))
        nxt, row = settle(
            lower.join(jump, "class", "left").select("id", F.least("class", F.coalesce("next", "class")).alias("class"), "old"),
            F.count_if(F.col("class") != F.col("old")).alias("changed"),
        )
        classes = nxt.select("id", "class")
        if not row["changed"]:
            return classes


def _one_for_each_set(groups: DataFrame) -> DataFrame:
    """Of groups (key, n, members) with the same members, the one with the smallest key stands for all."""
    return groups.groupBy("n", "members").agg(F.min("key").alias("key"))


def _meetings(shared: DataFrame) -> DataFrame:
    """(a, b, centre): pairs to compare among groups (sketch, id, n, weight).

    ``centre`` is the one of the two that is the centre of a large group with the other, or null.
    """
    large, small = shared.filter(F.col("n") > SMALL_GROUP), shared.filter(F.col("n") <= SMALL_GROUP)
    central = F.min_by("id", F.struct(-F.col("weight"), F.col("id")))
    centres = large.groupBy("sketch").agg(central.alias("centre"))
    to_centre = large.join(centres, "sketch").filter("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"), "centre")
    others = small.select("sketch", F.col("id").alias("met"))
    among = small.join(others, "sketch").filter("id < met").select(
        F.col("id").alias("a"), F.col("met").alias("b"), F.lit(None).cast(shared.schema["id"].dataType).alias("centre")
    )
    return to_centre.unionAll(among).distinct()


def _compare(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b, centre, other, close, size): whether a pair are near copies, and the number of shingles of the text that met a centre."""
    kind = texts.schema["id"].dataType.simpleString()

    def compare(batches):
        distinct_shingles = lru_cache(maxsize=64)(lambda text: distinct_in_order(shingles(text)))
        for batch in small_batches(batches):
            close, sizes = [], []
            for x, y, centre_is_a in zip(*(batch.column(i).to_pylist() for i in (4, 5, 6))):
                x, y = distinct_shingles(x), distinct_shingles(y)
                close.append(ordered_similarity(x, y, similarity) > 0)
                sizes.append(None if centre_is_a is None else len(y if centre_is_a else x))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(close, pa.bool_()), pa.array(sizes, pa.int64())], ["a", "b", "centre", "other", "close", "size"]
            )

    other = F.when(F.col("centre") == F.col("a"), F.col("b")).when(F.col("centre") == F.col("b"), F.col("a"))
    with_texts = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    ).select("a", "b", "centre", other.alias("other"), "text_a", "text_b", (F.col("centre") == F.col("a")).alias("centre_is_a"))
    return cut_lineage(with_texts.mapInArrow(compare, f"a {kind}, b {kind}, centre {kind}, other {kind}, close boolean, size long"))


def joining_links(found: list[np.ndarray], chunk: np.ndarray, label: np.ndarray, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links between texts of one or two chunks that join all classes ``label`` with a link between them.

    ``found`` holds each text's distinct shingles in order.  With two chunks
    only texts of different ones are compared.  The shingles that two texts
    share are counted for all pairs of fitting length; the alignment decides
    for those that share enough and are not in one class yet.
    """
    sizes = np.array([len(f) for f in found])
    order = np.argsort(sizes, kind="stable")
    sizes, chunk, label = sizes[order], chunk[order], label[order].copy()
    numbers = np.unique(np.concatenate([found[i] for i in order]), return_inverse=True)[1]
    edges = np.r_[0, np.cumsum(sizes)]
    longest = np.searchsorted(sizes, sizes / similarity + 1e-6, "right")
    one_chunk = (chunk == chunk[0]).all()
    marked = np.zeros(len(numbers), np.int32)
    links = []
    for x, stop in enumerate(longest):
        if not ((label[x + 1 : stop] != label[x]) & (one_chunk | (chunk[x + 1 : stop] != chunk[x]))).any():
            continue
        own = numbers[edges[x] : edges[x + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[numbers[edges[x + 1] : edges[stop]]], edges[x + 1 : stop] - edges[x + 1])
        marked[own] = 0
        enough = shared >= similarity * (sizes[x] + sizes[x + 1 : stop]) / (1 + similarity) - 1e-6
        for y in (x + 1 + np.flatnonzero(enough & (one_chunk | (chunk[x + 1 : stop] != chunk[x])))).tolist():
            if label[x] != label[y] and ordered_similarity(found[order[x]], found[order[y]], similarity):
                links.append((int(order[x]), int(order[y])))
                label[label == label[y]] = label[x]
    return links


def _with_chunks(members: DataFrame) -> DataFrame:
    """Members (crowd, id, close, size, ...) of crowds that hold texts unlike their centre, with the crowd's number of chunks.

    The first ``far`` of all ``chunks`` are for the texts that are unlike the centre.
    """
    def chunks(which):
        n, size = F.count_if(which), F.coalesce(F.sum(F.when(which, F.col("size"))), F.lit(0))
        return F.ceil(F.greatest(n / CHUNK_TEXTS, size / CHUNK_SHINGLES)).cast("long")

    crowds = members.groupBy("crowd").agg(chunks(~F.col("close")).alias("far"), chunks(F.col("close")).alias("near"), F.count("*").alias("n"))
    return members.join(crowds.filter("far > 0 and n > 1").select("crowd", "far", (F.col("far") + F.col("near")).alias("chunks")), "crowd")


def _parts(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Members (crowd, id, close, size, centre) in smaller crowds, at least one of them for any two near copies."""
    kind = texts.schema["id"].dataType.simpleString()

    def choose(batches):
        of_centre = lru_cache(maxsize=16)(lambda text: distinct_in_order(shingles(text)))
        for batch in small_batches(batches):
            found = [
                meeting_shingles(distinct_in_order(shingles(text)), of_centre(centre), similarity) for text, centre in zip(*(batch.column(i).to_pylist() for i in (4, 5)))
            ]
            row = pa.array(np.repeat(np.arange(batch.num_rows), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(row) for c in batch.columns[:4]), pa.array(np.concatenate(found).view(np.int64))], ["crowd", "id", "close", "size", "shingle"]
            )

    # Such crowds are few, and so are their centres.
    centres = join_small(texts, members.select(F.col("centre").alias("id")).distinct(), "id", "left_semi").select(F.col("id").alias("centre"), F.col("text").alias("centre_text"))
    with_texts = join_small(members.join(texts, "id"), centres, "centre").select("crowd", "id", "close", "size", "text", "centre_text")
    chosen = cut_lineage(with_texts.mapInArrow(choose, f"crowd long, id {kind}, close boolean, size long, shingle long").select(
        F.xxhash64("crowd", "shingle").alias("key"), "id", "close", "size"
    ))
    groups = chosen.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).filter("n > 1")
    return cut_lineage(chosen.join(_one_for_each_set(groups).select("key"), "key").withColumnRenamed("key", "crowd"))


def _links_in_crowds(compared: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links that join the classes among the texts that met the same centre.

    Texts close to the centre are linked through it, so only those unlike it
    are compared, with each other and with the close ones.
    """
    kind = texts.schema["id"].dataType.simpleString()
    met = compared.filter("centre is not null").select(F.xxhash64("centre").alias("crowd"), F.col("other").alias("id"), "close", "size", "centre")
    crowds, most = settle(_with_chunks(met), F.max("chunks"))
    members = crowds.drop("centre")
    if (most[0] or 0) > MOST_CHUNKS:
        parts = _parts(crowds.filter(F.col("chunks") > MOST_CHUNKS).select("crowd", "id", "close", "size", "centre"), texts, similarity)
        members = members.filter(F.col("chunks") <= MOST_CHUNKS).unionByName(_with_chunks(parts))
    place = F.xxhash64("id")
    own = F.when(F.col("close"), F.col("far") + F.pmod(place, F.greatest(F.col("chunks") - F.col("far"), F.lit(1)))).otherwise(F.pmod(place, "far"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("close"), F.col("far")).otherwise(F.col("chunks")) - 1))
    cells = members.select("crowd", "id", "close", own.alias("chunk"), other.alias("other")).select(
        "crowd", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "id", "close", "chunk"
    )

    def compare(cell: pa.Table) -> pa.Table:
        close = cell["close"].to_numpy()
        links = joining_links(
            [distinct_in_order(shingles(t)) for t in cell["text"].to_pylist()], cell["chunk"].to_numpy(), np.where(close, -1, np.arange(len(close))), similarity
        )
        ends = (cell["id"].take(pa.array([link[i] for link in links], pa.int64())) for i in (0, 1))
        return pa.table(list(ends), ["a", "b"])

    found = cells.join(texts, "id").groupBy("crowd", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, class_id, n_links) for each row: the smallest id among its near copies, itself if it has none.

    Texts belong together if they are equal or if a chain of texts links
    them, each at least ``similarity`` to the next in the order-aware overlap
    of their five-word shingles.  ``n_links`` counts the links found from the
    row's text to other texts.  Null texts count as empty, and empty texts as
    equal.  Rows without an id are left out; repeated rows stay repeated.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def sketched(batches):
        release_worker_memory()
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() for t in texts], pa.binary()),
                pa.array([text_sketches(t) for t in texts], pa.list_(pa.int64())),
            ], ["id", "content", "sketches"])

    sketches = cut_lineage(rows.mapInArrow(sketched, f"id {id_type}, content binary, sketches array<long>"))
    distinct = sketches.groupBy("content").agg(F.min(F.struct("id", "sketches")).alias("first"))
    members = distinct.select(F.col("first.id").alias("id"), F.explode("first.sketches").alias("key"))
    groups = _one_for_each_set(members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).filter("n > 1"))
    # Texts that share sketches with many others lie in the middle of their near copies.
    weight = F.sum("n").over(Window.partitionBy("id"))
    shared = cut_lineage(members.join(groups, "key").select(F.col("key").alias("sketch"), "id", "n", weight.alias("weight")))
    texts = cut_lineage(join_small(rows, shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))
    compared = _compare(_meetings(shared), texts, similarity)
    links = cut_lineage(compared.filter("close").select("a", "b").unionAll(_links_in_crowds(compared, texts, similarity)).distinct())
    linked = connected_classes(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    found = linked.join(degrees, "id")
    classes = distinct.select("content", F.col("first.id").alias("id")).join(found, "id", "left").select(
        "content", F.coalesce("class", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return sketches.select("id", "content").join(classes, "content").select(F.col("id").alias(id_col), "class_id", "n_links")


def document_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate_classes(read_documents(spark, data_dir))
