"""Keep documents that read like trusted text: counting rules, then a likelihood ratio of words and word pairs.

All work is done by built-in column functions.  Words and pairs of neighbouring
words are hashed into a fixed number of buckets and counted once over the
trusted documents and once over the whole corpus.  A document's score is the
mean log ratio of the two shares over its words and pairs, so long and short
documents compare; it is kept from a fixed score on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_columns, read_documents
from kestrel.operators.joins import join_small
from kestrel.session import checkpoint_root

BUCKETS = 65536
KEEP_FROM = -0.1
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def words_of(text: Column) -> Column:
    """The runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _bucket(*hashes: str, buckets: int) -> str:
    return f"pmod(hash({', '.join(hashes)}), {buckets})"


def _next(hashes: str) -> str:
    """SQL for the hash of the word after word i; the last word pairs with nothing."""
    return f"coalesce(get({hashes}, i + 1), 0L)"


def gram_log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """For each bucket: log of its share among trusted documents' words and pairs over its share in the corpus.

    One is added to every count, so an empty corpus or trusted set gives zeros
    or mild values instead of failing.
    """
    known = trusted_ids.select(F.col(id_col).alias("id")).distinct().withColumn("trusted", F.lit(1))
    rows = join_small(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), known, "id", "left")
    word, pair = _bucket("h", buckets=buckets), _bucket("h", _next("hashes"), buckets=buckets)
    grams = rows.select("trusted", _word_hashes(words_of(F.col("text"))).alias("hashes")).select(
        "trusted", F.explode(F.expr(f"concat(transform(hashes, h -> {word}), transform(hashes, (h, i) -> {pair}))")).alias("bucket")
    )
    counts = {r["bucket"]: r for r in grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("t")).collect()}
    n, t = (sum(r[c] for r in counts.values()) + buckets for c in ("n", "t"))
    of = lambda b, c: counts[b][c] + 1 if b in counts else 1
    return [round(math.log(of(b, "t") / t) - math.log(of(b, "n") / n), 5) for b in range(buckets)]


def _repeated_words(grams: str, ordered: str, places: str) -> tuple[str, str, str]:
    """SQL that leads from window hashes to the number of words in windows that occur twice or more.

    Equal windows become neighbours when sorted; the places of those that
    have an equal neighbour, in text order, then tell how many words they cover.
    """
    return (
        f"if(size(array_distinct({grams})) < size({grams}), array_sort(transform({grams}, (h, i) -> struct(h, i))), array())",
        f"sort_array(transform(filter({ordered}, (s, j) -> s.h = get({ordered}, j - 1).h or s.h = get({ordered}, j + 1).h), s -> s.i))",
        f"if(size({places}) = 0, 0L, aggregate(transform({places}, (p, j) -> least({WINDOW_WORDS}, coalesce(get({places}, j + 1) - p, {WINDOW_WORDS}))), 0L, (a, b) -> a + b))",
    )


def apply_rules(docs: DataFrame, log_ratios: list[float], keep_from: float = KEEP_FROM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept) for each row.

    Null and empty texts have no words, score 0 and fail.  Repeated rows stay
    repeated; other columns are not looked at.
    """
    ordered, places, covered = _repeated_words("grams", "ordered", "places")
    window = ", ".join(f"get(hashes, i + {k})" for k in range(WINDOW_WORDS))
    # One constant, as an array of so many literals takes long to plan.
    ratios = f"cast(split('{' '.join(map(str, log_ratios))}', ' ') as array<double>)"
    word, pair = (_bucket(*h, buckets=len(log_ratios)) for h in (("h",), ("h", _next("hashes"))))
    text = F.col("text")
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("words", words_of(text))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            "id", "words", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _word_hashes(F.col("words")).alias("hashes"),
        )
        .withColumn("grams", F.expr(f"if(n_words < {WINDOW_WORDS}, array(), transform(sequence(0, cast(n_words as int) - {WINDOW_WORDS}), i -> xxhash64({window})))"))
        .withColumn("ordered", F.expr(ordered))
        .withColumn("places", F.expr(places))
        .withColumn("n_repeat_words", F.expr(covered))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("total", F.expr(f"aggregate(transform(hashes, (h, i) -> get({ratios}, {word}) + get({ratios}, {pair})), 0D, (s, r) -> s + r)"))
        .withColumn("score", F.when(F.col("n_words") > 0, F.col("total") / (2 * F.col("n_words"))).otherwise(0.0))
        .select(
            F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("score") >= keep_from)).alias("kept"), "score",
        )
    )


def document_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document; documents labelled good are the trusted text."""
    checkpoint_root(spark)
    docs = read_documents(spark, data_dir)
    trusted = read_columns(spark, data_dir, "labels", "doc_id", "quality", "toxic").filter("quality = 1 and not toxic <=> 1")
    return apply_rules(docs, gram_log_ratios(docs, trusted))
