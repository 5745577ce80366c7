"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but
the last return the columns of the documents table.  What a stage returns is
written as Parquet and read again before the next one starts, so a stage can
be repeated alone after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import id_remainder, read_columns
from kestrel.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from kestrel.llm.near_duplicates import near_duplicate_classes
from kestrel.llm.packing import default_tokenizer, pack_table
from kestrel.llm.quality_model import fit_on_labels, score_quality
from kestrel.llm.repeated_passages import remove_repeated_passages
from kestrel.operators.joins import join_small
from kestrel.session import checkpoint_root, work_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A language counts as recognised from this mean probability on.
LEAST_LANGUAGE_SCORE = 0.4
# Passages of more than 50 words count as repeated ones.
PASSAGE_WORDS = 51


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_small(docs, rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays unclear."""
    found = identify_languages(docs, train_language_model(docs.filter(id_remainder("doc_id", 3) != 1)))
    return _without(docs, found.filter((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for bad ones."""
    return _without(docs, score_quality(docs, fit_on_labels(spark, docs, data_dir)).filter("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return _without(docs, near_duplicate_classes(docs).filter("doc_id != class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur earlier in the corpus."""
    cut = remove_repeated_passages(docs, PASSAGE_WORDS, keep_first=True, in_words=True).filter(F.size("spans") > 0)
    texts = cut.select("doc_id", F.col("kept").cast("string").alias("shorter"), F.lit(True).alias("is_cut"))
    text = F.when(F.col("is_cut"), F.col("shorter")).otherwise(F.col("text"))
    return docs.join(texts, "doc_id", "left").withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("is_cut"), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_table(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the packed pieces."""
    checkpoint_root(spark)
    docs = read_columns(spark, data_dir, "documents", *COLUMNS)
    for i, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{i + 1}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
