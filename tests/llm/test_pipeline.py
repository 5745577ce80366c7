"""The corpus pipeline on the smallest data: every stage keeps its columns and its decisions take effect."""

from __future__ import annotations

import os

import corpus_pipeline
from kestrel.llm.common import read_columns
from made_up import prose


def test_stages_hand_over_documents(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_columns(spark, data, "documents", *corpus_pipeline.COLUMNS)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == corpus_pipeline.COLUMNS
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3] == counts[4] > 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, data)
    assert pieces.select("doc_id").distinct().count() == counts[-1]
    assert docs.filter("n_chars != length(text)").isEmpty()


def test_short_passages_of_over_fifty_words_are_cut(spark):
    passage = " ".join(f"w{i}" for i in range(52))
    rows = [(i, f"{prose(i, 30)} {passage} {prose(i + 10, 30)}", "en", "x", 0) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    texts = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(passage) < 400 and texts == {0: rows[0][1], 1: f"{prose(1, 30)} {prose(11, 30)}"}
