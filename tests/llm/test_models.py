"""Language and quality models: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import numpy as np

from kestrel.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from kestrel.llm.quality_model import QualityModel, score_quality, style_features, train_quality_model
from made_up import prose


def labelled(spark, n=240):
    return spark.createDataFrame([(i, prose(i, 40, lang), lang) for i in range(n) for lang in [("en", "de")[i % 2]]], "doc_id long, text string, lang string")


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    docs = labelled(spark)
    model = train_language_model(docs.filter("doc_id < 160"))
    got = {r.doc_id: r for r in identify_languages(docs.filter("doc_id >= 160"), model).collect()}
    assert np.mean([r.lang_pred == ("en", "de")[i % 2] for i, r in got.items()]) > 0.95
    odd = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert len(odd) == odd_docs.count()
    assert {i for i, r in odd.items() if r.lang_pred == UNDETERMINED} == {1, 2, 3, 10}
    assert odd[5].score == odd[6].score and odd[7].lang_pred == "en" and all(0 <= r.score <= 1 for r in odd.values())
    assert identify_languages(no_docs, model).count() == 0


def test_no_labelled_text_gives_no_language(spark, odd_docs):
    model = train_language_model(labelled(spark).limit(0))
    assert {r.lang_pred for r in identify_languages(odd_docs, model).collect()} == {UNDETERMINED}


def test_quality_from_positives_and_unlabelled_texts(spark, odd_docs, no_docs):
    # Made-up junk: symbols stuck to every word.  A quarter of the texts is junk, and only good ones are labelled.
    texts = [(i, prose(i, 60).replace(" ", "%%% ") if i % 4 == 0 else prose(i, 60)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    trusted = docs.filter("doc_id % 4 != 0 AND doc_id % 3 = 0 AND doc_id < 400").select("doc_id")
    model = train_quality_model(docs.filter("doc_id < 400"), trusted, trusted)
    got = {r.doc_id: r for r in score_quality(docs.filter("doc_id >= 400"), model).collect()}
    assert np.mean([r.predicted == (i % 4 != 0) for i, r in got.items()]) > 0.95
    assert 0.4 < model.prior < 0.9
    odd = score_quality(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(no_docs, model).count() == 0


def test_untrained_quality_model_is_neutral():
    model = QualityModel.train(np.zeros((0, 260)), np.zeros((0, 260)))
    assert model.score(np.stack([style_features(None)])).tolist() == [0.5]
