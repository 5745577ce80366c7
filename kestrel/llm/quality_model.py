"""Text quality from trusted examples and unlabelled text alone.

Only good texts are labelled reliably; the rest of a corpus is a mixture of
good and bad.  The classifier minimises the non-negative unbiased risk of
positive-unlabelled learning: the unlabelled risk minus the share that the
positives explain, which may not fall below zero.  That needs the share of
good texts among the unlabelled ones, which is estimated first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import hashed_sample, id_remainder, read_columns, read_documents, small_batches

# Most trusted and most unlabelled texts that training looks at.
TRUSTED_ROWS = 5000
UNLABELLED_ROWS = 10000
KEEP_FROM = 0.3
N_FEATURES = 260


def style_features(text: str | None) -> np.ndarray:
    """Byte frequencies (square roots), variety and repetition of words, and length of a whole text."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = text.split()
    n = max(1, len(words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    return np.concatenate([
        np.sqrt(np.bincount(data, minlength=256) / max(1, len(data))),
        [len(set(words)) / n, repeats / n, np.log1p(len(words)) / 10, len(data) / n / 100 if len(data) < 100 * n else 1.0],
    ]).astype(np.float32)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def train(cls, trusted: np.ndarray, unlabelled: np.ndarray, steps: int = 600) -> QualityModel:
        """Estimate the share of good texts, then minimise the non-negative risk with it.

        Without trusted or unlabelled rows the model scores everything 0.5.
        """
        if not len(trusted) or not len(unlabelled):
            return cls(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES + 1), 0.5)
        both = np.concatenate([trusted, unlabelled])
        centre, scale = both.mean(0), both.std(0) + 1e-3
        p, u = (np.c_[np.clip((x - centre) / scale, -8, 8), np.ones(len(x))] for x in (trusted, unlabelled))
        prior = estimate_prior(p, u, steps)

        def gradient(w):
            in_p, in_u = _sigmoid(p @ w), _sigmoid(u @ w)
            log_not_p, log_not_u = -np.log(1 - in_p + 1e-9).mean(), -np.log(1 - in_u + 1e-9).mean()
            as_negative = u.T @ in_u / len(u) - prior * (p.T @ in_p) / len(p)
            if log_not_u < prior * log_not_p:
                return -as_negative
            return prior * (p.T @ (in_p - 1)) / len(p) + as_negative

        return cls(centre, scale, _descend(gradient, p.shape[1], steps), prior)

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.centre) / self.scale, -8, 8)
        return _sigmoid(z @ self.weights[:-1] + self.weights[-1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(gradient, size: int, steps: int, rate: float = 0.02, shrink: float = 1e-3) -> np.ndarray:
    """Adam from zero, with a small pull towards zero."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w) + shrink * w
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        w -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w


def estimate_prior(p: np.ndarray, u: np.ndarray, steps: int = 300) -> float:
    """The share of positives among the unlabelled rows.

    A classifier learns to tell positives from unlabelled rows on one half of
    each.  On the other half, any score range that holds a share a of the
    positives and b of the unlabelled rows bounds the prior by b / a; the
    lowest bound, with a margin for chance, is the estimate.
    """
    fit_p, fit_u = p[::2], u[::2]
    w = _descend(
        lambda w: fit_p.T @ (_sigmoid(fit_p @ w) - 1) / len(fit_p) + fit_u.T @ _sigmoid(fit_u @ w) / len(fit_u), p.shape[1], steps
    )
    held_p, held_u = (np.sort(x[1::2] @ w) if len(x) > 1 else np.sort(x @ w) for x in (p, u))
    cuts = np.quantile(held_p, np.linspace(0, 0.9, 91))
    in_p = 1 - np.searchsorted(held_p, cuts) / len(held_p)
    in_u = 1 - np.searchsorted(held_u, cuts) / len(held_u)
    margin = np.sqrt(1 / len(held_p)) + np.sqrt(1 / len(held_u))
    best = np.argmin((in_u + margin) / np.maximum(in_p, 1e-9))
    return float(np.clip(in_u[best] / max(in_p[best], 1e-9), 0.01, 0.99))


def _with_features(docs: DataFrame) -> DataFrame:
    def measure(batches):
        for batch in small_batches(batches):
            rows = [style_features(t).tolist() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["trusted", "features"])

    return docs.select("trusted", "text").mapInArrow(measure, "trusted boolean, features array<float>")


def train_quality_model(docs: DataFrame, trusted_ids: DataFrame, labelled_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        trusted_rows: int = TRUSTED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> QualityModel:
    """Train on bounded samples: texts of ``trusted_ids``, and texts that ``labelled_ids`` does not name.

    If every text is labelled, all texts serve as the unlabelled mixture.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    trusted = hashed_sample(ids.join(trusted_ids.select(F.col(id_col).alias("id")), "id", "left_semi"), "id", trusted_rows)
    rest = hashed_sample(ids.join(labelled_ids.select(F.col(id_col).alias("id")), "id", "left_anti"), "id", unlabelled_rows)
    if rest.isEmpty():
        rest = hashed_sample(ids, "id", unlabelled_rows)
    chosen = trusted.withColumn("trusted", F.lit(True)).unionByName(rest.withColumn("trusted", F.lit(False)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = _with_features(texts.join(F.broadcast(chosen), "id")).collect()
    split = {kind: np.array([r.features for r in rows if r.trusted is kind], np.float32).reshape(-1, N_FEATURES) for kind in (True, False)}
    return QualityModel.train(split[True], split[False])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """(id, score, predicted) for each row: higher scores are likelier good, 1 from ``keep_from`` on.

    Null texts are scored as empty ones.  Repeated rows stay repeated, and
    other columns are not looked at.
    """

    def score(batches):
        for batch in small_batches(batches):
            s = model.score(np.stack([style_features(t) for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(s, pa.float64()), pa.array((s >= keep_from).astype(np.int32))], ["id", "score", "predicted"]
            )

    selected = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = selected.schema["id"].dataType.simpleString()
    return selected.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def fit_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train on ``docs`` with the trusted rows of the ``labels`` table; a fifth of the ids is never learned from."""
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality").filter(id_remainder("doc_id", 5) != 0)
    return train_quality_model(docs.filter(id_remainder("doc_id", 5) != 0), labels.filter("quality = 1"), labels)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; ``held_out`` marks the fifth of the ids that training never saw."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_on_labels(spark, docs, data_dir)).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted"
    )
