"""Language identification with a small convolutional network over raw bytes.

The network slides filters of several widths over a window of bytes, keeps
each filter's strongest response, and turns these into language
probabilities.  It is trained in numpy on a bounded sample of labelled
texts.  A text of any length is cut into fixed-length windows, all of which
count towards its result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import hashed_sample, id_remainder, read_columns, release_worker_memory, small_batches

WINDOW = 512
UNDETERMINED = "und"
# Most labelled texts that training looks at.
TRAINING_ROWS = 6000


@dataclass
class ByteConvNet:
    """Filters by width (position in the filter, byte, filter), then one dense softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: Sequence[str], labels: Sequence[str], widths: Sequence[int] = (2, 4), n_filters: int = 16,
              epochs: int = 6, rate: float = 0.01, batch: int = 64, seed: int = 7) -> ByteConvNet:
        """Fit on one random window of each text per epoch, with Adam steps."""
        if any(w % 2 for w in widths):
            raise ValueError("filter widths must be even: bytes are looked up in pairs")
        rng = np.random.default_rng(seed)
        languages = sorted(set(labels))
        target = np.searchsorted(languages, labels) if languages else np.zeros(0, int)
        net = cls(
            languages,
            {w: rng.normal(0, 0.1, (w, 256, n_filters)).astype(np.float32) for w in widths},
            rng.normal(0, 0.1, (n_filters * len(widths), len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )
        if len(languages) < 2:
            return net
        params = [*net.filters.values(), net.dense, net.bias]
        means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        encoded = [t.encode("utf-8", "replace") for t in texts]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(encoded))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                step += 1
                for p, g, m, s in zip(params, net._gradients(_crops(encoded, chosen, rng), target[chosen]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
        return net

    def _gradients(self, x: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        rows = np.arange(len(x))
        pooled, places = [], []
        for w, table in self.filters.items():
            n = x.shape[1] - w + 1
            response = sum(table[k][x[:, k : k + n]] for k in range(w))
            places.append(response.argmax(1))
            pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        hidden = np.concatenate(pooled, 1)
        error = _softmax(hidden @ self.dense + self.bias)
        error[rows, target] -= 1
        error /= len(x)
        back = np.split(error @ self.dense.T, len(self.filters), 1)
        out = []
        for (w, table), place, g in zip(self.filters.items(), places, back):
            grad = np.zeros_like(table)
            for k in range(w):
                np.add.at(grad[k], (x[rows[:, None], place + k], np.arange(table.shape[2])), g)
            out.append(grad)
        return [*out, hidden.T @ error, error.sum(0)]

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The filters as sums over byte pairs: half as many lookups for each position."""
        return [
            [(t[k][:, None] + t[k + 1][None]).reshape(65536, -1) for k in range(0, len(t), 2)] for t in self.filters.values()
        ]

    def predict(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each row of ``windows`` (bytes)."""
        out = []
        for start in range(0, len(windows), 32):
            x = windows[start : start + 32]
            pairs = x[:, :-1].astype(np.intp) << 8 | x[:, 1:]
            pooled = []
            for parts in tables:
                n = x.shape[1] - 2 * len(parts) + 1
                response = parts[0].take(pairs[:, :n], 0)
                for k, table in enumerate(parts[1:], 1):
                    response += table.take(pairs[:, 2 * k : 2 * k + n], 0)
                pooled.append(response.max(1))
            out.append(_softmax(np.concatenate(pooled, 1) @ self.dense + self.bias))
        return np.concatenate(out)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _crops(encoded: list[bytes], chosen: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    starts = [int(rng.integers(0, max(1, len(encoded[i]) - WINDOW // 2))) for i in chosen]
    return np.frombuffer(
        b"".join(encoded[i][s : s + WINDOW].ljust(WINDOW, b"\0") for i, s in zip(chosen, starts)), np.uint8
    ).reshape(-1, WINDOW)


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         max_rows: int = TRAINING_ROWS) -> ByteConvNet:
    """Train on at most ``max_rows`` labelled rows, chosen by a hash of their ids.

    Rows without an id, a text or a language are left out.  The sample is drawn
    from ids alone, so texts that are not chosen never leave their task.  Only
    a stretch of up to 4,096 characters, beginning at a place that depends on
    the id, travels to the driver for each row.
    """
    place = F.greatest(F.lit(1), (F.pmod(F.xxhash64(id_col), F.greatest(F.lit(1), F.length(text_col) - 4096)) + 1)).cast("int")
    usable = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    chosen = hashed_sample(usable.select(F.col(id_col).alias("id")), "id", max_rows).distinct()
    stretches = usable.select(
        F.col(id_col).alias("id"), F.substring(F.col(text_col), place, F.lit(4096)).alias("text"), F.col(lang_col).alias("lang")
    )
    # Sampled once more, since an id may be repeated.
    rows = hashed_sample(stretches.join(F.broadcast(chosen), "id"), "id", max_rows).collect()
    return ByteConvNet.train([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: ByteConvNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for each row of ``docs``: the likeliest language and its mean probability.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if the model knows no language.  Repeated rows stay repeated.
    Other columns of ``docs`` are not looked at.
    """

    def predict(batches):
        release_worker_memory()
        tables = model.pair_tables()
        for batch in small_batches(batches):
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
            if known:
                encoded = [texts[i].encode("utf-8", "replace") for i in known]
                counts = np.array([-(-len(b) // WINDOW) for b in encoded])
                windows = np.frombuffer(b"".join(b.ljust(n * WINDOW, b"\0") for b, n in zip(encoded, counts)), np.uint8)
                first = np.r_[0, counts.cumsum()[:-1]]
                weights = np.full(counts.sum(), float(WINDOW))
                weights[first + counts - 1] = [len(b) - (n - 1) * WINDOW for b, n in zip(encoded, counts)]
                p = model.predict(windows.reshape(-1, WINDOW), tables) * weights[:, None]
                mean = np.add.reduceat(p, first) / np.add.reduceat(weights, first)[:, None]
                for i, best, row in zip(known, mean.argmax(1), mean):
                    langs[i], scores[i] = model.languages[best], min(1.0, float(row[best]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(langs), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    selected = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = selected.schema["id"].dataType.simpleString()
    return selected.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the ids (``held_out``) is never learned from."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = train_language_model(docs.filter(id_remainder("doc_id", 3) != 1))
    return identify_languages(docs, model).select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
