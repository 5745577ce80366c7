"""Pack tokenised documents into fixed-length training sequences of even attention cost.

A piece of n tokens costs a linear share (projections) and a quadratic one
(attention within the piece).  Documents longer than a sequence give full
sequences and a remainder.  Remainders go, costliest first, to the cheapest
sequence that still has room; the few that fit nowhere are cut over the
room that is left, so a group of documents wastes less than one sequence.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents, small_batches
from kestrel.llm.word_encoder import worker_encoder

CAPACITY = 2048
# Tokens that are packed together; more tokens waste a smaller share and take more memory.
GROUP_TOKENS = 2_000_000
COLUMNS = ["start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]


def assign(lengths: np.ndarray, capacity: int = CAPACITY, linear: float = 1.0, quadratic: float = 1.0) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts: (document, start, length, sequence, offset) for each piece.

    ``quadratic`` weighs the attention cost n * n / capacity against the linear cost n.
    """
    cost_of = lambda n: linear * n + quadratic * n * n / capacity
    full, rest = lengths // capacity, lengths % capacity
    pieces, n_full = [], 0
    for doc in np.flatnonzero(full):
        pieces += [(int(doc), k * capacity, capacity, n_full + k, 0) for k in range(full[doc])]
        n_full += int(full[doc])
    n_open = -(-int(rest.sum()) // capacity)
    room, cost = np.full(n_open, capacity), np.zeros(n_open)

    def place(doc: int, start: int, n: int, seq: int) -> None:
        pieces.append((doc, start, n, n_full + seq, int(capacity - room[seq])))
        room[seq] -= n
        cost[seq] += cost_of(n)

    unplaced = []
    for doc in np.argsort(-rest, kind="stable"):
        n = int(rest[doc])
        if not n:
            break
        seq = int(np.where(room >= n, cost, np.inf).argmin())
        if room[seq] >= n:
            place(int(doc), int(full[doc]) * capacity, n, seq)
        else:
            unplaced.append(int(doc))
    for doc in unplaced:
        start, n = int(full[doc]) * capacity, int(rest[doc])
        while n:
            seq = int(room.argmax())
            part = min(n, int(room[seq]))
            place(doc, start, part, seq)
            start, n = start + part, n - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY,
                   group_tokens: int = GROUP_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, token_ids (little-endian 32-bit), doc_tokens, sequence_id, offset.

    Each text's tokens, then ``end_id``, lie in exactly one piece each.  Null
    texts count as empty and give their end token.  Tasks pack what they read
    without a shuffle, in groups of about ``group_tokens``.  Sequence ids are
    unique in the result but not consecutive.  Repeated rows are packed each
    for itself; other columns are not looked at.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        encoder = worker_encoder(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0
        for batch in small_batches(batches):
            ids += batch.column(0).to_pylist()
            new = [t + end for t in encoder.encode([t or "" for t in batch.column(1).to_pylist()])]
            tokens += new
            held += sum(map(len, new)) // 4
            if held >= group_tokens:
                packed, next_id = _packed(ids, tokens, capacity, next_id, batch.schema.field(0).type)
                yield from packed
                ids, tokens, held = [], [], 0
        if ids:
            yield from _packed(ids, tokens, capacity, next_id, batch.schema.field(0).type)[0]

    selected = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {selected.schema['id'].dataType.simpleString()}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return selected.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def _packed(ids: list, tokens: list[bytes], capacity: int, first_id: int, id_type: pa.DataType) -> tuple[list[pa.RecordBatch], int]:
    pieces = assign(np.array([len(t) // 4 for t in tokens]), capacity)
    out = []
    for s in range(0, len(pieces), 2000):
        doc, start, length, seq, offset = zip(*pieces[s : s + 2000])
        out.append(pa.RecordBatch.from_arrays([
            pa.array([ids[d] for d in doc], id_type),
            pa.array(start, pa.int64()), pa.array(length, pa.int64()),
            pa.array([tokens[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc, start, length)], pa.binary()),
            pa.array([len(tokens[d]) // 4 for d in doc], pa.int64()),
            pa.array([first_id + q for q in seq], pa.int64()), pa.array(offset, pa.int64()),
        ], ["id", *COLUMNS]))
    return out, first_id + 1 + max(p[3] for p in pieces)


def default_tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack_table(read_documents(spark, data_dir), default_tokenizer("word_bpe_49k.json"))
