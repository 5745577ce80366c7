"""Byte-pair encoding that encodes stretches shared by many documents once.

A rolling hash cuts texts where their content says so, so copies and shared
passages give the same chunks wherever they stand.  A worker encodes a chunk
once and reuses its ids.  Tokens next to a cut may differ from those of the
whole text, so every join is repaired: the text around it is encoded again,
from the last point before it to the first point after it where no token can
straddle.  Both sides agree there, and the result equals encoding the whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from kestrel.llm.common import RangeHashes, read_documents, small_batches
from kestrel.llm.packing import default_tokenizer

# A cut falls after about one in this many bytes, where the hash of the last HASHED_BYTES says so.
CHUNK_BYTES = 1024
HASHED_BYTES = 16
MEMORY_BYTES = 120_000_000
# How byte-level vocabularies split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space after another character: no token reaches over the point between them.
STRADDLE_FREE = re.compile(r"(?<=\S)(?=[ \n\t\r])")


def cut(data: bytes, average: int = CHUNK_BYTES) -> list[bytes]:
    """Content-defined chunks of UTF-8 text, never within a character and at least a sixteenth of the average long."""
    values = np.frombuffer(data, np.uint8)
    hits = np.flatnonzero(RangeHashes(values).windows(HASHED_BYTES) % np.uint64(average) == 0) + HASHED_BYTES
    hits = hits[hits < len(data)]
    hits = hits[(values[hits] & 0xC0) != 0x80]
    chunks, last = [], 0
    for at in hits.tolist():
        if at - last >= average // 16:
            chunks.append(data[last:at])
            last = at
    chunks.append(data[last:])
    return chunks


def byte_level_encoding(path: str) -> Encoding:
    """The encoder of a byte-level vocabulary file whose ids follow the order of its merges.

    Such files write printable bytes as themselves and the others as the
    characters from code 256 on, in order.
    """
    tokenizer = Tokenizer.from_file(path)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(value[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
    return Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    def __init__(self, path: str, average: int = CHUNK_BYTES, memory_bytes: int = MEMORY_BYTES):
        self.encoding = byte_level_encoding(path)
        self.average = average
        self.memory_bytes = memory_bytes
        self._chunks: dict[bytes, tuple[str, bytes | None, str]] = {}
        self._used = 0

    def _ids(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def _learn(self, chunks: list[bytes]) -> None:
        """Keep each chunk as (text up to its first straddle-free point, ids up to its last one, the rest)."""
        split = []
        for chunk in chunks:
            text = chunk.decode()
            points = STRADDLE_FREE.search(text)
            if points is None:
                split.append((text, None, ""))
                continue
            last = _last_point(text)
            split.append((text[: points.start()], text[points.start() : last], text[last:]))
        for chunk, (head, body, tail) in zip(chunks, split):
            ids = None if body is None else self._ids(body)
            self._chunks[chunk] = head, ids, tail
            self._used += 2 * len(chunk) + len(ids or b"") + 300

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        split = [cut(t.encode("utf-8", "replace"), self.average) for t in texts]
        if self._used > self.memory_bytes:
            self._chunks.clear()
            self._used = 0
        self._learn(list({c for chunks in split for c in chunks} - self._chunks.keys()))
        out = []
        for chunks in split:
            parts, seam = [], ""
            for head, ids, tail in map(self._chunks.__getitem__, chunks):
                seam += head
                if ids is not None:
                    parts += (self._ids(seam), ids)
                    seam = tail
            out.append(b"".join([*parts, self._ids(seam)]))
        return out


def _last_point(text: str) -> int:
    """The last straddle-free point of a text that has one."""
    end = len(text)
    while True:
        at = max(text.rfind(c, 0, end) for c in " \n\t\r")
        if at > 0 and not text[at - 1].isspace():
            return at
        end = at


@lru_cache(maxsize=1)
def _worker_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids) for each row, the ids as little-endian unsigned 32-bit integers.

    Null texts count as empty and have no ids.  Repeated rows stay repeated;
    other columns are not looked at.
    """

    def encode(batches):
        encoder = _worker_encoder(tokenizer_path)
        for batch in small_batches(batches):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "token_ids"])

    selected = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return selected.mapInArrow(encode, f"id {selected.schema['id'].dataType.simpleString()}, token_ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, token_ids, text): the text that the ids of a byte-level vocabulary stand for.

    Bytes that are no valid UTF-8 become replacement characters.
    """

    def decode(batches):
        encoding = _worker_encoder(tokenizer_path).encoding
        for batch in small_batches(batches):
            texts = [
                encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", "replace")
                for ids in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "token_ids", "text"])

    selected = encoded.select(F.col(id_col).alias("id"), "token_ids")
    schema = f"id {selected.schema['id'].dataType.simpleString()}, token_ids binary, text string"
    return selected.mapInArrow(decode, schema).withColumnRenamed("id", id_col)


def document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: its token count and digests of the ids and of the decoded text."""
    path = default_tokenizer("byte_bpe_50k.json")
    return decode_documents(encode_documents(read_documents(spark, data_dir), path), path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
