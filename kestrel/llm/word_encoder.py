"""A tokenizer wrapper for vocabularies that drop white space and never merge across it.

Each word is encoded once and its ids remembered, so a text's ids are its
words' ids strung together.  Natural text repeats its words often, which
makes this several times faster than encoding every text anew.
"""

from __future__ import annotations

import os
import struct

from tokenizers import Tokenizer

from kestrel.llm.common import worker_memory

# Bytes of remembered words and ids in one worker, before it starts afresh.
MEMORY_BYTES = 350_000_000
# Python splits at these characters, but tokenizers count them as symbols.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a vocabulary file, set to encode whole texts on the one core that a task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_whole(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers."""
    encoded = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]


class WordEncoder:
    def __init__(self, path: str, memory_bytes: int = MEMORY_BYTES):
        self.tokenizer = load_tokenizer(path)
        self.memory_bytes = memory_bytes
        self._ids: dict[str, bytes] = {}
        self._used = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [None if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        if self._used > self.memory_bytes:
            self._ids.clear()
            self._used = 0
        known = self._ids
        missing = list({w for words in split if words for w in words if w not in known})
        for word, ids in zip(missing, encode_whole(self.tokenizer, missing)):
            known[word] = ids
            self._used += len(word) + len(ids) + 200
        return [
            encode_whole(self.tokenizer, [t])[0] if words is None else b"".join(map(known.__getitem__, words))
            for t, words in zip(texts, split)
        ]


def worker_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of one worker process share."""
    return worker_memory(("words", path), lambda: WordEncoder(path))
