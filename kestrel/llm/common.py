"""Helpers shared by the corpus operators: table reads, bounded batches, samples and window hashes."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import kestrel
from kestrel.sources.tables import table_path

# Rows handled at a time inside a task, so that long texts never pile up in a worker's memory.
ROWS_AT_A_TIME = 256
# Bytes of text handled at a time by operators that hold much more than the text itself.
TEXT_AT_A_TIME = 1 << 20


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read some columns of a corpus table, for jobs that run package code in Python workers.

    Workers that share the file system with the driver can then import this
    package from the same place, wherever the session was started.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(kestrel.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "documents", "doc_id", "text")


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sized_batches(batches: Iterable[pa.RecordBatch], column: int, size: int = TEXT_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose texts hold about ``size`` bytes, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


_held: dict = {}


def worker_memory(key: Hashable, make: Callable[[], Any]) -> Any:
    """What all tasks of one kind share in a worker process, made once; what tasks of other kinds left there is dropped."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def release_worker_memory() -> None:
    """Drop what earlier tasks left in this worker process, for tasks that need the memory themselves."""
    _held.clear()


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a fold that never changes for an id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def hashed_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """The ``size`` rows whose ids hash lowest: the same bounded sample on every run."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (multiply and shift, wrapping around)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to exponent ``n``."""
    if len(_powers[0]) <= n:
        size = max(2 * n, 1 << 16)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class RangeHashes:
    """64-bit hashes of any byte ranges of one text, in constant time for each range.

    A range's hash depends on its bytes alone, so equal ranges of different
    texts have equal hashes.  A text can also be given as 64-bit word hashes.
    """

    def __init__(self, data: np.ndarray):
        up, self._down = _base_powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_BYTE_VALUES[data] if data.dtype == np.uint8 else data) * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes that begin at each position."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)
