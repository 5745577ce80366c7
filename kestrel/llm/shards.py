"""Shards by jump consistent hashing: a key's shard follows from the key and the number of shards alone.

Each key draws a series of random numbers from its own hash.  It starts in
shard 0 and jumps ahead, from shard b to floor((b + 1) / r) for the next
number r between 0 and 1; its shard is the last one below the number of
shards.  No table of the ring is kept.  When a shard is appended, only keys
whose next jump hits it move, and each shard gives up an equal part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read_documents
from kestrel.operators.iterate import settle
from kestrel.operators.joins import join_small
from kestrel.session import checkpoint_root

SHARDS = 40
# A key of n shards jumps about ln(n) times; the few that jump more often than this take a second, longer walk.
USUAL_JUMPS = 32
# Rows that are numbered in one piece.
ROWS_IN_A_PIECE = 100_000


def _walk(key: Column, shards: int, jumps: int) -> Column:
    """The shard of a hashed ``key``, null if it takes more than ``jumps`` jumps to pass the last shard."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, i: Column) -> Column:
        # 53 bits of the hash, as a number above 0 and up to 1.
        r = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + 1) / F.lit(float(1 << 53))
        further = F.least(F.floor((state.next + 1) / r), F.lit(shards).cast("long"))
        return F.when(state.next < shards, F.struct(state.next.alias("at"), further.alias("next"))).otherwise(state)

    steps = F.sequence(F.lit(1), F.lit(jumps))
    return F.aggregate(steps, start, jump, lambda state: F.when(state.next >= shards, state.at))


def jump_shard(key: str | Column, shards: int) -> Column:
    """The shard of ``key``, from 0 to ``shards`` - 1.  A null key is a key like any other."""
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    hashed = F.xxhash64(F.lit("shard"), key)
    return F.coalesce(_walk(hashed, shards, min(shards, USUAL_JUMPS)), _walk(hashed, shards, shards)).cast("int")


def with_slots(rows: DataFrame, shard_col: str = "shard", order_col: str = "doc_id", slot_col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0, without gaps.

    Shards are cut into pieces by a hash of ``order_col``, so that a large
    shard spreads over many tasks.  Each piece is numbered by itself and
    starts where the pieces before it end.  Rows equal in ``order_col`` lie in
    one piece, in the order of their other columns.
    """
    rows, size = settle(rows)
    shards = max(1, rows.agg(F.count_distinct(shard_col)).first()[0])
    pieces = 1 + size["n"] // (shards * ROWS_IN_A_PIECE)
    dealt = rows.withColumn("__piece", F.pmod(F.xxhash64(F.lit("piece"), order_col), F.lit(pieces)))
    sizes = dealt.groupBy(shard_col, "__piece").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard_col).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard_col, "__piece", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    others = [c for c in rows.columns if c not in (shard_col, order_col)]
    place = F.row_number().over(Window.partitionBy(shard_col, "__piece").orderBy(order_col, *others))
    numbered = dealt.withColumn("__place", place)
    return join_small(numbered, starts, [shard_col, "__piece"]).select(
        *rows.columns, (F.col("__start") + F.col("__place") - 1).cast("long").alias(slot_col)
    )


def moved_rows(rows: DataFrame, key_col: str, shards: int, grown_to: int) -> DataFrame:
    """The rows that leave their shard when the shards grow in number, with the columns ``from_shard`` and ``to_shard``."""
    both = rows.withColumns({"from_shard": jump_shard(key_col, shards), "to_shard": jump_shard(key_col, grown_to)})
    return both.filter("from_shard != to_shard")


def write_shards(rows: DataFrame, key_col: str, path: str, shards: int = SHARDS) -> None:
    """Write the rows as Parquet, each shard to a folder ``shard=N`` of its own below the new folder ``path``."""
    rows.withColumn("shard", jump_shard(key_col, shards)).write.partitionBy("shard").mode("errorifexists").parquet(path)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every text, with its size and checksum, and its shard once one more is appended.

    ``size`` counts the text's bytes in UTF-8 and 16 more.  A null text counts
    as empty.  Rows with the same id share a shard; repeated rows get slots of their own.
    """
    checkpoint_root(docs.sparkSession)
    data = F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        jump_shard("doc_id", shards).alias("shard"), jump_shard("doc_id", shards + 1).alias("grown_shard"),
    )
    return with_slots(placed).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of all documents."""
    return shard_documents(read_documents(spark, data_dir))
