"""Streams over the line feed that count every line once: each day's trending words, and the feeds' sessions.

A feed may deliver a line again, late or out of order.  The ids of all lines
seen are part of the streams' state, so a second delivery changes nothing,
however late it comes.  Together with the checkpoint this also holds over
restarts: a micro-batch that is run again overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import tokens
from kestrel.operators.ranking import top_k_per_group
from kestrel.session import work_path
from kestrel.streaming.words import ONE_SECOND, read_line_stream, run_to_end

# Lines further apart than this belong to different sessions.
GAP = "5 minutes"
WORD_TOTALS = "day date, word string, n bigint"
SESSIONS = "source string, session_start timestamp, session_end timestamp, n_lines bigint"


def once(lines: DataFrame) -> DataFrame:
    """The stream without lines that were delivered before."""
    return lines.dropDuplicates(["line_id"])


# --------------------------------------------------------------------------- trending words


def start_word_totals(lines: DataFrame, out: str, checkpoint: str, trigger: dict = ONE_SECOND) -> StreamingQuery:
    """Count words by UTC day of ``received_at``; each micro-batch writes the totals that it changed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    words = once(lines).select(F.to_date("received_at").alias("day"), F.explode(tokens("value")).alias("word"))
    totals = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    return totals.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def trending_words(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each day by the newest totals below ``out``; ties go to the smaller word."""
    totals = spark.read.schema(f"{WORD_TOTALS}, batch_id bigint").parquet(out)
    newest = totals.groupBy("day", "word").agg(F.max_by("n", "batch_id").alias("n"))
    return top_k_per_group(newest, ["day"], [F.desc("n"), F.asc("word")], k).select("day", "position", "word", "n")


STREAM_TRENDING_WORDS_SQL = """
WITH l AS (SELECT DISTINCT line_id, received_at, value FROM stream_lines),
w AS (SELECT CAST(received_at AS DATE) AS day, unnest(string_split(value, ' ')) AS word FROM l),
c AS (SELECT day, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS position FROM c)
SELECT day, position, word, n FROM r WHERE position <= 10
"""


# --------------------------------------------------------------------------- sessions


def start_feed_sessions(lines: DataFrame, out: str, checkpoint: str, trigger: dict = ONE_SECOND) -> StreamingQuery:
    """Keep the sessions of each source; a late line may extend a session or join two.

    Session windows that touch are merged, so a line exactly one gap after the last one still belongs to its session.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    window = F.session_window("received_at", GAP).alias("session")
    sessions = once(lines).groupBy("source", window).agg(F.max("received_at").alias("session_end"), F.count(F.lit(1)).alias("n_lines"))
    rows = sessions.select("source", F.col("session.start").alias("session_start"), "session_end", "n_lines")
    return rows.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()


STREAM_FEED_SESSIONS_SQL = """
WITH l AS (SELECT DISTINCT line_id, source, received_at FROM stream_lines),
s AS (SELECT *, received_at - lag(received_at) OVER o > INTERVAL 5 MINUTE AS starts FROM l WINDOW o AS (PARTITION BY source ORDER BY received_at)),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source ORDER BY received_at) AS session FROM s)
SELECT source, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS n_lines FROM n GROUP BY source, session
"""


# =========================================================================== jobs over a data folder


def stream_trending_words_job(spark: SparkSession, data_dir: str, out: str | None = None, trigger: dict = ONE_SECOND) -> DataFrame:
    """Run the word totals over the stored feed and return each day's trending words."""
    base = out or work_path(spark, "stream_trending_words")
    # A feed without a word writes no totals, so an empty table comes first.
    spark.createDataFrame([], WORD_TOTALS).write.mode("overwrite").parquet(f"{base}/totals/batch_id=-1")
    run_to_end(start_word_totals(read_line_stream(spark, data_dir), f"{base}/totals", f"{base}/_checkpoint", trigger))
    return trending_words(spark, f"{base}/totals")


def stream_feed_sessions_job(spark: SparkSession, data_dir: str, out: str | None = None, trigger: dict = ONE_SECOND) -> DataFrame:
    """Run the sessions over the stored feed and return them."""
    base = out or work_path(spark, "stream_feed_sessions")
    query = start_feed_sessions(read_line_stream(spark, data_dir), f"{base}/sessions", f"{base}/_checkpoint", trigger)
    run_to_end(query)
    if not query.lastProgress:
        return spark.createDataFrame([], SESSIONS)
    return spark.read.schema(SESSIONS).parquet(f"{base}/sessions")
