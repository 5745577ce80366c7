"""Word classification over the line feed, as a batch job and as Structured Streaming queries.

Every word is labelled by the parity of its first character's code point and
of its length.  The same :func:`classify` projection serves the batch
backfill and the streams, so both give the same rows.  Stream outputs go
through ``foreachBatch`` and are written per micro-batch id with overwrite,
so a micro-batch replayed after a restart rewrites its own output instead
of adding to it; together with the query checkpoint this makes each output
exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import classify_label, first_parity, length_parity, tokens
from kestrel.session import work_path
from kestrel.sinks.text import write_lines
from kestrel.sources import tables

STREAM_LINES_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, source STRING, value STRING"
# The production trigger: one micro-batch per second.
ONE_SECOND = {"processingTime": "1 second"}
# A trigger that processes what has arrived and stops, for backfills and tests.
AVAILABLE_NOW = {"availableNow": True}


def classify(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: line_id, word, first_parity, length_parity (batch or stream)."""
    return lines.select("line_id", F.explode(tokens("value")).alias("word")).select(
        "line_id", "word", first_parity("word").alias("first_parity"), length_parity("word").alias("length_parity")
    )


CLASSIFY_WORDS_SQL = """
WITH w AS (SELECT line_id, unnest(string_split(value, ' ')) AS word FROM stream_lines)
SELECT line_id, word,
       CASE WHEN unicode(word) % 2 = 1 THEN 'ODD' ELSE 'EVEN' END AS first_parity,
       CASE WHEN length(word) % 2 = 1 THEN 'ODD' ELSE 'EVEN' END AS length_parity
FROM w WHERE word <> ''
"""


def class_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("first_parity", "length_parity").agg(F.count(F.lit(1)).alias("n"))


STREAM_CLASS_COUNTS_SQL = f"""
SELECT first_parity, length_parity, count(*) AS n FROM ({CLASSIFY_WORDS_SQL}) GROUP BY ALL
"""


def class_counts_per_minute(words_with_time: DataFrame) -> DataFrame:
    """Counts per one-minute tumbling window of ``received_at`` and parity class."""
    return words_with_time.groupBy(
        F.window("received_at", "1 minute").alias("w"), "first_parity", "length_parity"
    ).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), "first_parity", "length_parity", "n"
    )


STREAM_CLASS_COUNTS_PER_MINUTE_SQL = """
WITH w AS (SELECT received_at, unnest(string_split(value, ' ')) AS word FROM stream_lines)
SELECT date_trunc('minute', received_at) AS window_start,
       CASE WHEN unicode(word) % 2 = 1 THEN 'ODD' ELSE 'EVEN' END AS first_parity,
       CASE WHEN length(word) % 2 = 1 THEN 'ODD' ELSE 'EVEN' END AS length_parity,
       count(*) AS n
FROM w WHERE word <> '' GROUP BY ALL
"""


def _classify_timed(lines: DataFrame) -> DataFrame:
    return lines.select("received_at", F.explode(tokens("value")).alias("word")).select(
        "received_at", first_parity("word").alias("first_parity"), length_parity("word").alias("length_parity")
    )


# --------------------------------------------------------------------------- sources


def read_line_stream(spark: SparkSession, data_dir: str, name: str = "stream_lines") -> DataFrame:
    """The stored feed table as a replayable file stream (new files arrive as new batches).

    The path is written as a pattern, which matches the table whether it is a
    single file or a folder of part files.  All files that are there arrive
    together, so their order cannot make the watermark pass over lines.
    """
    return spark.readStream.schema(STREAM_LINES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text feed, shaped like the stored feed (arrival time stamped on receipt).

    The socket source cannot replay after a failure; use it for live feeds
    only and the file stream for anything that must be exactly-once.  Its
    ``line_id`` is unique within a micro-batch only.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.current_timestamp().alias("received_at"),
        F.lit(f"{host}:{port}").alias("source"),
        "value",
    )


# --------------------------------------------------------------------------- streaming queries


def start_classify_words(
    lines: DataFrame, out: str, checkpoint: str, trigger: dict = ONE_SECOND, preview: int = 5
) -> StreamingQuery:
    """Classify streamed words; per micro-batch write the rendered text lines, the rows, and a preview."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select(classify_label("word").alias("value")).write.mode("overwrite").text(
            f"{out}/text/batch={batch_id:010d}"
        )
        batch.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id:010d}")
        if preview:
            batch.show(preview, truncate=False)
        batch.unpersist()

    return (
        classify(lines).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def start_batch_folders(lines: DataFrame, out: str, checkpoint: str, trigger: dict = ONE_SECOND) -> StreamingQuery:
    """Write each micro-batch's rendered words into its own folder named by batch id and time.

    The time in the name is the earliest arrival time in the batch, taken from
    the data rather than the clock, so a batch replayed after a failure gets
    the same folder and overwrites it instead of adding a second copy.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        first = batch.agg(F.min("received_at")).first()[0]
        if first is not None:
            stamp = first.strftime("%Y%m%dT%H%M%S")
            batch.select(
                F.lit(batch_id).cast("bigint").alias("batch_id"), "line_id", "word", "first_parity", "length_parity",
                classify_label("word").alias("line"),
            ).write.mode("overwrite").parquet(f"{out}/batch={batch_id:010d}-{stamp}")
        batch.unpersist()

    timed_words = lines.select("line_id", "received_at", F.explode(tokens("value")).alias("word")).select(
        "line_id", "received_at", "word",
        first_parity("word").alias("first_parity"), length_parity("word").alias("length_parity"),
    )
    return (
        timed_words.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def start_class_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict = ONE_SECOND) -> StreamingQuery:
    """Running word counts per parity class, kept in the query state across batches and restarts."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    return (
        class_counts(classify(lines)).writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def start_class_counts_per_minute(
    lines: DataFrame, out: str, checkpoint: str, trigger: dict = ONE_SECOND, lateness: str = "3 hours"
) -> StreamingQuery:
    """Per-minute class counts of arrival time; lines up to ``lateness`` late still count.

    Each micro-batch emits the windows it changed (update mode); they are
    stored per batch id, and :func:`latest_window_counts` keeps the newest
    value per window and class.  The watermark lets the state of windows
    older than the lateness bound be dropped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    timed = _classify_timed(lines.withWatermark("received_at", lateness))
    return (
        class_counts_per_minute(timed).writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def latest_window_counts(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(f"{out}/updates")
    return updates.groupBy("window_start", "first_parity", "length_parity").agg(
        F.max_by("n", "batch_id").alias("n")
    )


# =========================================================================== jobs over a data folder


def run_to_end(query: StreamingQuery) -> None:
    """Let a query work off everything that its source holds, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def classify_words_job(
    spark: SparkSession, data_dir: str, out: str | None = None, trigger: dict = ONE_SECOND
) -> DataFrame:
    """Run the streaming classification over the stored feed and return every word row written."""
    base = out or work_path(spark, "classify_words")
    run_to_end(start_classify_words(read_line_stream(spark, data_dir), base, f"{base}/_checkpoint", trigger))
    return spark.read.parquet(f"{base}/rows").select("line_id", "word", "first_parity", "length_parity")


def classify_words_batch_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch backfill of the classification, written as rendered text lines."""
    words = classify(tables.stream_lines(spark, data_dir))
    write_lines(words.select(classify_label("word").alias("line")), out or work_path(spark, "classify_words_batch"))
    return words


def stream_batch_folders_job(
    spark: SparkSession, data_dir: str, out: str | None = None, trigger: dict = ONE_SECOND
) -> DataFrame:
    base = out or work_path(spark, "stream_batch_folders")
    # A folder without rows carries the columns, as a feed without a word writes no folder of its own.
    columns = "batch_id bigint, line_id bigint, word string, first_parity string, length_parity string, line string"
    spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{base}/batches/columns")
    run_to_end(start_batch_folders(read_line_stream(spark, data_dir), f"{base}/batches", f"{base}/_checkpoint", trigger))
    return spark.read.parquet(f"{base}/batches/*").select(
        F.regexp_extract(F.input_file_name(), r"batch=([^/]+)/", 1).alias("folder"),
        "batch_id", "line_id", "word", "first_parity", "length_parity", "line",
    )


def stream_class_counts_job(
    spark: SparkSession, data_dir: str, out: str | None = None, trigger: dict = ONE_SECOND
) -> DataFrame:
    base = out or work_path(spark, "stream_class_counts")
    run_to_end(start_class_counts(read_line_stream(spark, data_dir), base, f"{base}/_checkpoint", trigger))
    return spark.read.parquet(f"{base}/counts")


def stream_class_counts_per_minute_job(
    spark: SparkSession, data_dir: str, out: str | None = None, trigger: dict = ONE_SECOND
) -> DataFrame:
    base = out or work_path(spark, "stream_class_counts_per_minute")
    run_to_end(start_class_counts_per_minute(read_line_stream(spark, data_dir), base, f"{base}/_checkpoint", trigger))
    return latest_window_counts(spark, base)
