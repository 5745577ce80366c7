"""Landing-area jobs: file manifests, first-n selection, batching and parsing of landed rating files.

The landing area is a table with one row per file (folder, name, length,
body).  Data files are those whose name starts with neither '_' nor '.' and
whose length is positive.  File order within a folder is by name in code
point order.  Numbering files inside a folder uses
:func:`~kestrel.operators.ranking.ordered_index`, which spreads one large
folder over many tasks instead of sorting it in one window partition.
File bodies only move after the (small) manifest work is done, and lines are
split from each body inside the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import PLAIN_INT, plain_int
from kestrel.functions.text import file_lines
from kestrel.operators.iterate import cut_lineage
from kestrel.operators.ranking import ordered_index
from kestrel.plans.ratings import lowest_rating, valid_ratings
from kestrel.session import work_path
from kestrel.sinks.text import write_by_outcome, write_lines
from kestrel.sources import tables


class LandingError(ValueError):
    """Raised for a missing folder, an empty folder or an out-of-range file count."""


def data_files(files: DataFrame) -> DataFrame:
    """Data files with their ``path`` = folder + '/' + name; hidden markers and empty files are skipped."""
    return files.filter(
        ~F.col("name").startswith("_") & ~F.col("name").startswith(".") & (F.col("length") > 0)
    ).withColumn("path", F.concat_ws("/", "folder", "name"))


def under(files: DataFrame, root: str) -> DataFrame:
    """Files in ``root`` or any folder below it; an empty root stands for all folders."""
    if not root:
        return files
    root = root.rstrip("/")
    return files.filter((F.col("folder") == root) | F.col("folder").startswith(root + "/"))


def file_manifest(files: DataFrame, root: str = "/landing") -> DataFrame:
    """One row per data file below ``root``: path, folder, name, length and the folder's data-file count."""
    manifest = data_files(under(files, root)).select("path", "folder", "name", "length")
    per_folder = manifest.groupBy("folder").agg(F.count(F.lit(1)).alias("n_in_folder"))
    return manifest.join(per_folder, "folder").select("path", "folder", "name", "length", "n_in_folder")


FILE_MANIFEST_SQL = """
WITH d AS (SELECT folder || '/' || name AS path, folder, name, length FROM landing_files
           WHERE NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND length > 0
             AND (folder = '/landing' OR starts_with(folder, '/landing/')))
SELECT path, folder, name, length, count(*) OVER (PARTITION BY folder) AS n_in_folder FROM d
"""


def lines_of(files: DataFrame) -> DataFrame:
    """One row per line of every file: path, line_no (from 1) and value."""
    return files.select("path", F.posexplode(file_lines("body")).alias("pos", "value")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"
    )


def numbered_files(files: DataFrame) -> DataFrame:
    """Data files with ``index`` = position of the file in its folder by name, from 1."""
    manifest = data_files(files).select("file_id", "path", "folder", "name")
    return ordered_index(manifest, ["folder"], ["name"], out="index")


def first_n_files(files: DataFrame, folder: str, n: int) -> DataFrame:
    """Lines of the first ``n`` data files of ``folder`` by name.

    Raises :class:`LandingError` when the folder has no data file or ``n`` is
    outside 1..count (``n`` equal to the count is allowed).
    """
    in_folder = data_files(files.filter(F.col("folder") == folder))
    count = in_folder.count()
    if count == 0:
        raise LandingError(f"folder {folder!r} does not exist or holds no data file")
    if n < 1 or n > count:
        raise LandingError(f"n must be between 1 and {count}, got {n}")
    chosen = ordered_index(in_folder.select("file_id", "name"), [], ["name"], out="index").filter(
        F.col("index") <= n
    )
    picked = in_folder.join(chosen.select("file_id"), "file_id", "left_semi")
    return lines_of(picked)


def batch_files(files: DataFrame, n: int) -> DataFrame:
    """Every data file with ``batch`` = floor((position in folder - 1) / n) + 1."""
    if n < 1:
        raise LandingError(f"batch size must be at least 1, got {n}")
    numbered = numbered_files(files)
    return numbered.select(
        "file_id", "path", "folder", "name",
        (F.floor((F.col("index") - 1) / n) + 1).cast("bigint").alias("batch"),
    )


BATCH_FILES_SQL = """
WITH d AS (SELECT folder || '/' || name AS path, folder, name FROM landing_files
           WHERE NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND length > 0)
SELECT path, folder, name,
       CAST(floor((row_number() OVER (PARTITION BY folder ORDER BY name) - 1) / 10) + 1 AS BIGINT) AS batch
FROM d
"""


def write_batches(files: DataFrame, batches: DataFrame, out: str) -> None:
    """Write the file lines partitioned by folder and batch; an existing output folder is refused.

    Rows are first brought together by folder and batch, so each batch is
    written by one task as one file.
    """
    bodies = data_files(files).join(batches.select("file_id", "batch"), "file_id")
    lines = bodies.select(
        "folder", "batch", "path", F.posexplode(file_lines("body")).alias("pos", "value")
    ).select(
        "folder", "batch", "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value",
    )
    lines.repartition("folder", "batch").write.mode("errorifexists").partitionBy("folder", "batch").parquet(out)


# Rating line fields, in order, of a landed '::'-delimited rating file.
RATING_FIELDS = ["user_id", "movie_id", "rating", "ts"]


def parse_rating_files(files: DataFrame, root: str = "/landing/ratings") -> DataFrame:
    """Every line of every data file below ``root`` with its ``outcome``: parsed or quarantine.

    Lines that are empty or only spaces are skipped.  Other lines parse when
    they split on '::' into exactly four plain integers; the rest keep their
    ``text`` and have no fields.  A bad line never stops the rest of its file
    from being read.
    """
    # Only spaces are blank; other whitespace such as tabs makes a line malformed.
    lines = lines_of(data_files(under(files, root))).filter(F.btrim("value", F.lit(" ")) != "")
    parts = F.split("value", "::")
    fields = [F.get(parts, i) for i in range(4)]
    ints = [F.when(f.rlike(PLAIN_INT), f.try_cast("bigint")) for f in fields]
    ok = (F.size(parts) == 4) & F.coalesce(
        ints[0].isNotNull() & ints[1].isNotNull() & ints[2].isNotNull() & ints[3].isNotNull(), F.lit(False)
    )
    values = [ints[0], ints[1], ints[2].cast("double"), ints[3]]
    return lines.withColumn("__ok", ok).select(
        "path", "line_no",
        *[F.when(F.col("__ok"), v).alias(name) for v, name in zip(values, RATING_FIELDS)],
        F.when(~F.col("__ok"), F.col("value")).alias("text"),
        F.when(F.col("__ok"), F.lit("parsed")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


PARSE_RATING_FILES_SQL = """
WITH d AS (SELECT folder || '/' || name AS path, body FROM landing_files
           WHERE NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND length > 0
             AND (folder = '/landing/ratings' OR starts_with(folder, '/landing/ratings/'))),
l AS (SELECT path, unnest(string_split(regexp_replace(regexp_replace(body, '\\r?\\n$', ''), '\\r\\n', chr(10), 'g'), chr(10))) AS value,
             unnest(range(1, 1 + len(string_split(regexp_replace(regexp_replace(body, '\\r?\\n$', ''), '\\r\\n', chr(10), 'g'), chr(10))))) AS line_no
      FROM d),
p AS (SELECT path, line_no, string_split(value, '::') AS f FROM l WHERE trim(value, ' ') <> '')
SELECT path, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
       CAST(f[3] AS DOUBLE) AS rating, CAST(f[4] AS BIGINT) AS ts
FROM p WHERE len(f) = 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
"""


def landed_ratings(files: DataFrame) -> DataFrame:
    """Ratings (user_id, movie_id, rating, ts) of 1 to 5 stars from the '::' lines of all files that are not hidden."""
    shown = files.filter(~F.col("name").startswith("_") & ~F.col("name").startswith("."))
    fields = F.split("value", "::")
    lines = shown.select(F.explode(file_lines("body")).alias("value")).filter(F.size(fields) == 4)
    numbers = lines.select(*(plain_int(F.get(fields, i)).alias(name) for i, name in enumerate(RATING_FIELDS))).dropna()
    return numbers.filter(F.col("rating").between(1, 5)).withColumn("rating", F.col("rating").cast("double"))


def load_landed_ratings(files: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged, report): the ratings after loading the landed files into ``current``, and what each landed one did.

    On either side and between them the latest rating of a user and movie
    wins, at equal times the greatest.  ``merged`` has one row (user_id,
    movie_id, rating, ts) for each user and movie of either side.  ``report``
    has one for each landed user and movie: ``change`` is 'new', 'replaced' or
    'kept', so loading the same files into ``merged`` again keeps everything.
    Invalid ratings of either side do not count.

    Both sides are added up in one grouping, so a pair with very many ratings
    shrinks inside each task before anything is shuffled.
    """
    rating, pair = F.struct("ts", "rating"), ["user_id", "movie_id"]
    landed = landed_ratings(files).select(*pair, rating.alias("landed"))
    held = valid_ratings(current).select(*pair, rating.alias("current"))
    sides = landed.unionByName(held, allowMissingColumns=True)
    latest = cut_lineage(sides.groupBy("user_id", "movie_id").agg(F.max("landed").alias("landed"), F.max("current").alias("current")))
    merged = latest.withColumn("best", F.greatest("landed", "current")).select("user_id", "movie_id", "best.rating", "best.ts")
    change = F.when(F.col("current").isNull(), "new").when(F.col("landed") > F.col("current"), "replaced").otherwise("kept")
    report = latest.filter("landed is not null").select(
        "user_id", "movie_id", F.col("landed.rating").alias("landed_rating"), F.col("landed.ts").alias("landed_ts"),
        F.col("current.rating").alias("current_rating"), F.col("current.ts").alias("current_ts"), change.alias("change"),
    )
    return merged, report


LOAD_LANDED_RATINGS_SQL = """
WITH v AS (SELECT unnest(string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10))) AS value FROM landing_files
           WHERE NOT starts_with(name, '_') AND NOT starts_with(name, '.')),
f AS (SELECT string_split(value, '::') AS f FROM v WHERE regexp_full_match(value, '-?[0-9]+::-?[0-9]+::-?[0-9]+::-?[0-9]+')),
n AS (SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating,
             TRY_CAST(f[4] AS BIGINT) AS ts FROM f),
l AS (SELECT * FROM n WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 1 AND 5
      QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
c AS (SELECT * FROM ratings WHERE rating IN (1, 2, 3, 4, 5)
      QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)
SELECT l.user_id, l.movie_id, l.rating AS landed_rating, l.ts AS landed_ts, c.rating AS current_rating, c.ts AS current_ts,
       CASE WHEN c.rating IS NULL THEN 'new' WHEN c.ts IS NULL OR l.ts > c.ts OR (l.ts = c.ts AND l.rating > c.rating) THEN 'replaced'
            ELSE 'kept' END AS change
FROM l LEFT JOIN c USING (user_id, movie_id)
"""


# =========================================================================== jobs over a data folder


def file_manifest_job(spark: SparkSession, data_dir: str, root: str = "/landing") -> DataFrame:
    """Manifest of the data files below ``root``; fails when there is none."""
    manifest = file_manifest(tables.landing_files(spark, data_dir), root)
    if manifest.isEmpty():
        raise LandingError(f"{root!r} does not exist or holds no data file")
    return manifest


def first_n_files_job(
    spark: SparkSession, data_dir: str, folder: str = "/landing/ratings/drop_00000", n: int = 5, out: str | None = None
) -> DataFrame:
    """Lines of the first ``n`` files of ``folder``, written to a new output folder and read back."""
    target = out or work_path(spark, "first_n_files")
    first_n_files(tables.landing_files(spark, data_dir), folder, n).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def batch_files_job(spark: SparkSession, data_dir: str, n: int = 10, out: str | None = None) -> DataFrame:
    """Batch assignment of every folder's files; file lines are written partitioned by folder and batch."""
    files = tables.landing_files(spark, data_dir)
    batches = batch_files(files, n).checkpoint()
    write_batches(files, batches, out or work_path(spark, "batch_files"))
    return batches.select("path", "folder", "name", "batch")


def lowest_rating_from_files_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lowest rating per titled movie, straight from the '::' lines of all landed files; also written as text lines."""
    parsed = parse_rating_files(tables.landing_files(spark, data_dir), root="").filter("outcome = 'parsed'")
    lowest = lowest_rating(parsed, tables.movies(spark, data_dir))
    write_lines(lowest, out or work_path(spark, "lowest_rating_from_files"))
    return lowest


def parse_rating_files_job(
    spark: SparkSession, data_dir: str, root: str = "/landing/ratings", out: str | None = None,
    on_malformed: str = "quarantine",
) -> DataFrame:
    """Write parsed and unparsed lines, each to a folder of its own; return the parsed ones.

    With ``on_malformed='fail'`` an unparsed line fails the job before anything is written.
    """
    checked = parse_rating_files(tables.landing_files(spark, data_dir), root)
    if on_malformed == "fail" and (bad := checked.filter("outcome = 'quarantine'").first()):
        raise ValueError(f"unparsable rating line {bad.path}:{bad.line_no}")
    written = write_by_outcome(checked, out or work_path(spark, "parse_rating_files"))
    return written.filter("outcome = 'parsed'").select("path", "line_no", *RATING_FIELDS)


def load_landed_ratings_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the merged ratings table to a new folder; return what each landed rating changed."""
    merged, report = load_landed_ratings(tables.landing_files(spark, data_dir), tables.ratings(spark, data_dir))
    merged.write.mode("errorifexists").parquet(out or work_path(spark, "load_landed_ratings"))
    return report
