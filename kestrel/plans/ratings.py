"""Movie-rating statistics: top-k counts, shares, means, deviations, minima and quality splits.

Design notes for large inputs.  ``ratings`` is the big, skewed table (one
movie can hold a large fraction of all rows).  Every statistic here is an
aggregate with a partial (map-side) phase, so a hot movie collapses to one
row per task before any shuffle.  Dimension tables (``movies``,
``movie_users``) are joined with :func:`join_small`, which broadcasts them
only after counting them, and otherwise falls back to a shuffle join that
adaptive execution can split.  Per-row outputs that need a per-movie value
join a per-movie aggregate back instead of using a window partitioned by
movie, which would put the hot movie in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.parsing import is_valid_rating
from kestrel.functions.text import movie_genres
from kestrel.operators.joins import join_small
from kestrel.operators.ranking import share_of_total, top_k, top_k_per_group
from kestrel.operators.sketches import distinct_count_estimate
from kestrel.session import work_path
from kestrel.sinks.text import write_by_outcome, write_lines
from kestrel.sources import tables


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is 1 to 5 whole stars; repeats stay."""
    return ratings.filter(is_valid_rating("rating"))


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a non-NULL rating, values as stored."""
    return ratings.filter(F.col("rating").isNotNull())


# --------------------------------------------------------------------------- users


def top_occupations(users: DataFrame, gender: str = "M", ages=(25, 35), k: int = 5) -> DataFrame:
    """Matching users per occupation: the ``k`` largest groups and the number of groups before the cut."""
    counts = (
        users.filter((F.col("gender") == F.lit(gender)) & F.col("age").isin(list(ages)))
        .groupBy("occupation")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.count(F.lit(1)).alias("total_groups"))
    best = top_k(counts, [F.desc("n"), F.asc("occupation")], k).drop("position")
    return (
        best.crossJoin(F.broadcast(total))
        .select("occupation", "n", "total_groups")
        .orderBy(F.desc("n"), F.asc("occupation"))
    )


TOP_OCCUPATIONS_SQL = """
WITH c AS (
  SELECT occupation, count(*) AS n FROM movie_users
  WHERE gender = 'M' AND age IN (25, 35) GROUP BY occupation)
SELECT occupation, n, (SELECT count(*) FROM c) AS total_groups
FROM c ORDER BY n DESC, occupation LIMIT 5
"""


def top_occupations_per_group(users: DataFrame, k: int = 5) -> DataFrame:
    """For every (gender, age) group the ``k`` occupations with the most users."""
    counts = users.groupBy("gender", "age", "occupation").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("total_groups"))
    best = top_k_per_group(counts, ["gender", "age"], [F.desc("n"), F.asc("occupation")], k)
    # gender and age may be NULL, and NULL is a group of its own, so match them null-safely.
    g = groups.select(F.col("gender").alias("g_gender"), F.col("age").alias("g_age"), "total_groups")
    cond = F.col("gender").eqNullSafe(F.col("g_gender")) & F.col("age").eqNullSafe(F.col("g_age"))
    return best.join(g, cond).select("gender", "age", "position", "occupation", "n", "total_groups")


TOP_OCCUPATIONS_PER_GROUP_SQL = """
WITH c AS (
  SELECT gender, age, occupation, count(*) AS n FROM movie_users GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY gender, age ORDER BY n DESC, occupation) AS position,
         count(*) OVER (PARTITION BY gender, age) AS total_groups
  FROM c)
SELECT gender, age, position, occupation, n, total_groups FROM r WHERE position <= 5
"""


# --------------------------------------------------------------------------- genres


def _genre_pairs(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) pairs: non-empty '|' elements kept exactly as written."""
    return (
        movies.filter(F.col("genres").isNotNull())
        .select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
        .filter(F.col("genre") != "")
    )


def genre_share(movies: DataFrame) -> DataFrame:
    """Each genre's share of all (movie, genre) pairs, genre descending."""
    counts = _genre_pairs(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n").select("genre", "share").orderBy(F.desc("genre"))


GENRE_SHARE_SQL = """
WITH p AS (
  SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS n FROM p WHERE genre <> '' GROUP BY genre)
SELECT genre, n / sum(n) OVER () AS share FROM c ORDER BY genre DESC
"""


def genre_share_rounded(movies: DataFrame) -> DataFrame:
    """Genre share over movies whose genres do not start with a space, half-even rounded to 2 places."""
    kept = movies.filter(~F.col("genres").startswith(" "))
    counts = _genre_pairs(kept).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    return (
        share_of_total(counts, "n")
        .select("genre", F.bround("share", 2).alias("share"))
        .orderBy("genre")
    )


GENRE_SHARE_ROUNDED_SQL = """
WITH p AS (
  SELECT unnest(string_split(genres, '|')) AS genre FROM movies
  WHERE genres IS NOT NULL AND NOT starts_with(genres, ' ')),
c AS (SELECT genre, count(*) AS n FROM p WHERE genre <> '' GROUP BY genre)
SELECT genre, round_even(n / sum(n) OVER (), 2) AS share FROM c ORDER BY genre
"""


# --------------------------------------------------------------------------- means and deviations


def movie_avg_rating(ratings: DataFrame, movie_id: int) -> DataFrame:
    """Mean of the non-NULL ratings of one movie; no row when it has none."""
    return (
        rated(ratings)
        .filter(F.col("movie_id") == F.lit(movie_id))
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"))
    )


MOVIE_AVG_RATING_SQL = """
SELECT movie_id, avg(rating) AS avg_rating FROM ratings
WHERE movie_id = 2762 AND rating IS NOT NULL GROUP BY movie_id
"""


def rating_sq_deviation(ratings: DataFrame) -> DataFrame:
    """Every non-NULL rating with its squared distance from the global mean.

    The mean is a one-row aggregate broadcast to every task.
    """
    r = rated(ratings).select("rating")
    mean = r.agg(F.avg("rating").alias("__m"))
    return r.crossJoin(F.broadcast(mean)).select(
        "rating", F.pow(F.col("rating") - F.col("__m"), 2).alias("sq_dev")
    )


RATING_SQ_DEVIATION_SQL = """
SELECT rating, (rating - (SELECT avg(rating) FROM ratings)) ^ 2 AS sq_dev
FROM ratings WHERE rating IS NOT NULL
"""


def stddev_from_deviations(deviations: DataFrame) -> DataFrame:
    """Square root of the mean squared deviation; no row for empty input."""
    return (
        deviations.agg(F.count(F.lit(1)).alias("__n"), F.avg("sq_dev").alias("__v"))
        .filter(F.col("__n") > 0)
        .select(F.sqrt("__v").alias("stddev"))
    )


def rating_stddev(ratings: DataFrame) -> DataFrame:
    """Population standard deviation of all non-NULL ratings; no row for empty input."""
    return (
        rated(ratings)
        .agg(F.count(F.lit(1)).alias("__n"), F.stddev_pop("rating").alias("stddev"))
        .filter(F.col("__n") > 0)
        .select("stddev")
    )


RATING_STDDEV_SQL = """
SELECT stddev_pop(rating) AS stddev FROM ratings WHERE rating IS NOT NULL HAVING count(*) > 0
"""


def movie_rating_stddev(ratings: DataFrame) -> DataFrame:
    """Population standard deviation per movie of its non-NULL ratings."""
    return rated(ratings).groupBy("movie_id").agg(
        F.when(F.min("rating") == F.max("rating"), 0.0).otherwise(F.stddev_pop("rating")).alias("stddev")
    )


MOVIE_RATING_STDDEV_SQL = """
SELECT movie_id, stddev_pop(rating) AS stddev FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def movie_rating_sq_deviation(ratings: DataFrame) -> DataFrame:
    """Every non-NULL rating with its squared distance from its movie's mean.

    The per-movie means are aggregated first (one row per movie) and joined
    back with a size-checked broadcast, so the hot movie is never a single
    window partition.
    """
    r = rated(ratings).select("user_id", "movie_id", "rating")
    means = r.groupBy("movie_id").agg(F.avg("rating").alias("__m"))
    return join_small(r, means, "movie_id").select(
        "user_id", "movie_id", "rating", F.pow(F.col("rating") - F.col("__m"), 2).alias("sq_dev")
    )


MOVIE_RATING_SQ_DEVIATION_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT r.user_id, r.movie_id, r.rating, (r.rating - m.m) ^ 2 AS sq_dev
FROM ratings r JOIN m USING (movie_id) WHERE r.rating IS NOT NULL
"""


# --------------------------------------------------------------------------- minima


def lowest_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Minimum non-NULL rating per movie id, inner-joined to titles; title desc, rating asc, id asc."""
    mins = rated(ratings).groupBy("movie_id").agg(F.min("rating").alias("min_rating"))
    return (
        mins.join(movies.select("movie_id", "title"), "movie_id")
        .select("movie_id", "title", "min_rating")
        .orderBy(F.desc("title"), F.asc("min_rating"), F.asc("movie_id"))
    )


LOWEST_RATING_SQL = """
SELECT m.movie_id, m.title, r.min_rating
FROM (SELECT movie_id, min(rating) AS min_rating FROM ratings
      WHERE rating IS NOT NULL GROUP BY movie_id) r
JOIN movies m USING (movie_id)
ORDER BY m.title DESC, r.min_rating, m.movie_id
"""


def lowest_valid_rating(
    ratings: DataFrame, movies: DataFrame, rating_bounds=(1, 6), id_bounds=(1, 3953)
) -> DataFrame:
    """Like :func:`lowest_rating`, over whole-star ratings and movie ids strictly inside the bounds."""
    lo_r, hi_r = rating_bounds
    lo_i, hi_i = id_bounds
    in_ids = (F.col("movie_id") > lo_i) & (F.col("movie_id") < hi_i)
    kept = ratings.filter(
        in_ids
        & (F.col("rating") > lo_r)
        & (F.col("rating") < hi_r)
        & (F.col("rating") == F.floor("rating"))
    )
    return lowest_rating(kept, movies.filter(in_ids))


LOWEST_VALID_RATING_SQL = """
SELECT m.movie_id, m.title, r.min_rating
FROM (SELECT movie_id, min(rating) AS min_rating FROM ratings
      WHERE rating > 1 AND rating < 6 AND rating = floor(rating) AND movie_id > 1 AND movie_id < 3953
      GROUP BY movie_id) r
JOIN (SELECT * FROM movies WHERE movie_id > 1 AND movie_id < 3953) m USING (movie_id)
ORDER BY m.title DESC, r.min_rating, m.movie_id
"""


# --------------------------------------------------------------------------- quality and current state


def ratings_validation(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating with its ``outcome`` (clean or quarantine) and the first reason that it fails for.

    Reasons, checked in order: null_rating, bad_rating, unknown_movie,
    unknown_user.  Known ids are joined as flags with size-checked broadcasts.
    """
    movie_ids = movies.select("movie_id", F.lit(True).alias("__known_movie")).distinct()
    user_ids = users.select("user_id", F.lit(True).alias("__known_user")).distinct()
    flagged = join_small(join_small(ratings, movie_ids, "movie_id", "left"), user_ids, "user_id", "left")
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~is_valid_rating("rating"), F.lit("bad_rating"))
        .when(F.col("__known_movie").isNull(), F.lit("unknown_movie"))
        .when(F.col("__known_user").isNull(), F.lit("unknown_user"))
    )
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    return flagged.withColumn("reason", reason).select(
        "user_id", "movie_id", "rating", "ts", "reason", outcome.alias("outcome")
    )


RATINGS_VALIDATION_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts,
  CASE WHEN r.rating IS NULL THEN 'null_rating'
       WHEN r.rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
       WHEN r.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
       WHEN r.user_id NOT IN (SELECT user_id FROM movie_users) THEN 'unknown_user' END AS reason
FROM ratings r
WHERE r.rating IS NULL OR r.rating NOT IN (1, 2, 3, 4, 5)
   OR r.movie_id NOT IN (SELECT movie_id FROM movies)
   OR r.user_id NOT IN (SELECT user_id FROM movie_users)
"""


def latest_user_ratings(ratings: DataFrame) -> DataFrame:
    """Current valid rating per (user, movie): greatest ts wins, then greatest rating.

    Valid ratings are whole numbers below 8, so time and rating fit one
    integer whose maximum is found by a hash aggregate with a partial phase.
    """
    return _latest(valid_ratings(ratings).withColumn("n_events", F.lit(1).cast("bigint")))


def _latest(events: DataFrame) -> DataFrame:
    """The latest (ts, then rating) of each pair's events, with their ``n_events`` added up."""
    return events.groupBy("user_id", "movie_id").agg(
        F.max(F.col("ts") * 8 + F.col("rating").cast("bigint")).alias("__best"), F.sum("n_events").alias("n_events")
    ).select(
        "user_id", "movie_id", F.pmod("__best", F.lit(8)).cast("double").alias("rating"),
        F.floor(F.col("__best") / 8).cast("bigint").alias("ts"), "n_events",
    )


LATEST_USER_RATINGS_SQL = """
SELECT user_id, movie_id, max(rating) FILTER (WHERE ts = max_ts) AS rating, max_ts AS ts, n_events
FROM (SELECT *, max(ts) OVER (PARTITION BY user_id, movie_id) AS max_ts,
             count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
      FROM ratings WHERE rating IN (1, 2, 3, 4, 5))
GROUP BY user_id, movie_id, max_ts, n_events
"""


# --------------------------------------------------------------------------- per-movie summaries


def _movie_stats(ratings: DataFrame) -> DataFrame:
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean"),
        F.stddev_pop("rating").alias("stddev"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def _with_title(stats: DataFrame, movies: DataFrame) -> DataFrame:
    return stats.join(movies.select("movie_id", "title"), "movie_id", "left")


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count, mean, population deviation, min and max of valid ratings per movie, with its title."""
    return _with_title(_movie_stats(ratings), movies).select(
        "movie_id", "title", "n", "mean", "stddev", "min_rating", "max_rating"
    )


MOVIE_RATING_SUMMARY_SQL = """
SELECT r.movie_id, m.title, count(*) AS n, avg(r.rating) AS mean, stddev_pop(r.rating) AS stddev,
       min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM ratings r LEFT JOIN movies m USING (movie_id)
WHERE r.rating IN (1, 2, 3, 4, 5) GROUP BY r.movie_id, m.title
"""


def controversial_movies(ratings: DataFrame, movies: DataFrame, min_n: int = 50, k: int = 20) -> DataFrame:
    """The ``k`` movies with the largest rating spread among those with at least ``min_n`` valid ratings."""
    stats = _movie_stats(ratings).filter(F.col("n") >= min_n).withColumn("__key", F.round("stddev", 9))
    best = top_k(stats, [F.desc("__key"), F.asc("movie_id")], k)
    return _with_title(best, movies).select(
        "position", "movie_id", "title", "n", "stddev", F.col("mean").alias("mean_rating")
    ).orderBy("position")


CONTROVERSIAL_MOVIES_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS n, stddev_pop(rating) AS stddev, avg(rating) AS mean_rating
  FROM ratings WHERE rating IN (1, 2, 3, 4, 5) GROUP BY movie_id HAVING count(*) >= 50),
r AS (SELECT *, row_number() OVER (ORDER BY round(stddev, 9) DESC, movie_id) AS position FROM s)
SELECT r.position, r.movie_id, m.title, r.n, r.stddev, r.mean_rating
FROM r LEFT JOIN movies m USING (movie_id) WHERE r.position <= 20 ORDER BY r.position
"""


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_n: int = 100, k: int = 20) -> DataFrame:
    """The ``k`` movies with the highest mean valid rating among those with at least ``min_n`` ratings."""
    stats = _movie_stats(ratings).filter(F.col("n") >= min_n).withColumn("__key", F.round("mean", 9))
    best = top_k(stats, [F.desc("__key"), F.asc("movie_id")], k)
    return _with_title(best, movies).select(
        "position", "movie_id", "title", "n", F.col("mean").alias("mean_rating")
    ).orderBy("position")


TOP_RATED_MOVIES_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating
  FROM ratings WHERE rating IN (1, 2, 3, 4, 5) GROUP BY movie_id HAVING count(*) >= 100),
r AS (SELECT *, row_number() OVER (ORDER BY round(mean_rating, 9) DESC, movie_id) AS position FROM s)
SELECT r.position, r.movie_id, m.title, r.n, r.mean_rating
FROM r LEFT JOIN movies m USING (movie_id) WHERE r.position <= 20 ORDER BY r.position
"""


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per stored rating value (NULL included) and their share of all rows."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n").select("rating", "n", "share")


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM ratings GROUP BY rating
"""


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per user: valid ratings, distinct movies, mean rating, first and last rating time."""
    return valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


USER_ACTIVITY_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE rating IN (1, 2, 3, 4, 5) GROUP BY user_id
"""


# --------------------------------------------------------------------------- genres x ratings


def _movie_counts(ratings: DataFrame) -> DataFrame:
    """Valid-rating count and sum per movie: the big table shrinks to one row per movie before any join."""
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )


def genre_avg_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid-rating count, rated-movie count and mean per genre; a rating counts once per genre of its movie."""
    per_movie = _movie_counts(ratings).join(movie_genres(movies), "movie_id")
    return per_movie.groupBy("genre").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


_MOVIE_GENRES_SQL = """
mg AS (
  SELECT DISTINCT movie_id, trim(g, ' ') AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
  WHERE trim(g, ' ') <> '')"""

GENRE_AVG_RATING_SQL = f"""
WITH {_MOVIE_GENRES_SQL}
SELECT mg.genre, count(*) AS n, count(DISTINCT r.movie_id) AS n_movies, avg(r.rating) AS mean_rating
FROM ratings r JOIN mg USING (movie_id)
WHERE r.rating IN (1, 2, 3, 4, 5) GROUP BY mg.genre
"""


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For each genre the ``k`` movies with the most valid ratings, ties by smaller id."""
    per_movie = _movie_counts(ratings).join(movie_genres(movies), "movie_id")
    best = top_k_per_group(per_movie, ["genre"], [F.desc("n"), F.asc("movie_id")], k)
    return best.join(movies.select("movie_id", "title"), "movie_id").select(
        "genre", "position", "movie_id", "title", "n"
    )


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {_MOVIE_GENRES_SQL},
c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IN (1, 2, 3, 4, 5) GROUP BY movie_id),
r AS (SELECT mg.genre, c.movie_id, c.n,
             row_number() OVER (PARTITION BY mg.genre ORDER BY c.n DESC, c.movie_id) AS position
      FROM c JOIN mg USING (movie_id))
SELECT r.genre, r.position, r.movie_id, m.title, r.n
FROM r JOIN movies m USING (movie_id) WHERE r.position <= 10
"""


# --------------------------------------------------------------------------- ratings x users


def _stats_by_user_attribute(ratings: DataFrame, users: DataFrame, cols: list[str]) -> DataFrame:
    """Count, distinct raters, mean and population deviation of valid ratings per attributes of their users.

    Ratings are added up per user before users are joined, so the join
    handles one row per user.  Ratings of unknown users drop out.
    """
    r = F.col("rating")
    per_user = valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(r).alias("__sum"), F.sum(r * r).alias("__squares")
    )
    return per_user.join(users.select("user_id", *cols), "user_id").groupBy(*cols).agg(
        F.sum("__n").alias("n"), F.count(F.lit(1)).alias("n_users"), F.sum("__sum").alias("__sum"), F.sum("__squares").alias("__squares")
    ).withColumn("mean_rating", F.col("__sum") / F.col("n")).withColumn(
        "stddev", F.sqrt(F.greatest(F.lit(0.0), F.col("__squares") / F.col("n") - F.col("mean_rating") ** 2))
    ).drop("__sum", "__squares")


def demographic_rating_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Valid-rating count, mean and population deviation per normalised gender and age bracket."""
    u = users.select("user_id", F.upper(F.trim("gender")).alias("gender"), "age")
    return _stats_by_user_attribute(ratings, u, ["gender", "age"]).select("gender", "age", "n", "mean_rating", "stddev")


DEMOGRAPHIC_RATING_STATS_SQL = """
SELECT upper(trim(u.gender, ' ')) AS gender, u.age, count(*) AS n, avg(r.rating) AS mean_rating,
       stddev_pop(r.rating) AS stddev
FROM ratings r JOIN movie_users u USING (user_id)
WHERE r.rating IN (1, 2, 3, 4, 5) GROUP BY ALL
"""


def occupation_rating_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Valid-rating count, distinct raters, mean and population deviation per occupation."""
    return _stats_by_user_attribute(ratings, users, ["occupation"]).select("occupation", "n", "n_users", "mean_rating", "stddev")


OCCUPATION_RATING_STATS_SQL = """
SELECT u.occupation, count(*) AS n, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating,
       stddev_pop(r.rating) AS stddev
FROM ratings r JOIN movie_users u USING (user_id)
WHERE r.rating IN (1, 2, 3, 4, 5) GROUP BY u.occupation
"""


def occupation_top_genre(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """For each occupation the genre its users rate most often, with its share of the occupation's pairs.

    Ratings shrink to (occupation, movie) counts before the genre expansion,
    so the explode multiplies a small table, not the ratings.
    """
    per_movie = (
        join_small(valid_ratings(ratings), users.select("user_id", "occupation"), "user_id")
        .groupBy("occupation", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_genre = (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("occupation", "genre")
        .agg(F.sum("n").alias("n"))
    )
    pairs = per_genre.groupBy("occupation").agg(F.sum("n").alias("__pairs"))
    ranked = top_k_per_group(per_genre, ["occupation"], [F.desc("n"), F.asc("genre")], 1)
    return ranked.join(pairs, "occupation").select(
        "occupation", "genre", "n", (F.col("n") / F.col("__pairs")).alias("share")
    )


OCCUPATION_TOP_GENRE_SQL = f"""
WITH {_MOVIE_GENRES_SQL},
c AS (SELECT u.occupation, mg.genre, count(*) AS n
      FROM ratings r JOIN movie_users u USING (user_id) JOIN mg USING (movie_id)
      WHERE r.rating IN (1, 2, 3, 4, 5) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY n DESC, genre) AS pos,
             sum(n) OVER (PARTITION BY occupation) AS pairs FROM c)
SELECT occupation, genre, n, n / pairs AS share FROM r WHERE pos = 1
"""


# --------------------------------------------------------------------------- approximate


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Exact valid-rating count and an estimate of distinct raters per movie."""
    v = valid_ratings(ratings).select("movie_id", "user_id")
    return distinct_count_estimate(
        v, "movie_id", "user_id", "raters_est", extra=[F.count(F.lit(1)).alias("n_ratings")]
    ).select("movie_id", "n_ratings", "raters_est")


def approx_movie_median_rating(ratings: DataFrame) -> DataFrame:
    """Valid-rating count and median per movie.

    Valid ratings take only five values, so each movie's ratings reduce to a
    histogram of at most five counts (a partial aggregate, whatever the
    movie's size).  The median is the value at position ceil(n / 2) of the
    sorted ratings, read off the cumulative counts: exact, and a stored value.
    """
    hist = valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("movie_id").orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("k").over(w)).withColumn("n", F.sum("k").over(Window.partitionBy("movie_id")))
    return cum.filter(F.col("cum") * 2 >= F.col("n")).groupBy("movie_id").agg(
        F.first("n").alias("n"), F.min("rating").alias("median_est")
    )


# =========================================================================== jobs over a data folder


def lowest_rating_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Flagship: lowest rating per titled movie, saved as tab-separated text lines."""
    res = lowest_rating(tables.ratings(spark, data_dir), tables.movies(spark, data_dir)).checkpoint()
    write_lines(res, out or work_path(spark, "lowest_rating"))
    return res


def lowest_valid_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowest_valid_rating(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def top_occupations_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    res = top_occupations(tables.movie_users(spark, data_dir)).checkpoint()
    write_lines(res, out or work_path(spark, "top_occupations"))
    return res


def top_occupations_per_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_occupations_per_group(tables.movie_users(spark, data_dir))


def genre_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_share(tables.movies(spark, data_dir))


def genre_share_rounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_share_rounded(tables.movies(spark, data_dir))


def movie_avg_rating_job(spark: SparkSession, data_dir: str, movie_id: int = 2762) -> DataFrame:
    return movie_avg_rating(tables.ratings(spark, data_dir), movie_id)


DEVIATION_SCHEMA = "rating DOUBLE, sq_dev DOUBLE"


def save_deviations(spark: SparkSession, data_dir: str, out: str | None = None) -> str:
    """Write every rating and its squared deviation as tab-separated text; returns the folder."""
    path = out or work_path(spark, "rating_sq_deviation")
    write_lines(rating_sq_deviation(tables.ratings(spark, data_dir)), path)
    return path


def read_deviations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, sep="\t", schema=DEVIATION_SCHEMA, quote="", escape="")


def rating_sq_deviation_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Squared deviations saved as text and read back, exactly as the deviation job hands them on."""
    return read_deviations(spark, save_deviations(spark, data_dir, out))


def rating_stddev_job(spark: SparkSession, data_dir: str, deviations: str | None = None) -> DataFrame:
    """Population standard deviation computed from saved squared deviations (written first when absent)."""
    path = deviations or save_deviations(spark, data_dir)
    return stddev_from_deviations(read_deviations(spark, path))


def movie_rating_stddev_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    res = movie_rating_stddev(tables.ratings(spark, data_dir)).checkpoint()
    write_lines(res, out or work_path(spark, "movie_rating_stddev"))
    return res


def movie_rating_sq_deviation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_sq_deviation(tables.ratings(spark, data_dir))


def ratings_validation_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write clean and quarantined rows, each to a folder of its own; return the quarantine."""
    checked = ratings_validation(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.movie_users(spark, data_dir)
    )
    written = write_by_outcome(checked, out or work_path(spark, "ratings_validation"))
    return written.filter("outcome = 'quarantine'").drop("outcome")


def merge_latest_ratings(
    spark: SparkSession, current: DataFrame, table_path: str, load: str | None = None, whole: bool = False
) -> DataFrame:
    """Merge newly computed current ratings into a table keyed by (user_id, movie_id).

    The table is a folder of versions ``v=N/load=NAME``.  The stored row is
    replaced when the new one is later (ts, then rating); event counts add up,
    unless ``current`` comes from the ``whole`` log of events, whose counts hold
    all earlier ones and replace them.
    The merge is written as the next version, so readers never see a
    half-written table; returns the newest version.  ``load`` names the input
    (by default a fingerprint of ``current``): a load that the table holds
    already changes nothing, so a job can be repeated safely.
    """
    from pyspark.errors import AnalysisException

    if load is None:
        row = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*current.columns).cast("decimal(38,0)"))).first()
        load = f"{row[0]}x{row[1] or 0}"
    columns = current.columns
    try:
        stored = spark.read.option("basePath", table_path).parquet(table_path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        stored, version = None, 0
    if stored is not None:
        version = stored.agg(F.max("v")).first()[0]
        newest = stored.filter(F.col("v") == version).select(*columns)
        if not stored.filter(F.col("load").cast("string") == load).isEmpty():
            return newest
        if whole:
            counted = current.select("user_id", "movie_id", F.lit(0).cast("bigint").alias("__uncounted"))
            newest = newest.join(counted, ["user_id", "movie_id"], "left").withColumn(
                "n_events", F.coalesce("__uncounted", "n_events")
            ).select(*columns)
        current = _latest(newest.unionByName(current))
    target = f"{table_path.rstrip('/')}/v={version + 1}/load={load}"
    current.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def latest_user_ratings_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    current = latest_user_ratings(tables.ratings(spark, data_dir))
    return merge_latest_ratings(spark, current, table or work_path(spark, "latest_user_ratings"), whole=True)


def movie_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_summary(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def genre_avg_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_avg_rating(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def top_movies_per_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_movies_per_genre(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(tables.ratings(spark, data_dir))


def user_activity_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_stats(tables.ratings(spark, data_dir))


def demographic_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographic_rating_stats(tables.ratings(spark, data_dir), tables.movie_users(spark, data_dir))


def occupation_top_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupation_top_genre(
        tables.ratings(spark, data_dir), tables.movie_users(spark, data_dir), tables.movies(spark, data_dir)
    )


def controversial_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return controversial_movies(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def top_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def occupation_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupation_rating_stats(tables.ratings(spark, data_dir), tables.movie_users(spark, data_dir))


def approx_distinct_raters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters(tables.ratings(spark, data_dir))


def approx_movie_median_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_movie_median_rating(tables.ratings(spark, data_dir))


# --------------------------------------------------------------------------- trends and affinities


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Valid-rating count and mean per movie and calendar month (UTC) of the rating time."""
    month = F.date_format(F.timestamp_seconds("ts"), "yyyy-MM")
    return valid_ratings(ratings).groupBy("movie_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )


MOVIE_RATING_TREND_SQL = """
SELECT movie_id, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*) AS n, avg(rating) AS mean_rating
FROM ratings WHERE rating IN (1, 2, 3, 4, 5) GROUP BY ALL
"""


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's most-rated genre (ties by the smaller genre) and its share of the user's (rating, genre) pairs.

    Ratings shrink to (user, movie) counts before the genre expansion, and the
    best genre per user is a ``min_by`` aggregate, so no user's rows are sorted
    in one place.
    """
    per_movie = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    genres = movie_genres(movies)
    per_genre = join_small(per_movie, genres, "movie_id").groupBy("user_id", "genre").agg(F.sum("n").alias("n"))
    return per_genre.groupBy("user_id").agg(
        F.min_by(F.struct("genre", "n"), F.struct(-F.col("n"), F.col("genre"))).alias("__best"),
        F.sum("n").alias("__pairs"),
    ).select(
        "user_id", F.col("__best.genre").alias("genre"), F.col("__best.n").alias("n"),
        (F.col("__best.n") / F.col("__pairs")).alias("share"),
    )


USER_GENRE_AFFINITY_SQL = f"""
WITH {_MOVIE_GENRES_SQL},
c AS (SELECT r.user_id, mg.genre, count(*) AS n FROM ratings r JOIN mg USING (movie_id)
      WHERE r.rating IN (1, 2, 3, 4, 5) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS pos,
             sum(n) OVER (PARTITION BY user_id) AS pairs FROM c)
SELECT user_id, genre, n, n / pairs AS share FROM r WHERE pos = 1
"""


def movie_rating_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_trend(tables.ratings(spark, data_dir))


def user_genre_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_genre_affinity(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))
