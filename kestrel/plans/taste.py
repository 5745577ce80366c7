"""What users like: recommended movies, similar movies, and how a movie was received before each rating."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.iterate import cut_lineage, settle
from kestrel.operators.joins import join_small
from kestrel.operators.ranking import ordered_index, top_k_per_group
from kestrel.operators.time_ranges import totals_before
from kestrel.plans import bias_model
from kestrel.plans.ratings import latest_user_ratings, valid_ratings
from kestrel.session import work_path
from kestrel.sources import tables

# Movies whose factors are sent to all tasks at a time.
MOVIES_AT_A_TIME = 50_000
# Users scored at a time.
USERS_AT_A_TIME = 200
# Users and movies whose ratings one task compares, and users of one matrix product there.
USERS_IN_A_SLICE = 50_000
MOVIES_IN_A_TILE = 768
USERS_IN_A_PRODUCT = 2_000
MONTH = 30 * 86_400


# --------------------------------------------------------------------------- recommendations


@dataclass
class TasteModel:
    """Rating tendencies of users and movies, and factors for what they leave unexplained.

    ``users`` numbers the users (user_id, user), as factor models take 32-bit ids.
    """

    bias: bias_model.BiasModel
    users: DataFrame
    factors: ALSModel

    def save(self, path: str) -> None:
        self.bias.save(f"{path}/bias")
        self.users.write.mode("errorifexists").parquet(f"{path}/users")
        self.factors.write().save(f"{path}/factors")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TasteModel:
        return TasteModel(bias_model.BiasModel.load(spark, f"{path}/bias"), spark.read.parquet(f"{path}/users"), ALSModel.load(f"{path}/factors"))


def fit_taste(train: DataFrame, rank: int = 8, penalty: float = 0.3, rounds: int = 5) -> TasteModel:
    """Fit on valid ratings (user_id, movie_id, rating).

    Repeated ratings of a movie by a user are averaged first, so that a user has at most one row for each movie.
    """
    bias = bias_model.fit(train)
    means = train.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    expected = join_small(join_small(means, bias.movie_bias, "movie_id"), bias.user_bias, "user_id")
    rest = F.col("rating") - F.lit(bias.mu) - F.col("b_movie") - F.col("b_user")
    users = cut_lineage(ordered_index(train.select("user_id").distinct(), [], ["user_id"], out="user").select("user_id", "user"))
    rows = cut_lineage(join_small(expected, users, "user_id").select(F.col("user").cast("int"), F.col("movie_id").cast("int"), rest.cast("float").alias("rest")))
    als = ALS(userCol="user", itemCol="movie_id", ratingCol="rest", rank=rank, regParam=penalty, maxIter=rounds, seed=1)
    return TasteModel(bias, users, als.fit(rows))


def recommend_movies(model: TasteModel, train: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies of the catalogue that each user of ``train`` has not rated and would probably like best.

    The catalogue's factors go to all tasks in blocks of bounded size; each
    block gives a user's best ``k``, and the best of these remain.  Movies
    without a rating count with the user's own mean.  Ties go to the smaller id.
    """
    catalogue = join_small(movies.select("movie_id").distinct(), model.bias.movie_bias, "movie_id", "left").join(
        model.factors.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"), F.col("features").alias("f_movie")), "movie_id", "left"
    )
    catalogue, size = settle(ordered_index(catalogue, [], ["movie_id"], out="place"))
    seen = train.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    users = cut_lineage(seen.join(model.users, "user_id").join(model.bias.user_bias, "user_id").join(
        model.factors.userFactors.select(F.col("id").cast("bigint").alias("user"), F.col("features").alias("f_user")), "user", "left"
    ).select("user_id", "seen", "b_user", "f_user"))
    rank, mu = model.factors.rank, model.bias.mu

    def factors(column: pd.Series) -> np.ndarray:
        return np.array([np.zeros(rank) if f is None else f for f in column]).reshape(-1, rank)

    def score(block: pd.DataFrame):
        ids, movie_bias, movie_factors = block["movie_id"].to_numpy(), block["b_movie"].fillna(0.0).to_numpy(), factors(block["f_movie"])

        def best(batches):
            for batch in batches:
                for start in range(0, len(batch), USERS_AT_A_TIME):
                    some = batch[start : start + USERS_AT_A_TIME]
                    scores = mu + some["b_user"].to_numpy()[:, None] + movie_bias + factors(some["f_user"]) @ movie_factors.T
                    for row, known in zip(scores, some["seen"]):
                        row[np.isin(ids, known)] = -np.inf
                    first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                    found = pd.DataFrame({
                        "user_id": np.repeat(some["user_id"].to_numpy(), first.shape[1]), "movie_id": ids[first].ravel(),
                        "score": np.take_along_axis(scores, first, 1).ravel(),
                    })
                    yield found[np.isfinite(found["score"])]

        return users.mapInPandas(best, "user_id bigint, movie_id bigint, score double")

    found = None
    for start in range(0, size["n"], MOVIES_AT_A_TIME):
        block = catalogue.filter(F.col("place").between(start + 1, start + MOVIES_AT_A_TIME)).orderBy("movie_id").toPandas()
        found = score(block) if found is None else found.unionAll(score(block))
    if found is None:
        found = users.select("user_id", F.lit(None).cast("bigint").alias("movie_id"), F.lit(0.0).alias("score")).limit(0)
    top = top_k_per_group(found, ["user_id"], [F.desc("score"), F.asc("movie_id")], k)
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    return join_small(top, titles, "movie_id", "left").select("user_id", "position", "movie_id", "title", "score")


# --------------------------------------------------------------------------- similar movies


def similar_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies most similar to each movie by the cosine of their users' current ratings.

    Users are dealt into slices and movies into tiles.  Each task multiplies
    the rating matrices of two tiles over one slice, so the work of a user who
    rated everything spreads over all pairs of tiles, and rows leave a task
    only for pairs of movies.  A rating is sent once for each tile, so tiles
    are large, and a task fills its matrices for a few users at a time.  Sums
    of products of whole stars are exact.  Ratings without a user count in a
    movie's norm only.
    """
    current = cut_lineage(latest_user_ratings(ratings).select("user_id", "movie_id", "rating"))
    norms = current.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    numbers, size = settle(ordered_index(norms, [], ["movie_id"], out="number"))
    tiles = max(1, -(-size["n"] // MOVIES_IN_A_TILE))
    width, at_a_time = max(1, -(-size["n"] // tiles)), USERS_IN_A_PRODUCT
    slices = 1 + current.select("user_id").distinct().count() // USERS_IN_A_SLICE
    place = numbers.select("movie_id", (F.col("number") - 1).cast("int").alias("place"))
    tile, other = F.floor(F.col("place") / width).cast("int"), F.col("other")
    dealt = join_small(current.dropna(subset=["user_id"]), place, "movie_id").select(
        "user_id", "place", F.col("rating").cast("tinyint"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other")
    ).select(
        F.pmod(F.xxhash64("user_id"), F.lit(slices)).cast("int").alias("slice"), F.least(tile, other).alias("a"), F.greatest(tile, other).alias("b"),
        "user_id", "place", "rating",
    )

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        a, b = group["a"].iloc[0], group["b"].iloc[0]
        user, place, rating = pd.factorize(group["user_id"])[0], group["place"].to_numpy(), group["rating"].to_numpy()
        products, common = np.zeros((2, width, width), np.float32)
        for start in range(0, user.max() + 1, at_a_time):
            some = (user >= start) & (user < start + at_a_time)
            sides = []
            for t in (a, b):
                matrix, here = np.zeros((at_a_time, width), np.float32), some & (place // width == t)
                matrix[user[here] - start, place[here] - t * width] = rating[here]
                sides.append(matrix)
            products += sides[0].T @ sides[1]
            common += (sides[0] > 0).astype(np.float32).T @ (sides[1] > 0).astype(np.float32)
        first, second = np.nonzero(np.triu(common, 1) if a == b else common)
        return pd.DataFrame({
            "first": (first + a * width).astype(np.int32), "second": (second + b * width).astype(np.int32),
            "product": products[first, second].astype(np.int32), "common": common[first, second].astype(np.int32),
        })

    # Few rows make much work here.  With more partitions than pairs of tiles, tasks seldom get two of them.
    grid = ["slice", "a", "b"]
    pairs = dealt.repartition(2 * slices * tiles * (tiles + 1), *grid).groupBy(*grid).applyInPandas(multiply, "first int, second int, product int, common int")
    if slices > 1:
        pairs = pairs.groupBy("first", "second").agg(F.sum("product").alias("product"), F.sum("common").alias("common"))
    for end in ("first", "second"):
        pairs = join_small(pairs, numbers.select((F.col("number") - 1).cast("int").alias(end), F.col("movie_id").alias(f"{end}_id"), F.col("norm").alias(f"{end}_norm")), end)
    similarity = F.col("product") / (F.col("first_norm") * F.col("second_norm"))
    both = pairs.select(similarity.alias("similarity"), F.col("common").cast("bigint").alias("n_common"), F.inline(F.array(*(
        F.struct(F.col(f"{x}_id").alias("movie_id"), F.col(f"{y}_id").alias("similar_id")) for x, y in (("first", "second"), ("second", "first"))
    ))))
    top = top_k_per_group(both, ["movie_id"], [F.desc(F.round("similarity", 9)), F.asc("similar_id")], k)
    titles = movies.groupBy(F.col("movie_id").alias("similar_id")).agg(F.min("title").alias("similar_title"))
    return join_small(top, titles, "similar_id", "left").select("movie_id", "position", "similar_id", "similar_title", "similarity", "n_common")


SIMILAR_MOVIES_SQL = """
WITH c AS (SELECT user_id, movie_id, arg_max(rating, ts * 8 + rating) AS r FROM ratings WHERE rating IN (1, 2, 3, 4, 5) GROUP BY ALL),
n AS (SELECT movie_id, sqrt(sum(r * r)) AS norm FROM c GROUP BY ALL),
p AS (SELECT x.movie_id, y.movie_id AS similar_id, sum(x.r * y.r) AS product, count(*) AS n_common
      FROM c x JOIN c y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL),
s AS (SELECT p.movie_id, similar_id, product / (a.norm * b.norm) AS similarity, n_common
      FROM p JOIN n a ON a.movie_id = p.movie_id JOIN n b ON b.movie_id = similar_id),
o AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS position FROM s)
SELECT o.movie_id, position, similar_id, title AS similar_title, similarity, n_common
FROM o LEFT JOIN movies m ON m.movie_id = similar_id WHERE position <= 10
"""


# --------------------------------------------------------------------------- reception


def rating_prior_reception(ratings: DataFrame, width: int = MONTH) -> DataFrame:
    """Every valid rating with the number and mean of its movie's valid ratings in the ``width`` seconds before it."""
    valid = valid_ratings(ratings).select("user_id", "movie_id", "ts", "rating")
    return totals_before(valid, "movie_id", "ts", "rating", width).select(
        "user_id", "movie_id", "ts", "rating", "n_prior", F.try_divide("sum_prior", "n_prior").alias("mean_prior")
    )


RATING_PRIOR_RECEPTION_SQL = """
SELECT user_id, movie_id, ts, rating, count(*) OVER w AS n_prior, avg(rating) OVER w AS mean_prior
FROM ratings WHERE rating IN (1, 2, 3, 4, 5)
WINDOW w AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING)
"""


# =========================================================================== jobs over a data folder


def recommend_movies_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Recommendations learned from the ratings before the split time; the fitted model is saved for reuse."""
    train = cut_lineage(bias_model.split(tables.ratings(spark, data_dir))[0])
    path = model_path or work_path(spark, "taste_model")
    fit_taste(train).save(path)
    return recommend_movies(TasteModel.load(spark, path), train, tables.movies(spark, data_dir))


def similar_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def rating_prior_reception_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_prior_reception(tables.ratings(spark, data_dir))
