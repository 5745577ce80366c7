"""Rating bias model: global mean plus regularised per-user and per-movie offsets.

prediction(u, m) = mu + b_user(u) + b_movie(m), clipped to [1, 5].  The
offsets are fitted by alternating regularised means of the residuals
(b_movie = sum(r - mu - b_user) / (lambda_movie + n), and the same for
users), each a grouped aggregate over the training ratings.  Movie offsets
are few and broadcast; user offsets grow with the data and are joined with
a size-checked broadcast that falls back to a shuffle join.  The fitted
model is three small parquet tables, so it can be reloaded to score new
ratings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import is_valid_rating
from kestrel.operators.joins import join_small
from kestrel.session import work_path
from kestrel.sources import tables

# 2026-06-01 00:00:00 UTC: ratings before it train the model, later ones test it.
SPLIT_TS = 1780272000


@dataclass
class BiasModel:
    mu: float
    movie_bias: DataFrame
    user_bias: DataFrame

    def save(self, path: str) -> None:
        spark = self.movie_bias.sparkSession
        spark.createDataFrame([(self.mu,)], "mu double").write.mode("errorifexists").parquet(f"{path}/mean")
        self.movie_bias.write.mode("errorifexists").parquet(f"{path}/movie_bias")
        self.user_bias.write.mode("errorifexists").parquet(f"{path}/user_bias")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BiasModel":
        mu = spark.read.parquet(f"{path}/mean").first()["mu"]
        return BiasModel(mu, spark.read.parquet(f"{path}/movie_bias"), spark.read.parquet(f"{path}/user_bias"))

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add ``prediction`` to every row; unseen users or movies get a zero offset."""
        scored = join_small(join_small(ratings, self.movie_bias, "movie_id", "left"), self.user_bias, "user_id", "left")
        raw = F.lit(self.mu) + F.coalesce("b_movie", F.lit(0.0)) + F.coalesce("b_user", F.lit(0.0))
        return scored.withColumn("prediction", F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw))).drop(
            "b_movie", "b_user"
        )


def fit(train: DataFrame, lambda_movie: float = 10.0, lambda_user: float = 5.0, sweeps: int = 3) -> BiasModel:
    """Fit the offsets on ``train`` (user_id, movie_id, rating) by ``sweeps`` alternating passes."""
    train = train.select("user_id", "movie_id", "rating").persist()
    mu = train.agg(F.avg("rating")).first()[0]
    user_bias = train.sparkSession.createDataFrame([], "user_id bigint, b_user double")
    movie_bias = None
    for _ in range(sweeps):
        with_user = join_small(train, user_bias, "user_id", "left")
        movie_bias = with_user.groupBy("movie_id").agg(
            (F.sum(F.col("rating") - F.lit(mu) - F.coalesce("b_user", F.lit(0.0))) / (F.lit(lambda_movie) + F.count(F.lit(1))))
            .alias("b_movie")
        ).checkpoint()
        with_movie = join_small(train, movie_bias, "movie_id", "left")
        user_bias = with_movie.groupBy("user_id").agg(
            (F.sum(F.col("rating") - F.lit(mu) - F.coalesce("b_movie", F.lit(0.0))) / (F.lit(lambda_user) + F.count(F.lit(1))))
            .alias("b_user")
        ).checkpoint()
    train.unpersist()
    return BiasModel(mu, movie_bias, user_bias)


def split(ratings: DataFrame, at: int = SPLIT_TS) -> tuple[DataFrame, DataFrame]:
    """(train, test): valid ratings before and from ``at``."""
    valid = ratings.filter(is_valid_rating("rating"))
    return valid.filter(F.col("ts") < at), valid.filter(F.col("ts") >= at)


def rating_bias_model(ratings: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on the earlier ratings, save the model when a path is given, and score the later ones."""
    train, test = split(ratings)
    model = fit(train)
    if model_path:
        model.save(model_path)
    return model.predict(test.select("user_id", "movie_id", "ts", "rating")).select(
        "user_id", "movie_id", "ts", "rating", "prediction"
    )


def rmse_report(scored: DataFrame, train: DataFrame) -> DataFrame:
    """RMSE of the predictions and of the training mean, over test rows whose user and movie were both seen."""
    mu = train.agg(F.avg("rating")).first()[0]
    seen = scored.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    return seen.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(F.lit(mu) - F.col("rating"), 2))).alias("rmse_mean"),
    )


def rating_bias_model_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    return rating_bias_model(tables.ratings(spark, data_dir), model_path or work_path(spark, "rating_bias_model"))
