"""Matrix-factorization recommendations: explicit alternating least squares on the parsed
ratings, held-out error, each user's top movies, each movie's top audience, and both for
chosen ids only.

Spark's ALS partitions users and items into blocks and exchanges factor
blocks between them, so neither the rating matrix nor the factors pass
through one task; the top-k lists are blockwise products with a bounded
per-block heap. ALS needs 32-bit ids, so users and movies are numbered first
and results carry the original 64-bit ids.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.operators.relational import dense_index
from feedlab.plans.ratings import keyed_rating_split, ratings_of
from feedlab.session import fresh_subdir


class FittedRatings(NamedTuple):
    """A fitted model with its test error, its training rows and the numbering of users and movies."""

    model: ALSModel
    rmse: float
    train: DataFrame
    users: DataFrame
    movies: DataFrame


def numbered(ratings: DataFrame, key: str, number: str) -> DataFrame:
    """(key, number): distinct ids in order, numbered from 0; more than 2^31 of them fail the cast."""
    ids = dense_index(ratings.select(key).distinct(), [key], number)
    return ids.withColumn(number, F.col(number).cast("int"))


def als_inputs(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) of (user, movie, rating) by number, split by the keyed rating split."""
    rows = (keyed_rating_split(ratings).join(users, "user_id").join(movies, "movie_id")
            .select("user", "movie", F.col("rating").cast("float").alias("rating"), "split"))
    return (rows.filter(F.col("split") == "train").drop("split"),
            rows.filter(F.col("split") == "test").drop("split"))


def fit_als(train: DataFrame, rank: int = 10, iterations: int = 5, reg: float = 0.01, seed: int = 42) -> ALSModel:
    return ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user", itemCol="movie", ratingCol="rating",
               coldStartStrategy="drop", seed=seed).fit(train)


def test_rmse(model: ALSModel, test: DataFrame) -> float:
    """RMSE over test pairs whose user and movie were both seen in training."""
    scored = model.transform(test)
    return RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(scored)


def _listed(recs: DataFrame, fit: FittedRatings, own: str, other: str) -> DataFrame:
    """Recommendation arrays as rows (own id, rank, other id, predicted), by original ids."""
    names = {"user": fit.users, "movie": fit.movies}
    rows = recs.select(own, F.posexplode("recommendations").alias("pos", "r")).select(
        own, (F.col("pos") + 1).cast("int").alias("rank"), F.col(f"r.{other}").alias(other),
        F.col("r.rating").cast("double").alias("predicted"))
    return rows.join(names[own], own).join(names[other], other).select(f"{own}_id", "rank", f"{other}_id", "predicted")


def user_recommendations(fit: FittedRatings, k: int = 10) -> DataFrame:
    return _listed(fit.model.recommendForAllUsers(k), fit, "user", "movie")


def item_audiences(fit: FittedRatings, k: int = 10) -> DataFrame:
    return _listed(fit.model.recommendForAllItems(k), fit, "movie", "user")


def subset_recommendations(fit: FittedRatings, user_ids: DataFrame, movie_ids: DataFrame, k: int = 10) -> DataFrame:
    """Top movies of the listed users (user_id) and top users of the listed movies (movie_id).

    Repeated ids count once; ids that were not trained on have no rows.
    """
    asked = fit.users.join(user_ids, "user_id", "left_semi"), fit.movies.join(movie_ids, "movie_id", "left_semi")
    users = _listed(fit.model.recommendForUserSubset(asked[0].select("user"), k), fit, "user", "movie")
    movies = _listed(fit.model.recommendForItemSubset(asked[1].select("movie"), k), fit, "movie", "user")
    columns = ["side", "id", "rank", "other_id", "predicted"]
    return users.select(F.lit("user"), "user_id", "rank", "movie_id", "predicted").toDF(*columns).unionByName(
        movies.select(F.lit("movie"), "movie_id", "rank", "user_id", "predicted").toDF(*columns))


def als_job(ratings: DataFrame, save_to: str | None = None) -> FittedRatings:
    """Fit on the training split, save the model and the test RMSE, and return both."""
    spark = ratings.sparkSession
    folder = save_to or fresh_subdir(spark, "als-model")
    users, movies = numbered(ratings, "user_id", "user"), numbered(ratings, "movie_id", "movie")
    train, test = als_inputs(ratings, users, movies)
    train = train.cache()
    model = fit_als(train)
    model.write().save(f"{folder}/model")
    rmse = test_rmse(model, test)
    spark.createDataFrame([(rmse,)], "test_rmse double").write.parquet(f"{folder}/error")
    return FittedRatings(model, rmse, train, users, movies)


def als_user_recommendations_query(spark: SparkSession, base: str) -> DataFrame:
    fit = als_job(ratings_of(spark, base))
    fit.train.unpersist()
    return user_recommendations(fit)


def als_item_audiences_query(spark: SparkSession, base: str) -> DataFrame:
    fit = als_job(ratings_of(spark, base))
    fit.train.unpersist()
    return item_audiences(fit)


def als_subset_recommendations_query(spark: SparkSession, base: str) -> DataFrame:
    """Recommendations for the users and movies of the last 24 hours of ratings."""
    ratings = ratings_of(spark, base)
    fit = als_job(ratings)
    fit.train.unpersist()
    latest = ratings.agg(F.max("ts").alias("latest"))  # one row
    recent = ratings.crossJoin(F.broadcast(latest)).filter(F.col("ts") > F.col("latest") - F.expr("INTERVAL 24 HOURS"))
    return subset_recommendations(fit, recent.select("user_id"), recent.select("movie_id"))
