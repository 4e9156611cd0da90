"""Catalogue and ratings views: loads, counts, the popular pool and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.operators import catalog, sketches, users
from reelrec.plans.common import inputs_dir, materialize
from reelrec.sources.tables import load_movies as _load_movies
from reelrec.sources.tables import load_ratings as _load_ratings
from reelrec.sources.tables import read_table


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with its declared schema: ``movie_id INT, title, genres``."""
    return _load_movies(spark, data_dir)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings as the recommender loads them: ``user_id INT, movie_id INT, rating``."""
    return _load_ratings(spark, data_dir)


def count_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows, repeats included, and distinct movie ids."""
    return catalog.count_movies(read_table(spark, data_dir, "movies"))


def distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id with at least one rating row."""
    return users.distinct_raters(read_table(spark, data_dir, "ratings"))


def max_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest user id the service has issued, the start for new ids."""
    return users.max_user_id(read_table(spark, data_dir, "ratings"))


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per user and how many are trainable; shows the heavy accounts that dominate a fit."""
    return users.user_rating_counts(read_table(spark, data_dir, "ratings"))


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per listed movie: ``movie_id, title, n_ratings``."""
    return catalog.movie_rating_counts(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pool offered to new users: the 200 listed movies with most rating rows."""
    return catalog.most_rated_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of listed movies with their title and genres."""
    return catalog.ratings_with_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct raters from a theta sketch (exact below 65,536 users)."""
    return sketches.approx_distinct(read_table(spark, data_dir, "ratings"), "user_id").select(
        F.col("n_est").alias("n_users_est")
    )


def rating_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated counts of the ratings' movies, made in one pass and stored once per input."""
    path = inputs_dir(spark, "rating_estimates", data_dir, ("ratings",), sketches.TRACKED)
    return materialize(spark, path, lambda: sketches.estimated_counts(read_table(spark, data_dir, "ratings")))


def approx_movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated counts of the heavily rated listed movies (at least 0.1% of all rows)."""
    return sketches.approx_movie_counts(rating_estimates(spark, data_dir), read_table(spark, data_dir, "movies"))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most-rated listed movies by estimate: ``rank, movie_id, title, n_est``.

    A sketch may lose track of rarely rated movies.  Where it leaves fewer than
    200, the counts are taken exactly.
    """
    ranked = sketches.approx_top_movies(rating_estimates(spark, data_dir), read_table(spark, data_dir, "movies"))
    if ranked.count() < catalog.POOL_SIZE:
        ranked = most_rated_movies(spark, data_dir).withColumnRenamed("n_ratings", "n_est")
    return ranked.select(F.col("rank").cast("int"), "movie_id", "title", "n_est")
