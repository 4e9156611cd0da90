"""Catalogue lookups, rating counts and the most-rated pool."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POOL_SIZE = 200


def distinct_catalogue(movies: DataFrame) -> DataFrame:
    """One row per catalogue id.

    Rows that share a movie id are exact copies, so keeping any one of them
    is exact.  The de-duplication is a partial-then-final hash aggregate.
    """
    return movies.where(F.col("movie_id").isNotNull()).dropDuplicates(["movie_id"])


def count_movies(movies: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats included) and ``n_movies`` (distinct ids)."""
    return movies.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """``movie_id, n_ratings`` over every row with a movie id, whatever the rating.

    Aggregating before joining the catalogue turns the ratings (the largest
    table) into one row per movie on the map side, before any shuffle; a hot
    movie costs one partial count per task, not a skewed partition.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )


def movie_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, title, n_ratings`` for every listed movie with at least one rating row."""
    titles = distinct_catalogue(movies).select("movie_id", "title")
    return rating_counts(ratings).join(titles, "movie_id").select("movie_id", "title", "n_ratings")


def top_ranked(counts: DataFrame, count_col: str, n: int = POOL_SIZE, extra: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``count_col`` descending, then ``movie_id``, with ``rank`` 1..n.

    Sort-and-limit runs as a per-task top-n followed by a merge of at most
    ``n`` rows per task; the rank window then sees only those ``n`` rows.
    """
    order = [F.col(count_col).desc(), F.col("movie_id").asc()]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    cols = ["rank", "movie_id", "title", count_col] + (extra or [])
    return ranked.select(*cols)


def most_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = POOL_SIZE) -> DataFrame:
    """``rank, movie_id, title, n_ratings``: the ``n`` listed movies with most rating rows."""
    return top_ranked(movie_rating_counts(ratings, movies), "n_ratings", n)


def ratings_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of ratings to the de-duplicated catalogue on ``movie_id``.

    The join strategy is left to Catalyst and AQE: a catalogue under the
    broadcast threshold is broadcast, a larger one is sort-merge joined with
    skewed movie partitions split.
    """
    cat = distinct_catalogue(movies).select("movie_id", "title", "genres")
    return ratings.join(cat, "movie_id").select("user_id", "movie_id", "rating", "title", "genres")


def lookup_movies(movie_ids: DataFrame, movies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Catalogue entries of the ids in ``movie_ids`` (column ``movie_id``); unknown ids give no row."""
    cat = distinct_catalogue(movies)
    if columns is not None:
        cat = cat.select("movie_id", *columns)
    return movie_ids.join(cat, "movie_id")
