"""One-pass estimates with bounded error, for cheap popularity views at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrec.operators.catalog import distinct_catalogue, top_ranked

# Movies that the frequent-items sketch keeps count of.  Its table has 65,536
# places for them, and its error is at most 3.5 / 65,536 of all rows: below 0.01%.
TRACKED = 49_152


def estimated_counts(ratings: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """``movie_id, n_est, n_total`` of the movies that a frequent-items sketch keeps track of.

    An estimate is never below the true count and at most 0.01% of ``n_total``,
    all rows, above it.  Up to ``tracked`` movies are all kept and counted exactly.
    Each task fills one sketch of bounded size, so nothing is shuffled by movie.
    """
    top = F.expr(f"approx_top_k(movie_id, {tracked}, {tracked}) FILTER (WHERE movie_id IS NOT NULL)")
    found = ratings.agg(F.count(F.lit(1)).alias("n_total"), top.alias("top"))
    return found.select("n_total", F.inline("top")).select(F.col("item").alias("movie_id"), F.col("count").alias("n_est"), "n_total")


def approx_movie_counts(estimates: DataFrame, movies: DataFrame, min_share: float = 0.001) -> DataFrame:
    """``movie_id, title, n_est`` for listed movies whose estimate reaches ``min_share`` of all rows.

    Estimates never fall below the true count, so every movie whose true count
    reaches the share is kept.
    """
    cat = distinct_catalogue(movies).select("movie_id", "title")
    return estimates.where(F.col("n_est") >= min_share * F.col("n_total")).join(cat, "movie_id").select("movie_id", "title", "n_est")


def approx_top_movies(estimates: DataFrame, movies: DataFrame) -> DataFrame:
    """``rank, movie_id, title, n_est``: the most-rated listed movies by estimate."""
    cat = distinct_catalogue(movies).select("movie_id", "title")
    return top_ranked(estimates.join(cat, "movie_id"), "n_est")


def approx_distinct(df: DataFrame, column: str, lg_nom_entries: int = 16) -> DataFrame:
    """One row ``n_est``: distinct non-null values of ``column`` from a theta sketch.

    The sketch keeps every hash while fewer than 2^lg_nom_entries values
    are seen, so small counts are exact; above that the relative standard
    error is about 2^(-lg_nom_entries/2) (0.4% at the default).
    """
    return df.agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), lg_nom_entries)).cast("bigint").alias("n_est")
    )
