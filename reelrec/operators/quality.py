"""Separating trainable ratings from rows a factorisation cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrec.functions.trainable import quarantine_reason


def classify_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``reason`` and ``is_trainable`` to every rating row; no row is dropped.

    ``reason`` is 'user_id' when the user id is null or outside 0..2^31-1, else
    'movie_id' for the same test on the movie id, else 'rating' when the rating
    is null, NaN or infinite, else null.
    """
    reason = quarantine_reason(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    return ratings.withColumn("reason", reason).withColumn(
        "is_trainable", F.col("reason").isNull()
    )


def trainable(ratings: DataFrame) -> DataFrame:
    """Only the rows a factorisation can train on; repeats are kept."""
    return ratings.where(
        quarantine_reason(F.col("user_id"), F.col("movie_id"), F.col("rating")).isNull()
    )
