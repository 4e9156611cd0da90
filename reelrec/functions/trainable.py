"""What a matrix factorisation can train on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrec.functions.refs import INT32_MAX


def in_id_range(c: Column) -> Column:
    """True when the id is non-null and within 0..INT32_MAX (never null itself)."""
    return F.coalesce(c.between(0, INT32_MAX), F.lit(False))


def is_finite(c: Column) -> Column:
    """True when the number is non-null, not NaN and not infinite (never null itself)."""
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def quarantine_reason(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """Why a rating row cannot be trained on: 'user_id', 'movie_id', 'rating' or null.

    The first failing check wins.  Ratings off the star scale and movies
    missing from the catalogue are trainable.
    """
    return (
        F.when(~in_id_range(user_id), F.lit("user_id"))
        .when(~in_id_range(movie_id), F.lit("movie_id"))
        .when(~is_finite(rating), F.lit("rating"))
    )
