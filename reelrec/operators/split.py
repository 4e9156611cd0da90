"""Seeded train/holdout split that does not depend on partitioning.

``randomSplit`` draws per partition, so the sides change when the input is
laid out differently.  Here each row's side follows from a hash of its values
and its row key, so the same rows and seed always give the same sides, at any
scale, with no shuffle: the split is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrec.functions.hashing import seeded_uniform

SERVED_SPLIT_SEED = 12345
DRAFT_SPLIT_SEED = 42


def split_ratings(ratings: DataFrame, train_share: float = 0.8, seed: int = SERVED_SPLIT_SEED) -> DataFrame:
    """Add ``is_train``: true for about ``train_share`` of the rows.

    ``ratings`` needs ``user_id, movie_id, rating`` and ``row_key`` (the part of
    a row's identity beyond its values).  Exact copies have
    different row keys and are split independently.
    """
    u = seeded_uniform(seed, F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("row_key"))
    return ratings.withColumn("is_train", u < F.lit(float(train_share)))
