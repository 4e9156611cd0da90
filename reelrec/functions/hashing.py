"""Seeded, partition-independent pseudo-randomness.

Sampling and splitting hash row contents instead of using ``rand()`` or
``randomSplit``, whose results change with the partition layout.  The same
rows and seed therefore always give the same draws, on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def seeded_hash(seed: int, *cols: Column) -> Column:
    """64-bit xxHash of the seed followed by ``cols``; null inputs are skipped."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *cols)


def seeded_uniform(seed: int, *cols: Column) -> Column:
    """A draw in the open interval (0, 1), uniform over hash values.

    The top 53 bits of the hash are used, so every double in the grid is
    equally likely and 0 is never returned.
    """
    top53 = F.shiftrightunsigned(seeded_hash(seed, *cols), 11)
    return (top53.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def row_key_of_stored(source_file: Column, source_row: Column) -> Column:
    """Identity of a stored rating beyond its values: its place in the stored files.

    The file name and row index within the file do not depend on how Spark
    splits files into partitions, so the key is the same on any cluster, and
    exact copies of a row get different keys: a large group of copies is
    split like any other rows instead of landing on one side together.
    """
    return F.xxhash64(source_file, source_row)
