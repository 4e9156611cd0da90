"""What movies have in common by who rated them, and users by what they rated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Movies of one tile of the pair counts, and users counted at a time.
TILE, USERS = 1024, 4096
#: Chance of two sets to share a band: 1 - (1 - similarity ** ROWS) ** BANDS, above 0.998 from 0.8 on.
BANDS, ROWS = 12, 4


def _pair_counts(ids: np.ndarray):
    """Counts the users of each pair of ``ids``, from rows with a user's movies; a task returns each pair once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles = -(-len(ids) // TILE)
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), USERS):
                movies = batch["movies"].iloc[at : at + USERS]
                user = np.repeat(np.arange(len(movies)), movies.str.len())
                place = np.searchsorted(ids, np.concatenate([*movies, np.empty(0, np.int64)]))
                rated = [np.zeros((len(movies), TILE), np.float32) for _ in range(tiles)]
                for t in range(tiles):
                    own = place // TILE == t
                    rated[t][user[own], place[own] % TILE] = 1
                for i in range(tiles):
                    for j in range(i, tiles):
                        found = (rated[i].T @ rated[j]).astype(np.int64)
                        totals[i, j] = totals[i, j] + found if (i, j) in totals else found
        for (i, j), n in totals.items():
            a, b = np.nonzero(np.triu(n, 1) if i == j else n)
            yield pd.DataFrame({"movie_a": ids[i * TILE + a], "movie_b": ids[j * TILE + b], "n": n[a, b]})

    return count


def rated_together(rated: DataFrame, percent: int = 1) -> DataFrame:
    """``movie_a, movie_b, n_both, n_a, n_b, lift`` of movies that at least ``percent`` % of all users both rated, more than by chance.

    ``rated`` has one row ``user_id, movie_id`` per user and movie.  Only movies that
    so many users rated can be in such a pair.  There are at most as many
    of them as the mean number of movies per user times 100 / ``percent``, so their ids
    and pairs fit a task.  Pairs are counted as a product of matrices, user block
    by user block, and not written out for each user.
    """
    counts = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    n_users = rated.select("user_id").distinct().count()
    often = counts.where(100 * F.col("n") >= percent * n_users)
    ids = np.array(sorted(r[0] for r in often.select("movie_id").collect()), np.int64)
    users = rated.join(often, "movie_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("movies")).where(F.size("movies") > 1)
    both = users.select("movies").mapInPandas(_pair_counts(ids), "movie_a bigint, movie_b bigint, n bigint").groupBy("movie_a", "movie_b").agg(F.sum("n").alias("n_both"))
    side = lambda c: often.select(F.col("movie_id").alias(f"movie_{c}"), F.col("n").alias(f"n_{c}"))
    lift = F.col("n_both") * F.lit(float(n_users)) / (F.col("n_a") * F.col("n_b"))
    return both.where(100 * F.col("n_both") >= percent * n_users).join(side("a"), "movie_a").join(side("b"), "movie_b").select(
        "movie_a", "movie_b", "n_both", "n_a", "n_b", lift.alias("lift")
    ).where("lift > 1")


def similar_sets(users: DataFrame, least: float = 0.8) -> DataFrame:
    """``user_a, user_b, n_common, n_a, n_b, similarity`` of users whose sets have a Jaccard similarity of ``least`` or more.

    ``users`` is a stored table ``user_id, movies`` with a sorted array of different
    ids.  Equal sets are compared once.  Others are found by MinHash: sets that
    share a band of minima are candidates and then compared in full, so returned
    rows are exact; a pair just above 0.8 is missed about twice in a thousand.
    """
    sets = users.groupBy("movies").agg(F.min("user_id").alias("set"))
    members = users.join(sets, "movies").select("set", "user_id", F.size("movies").cast("bigint").alias("n"))
    least_hash = lambda seed: F.array_min(F.transform("movies", lambda m: F.xxhash64(F.lit(seed), m)))
    band = lambda b: F.xxhash64(F.lit(b), *(least_hash(b * ROWS + r) for r in range(ROWS)))
    banded = sets.select("set", F.size("movies").alias("n"), F.explode(F.array_distinct(F.array(*(band(b) for b in range(BANDS))))).alias("band"))
    side = lambda c: banded.select("band", F.col("set").alias(f"set_{c}"), F.col("n").alias(f"n_{c}"))
    close = (F.col("n_a") >= least * F.col("n_b")) & (F.col("n_b") >= least * F.col("n_a"))
    candidates = side("a").join(side("b"), "band").where((F.col("set_a") < F.col("set_b")) & close).select("set_a", "set_b").distinct()
    whole = lambda c: sets.select(F.col("set").alias(f"set_{c}"), F.col("movies").alias(f"movies_{c}"))
    compared = candidates.join(whole("a"), "set_a").join(whole("b"), "set_b").select("set_a", "set_b", F.size(F.array_intersect("movies_a", "movies_b")).cast("bigint").alias("n_common"))
    one, other = (members.select(F.col("set").alias(f"set_{c}"), F.col("user_id").alias(f"user_{c}"), F.col("n").alias(f"n_{c}")) for c in "ab")
    equal = one.join(other, F.col("set_a") == F.col("set_b")).where("user_a < user_b").withColumn("n_common", F.col("n_a"))
    linked = compared.join(one, "set_a").join(other, "set_b")
    swap = F.col("user_a") > F.col("user_b")
    pick = lambda x, y, name: F.when(swap, F.col(y)).otherwise(F.col(x)).alias(name)
    columns = [pick("user_a", "user_b", "user_a"), pick("user_b", "user_a", "user_b"), F.col("n_common"), pick("n_a", "n_b", "n_a"), pick("n_b", "n_a", "n_b")]
    similarity = F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))
    return equal.select(*columns).unionByName(linked.select(*columns)).withColumn("similarity", similarity).where(F.col("similarity") >= least)
