"""Explicit-feedback matrix factorisation (ALS) and scoring with it.

Training and scoring run inside MLlib's distributed ALS: factor blocks are
shuffled between user and item blocks, and pairs are scored through joins.  The
best movies are found by :mod:`reelrec.operators.products`, as MLlib's own top-k
scores every pair of user and movie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrec.operators.products import best_products

#: Training rows that one ALS block should hold.
ROWS_PER_BLOCK = 5_000_000


@dataclass(frozen=True)
class AlsParams:
    """Hyper-parameters of one fit.

    ``blocks`` sets both user and item block counts, which decide how the
    solve is spread over the cluster.  Blocks and ``seed`` together decide
    which factors come out, so the default follows from the number of
    training rows alone (one block per ``ROWS_PER_BLOCK``, at least MLlib's
    10): the same rows give the same factors on any cluster.
    """

    rank: int = 10
    max_iter: int = 9
    reg: float = 0.05
    seed: int = 12345
    blocks: int | None = None
    #: Set to learn who rates what instead of how many stars: how much more a rated pair counts than one that is not.
    confidence: float | None = None

    def key(self) -> str:
        blocks = f"1per{ROWS_PER_BLOCK}" if self.blocks is None else self.blocks
        interest = "" if self.confidence is None else f"-c{self.confidence}"
        return f"r{self.rank}-i{self.max_iter}-l{self.reg}-s{self.seed}-b{blocks}{interest}"

    def block_count(self, n_rows: int) -> int:
        return self.blocks if self.blocks is not None else max(10, -(-n_rows // ROWS_PER_BLOCK))


# The served model: 9 iterations, regularisation 0.05, default rank.
SERVED_PARAMS = AlsParams()
# The earlier service's preset: 10 iterations, regularisation 0.1.
DRAFT_PARAMS = AlsParams(max_iter=10, reg=0.1)


def fit_als(train: DataFrame, params: AlsParams = SERVED_PARAMS) -> ALSModel:
    """Fit ALS-WR on ``user_id, movie_id, rating`` rows that are all trainable.

    Regularisation is scaled by each user's and movie's row count (MLlib's
    ALS-WR), there are no bias terms and predictions are not clamped.
    """
    blocks = params.blocks or params.block_count(train.count())
    data = train.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
    )
    als = ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg,
        implicitPrefs=params.confidence is not None,
        alpha=params.confidence or 1.0,
        nonnegative=False,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=params.seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=10,
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )
    return als.fit(data)


def factors_table(model: ALSModel) -> DataFrame:
    """The fitted factors as ``side ('user'|'movie'), id INT, features ARRAY<FLOAT>``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    movies = model.itemFactors.select(F.lit("movie").alias("side"), "id", "features")
    return users.unionByName(movies)


def _with_int_ids(pairs: DataFrame) -> DataFrame:
    # Ids outside 32 bits have no factors, and neither has -1.
    known = lambda c: F.coalesce(F.col(c).try_cast("int"), F.lit(-1))
    return pairs.withColumn("__u", known("user_id")).withColumn("__m", known("movie_id"))


def score_pairs(model: ALSModel, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
    """Add ``prediction FLOAT`` (dot product of the two factor vectors).

    Pairs whose user or movie has no factors are dropped, or, with
    ``keep_cold``, kept with a null prediction and ``is_cold`` true.  Null ids
    and ids outside the 32-bit range have no factors.
    """
    scorer = model.copy()
    scorer.setUserCol("__u").setItemCol("__m").setPredictionCol("__p")
    scorer.setColdStartStrategy("nan" if keep_cold else "drop")
    scored = scorer.transform(_with_int_ids(pairs))
    is_cold = F.isnan(F.col("__p"))
    out = scored.withColumn("prediction", F.when(~is_cold, F.col("__p")))
    if keep_cold:
        out = out.withColumn("is_cold", is_cold)
    return out.drop("__u", "__m", "__p")


def _recommendations(model: ALSModel, users: DataFrame, k: int | Column) -> DataFrame:
    found = F.transform("found", lambda r: F.struct(r["id"].cast("int").alias("movie_id"), r["score"].cast("float").alias("rating")))
    return best_products(users, model.itemFactors, k).select(F.col("id").cast("int").alias("user_id"), found.alias("recommendations"))


def recommend_for_all(model: ALSModel, k: int) -> DataFrame:
    """``user_id INT, recommendations ARRAY<STRUCT<movie_id INT, rating FLOAT>>``."""
    return _recommendations(model, model.userFactors, k)


def recommend_for_users(model: ALSModel, users: DataFrame, k: int | Column) -> DataFrame:
    """Top ``k``, a number or a column, for the users in ``users`` (column ``user_id``); untrained users give no row."""
    size = k if isinstance(k, Column) else F.lit(k)
    subset = users.select(F.col("user_id").try_cast("int").alias("id"), size.alias("k")).where("id is not null").groupBy("id").agg(F.max("k").alias("k"))
    return _recommendations(model, model.userFactors.join(subset, "id"), F.col("k"))


def explode_recommendations(nested: DataFrame) -> DataFrame:
    """One row per array element: ``user_id, pos, movie_id, score``."""
    return nested.select(
        "user_id", F.posexplode("recommendations").alias("pos", "rec")
    ).select(
        "user_id",
        "pos",
        F.col("rec.movie_id").alias("movie_id"),
        F.col("rec.rating").alias("score"),
    )
