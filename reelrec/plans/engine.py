"""The recommender as an immutable state: start, answer, add ratings and refit.

``EngineState`` holds the catalogue, the stored ratings (with row keys), the
highest user id, the fitted model and its holdout error.  Every question is
answered for a table of users or pairs; adding ratings returns a new state
and leaves the old one valid, so concurrent readers never see a half-updated
engine.  New ratings are appended as their own batch folder below the
state's folder; stored ratings are never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec import fs
from reelrec.functions.trainable import in_id_range
from reelrec.operators import catalog
from reelrec.operators.model import SERVED_PARAMS, score_pairs
from reelrec.operators.recommend import top_k_for_users
from reelrec.plans.common import mark_complete, stored_model
from reelrec.plans.startup import evaluate_split, served_model, split_of
from reelrec.session import job_dir
from reelrec.sources.tables import keyed_ratings, read_keyed_ratings, read_table, with_row_origin


@dataclass(frozen=True)
class EngineState:
    movies: DataFrame
    stored: DataFrame
    max_user_id: int
    model: ALSModel
    rmse: float | None
    folder: str
    batches: tuple[str, ...] = ()

    @property
    def generation(self) -> int:
        return len(self.batches)

    @property
    def ratings(self) -> DataFrame:
        """Stored ratings plus every appended batch, read as one scan: ``user_id, movie_id, rating, row_key``."""
        if not self.batches:
            return self.stored
        spark = self.stored.sparkSession
        appended = keyed_ratings(with_row_origin(spark.read.parquet(*self.batches)))
        return self.stored.unionByName(appended)

    def lookup_movies(self, movie_ids: DataFrame) -> DataFrame:
        """Catalogue entries of the ids in ``movie_ids`` (column ``movie_id``)."""
        return catalog.lookup_movies(movie_ids, self.movies, ["title", "genres"])

    def ratings_for_users(self, users: DataFrame) -> DataFrame:
        """Stored ratings of the users in ``users`` (column ``user_id``), repeats included."""
        asked = users.select("user_id").distinct()
        return self.ratings.join(asked, "user_id", "left_semi").select("user_id", "movie_id", "rating")

    def flag_known(self, users: DataFrame) -> DataFrame:
        """``is_known``: the id is at most the highest id (membership is not tested)."""
        return users.withColumn("is_known", F.coalesce(F.col("user_id") <= F.lit(self.max_user_id), F.lit(False)))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``prediction`` for ``user_id, movie_id`` pairs, -1 with ``found`` false when unscorable."""
        scored = score_pairs(self.model, pairs, keep_cold=True)
        return scored.withColumn("found", ~F.col("is_cold")).withColumn(
            "prediction", F.when(F.col("is_cold"), F.lit(-1.0)).otherwise(F.col("prediction").cast("double"))
        ).drop("is_cold")

    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        """Ranked, titled top ``k`` for the users in ``users``; untrained users give no row."""
        return top_k_for_users(self.model, users, self.movies, k)


def start_state(spark: SparkSession, data_dir: str) -> EngineState:
    """The start-up state over a data folder: the served model and its stored inputs."""
    ratings = read_keyed_ratings(spark, data_dir)
    split = split_of(ratings)
    model = served_model(spark, data_dir)
    train_mean = split.where("is_train").agg(F.avg("rating")).first()[0]
    rmse = evaluate_split(model, split, train_mean).first()["rmse"]
    top = ratings.agg(F.max(F.when(in_id_range(F.col("user_id")), F.col("user_id")))).first()[0]
    return EngineState(
        movies=read_table(spark, data_dir, "movies"),
        stored=ratings,
        max_user_id=int(top or 0),
        model=model,
        rmse=rmse,
        folder=job_dir(spark, "engine", data_dir),
    )


def add_ratings_and_retrain(state: EngineState, new: DataFrame) -> EngineState:
    """Append ``user_id, movie_id, rating`` rows, split everything again, refit and re-evaluate.

    The rows are written as a new batch folder first and read back, so each
    gets a stable row key from its place in its file, and the state reads all
    of its batches as one scan however many were added.  With no new rows the
    state is returned unchanged.
    """
    spark = new.sparkSession
    existing = [n for n in fs.list_children(spark, f"{state.folder}/appended") if n.startswith("batch=")]
    batch = 1 + max((int(n.split("=")[1]) for n in existing), default=0)
    path = f"{state.folder}/appended/batch={batch}"
    rows = new.select(
        F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"), F.col("rating").cast("double")
    )
    rows.write.mode("overwrite").parquet(path)
    mark_complete(spark, path)
    written = spark.read.parquet(path)
    if written.limit(1).count() == 0:
        return state
    grown = replace(state, batches=state.batches + (path,))
    split = split_of(grown.ratings)
    model = stored_model(spark, f"{state.folder}/models/batch={batch}", lambda: split.where("is_train"), SERVED_PARAMS)
    train_mean = split.where("is_train").agg(F.avg("rating")).first()[0]
    rmse = evaluate_split(model, split, train_mean).first()["rmse"]
    top = written.agg(F.max(F.when(in_id_range(F.col("user_id")), F.col("user_id")))).first()[0]
    return replace(grown, max_user_id=max(state.max_user_id, int(top or 0)), model=model, rmse=rmse)
