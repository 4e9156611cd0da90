"""Start-up of the service: split, fit, evaluate, and the model-derived views.

The served model is fitted once per input: the trainable ratings are split
80/20 by a seeded hash and written as two partitions (``is_train``), ALS is
fitted on the training partition, saved, and loaded back.  Every job that
needs "the served model" (scoring, top-k, serving, evaluation) shares that
saved model and reads only the split partition it needs.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelrec.functions.trainable import in_id_range
from reelrec.operators.catalog import most_rated_movies
from reelrec.operators.evaluate import holdout_metrics
from reelrec.operators.model import SERVED_PARAMS, AlsParams, factors_table, recommend_for_all, score_pairs
from reelrec.operators.quality import classify_ratings, trainable
from reelrec.operators.recommend import top_k_all_users
from reelrec.operators.split import SERVED_SPLIT_SEED, split_ratings
from reelrec.plans.common import inputs_dir, materialize, one_row, stored_model
from reelrec.sources.tables import read_keyed_ratings, read_table

TRAIN_SHARE = 0.8


def split_of(ratings: DataFrame, seed: int = SERVED_SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Trainable rows of ``ratings`` (with ``row_key``) and their side, ``is_train``."""
    return split_ratings(trainable(ratings), train_share, seed).select(
        "user_id", "movie_id", "rating", "is_train"
    )


def served_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served split, written once as two ``is_train`` partitions and read back."""
    path = inputs_dir(spark, "served_split", data_dir, ("ratings",), SERVED_SPLIT_SEED, TRAIN_SHARE)
    ratings = read_keyed_ratings(spark, data_dir)
    return materialize(spark, path, lambda: split_of(ratings), partition_by={"is_train": "boolean"})


def fitted_on_split(spark: SparkSession, split: DataFrame, path: str, params: AlsParams) -> ALSModel:
    """Fit (once) on the training side of a written split."""
    return stored_model(spark, path, lambda: split.where(F.col("is_train")), params)


def served_model(spark: SparkSession, data_dir: str) -> ALSModel:
    """The served model: ALS on the training side of the served split."""
    path = inputs_dir(spark, "served_model", data_dir, ("ratings",), SERVED_SPLIT_SEED, TRAIN_SHARE, SERVED_PARAMS.key())
    return fitted_on_split(spark, served_split(spark, data_dir), path, SERVED_PARAMS)


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return served_split(spark, data_dir).where(~F.col("is_train")).drop("is_train")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return served_split(spark, data_dir).where(F.col("is_train")).drop("is_train")


def split_summary(ratings: DataFrame, split: DataFrame) -> dict:
    """Highest user id over all ratings, and side counts and training mean, in two aggregations."""
    m = ratings.agg(
        F.coalesce(F.max(F.when(in_id_range(F.col("user_id")), F.col("user_id"))), F.lit(0)).alias("m")
    ).first()["m"]
    sides = split.agg(
        F.count(F.when(F.col("is_train"), 1)).alias("n_train"),
        F.count(F.when(~F.col("is_train"), 1)).alias("n_test"),
        F.avg(F.when(F.col("is_train"), F.col("rating"))).alias("train_mean"),
    ).first()
    return {"max_user_id": int(m), **sides.asDict()}


def refit_summary(ratings: DataFrame, seed: int = SERVED_SPLIT_SEED) -> Row:
    """Counts, highest user id and training mean of keyed ``ratings`` and their split, in one scan.

    ``n_ratings`` counts every row; ``n_train`` and ``n_test`` the trainable ones of each side.
    """
    sides = split_ratings(classify_ratings(ratings), TRAIN_SHARE, seed)
    train, test = F.col("is_trainable") & F.col("is_train"), F.col("is_trainable") & ~F.col("is_train")
    return sides.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.coalesce(F.max(F.when(in_id_range(F.col("user_id")), F.col("user_id"))), F.lit(0)).alias("max_user_id"),
        F.count(F.when(train, 1)).alias("n_train"),
        F.count(F.when(test, 1)).alias("n_test"),
        F.avg(F.when(train, F.col("rating"))).alias("train_mean"),
    ).first()


def evaluate_split(model: ALSModel, split: DataFrame, train_mean: float | None) -> DataFrame:
    """Holdout metrics of ``model`` over the test side of ``split``."""
    scored = score_pairs(model, split.where(~F.col("is_train")), keep_cold=True)
    return holdout_metrics(scored, train_mean)


def startup_dir(spark: SparkSession, data_dir: str) -> str:
    return inputs_dir(spark, "startup", data_dir, ("ratings", "movies"), SERVED_SPLIT_SEED, SERVED_PARAMS.key())


def popular_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popular pool kept at start-up: ``rank, movie_id, title, n_ratings`` of the 200 most-rated movies."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return materialize(spark, f"{startup_dir(spark, data_dir)}/popular_pool", lambda: most_rated_movies(ratings, movies))


def startup_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-up job: load, find the highest id and popular pool, split, fit, evaluate.

    Writes the popular pool and the metrics next to the saved model, and
    returns one row ``n_movie_rows, max_user_id, n_train, n_test, n_scored, rmse``.
    """
    movies = read_table(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "ratings")
    popular_pool(spark, data_dir)

    def measure() -> DataFrame:
        n_movie_rows = movies.count()
        split = served_split(spark, data_dir)
        summary = split_summary(ratings, split)
        model = served_model(spark, data_dir)
        metrics = evaluate_split(model, split, summary["train_mean"]).first()
        return one_row(
            spark,
            "n_movie_rows bigint, max_user_id bigint, n_train bigint, n_test bigint, n_scored bigint, rmse double",
            (n_movie_rows, summary["max_user_id"], summary["n_train"], summary["n_test"], metrics["n_scored"], metrics["rmse"]),
        )

    return materialize(spark, f"{startup_dir(spark, data_dir)}/metrics", measure)


def split_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable ratings with their side: ``user_id, movie_id, rating, is_train``."""
    return served_split(spark, data_dir).select("user_id", "movie_id", "rating", "is_train")


def training_ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with ``is_trainable`` and ``reason``; the two groups are written to separate tables."""
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "movie_id", "rating")
    out = inputs_dir(spark, "quarantine", data_dir, ("ratings",))
    classified = classify_ratings(ratings).select("user_id", "movie_id", "rating", "is_trainable", "reason")
    good = materialize(spark, f"{out}/trainable", lambda: classified.where("is_trainable"))
    bad = materialize(spark, f"{out}/quarantine", lambda: classified.where(~F.col("is_trainable")))
    return good.unionByName(bad)


def train_als_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of the served model: ``side, id, features``."""
    return factors_table(served_model(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows scored by the served model; pairs without factors are dropped."""
    scored = score_pairs(served_model(spark, data_dir), holdout_rows(spark, data_dir))
    return scored.select("user_id", "movie_id", "rating", "prediction")


def holdout_predictions_keep_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout row; unscorable pairs keep a null prediction and ``is_cold``."""
    scored = score_pairs(served_model(spark, data_dir), holdout_rows(spark, data_dir), keep_cold=True)
    return scored.select("user_id", "movie_id", "rating", "prediction", "is_cold")


def evaluate_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_scored, n_dropped, rmse, baseline_rmse`` of the served model on the holdout."""
    split = served_split(spark, data_dir)
    train_mean = split.where(F.col("is_train")).agg(F.avg("rating")).first()[0]
    return evaluate_split(served_model(spark, data_dir), split, train_mean)


def recommend_top_k_nested(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``user_id, recommendations``: each trained user's k best-scored movies."""
    return recommend_for_all(served_model(spark, data_dir), k)


def recommend_top10_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best listed movies for every trained user: ``user_id, rank, movie_id, title, score``."""
    movies = read_table(spark, data_dir, "movies")
    return top_k_all_users(served_model(spark, data_dir), movies, 10)
