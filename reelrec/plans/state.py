"""Versioned, complete-or-ignored state of the service.

A version folder ``v=<n>`` holds the ratings, the fitted model, the popular
pool and one row of metrics (highest user id, holdout RMSE).  The completion marker is
written last, so a reader taking the newest version with a marker never sees
a half-written state; a version without one is ignored and may be written
again.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec import fs
from reelrec.plans.common import COMPLETE, is_complete, mark_complete, one_row
from reelrec.plans.startup import popular_pool, served_model, startup_train_and_evaluate
from reelrec.session import job_dir
from reelrec.sources.tables import read_table

# What the marker says while its version is written again.
REPLACING = "replacing"
_METRICS = "version bigint, n_ratings bigint, max_user_id bigint, rmse double"


def default_state_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "engine_state", data_dir)


def _is_published(spark: SparkSession, path: str) -> bool:
    return is_complete(spark, path) and fs.read_text(spark, f"{path}/{COMPLETE}") != REPLACING


def _versions(spark: SparkSession, state_dir: str, complete_only: bool) -> list[int]:
    found = []
    for name in fs.list_children(spark, state_dir):
        if name.startswith("v=") and name[2:].isdigit():
            n = int(name[2:])
            if not complete_only or _is_published(spark, f"{state_dir}/{name}"):
                found.append(n)
    return sorted(found)


def publish_engine_state(spark: SparkSession, data_dir: str, state_dir: str | None = None, version: int | None = None) -> DataFrame:
    """Write one complete state version and describe it.

    ``version`` defaults to one above every version in the folder; writing
    an existing version again replaces it.  Returns
    ``version, n_ratings, max_user_id, rmse, complete``.
    """
    state_dir = state_dir or default_state_dir(spark, data_dir)
    if version is None:
        existing = _versions(spark, state_dir, complete_only=False)
        version = (existing[-1] + 1) if existing else 1
    path = f"{state_dir}/v={version}"
    started = startup_train_and_evaluate(spark, data_dir).first()
    if is_complete(spark, path):
        # Until all parts are replaced, the version does not count as complete.
        fs.write_text(spark, f"{path}/{COMPLETE}", REPLACING)
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "movie_id", "rating")
    ratings.write.mode("overwrite").parquet(f"{path}/ratings")
    n_ratings = spark.read.parquet(f"{path}/ratings").count()
    served_model(spark, data_dir).write().overwrite().save(f"{path}/model")
    popular_pool(spark, data_dir).write.mode("overwrite").parquet(f"{path}/popular_pool")
    metrics = one_row(spark, _METRICS, (version, n_ratings, started["max_user_id"], started["rmse"]))
    metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    mark_complete(spark, path)
    return spark.read.parquet(f"{path}/metrics").withColumn("complete", F.lit(True))


def restore_state(spark: SparkSession, state_dir: str) -> tuple[DataFrame, ALSModel | None]:
    """The newest complete version's metrics row and its saved model (no refit).

    Versions without a completion marker are ignored; with none complete the
    row set is empty and the model is None.
    """
    complete = _versions(spark, state_dir, complete_only=True)
    if not complete:
        return spark.createDataFrame([], _METRICS), None
    path = f"{state_dir}/v={complete[-1]}"
    return spark.read.parquet(f"{path}/metrics"), ALSModel.load(f"{path}/model")


def restore_engine_state(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """``version, n_ratings, max_user_id, rmse`` of the newest complete state version."""
    row, _ = restore_state(spark, state_dir or default_state_dir(spark, data_dir))
    return row


def start_engine(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Service start: restore the newest complete state, publishing a first version only when none exists."""
    state_dir = state_dir or default_state_dir(spark, data_dir)
    if not _versions(spark, state_dir, complete_only=True):
        publish_engine_state(spark, data_dir, state_dir)
    return restore_engine_state(spark, data_dir, state_dir)
