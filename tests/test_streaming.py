"""Streams end equal to the batch jobs and survive restarts and replayed batches."""

import os

import pytest
from pyspark.sql import functions as F

from reelrec.plans import catalogue, startup
from reelrec.session import job_dir
from reelrec.streaming import jobs
from tests.conftest import data_dir


@pytest.fixture()
def split_dir(spark, scratch):
    """A data folder whose ratings and forms are stored as several files, so streams see several batches."""
    src = data_dir("sf0.001")
    for name, parts in [("ratings", 3), ("rating_forms", 3), ("movies", 1), ("api_requests", 2), ("rating_uploads", 2)]:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        df.repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _drop_last_commit(spark, job, folder):
    commits = f"{job_dir(spark, job, folder)}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Simulate a stop after the batch's output was written but before its commit was recorded.
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    return last


def test_accumulate_replay_and_restart(spark, split_dir):
    n = spark.read.parquet(f"{split_dir}/ratings.parquet").count()
    first = jobs.stream_accumulate_ratings(spark, split_dir, files_per_batch=1)
    assert first.count() == n
    _drop_last_commit(spark, "stream_accumulate_ratings", split_dir)
    again = jobs.stream_accumulate_ratings(spark, split_dir, files_per_batch=1)
    assert again.count() == n
    original = spark.read.parquet(f"{split_dir}/ratings.parquet")
    assert again.exceptAll(original).count() == 0 and original.exceptAll(again).count() == 0
    extra = spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet").limit(50)
    extra.write.mode("append").parquet(f"{split_dir}/ratings.parquet")
    assert jobs.stream_accumulate_ratings(spark, split_dir, files_per_batch=1).count() == n + 50


def test_stream_aggregates_equal_batch(spark, split_dir):
    want_max = catalogue.max_user_id(spark, split_dir).first()[0]
    assert jobs.stream_max_user_id(spark, split_dir, files_per_batch=1).first()[0] == want_max
    want_pool = catalogue.most_rated_movies(spark, split_dir).collect()
    assert jobs.stream_most_rated_movies(spark, split_dir, files_per_batch=1).orderBy("rank").collect() == want_pool
    _drop_last_commit(spark, "stream_most_rated_movies", split_dir)
    assert jobs.stream_most_rated_movies(spark, split_dir, files_per_batch=1).orderBy("rank").collect() == want_pool


def test_quarantine_and_parse_streams(spark, split_dir):
    q = jobs.stream_quarantine_ratings(spark, split_dir, files_per_batch=1)
    batch = startup.training_ratings_quarantine(spark, split_dir)
    assert q.exceptAll(batch).count() == 0 and batch.exceptAll(q).count() == 0
    n_forms = jobs.stream_parse_form_posts(spark, split_dir, files_per_batch=1).count()
    _drop_last_commit(spark, "stream_parse_form_posts", split_dir)
    again = jobs.stream_parse_form_posts(spark, split_dir, files_per_batch=1)
    assert again.count() == n_forms
    assignments = jobs.stream_assign_user_ids(spark, split_dir, files_per_batch=1)
    assert assignments.count() == spark.read.parquet(f"{split_dir}/rating_forms.parquet").count()
    assert assignments.where(F.col("requested_id").isNull() & ~F.col("is_new")).count() == 0


def test_retrain_stream_survives_replay(spark, split_dir):
    state = jobs.retrain_on_rating_stream(spark, split_dir, files_per_batch=1).first()
    n = spark.read.parquet(f"{split_dir}/ratings.parquet").count()
    assert state.n_stored == n
    assert state.max_user_id == catalogue.max_user_id(spark, split_dir).first()[0]
    assert state.rmse < startup.evaluate_holdout_rmse(spark, split_dir).first().baseline_rmse
    _drop_last_commit(spark, "retrain_on_rating_stream", split_dir)
    again = jobs.retrain_on_rating_stream(spark, split_dir, files_per_batch=1).first()
    assert again.n_stored == n and abs(again.rmse - state.rmse) < 1e-9


def test_uploads_retrain_stream_survives_replay(spark, split_dir):
    from reelrec.plans import submissions

    state = jobs.stream_uploads_retrain(spark, split_dir, files_per_batch=1).first()
    n_ratings = spark.read.parquet(f"{split_dir}/ratings.parquet").count()
    n_accepted = submissions.parse_upload_files(spark, split_dir).count()
    assert state.n_stored == n_ratings + n_accepted
    _drop_last_commit(spark, "stream_uploads_retrain", split_dir)
    again = jobs.stream_uploads_retrain(spark, split_dir, files_per_batch=1).first()
    assert again.n_stored == state.n_stored and abs(again.rmse - state.rmse) < 1e-9
    assert again.max_user_id == state.max_user_id


def test_uploads_stream_without_uploads_reports_the_startup_fit(spark, scratch):
    src = data_dir("sf0.001")
    for name in ("movies", "ratings"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{src}/rating_uploads.parquet").limit(0).write.parquet(f"{scratch}/rating_uploads.parquet")
    state = jobs.stream_uploads_retrain(spark, scratch).first()
    started = startup.startup_train_and_evaluate(spark, scratch).first()
    assert state.n_stored == spark.read.parquet(f"{scratch}/ratings.parquet").count()
    assert (state.max_user_id, state.rmse) == (started.max_user_id, started.rmse)
