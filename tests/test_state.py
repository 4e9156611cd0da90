"""Versioned state: complete versions only, newest first, model restored without refitting."""

import os

from reelrec.operators.model import score_pairs
from reelrec.plans import startup, state
from tests.conftest import data_dir


def test_publish_and_restore(spark, scratch):
    d = data_dir("sf0.001")
    folder = f"{scratch}/state"
    first = state.publish_engine_state(spark, d, folder).first()
    second = state.publish_engine_state(spark, d, folder).first()
    assert (first.version, second.version) == (1, 2)
    assert second.complete and second.n_ratings == first.n_ratings
    pool = spark.read.parquet(f"{folder}/v=2/popular_pool")
    assert 0 < pool.count() <= 200 and pool.columns == ["rank", "movie_id", "title", "n_ratings"]
    os.makedirs(f"{folder}/v=3/ratings")
    row, model = state.restore_state(spark, folder)
    assert row.first().version == 2
    pairs = startup.holdout_rows(spark, d)
    a = score_pairs(model, pairs).orderBy("user_id", "movie_id", "rating").collect()
    b = score_pairs(startup.served_model(spark, d), pairs).orderBy("user_id", "movie_id", "rating").collect()
    assert [r.prediction for r in a] == [r.prediction for r in b]
    again = state.publish_engine_state(spark, d, folder, version=2).first()
    assert (again.version, again.n_ratings, again.max_user_id) == (2, second.n_ratings, second.max_user_id)


def test_nothing_complete_gives_no_row(spark, scratch):
    os.makedirs(f"{scratch}/empty/v=1")
    row, model = state.restore_state(spark, f"{scratch}/empty")
    assert row.count() == 0 and model is None
