"""Training properties of the served model and exactness of scoring and top-k."""

import numpy as np
from pyspark.sql import functions as F

from reelrec.operators.model import AlsParams, fit_als, score_pairs
from reelrec.plans import startup
from tests.conftest import data_dir

D = data_dir("sf0.001")


def _factors(model):
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    return users, items


def test_user_vectors_solve_their_equations(spark):
    model = startup.served_model(spark, D)
    users, items = _factors(model)
    train = startup.training_rows(spark, D).collect()
    by_user = {}
    for r in train:
        by_user.setdefault(r.user_id, []).append((r.movie_id, r.rating))
    assert set(users) == set(by_user)
    assert set(items) == {r.movie_id for r in train}
    for u, rows in list(by_user.items())[:60]:
        Y = np.array([items[m] for m, _ in rows])
        r = np.array([x for _, x in rows])
        lhs = (Y.T @ Y + 0.05 * len(rows) * np.eye(10)) @ users[u]
        rhs = Y.T @ r
        assert np.allclose(lhs, rhs, rtol=1e-4, atol=1e-4 * np.abs(rhs).max())


def test_holdout_beats_mean(spark):
    row = startup.evaluate_holdout_rmse(spark, D).first()
    assert row.n_scored > 0 and row.rmse < row.baseline_rmse
    cold = startup.holdout_predictions_keep_cold(spark, D)
    assert cold.count() == row.n_scored + row.n_dropped
    assert startup.holdout_predictions(spark, D).count() == row.n_scored


def test_same_seed_same_factors(spark):
    train = startup.training_rows(spark, D)
    a = fit_als(train, AlsParams(max_iter=3)).userFactors.orderBy("id").collect()
    b = fit_als(train.repartition(5), AlsParams(max_iter=3)).userFactors.orderBy("id").collect()
    assert [r.features for r in a] == [r.features for r in b]


def test_predictions_are_dot_products(spark):
    model = startup.served_model(spark, D)
    users, items = _factors(model)
    pairs = spark.createDataFrame(
        [(1, u, m) for u in list(users)[:5] for m in list(items)[:5]] + [(2, 999999, 1)],
        "request_id bigint, user_id bigint, movie_id bigint",
    )
    scored = score_pairs(model, pairs, keep_cold=True).collect()
    for r in scored:
        if r.user_id == 999999:
            assert r.is_cold and r.prediction is None
        else:
            assert abs(r.prediction - users[r.user_id] @ items[r.movie_id]) < 1e-4


def test_refit_with_submissions_beats_mean(spark):
    from reelrec.plans import submissions

    d = data_dir("sf0.01")
    model, record = submissions.refit(spark, d, submissions.ALL_SOURCES)
    summary = record.first()
    assert summary.n_train + summary.n_test == summary.n_trainable <= summary.n_ratings
    split = startup.split_of(submissions.appended_ratings(spark, d))
    train_mean = split.where("is_train").agg(F.avg("rating")).first()[0]
    metrics = startup.evaluate_split(model, split, train_mean).first()
    assert metrics.rmse < metrics.baseline_rmse
    assert abs(metrics.rmse - summary.rmse) < 1e-9
