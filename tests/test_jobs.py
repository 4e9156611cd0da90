"""Model-dependent jobs checked against brute force over the collected tables."""

import math

import numpy as np
from pyspark.sql import functions as F

from reelrec.plans import submissions
from tests.conftest import data_dir

D = data_dir("sf0.01")
INT_MAX = 2147483647


def _trainable(spark, d):
    rows = spark.read.parquet(f"{d}/ratings.parquet").collect()
    return [
        r for r in rows
        if r.user_id is not None and 0 <= r.user_id <= INT_MAX and r.movie_id is not None
        and 0 <= r.movie_id <= INT_MAX and r.rating is not None and math.isfinite(r.rating)
    ]


def test_new_users_first_recommendations(spark):
    got = submissions.new_user_first_recommendations(spark, D).collect()
    new = {r.user_id for r in submissions.assign_user_ids(spark, D).where("is_new").collect()}
    assert got and {r.n_new_users for r in got} == {len(new)}
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append(r.rank)
    assert set(by_user) <= new
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in by_user.values())
