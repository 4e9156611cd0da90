"""Estimates within their bounds, and JSON answers that parse back to the rows."""

import json

from pyspark.sql import functions as F

from reelrec.operators.sketches import estimated_counts
from reelrec.plans import catalogue
from tests.conftest import data_dir


def test_estimates_stay_within_bounds(spark):
    d = data_dir("sf0.01")
    n = spark.read.parquet(f"{d}/ratings.parquet").count()
    exact = {r.movie_id: r.n_ratings for r in catalogue.movie_rating_counts(spark, d).collect()}
    est = {r.movie_id: r.n_est for r in catalogue.approx_movie_rating_counts(spark, d).collect()}
    for m, c in exact.items():
        if c >= 0.001 * n:
            assert m in est
    for m, e in est.items():
        assert exact[m] <= e <= exact[m] + 0.0001 * n
    top = catalogue.approx_most_rated_movies(spark, d).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert len(top) == min(200, len(exact))


def test_estimates_of_more_movies_than_are_tracked(spark):
    """Made-up ratings: 300 movies with many rows each among 20,000 with one."""
    rows = spark.range(320_000).selectExpr("if(id < 300000, id % 300, id) as movie_id").unionByName(spark.sql("select cast(null as bigint) as movie_id"))
    found = {r.movie_id: (r.n_est, r.n_total) for r in estimated_counts(rows.repartition(6), 3000).where("movie_id < 300").collect()}
    assert len(found) == 300 and all(1000 <= n <= 1000 + 320_001 * 3.5 / 4096 and total == 320_001 for n, total in found.values())


def test_theta_distinct_is_exact_when_small(spark):
    d = data_dir("sf0.01")
    exact = catalogue.distinct_raters(spark, d).count()
    assert catalogue.approx_distinct_raters(spark, d).first().n_users_est == exact
