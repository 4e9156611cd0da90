"""Twin accounts, interest lists, their reasons, and streams cut into several batches."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrec.operators import together
from reelrec.operators.timelines import follow_ups
from reelrec.operators.together import rated_together, similar_sets
from reelrec.plans import behaviour, behaviour_sql
from reelrec.plans.submissions import appended_ratings
from reelrec.streaming import jobs
from tests.compare import duck, rows_of_sql
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_twins_match_sql(spark, scratch, folder):
    d = data_dir(folder)
    appended_ratings(spark, d).select("user_id", "movie_id", "rating").write.parquet(f"{scratch}/rows")
    con = duck(d)
    con.execute(f"CREATE VIEW appended AS SELECT * FROM read_parquet('{scratch}/rows/*.parquet')")
    columns = ["user_a", "user_b", "n_common", "n_a", "n_b", "similarity"]
    want = set(rows_of_sql(con, behaviour_sql.TWIN_ACCOUNTS_OF_SQL, columns))
    found = [(*r[:5], round(r[5], 6)) for r in behaviour.find_twin_accounts(spark, d).select(*columns).collect()]
    assert len(found) == len(set(found)) and set(found) <= want
    assert {w for w in want if w[5] == 1} <= set(found) and len(found) >= 0.98 * len(want)


def test_similar_sets_of_equal_and_near_sets(spark, scratch):
    """Made-up users: one set held by many, and sets that differ from it by one movie."""
    base = list(range(0, 200, 2))
    rows = [(u, base) for u in range(30)] + [(100 + i, sorted(base[:i] + base[i + 1 :])) for i in range(40)] + [(999, list(range(1, 200, 2)))]
    spark.createDataFrame(rows, "user_id bigint, movies array<bigint>").write.parquet(f"{scratch}/sets")
    found = similar_sets(spark.read.parquet(f"{scratch}/sets")).collect()
    assert all(r.user_a < r.user_b and r.similarity >= 0.97 for r in found) and len(found) >= 0.99 * 70 * 69 / 2
    assert {r.n_common for r in found} == {98, 99, 100}


def test_pairs_over_several_tiles(spark, monkeypatch):
    rated = spark.range(4000).selectExpr("id % 50 as user_id", "(id % 50 % 3) * 20 + id % 61 % 23 as movie_id").distinct().persist()
    whole = sorted(map(tuple, rated_together(rated).collect()))
    monkeypatch.setattr(together, "TILE", 7)
    assert sorted(map(tuple, rated_together(rated).collect())) == whole and whole


def _in_files(df, path, order, n):
    """``df`` as ``n`` files whose names and times follow ``order``."""
    import time

    rows = df.orderBy(*order).collect()
    for i in range(n):
        part = rows[i * len(rows) // n : (i + 1) * len(rows) // n]
        df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(path)
        time.sleep(1.1)  # file times tell the stream which came first


def test_doubles_are_found_across_batches(spark, scratch):
    """Made-up posts: the same content again after 1, 9, 11 and 3 minutes, and other content between."""
    start, minutes = datetime(2024, 1, 1), [0, 1, 10, 21, 24]
    rows = [(10 - i, None, start + timedelta(minutes=m), ["t", "1", "5"]) for i, m in enumerate(minutes)] + [(50 + m, 7, start + timedelta(minutes=m), []) for m in (0, 10, 21)]
    _in_files(spark.createDataFrame(rows, jobs.POST_COLS), f"{scratch}/rating_forms.parquet", ["posted_at", "post_id"], 4)
    got = jobs.stream_unique_form_posts(spark, scratch, files_per_batch=1)
    assert sorted(r.post_id for r in got.collect()) == [7, 10, 50, 71]


def test_days_are_corrected_across_batches(spark, scratch):
    ratings = spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet")
    ratings.repartition(3, "rating").write.parquet(f"{scratch}/ratings.parquet")
    once = sorted(map(tuple, jobs.stream_daily_movie_ratings(spark, data_dir("sf0.001")).collect()))
    assert sorted(map(tuple, jobs.stream_daily_movie_ratings(spark, scratch, files_per_batch=1).collect())) == once


def test_a_users_ratings_are_spread_over_tasks(spark):
    at = datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, 1, 5, at)], "request_id long, user_id long, movie_id long, requested_at timestamp")
    ratings = spark.createDataFrame([(1, m, at + timedelta(days=1)) for m in (5, 6, 6)], "user_id long, movie_id long, given_at timestamp")
    found = follow_ups(requests, ratings)
    assert "REPARTITION_BY_COL" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.select("n_movies", "first_given_at", "asked_at").collect()] == [(2, at + timedelta(days=1), at + timedelta(days=1))]
