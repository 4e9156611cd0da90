"""User-id assignment against the sequential rule it replaces."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reelrec.operators.users import _ordered_buckets, assign_user_ids, flag_ids_above_running_max


def sequential(ids, m):
    out = []
    for i in ids:
        if i is None:
            m += 1
            out.append((m, True))
        elif i > m:
            m = i
            out.append((i, True))
        else:
            out.append((i, False))
    return out, m


def _posts(spark, ids, shuffle_seed=None):
    base = datetime(2020, 1, 1)
    rows = [(n + 1, i, base + timedelta(seconds=n)) for n, i in enumerate(ids)]
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    return spark.createDataFrame(rows, "post_id bigint, user_id bigint, posted_at timestamp")


def test_example_from_ten(spark):
    got = assign_user_ids(_posts(spark, [None, 4, 20, 15, None, 21]), 10).orderBy("post_id").collect()
    assert [(r.user_id, r.is_new) for r in got] == [(11, True), (4, False), (20, True), (15, False), (21, True), (21, False)]


@pytest.mark.parametrize("seed,buckets", [(1, 1), (2, 4), (3, 8), (4, 16), (5, 200), (6, 5000)])
def test_random_matches_sequential(spark, seed, buckets):
    rnd = random.Random(seed)
    ids = [None if rnd.random() < 0.3 else rnd.randint(0, 400) for _ in range(2000)]
    want, _ = sequential(ids, 150)
    got = assign_user_ids(_posts(spark, ids, shuffle_seed=seed), 150, buckets).orderBy("post_id").collect()
    assert [(r.user_id, r.is_new) for r in got] == want


def test_running_max_flags(spark):
    rnd = random.Random(9)
    ids = [rnd.randint(0, 500) for _ in range(1500)]
    m, want = 100, []
    for i in ids:
        want.append(i > m)
        m = max(m, i)
    got = flag_ids_above_running_max(_posts(spark, ids), 100, 8).orderBy("post_id").collect()
    assert [r.is_new for r in got] == want


def test_posts_of_one_time_are_spread(spark):
    rnd = random.Random(11)
    ids = [None if rnd.random() < 0.3 else rnd.randint(0, 400) for _ in range(2400)]
    base = datetime(2020, 1, 1)
    rows = [(n, i, base + timedelta(seconds=n if n < 800 else 800 if n < 1600 else n)) for n, i in enumerate(ids)]
    rnd.shuffle(rows)
    posts = spark.createDataFrame(rows, "post_id bigint, user_id bigint, posted_at timestamp")
    sizes = [r["count"] for r in _ordered_buckets(posts, ["posted_at", "post_id"], 12).groupBy("__b").count().collect()]
    assert max(sizes) <= 2 * 2400 // 12 and len(sizes) <= 24
    want, _ = sequential(ids, 150)
    got = assign_user_ids(posts, 150, 12).orderBy("post_id").collect()
    assert [(r.user_id, r.is_new) for r in got] == want


@pytest.mark.parametrize("partitions", [8, 200, 5000])
def test_many_posts_at_any_number_of_partitions(spark, partitions):
    """400,000 made-up posts, a third of them at one time."""
    n = 400_000
    posts = spark.range(1, n + 1).select(
        F.col("id").alias("post_id"),
        F.when(F.xxhash64("id") % 3 != 0, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(200_000))).alias("user_id"),
        F.timestamp_seconds(F.when(F.col("id") > n / 3, F.col("id")).otherwise(5)).alias("posted_at"),
    )
    rows = [r.user_id for r in posts.orderBy("posted_at", "post_id").select("user_id").collect()]
    want, _ = sequential(rows, 1000)
    by_post = {r.post_id: (r.user_id, r.is_new) for r in assign_user_ids(posts, 1000, partitions).collect()}
    assert [by_post[i] for i in range(1, n + 1)] == want
