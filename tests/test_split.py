"""The hash split: complete, disjoint, near 80/20 overall and per user tenth, repeatable."""

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrec.plans.startup import split_of
from reelrec.sources.tables import read_keyed_ratings
from tests.conftest import data_dir


def test_split_shares_and_repeatability(spark):
    split = split_of(read_keyed_ratings(spark, data_dir("sf0.01")))
    n = split.count()
    share = split.where("is_train").count() / n
    assert abs(share - 0.8) <= 0.01
    tenths = (
        split.withColumn("tenth", F.ntile(10).over(Window.orderBy("user_id")))
        .groupBy("tenth")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_train").cast("double")).alias("s"))
        .collect()
    )
    for t in tenths:
        if t.n >= 10000:
            assert abs(t.s - 0.8) <= 0.03


def test_split_does_not_depend_on_partitioning(spark):
    keyed = read_keyed_ratings(spark, data_dir("sf0.01"))
    a = split_of(keyed).select("user_id", "movie_id", "rating", "is_train")
    b = split_of(keyed.repartition(13)).select("user_id", "movie_id", "rating", "is_train")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_copies_are_split_like_other_rows(spark, scratch):
    # Made-up ratings: one row copied 30,000 times among 60,000 distinct rows.
    t = datetime(2020, 1, 1)
    copies = spark.range(30000).select(
        F.lit(1).cast("bigint").alias("user_id"), F.lit(7).cast("bigint").alias("movie_id"),
        F.lit(4.0).alias("rating"), F.lit(t).alias("rated_at"), F.lit(t).alias("loaded_at"),
    )
    others = spark.range(60000).select(
        (F.col("id") % 500 + 2).alias("user_id"), (F.col("id") % 97).alias("movie_id"),
        F.lit(3.0).alias("rating"), F.lit(t).alias("rated_at"), F.lit(t).alias("loaded_at"),
    )
    copies.unionByName(others).coalesce(3).write.parquet(f"{scratch}/ratings.parquet")
    split = split_of(read_keyed_ratings(spark, scratch))
    copy_share = split.where("user_id = 1").agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert abs(copy_share - 0.8) <= 0.01
    assert abs(split.agg(F.avg(F.col("is_train").cast("double"))).first()[0] - 0.8) <= 0.01


def test_split_covers_trainable_rows_once(spark):
    keyed = read_keyed_ratings(spark, data_dir("odd"))
    split = split_of(keyed)
    trainable = keyed.where(
        F.col("user_id").between(0, 2147483647) & F.col("movie_id").between(0, 2147483647)
        & F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    assert split.count() == trainable.count()
    assert split.where("is_train").count() + split.where("not is_train").count() == split.count()
