"""Comparing rows with what happened before or after them, in time order.

Running totals are taken within a month of one key and start from the totals of
its earlier months, so a user or movie with a large share of all rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH = 30 * 24 * 3600 * 1_000_000
WEEK = 7 * 24 * 3600 * 1_000_000


def _month(at: Column) -> Column:
    return F.floor(at / MONTH)


def earlier_means(ratings: DataFrame) -> DataFrame:
    """``user_id, rating, earlier``: each rating with the mean of what others said of its movie strictly before it.

    ``ratings`` has ``user_id, movie_id, rating, given_at``; rows that nobody else's precede are left out.
    """
    rows = ratings.select("user_id", "movie_id", "rating", F.unix_micros("given_at").alias("at")).withColumn("month", _month(F.col("at")))
    months = rows.groupBy("movie_id", "month").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
    past = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    starts = months.select("movie_id", "month", F.coalesce(F.sum("total").over(past), F.lit(0.0)).alias("total0"), F.coalesce(F.sum("n").over(past), F.lit(0)).alias("n0"))
    all_before = Window.partitionBy("movie_id", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    own_before = Window.partitionBy("user_id", "movie_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    sums = lambda w: (F.coalesce(F.sum("rating").over(w), F.lit(0.0)), F.count("rating").over(w))
    (total, n), (own_total, own_n) = sums(all_before), sums(own_before)
    counted = rows.withColumns({"total": total, "n": n}).join(starts, ["movie_id", "month"]).withColumns({"own_total": own_total, "own_n": own_n})
    others = F.col("n0") + F.col("n") - F.col("own_n")
    return counted.where(others > 0).select("user_id", "rating", ((F.col("total0") + F.col("total") - F.col("own_total")) / others).alias("earlier"))


def follow_ups(requests: DataFrame, ratings: DataFrame, within: int = WEEK) -> DataFrame:
    """``request_id, n_movies, first_given_at, asked_at``: what a request's user rated in the ``within`` microseconds after it.

    ``requests`` has ``request_id, user_id, movie_id, requested_at`` and
    ``ratings`` has ``user_id, movie_id, given_at``, all but the first movie_id not
    null.  ``asked_at`` is when the user next rated the request's own movie, if in time.

    A movie counts for a request if it is rated in time and was last rated no later
    than the request.  So each rating opens an interval of request times that it
    counts for, and a request's count is the number of intervals open at its time:
    a running sum, and no pair of request and rating is ever built.
    """
    users = requests.select("user_id").distinct()
    at = F.unix_micros("given_at").alias("at")
    # Dealt out by movie too: after a join by user, all of a user's ratings would stay in one task.
    rated = ratings.join(users, "user_id", "left_semi").select("user_id", "movie_id", at).repartition("user_id", "movie_id").distinct()
    asked = requests.select("user_id", "movie_id", F.unix_micros("requested_at").alias("at"), "request_id")

    # Every rating, when its movie was last rated before, and for a request when its movie is rated next.
    both = rated.withColumn("request_id", F.lit(None).cast("bigint")).unionByName(asked.where("movie_id is not null"))
    is_request = F.col("request_id").isNotNull()
    own = Window.partitionBy("user_id", "movie_id")
    earlier = F.max(F.when(~is_request, F.col("at"))).over(own.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(~is_request, F.col("at"))).over(own.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1))
    linked = both.withColumns({"earlier": earlier, "later": later})
    next_own = linked.where(is_request & (F.col("later") <= F.col("at") + within)).select("request_id", F.timestamp_micros("later").alias("asked_at"))

    opened = F.greatest(F.col("at") - within, F.coalesce("earlier", F.col("at") - within))
    none = F.lit(None).cast("bigint")
    changes = F.array(*(F.struct(t.alias("at"), F.lit(step).alias("step"), rating.alias("rated"), none.alias("request_id")) for t, step, rating in ((opened, 1, none), (F.col("at"), -1, F.col("at")))))
    events = linked.where(~is_request).select("user_id", F.inline(changes)).unionByName(
        asked.select("user_id", "at", F.lit(0).alias("step"), none.alias("rated"), "request_id")
    ).withColumn("month", _month(F.col("at")))

    months = events.groupBy("user_id", "month").agg(F.sum("step").alias("steps"), F.min("rated").alias("first"))
    by_month = Window.partitionBy("user_id")
    starts = months.select(
        "user_id", "month",
        F.coalesce(F.sum("steps").over(by_month.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("open0"),
        F.min("first").over(by_month.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)).alias("next0"),
    )
    inside = Window.partitionBy("user_id", "month")
    open_now = F.sum("step").over(inside.orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    coming = F.min("rated").over(inside.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1))
    counted = events.withColumns({"open": open_now, "next": coming}).where("request_id is not null").join(starts, ["user_id", "month"])
    first = F.coalesce("next", "next0")
    return counted.select(
        "request_id", (F.col("open0") + F.col("open")).alias("n_movies"), F.when(first <= F.col("at") + within, F.timestamp_micros(first)).alias("first_given_at")
    ).join(next_own, "request_id", "left")
