"""User ids: the highest id in use, known users, and arrival-order assignment."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrec.functions.buckets import bounds_below
from reelrec.functions.trainable import in_id_range, quarantine_reason


def max_user_id(ratings: DataFrame) -> DataFrame:
    """One row ``max_user_id``: the highest id within 0..2^31-1, 0 when there is none."""
    return ratings.agg(
        F.coalesce(F.max(F.when(in_id_range(F.col("user_id")), F.col("user_id"))), F.lit(0))
        .cast("bigint")
        .alias("max_user_id")
    )


def max_user_id_value(ratings: DataFrame) -> int:
    """The value of :func:`max_user_id`, as a Python int (one aggregated row)."""
    return int(max_user_id(ratings).first()[0])


def distinct_raters(ratings: DataFrame) -> DataFrame:
    """``user_id`` of every user with at least one rating row; ids of any size are kept."""
    return ratings.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, n_trainable``: rating rows per user, and how many of them can be trained on.

    One partial-then-final aggregation; a user holding a large share of all
    rows costs one partial row per task.
    """
    trainable = quarantine_reason(F.col("user_id"), F.col("movie_id"), F.col("rating")).isNull()
    return (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.count(F.when(trainable, 1)).alias("n_trainable"))
    )


def flag_known_users(users: DataFrame, ratings: DataFrame, max_id: int) -> DataFrame:
    """``user_id, is_known, has_ratings`` for the distinct ids in ``users``.

    ``is_known`` compares with the highest id only (an unused id below it is
    known); ``has_ratings`` tests membership in the ratings.  Ratings are
    reduced to their distinct users map-side before the join, so a user with
    a third of all rows costs one partial row per task.
    """
    distinct_users = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    raters = distinct_raters(ratings).withColumn("has_ratings", F.lit(True))
    return distinct_users.join(raters, "user_id", "left").select(
        "user_id",
        (F.col("user_id") <= F.lit(int(max_id))).alias("is_known"),
        F.coalesce(F.col("has_ratings"), F.lit(False)).alias("has_ratings"),
    )


def _ordered_buckets(posts: DataFrame, order: list[str], n_buckets: int) -> DataFrame:
    """Tag each row with the number of its bucket; buckets are ordered by ``order``, a time and a number.

    Bounds are quantiles of the time.  A time that fills more than a bucket is
    cut further at quantiles of its rows' numbers; there are fewer than
    ``2 * n_buckets`` bounds.  They are computed once and then are constants, so
    every use of the result sees the same buckets.
    """
    least, most = -(1 << 63), (1 << 63) - 1
    at, number = F.unix_micros(F.col(order[0]).cast("timestamp")), F.col(order[1])
    shares = [i / n_buckets for i in range(1, n_buckets)]
    times = Counter((posts.agg(F.percentile_approx(at, shares, 10_000)).first()[0] if shares else None) or [])
    bounds = {(t, most) for t in times}
    full = [t for t, n in times.items() if n > 1]
    if full:
        cuts = posts.where(at.isin(full)).groupBy(at.alias("at")).agg(F.percentile_approx(number, shares, 10_000).alias("numbers"))
        for t, numbers in cuts.collect():
            pieces = times[t]
            bounds |= {(t, least), *((t, numbers[i * n_buckets // pieces - 1]) for i in range(1, pieces) if numbers)}
    return posts.withColumn("__b", bounds_below(sorted(bounds), at, number))


def assign_user_ids(posts: DataFrame, start_max: int, n_buckets: int = 8) -> DataFrame:
    """Resolve or create user ids in arrival order (``posted_at``, then ``post_id``).

    Sequential rule, starting from ``m = start_max``: a null id gets ``m + 1``
    and ``m`` grows by one; an id above ``m`` is kept and becomes ``m``; any
    other id is kept.  ``is_new`` marks the first two cases.

    The loop is replaced by running aggregates.  With ``n`` the running count
    of null ids, ``m`` after a post equals
    ``n + max(start_max, running max of (id - n))``, and both running terms
    combine across ordered buckets by prefix offsets.  Rows are therefore
    put in about ``n_buckets`` buckets by arrival, the windows run per bucket
    in parallel, and a summary of at most ``2 * n_buckets`` rows supplies each bucket's starting point.  No step holds all posts in one task.

    Returns ``post_id, requested_id, user_id, is_new, m_after``.
    """
    order = ["posted_at", "post_id"]
    ranged = _ordered_buckets(posts.select("post_id", "user_id", "posted_at"), order, n_buckets)
    w = Window.partitionBy("__b").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        ranged.withColumn("__n", F.sum(F.when(F.col("user_id").isNull(), 1).otherwise(0)).over(running))
        .withColumn("__t", F.max(F.col("user_id") - F.col("__n")).over(running))
        .withColumn("__first", F.lag(F.lit(1)).over(w).isNull())
        .withColumn("__n_prev", F.lag("__n").over(w))
        .withColumn("__t_prev", F.lag("__t").over(w))
    )
    summary = local.groupBy("__b").agg(
        F.max("__n").alias("__c"), F.max(F.col("user_id") - F.col("__n")).alias("__tb")
    )
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    m0 = F.lit(int(start_max)).cast("bigint")
    summary = (
        summary.withColumn("__N0", F.coalesce(F.sum("__c").over(before), F.lit(0)).cast("bigint"))
        .withColumn("__gt", F.col("__tb") - F.col("__N0"))
        .withColumn("__G0", F.greatest(m0, F.coalesce(F.max("__gt").over(before), m0)))
        .select("__b", "__N0", "__G0")
    )
    joined = local.join(F.broadcast(summary), "__b")
    m_after = F.col("__N0") + F.col("__n") + F.greatest(F.col("__G0"), F.col("__t") - F.col("__N0"))
    m_before = F.when(F.col("__first"), F.col("__N0") + F.col("__G0")).otherwise(
        F.col("__N0") + F.col("__n_prev") + F.greatest(F.col("__G0"), F.col("__t_prev") - F.col("__N0"))
    )
    return joined.select(
        "post_id",
        F.col("user_id").alias("requested_id"),
        F.coalesce(F.col("user_id"), m_after).alias("user_id"),
        (m_after > m_before).alias("is_new"),
        m_after.alias("m_after"),
    )


def flag_ids_above_running_max(posts: DataFrame, start_max: int, n_buckets: int = 8) -> DataFrame:
    """``is_new``: the post's id is above ``start_max`` and every earlier post's id.

    Arrival order is ``posted_at``, then ``post_id``.  Computed like
    :func:`assign_user_ids`: running maxima per ordered bucket plus the
    maxima of earlier buckets.  Returns ``post_id, user_id, is_new, m_after``.
    """
    order = ["posted_at", "post_id"]
    ranged = _ordered_buckets(posts.select("post_id", "user_id", "posted_at"), order, n_buckets)
    w = Window.partitionBy("__b").orderBy(*order)
    local = ranged.withColumn(
        "__prev_max", F.max("user_id").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    summary = local.groupBy("__b").agg(F.max("user_id").alias("__bm"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    m0 = F.lit(int(start_max)).cast("bigint")
    summary = summary.withColumn(
        "__M0", F.greatest(m0, F.coalesce(F.max("__bm").over(before), m0))
    ).select("__b", "__M0")
    joined = local.join(F.broadcast(summary), "__b")
    m_before = F.greatest(F.col("__M0"), F.coalesce(F.col("__prev_max"), F.col("__M0")))
    return joined.select(
        "post_id",
        "user_id",
        F.coalesce(F.col("user_id") > m_before, F.lit(False)).alias("is_new"),
        F.greatest(m_before, F.coalesce(F.col("user_id"), m_before)).alias("m_after"),
    )
