"""What people do: genres by year, follow-ups of requests, movies rated together, and accounts that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.functions.refs import strip_blanks
from reelrec.functions.times import given_at, utc_date
from reelrec.operators.catalog import distinct_catalogue
from reelrec.operators.quality import trainable
from reelrec.operators.requests import validate_requests
from reelrec.operators.timelines import earlier_means, follow_ups
from reelrec.operators.together import rated_together, similar_sets
from reelrec.plans.analysis import current_ratings
from reelrec.plans.common import inputs_dir, materialize
from reelrec.plans.submissions import appended_ratings
from reelrec.sources.tables import read_table

NO_GENRE = "(unknown)"


def genre_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``genre, year, n_ratings, n_users, mean_rating`` of current ratings, with totals per genre, per year and overall.

    Null stands for all genres or all years.  A movie counts in each of its genres
    but once in the totals over genres.
    """
    parts = F.array_distinct(F.filter(F.transform(F.split("genres", r"\|"), strip_blanks), lambda g: g != ""))
    genres = F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit(NO_GENRE)))
    movies = distinct_catalogue(read_table(spark, data_dir, "movies")).select("movie_id", genres.alias("genres"))
    rows = current_ratings(spark, data_dir).join(movies, "movie_id").select("user_id", "rating", F.year(utc_date(F.col("given_at"))).alias("year"), "genres")
    measures = [F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("mean_rating")]
    by_genre = rows.withColumn("genre", F.explode("genres")).rollup("genre", "year").agg(F.grouping_id().alias("level"), *measures)
    overall = rows.rollup("year").agg(*measures).withColumn("genre", F.lit(None).cast("string"))
    names = ["genre", "year", "n_ratings", "n_users", "mean_rating"]
    return by_genre.where("level < 3").select(*names).unionByName(overall.select(*names))


def request_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, kind, user_id, n_movies, first_given_at, rated_asked_movie``: what users rated in the week after asking."""
    asked = validate_requests(read_table(spark, data_dir, "api_requests")).where("is_valid and kind in ('top', 'predict')")
    times = read_table(spark, data_dir, "api_requests").select("request_id", "requested_at")
    requests = asked.join(times, "request_id").select("request_id", "kind", "user_id", "movie_id", "requested_at")
    ratings = read_table(spark, data_dir, "ratings").where("movie_id is not null and user_id is not null")
    found = follow_ups(requests, ratings.select("user_id", "movie_id", given_at(F.col("rated_at"), F.col("loaded_at")).alias("given_at")))
    return requests.join(found, "request_id").select(
        "request_id", "kind", "user_id", "n_movies", "first_given_at", F.when(F.col("kind") == "predict", F.col("asked_at").isNotNull()).alias("rated_asked_movie")
    )


def movies_rated_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_a, movie_b, n_both, n_a, n_b, lift``: listed movies that at least 1% of raters share, more than by chance."""
    listed = distinct_catalogue(read_table(spark, data_dir, "movies")).select("movie_id")
    path = inputs_dir(spark, "rated_movies", data_dir, ("ratings", "movies"))
    rated = read_table(spark, data_dir, "ratings").where("user_id is not null").select("user_id", "movie_id").distinct()
    return rated_together(materialize(spark, path, lambda: rated.join(listed, "movie_id", "left_semi")))


def find_contrary_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, n_compared, mean_rating, mean_earlier, mean_gap``: each user's ratings against what others had said before."""
    rows = trainable(read_table(spark, data_dir, "ratings")).select("user_id", "movie_id", "rating", "rated_at", "loaded_at").distinct()
    compared = earlier_means(rows.select("user_id", "movie_id", "rating", given_at(F.col("rated_at"), F.col("loaded_at")).alias("given_at")))
    return compared.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_compared"), F.avg("rating").alias("mean_rating"), F.avg("earlier").alias("mean_earlier"), F.avg(F.abs(F.col("rating") - F.col("earlier"))).alias("mean_gap")
    )


def find_twin_accounts(spark: SparkSession, data_dir: str, least_movies: int = 5) -> DataFrame:
    """``user_a, user_b, n_common, n_a, n_b, similarity``: accounts that rated nearly the same movies, submissions included.

    A user's movies are one array, which the catalogue bounds.
    """
    path = inputs_dir(spark, "movie_sets", data_dir, ("ratings", "rating_uploads", "rating_forms", "rating_json_posts"), least_movies)
    sets = trainable(appended_ratings(spark, data_dir)).groupBy("user_id").agg(F.sort_array(F.collect_set("movie_id")).alias("movies"))
    return similar_sets(materialize(spark, path, lambda: sets.where(F.size("movies") >= least_movies)))
