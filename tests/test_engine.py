"""The immutable engine state: answering, appending ratings and refitting."""

from pyspark.sql import functions as F

from reelrec.plans.engine import add_ratings_and_retrain, start_state
from tests.conftest import data_dir


def test_new_user_rates_then_gets_recommendations(spark, scratch):
    state = start_state(spark, data_dir("sf0.001"))
    new_user = state.max_user_id + 1
    users = spark.createDataFrame([(new_user,)], "user_id bigint")
    assert state.recommend(users, 5).count() == 0
    assert state.flag_known(users).first().is_known is False
    movies = [r.movie_id for r in state.movies.select("movie_id").distinct().orderBy("movie_id").limit(12).collect()]
    # Made-up ratings of a new user.
    new = spark.createDataFrame([(new_user, m, float(1 + m % 5)) for m in movies], "user_id bigint, movie_id bigint, rating double")
    after = add_ratings_and_retrain(state, new)
    assert after.generation == 1 and after.max_user_id == new_user
    assert after.ratings.count() == state.ratings.count() + len(movies)
    assert after.ratings_for_users(users).count() == len(movies)
    assert after.rmse is not None
    recs = after.recommend(users, 5).collect()
    assert 0 < len(recs) <= 5 and [r.rank for r in recs] == list(range(1, len(recs) + 1))
    pairs = spark.createDataFrame([(new_user, movies[0]), (987654321, movies[0])], "user_id bigint, movie_id bigint")
    answers = {r.user_id: (r.found, r.prediction) for r in after.predict(pairs).collect()}
    assert answers[987654321] == (False, -1.0)
    assert state.ratings.count() < after.ratings.count()
    assert after.lookup_movies(spark.createDataFrame([(movies[0],)], "movie_id bigint")).count() == 1


def test_no_new_rows_keeps_the_state(spark):
    state = start_state(spark, data_dir("sf0.001"))
    empty = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double")
    assert add_ratings_and_retrain(state, empty) is state
