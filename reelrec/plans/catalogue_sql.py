"""SQL (DuckDB dialect) stating exactly what the catalogue jobs return.

Each constant runs over the stored tables registered as views under their
names and is compared with the Spark job in the test suite.
"""

# Catalogue with 32-bit ids; other values become null.
LOAD_MOVIES_SQL = """
SELECT CASE WHEN movie_id BETWEEN -2147483648 AND 2147483647 THEN CAST(movie_id AS INTEGER) END AS movie_id,
       title, genres
FROM movies
"""

# Ratings with 32-bit ids and the event and load times dropped.
LOAD_RATINGS_SQL = """
SELECT CASE WHEN user_id BETWEEN -2147483648 AND 2147483647 THEN CAST(user_id AS INTEGER) END AS user_id,
       CASE WHEN movie_id BETWEEN -2147483648 AND 2147483647 THEN CAST(movie_id AS INTEGER) END AS movie_id,
       rating
FROM ratings
"""

# Catalogue rows and distinct ids.
COUNT_MOVIES_SQL = "SELECT count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies FROM movies"

# Users with at least one rating row.
DISTINCT_RATERS_SQL = "SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL"

# Highest issuable user id.
MAX_USER_ID_SQL = """
SELECT CAST(coalesce(max(user_id) FILTER (WHERE user_id BETWEEN 0 AND 2147483647), 0) AS BIGINT) AS max_user_id
FROM ratings
"""

# One row per catalogue id (copies are identical).
DISTINCT_CATALOGUE_CTE = """
catalogue AS (
  SELECT movie_id, any_value(title) AS title, any_value(genres) AS genres FROM movies GROUP BY movie_id
)
"""

# Rating rows per listed movie.
MOVIE_RATING_COUNTS_SQL = f"""
WITH {DISTINCT_CATALOGUE_CTE}
SELECT r.movie_id, c.title, count(*) AS n_ratings
FROM ratings r JOIN catalogue c ON r.movie_id = c.movie_id
GROUP BY r.movie_id, c.title
"""

# The 200 listed movies with most rating rows, ties by id.
MOST_RATED_MOVIES_SQL = f"""
WITH counts AS ({MOVIE_RATING_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, title, n_ratings
FROM counts
QUALIFY rank <= 200
"""

# Ratings of listed movies with title and genres.
RATINGS_WITH_MOVIES_SQL = f"""
WITH {DISTINCT_CATALOGUE_CTE}
SELECT r.user_id, r.movie_id, r.rating, c.title, c.genres
FROM ratings r JOIN catalogue c ON r.movie_id = c.movie_id
"""

# Rating rows per user, and how many of them can be trained on.
USER_RATING_COUNTS_SQL = """
SELECT user_id, count(*) AS n_ratings,
       count(*) FILTER (WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
                          AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)) AS n_trainable
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""
