"""SQL (DuckDB dialect) stating exactly what the fit-free analysis jobs return."""

# The latest trainable rating of each user and movie, and how many trainable rows they have.
CURRENT_RATINGS_SQL = """
WITH r AS (
  SELECT user_id, movie_id, rating, loaded_at,
    CASE WHEN rated_at IS NULL OR rated_at > loaded_at THEN loaded_at ELSE rated_at END AS given_at
  FROM ratings
  WHERE user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
    AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)
), n AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows,
    row_number() OVER (PARTITION BY user_id, movie_id ORDER BY given_at DESC, loaded_at DESC, rating DESC) AS place
  FROM r
)
SELECT user_id, movie_id, rating, given_at AT TIME ZONE 'UTC' AS given_at, n_rows FROM n WHERE place = 1
"""
