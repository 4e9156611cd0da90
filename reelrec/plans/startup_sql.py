"""SQL (DuckDB dialect) stating exactly what the fit-free start-up jobs return."""

# Every rating with the reason it cannot be trained on, if any.
TRAINING_RATINGS_QUARANTINE_SQL = """
WITH r AS (
  SELECT user_id, movie_id, rating,
    CASE WHEN user_id IS NULL OR user_id NOT BETWEEN 0 AND 2147483647 THEN 'user_id'
         WHEN movie_id IS NULL OR movie_id NOT BETWEEN 0 AND 2147483647 THEN 'movie_id'
         WHEN rating IS NULL OR isnan(rating) OR isinf(rating) THEN 'rating'
    END AS reason
  FROM ratings
)
SELECT user_id, movie_id, rating, reason IS NULL AS is_trainable, reason FROM r
"""
