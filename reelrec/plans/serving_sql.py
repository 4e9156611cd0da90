"""SQL (DuckDB dialect) stating exactly what the model-free serving jobs return."""

from reelrec.plans.catalogue_sql import DISTINCT_CATALOGUE_CTE


def _ref(col: str) -> str:
    """A reference that is ASCII digits only and at most 2^31-1, as BIGINT, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]+') "
        f"AND TRY_CAST({col} AS DECIMAL(38,0)) <= 2147483647 "
        f"THEN CAST(CAST({col} AS DECIMAL(38,0)) AS BIGINT) END"
    )


# Validity and parsed references of every read request.
VALIDATE_API_REQUESTS_SQL = f"""
WITH p AS (
  SELECT request_id, kind, {_ref('user_ref')} AS u, {_ref('movie_ref')} AS m, {_ref('k_ref')} AS k
  FROM api_requests
), v AS (
  SELECT *, coalesce(
      kind IN ('top', 'predict', 'movie', 'random_movie', 'user_ratings')
      AND (kind NOT IN ('top', 'predict', 'user_ratings') OR u IS NOT NULL)
      AND (kind NOT IN ('predict', 'movie') OR m IS NOT NULL)
      AND (kind <> 'top' OR coalesce(k >= 1, false)), false) AS is_valid
  FROM p
)
SELECT request_id, kind, is_valid,
  CASE WHEN is_valid AND kind IN ('top', 'predict', 'user_ratings') THEN u END AS user_id,
  CASE WHEN is_valid AND kind IN ('predict', 'movie') THEN m END AS movie_id,
  CAST(CASE WHEN is_valid AND kind = 'top' THEN k END AS INTEGER) AS k
FROM v
"""

# Catalogue entries of valid movie lookups.
SERVE_MOVIE_LOOKUPS_SQL = f"""
WITH {DISTINCT_CATALOGUE_CTE}, v AS ({VALIDATE_API_REQUESTS_SQL})
SELECT v.request_id, c.movie_id, c.title, c.genres
FROM v JOIN catalogue c ON v.movie_id = c.movie_id
WHERE v.is_valid AND v.kind = 'movie'
"""

# Stored ratings of every user named by a valid history request.
SERVE_USER_RATING_HISTORY_SQL = f"""
WITH v AS ({VALIDATE_API_REQUESTS_SQL})
SELECT r.user_id, r.movie_id, r.rating
FROM ratings r
WHERE r.user_id IN (SELECT user_id FROM v WHERE is_valid AND kind = 'user_ratings')
"""
