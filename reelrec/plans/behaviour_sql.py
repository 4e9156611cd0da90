"""SQL (DuckDB dialect) stating exactly what the jobs on people's behaviour return."""

from reelrec.plans.analysis_sql import CURRENT_RATINGS_SQL
from reelrec.plans.serving_sql import VALIDATE_API_REQUESTS_SQL

_GIVEN_AT = "CASE WHEN rated_at IS NULL OR rated_at > loaded_at THEN loaded_at ELSE rated_at END"
_TRAINABLE = """user_id BETWEEN 0 AND 2147483647 AND movie_id BETWEEN 0 AND 2147483647
    AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)"""

# Ratings, users and mean by genre and year; null stands for all of them.
GENRE_YEAR_REPORT_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}), m AS (
  SELECT DISTINCT movie_id, list_distinct(list_filter(list_transform(string_split(genres, '|'), lambda g: trim(g, ' ' || chr(9))), lambda g: g <> '')) AS parts FROM movies
), r AS (
  SELECT c.user_id, c.rating, CAST(year(c.given_at) AS INTEGER) AS year, CASE WHEN len(m.parts) > 0 THEN m.parts ELSE ['(unknown)'] END AS parts
  FROM c JOIN m USING (movie_id)
), g AS (SELECT user_id, rating, year, unnest(parts) AS genre FROM r)
SELECT genre, year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating FROM g GROUP BY GROUPING SETS ((genre, year), (genre))
UNION ALL
SELECT NULL, year, count(*), count(DISTINCT user_id), avg(rating) FROM r GROUP BY GROUPING SETS ((year), ())
"""

# What the user of each valid top or predict request rated within 168 hours after it.
REQUEST_FOLLOW_UPS_SQL = f"""
WITH v AS ({VALIDATE_API_REQUESTS_SQL}), q AS (
  SELECT v.*, a.requested_at FROM v JOIN api_requests a USING (request_id) WHERE v.is_valid AND v.kind IN ('top', 'predict')
), g AS (SELECT user_id, movie_id, {_GIVEN_AT} AS given_at FROM ratings WHERE movie_id IS NOT NULL)
SELECT q.request_id, q.kind, q.user_id, count(DISTINCT g.movie_id) AS n_movies, min(g.given_at) AT TIME ZONE 'UTC' AS first_given_at,
  CASE WHEN q.kind = 'predict' THEN coalesce(bool_or(g.movie_id = q.movie_id), false) END AS rated_asked_movie
FROM q LEFT JOIN g ON g.user_id = q.user_id AND g.given_at > q.requested_at AND g.given_at <= q.requested_at + INTERVAL 168 HOUR
GROUP BY q.request_id, q.kind, q.user_id
"""

# Pairs of listed movies that at least 1% of all raters share, more than by chance.
MOVIES_RATED_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)),
n AS (SELECT count(DISTINCT user_id) AS users FROM r), c AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
f AS (SELECT r.* FROM r JOIN c USING (movie_id), n WHERE c.n * 100 >= n.users),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_both FROM f a JOIN f b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT movie_a, movie_b, n_both, a.n AS n_a, b.n AS n_b, n_both * CAST(users AS DOUBLE) / (a.n * b.n) AS lift
FROM p JOIN c a ON a.movie_id = movie_a JOIN c b ON b.movie_id = movie_b, n
WHERE n_both * 100 >= users AND n_both * CAST(users AS DOUBLE) / (a.n * b.n) > 1
"""

# Each user's ratings against the mean of all earlier ones that others gave the same movie.
FIND_CONTRARY_RATERS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM ratings WHERE {_TRAINABLE}),
r AS (SELECT user_id, movie_id, rating, {_GIVEN_AT} AS given_at FROM d),
s AS (SELECT *,
    sum(rating) OVER a AS total, count(*) OVER a AS n, sum(rating) OVER o AS own_total, count(*) OVER o AS own_n
  FROM r WINDOW a AS (PARTITION BY movie_id ORDER BY given_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    o AS (PARTITION BY movie_id, user_id ORDER BY given_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
c AS (SELECT user_id, rating, (total - coalesce(own_total, 0)) / (n - own_n) AS earlier FROM s WHERE n > own_n)
SELECT user_id, count(*) AS n_compared, avg(rating) AS mean_rating, avg(earlier) AS mean_earlier, avg(abs(rating - earlier)) AS mean_gap FROM c GROUP BY user_id
"""

# Users with at least five movies whose sets have a Jaccard similarity of 0.8 or more, over the rows of the appended ratings ``appended``.
TWIN_ACCOUNTS_OF_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, movie_id FROM appended WHERE {_TRAINABLE}),
u AS (SELECT user_id, count(*) AS n FROM r GROUP BY user_id HAVING count(*) >= 5), f AS (SELECT * FROM r JOIN u USING (user_id)),
p AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common, a.n AS n_a, b.n AS n_b
  FROM f a JOIN f b ON a.movie_id = b.movie_id AND a.user_id < b.user_id AND a.n >= 0.8 * b.n AND b.n >= 0.8 * a.n GROUP BY ALL)
SELECT *, n_common / (n_a + n_b - n_common) AS similarity FROM p WHERE n_common >= 0.8 * (n_a + n_b - n_common)
"""

# Form posts without those that repeat the same user's same fields within ten minutes.
UNIQUE_FORM_POSTS_SQL = """
SELECT post_id, user_id, posted_at AT TIME ZONE 'UTC' AS posted_at, fields FROM (
  SELECT *, lag(posted_at) OVER (PARTITION BY user_id, fields ORDER BY posted_at, post_id) AS last_at FROM rating_forms)
WHERE last_at IS NULL OR last_at + INTERVAL 10 MINUTE < posted_at
"""

# Ratings of each movie by the day they were given, copies counted once.
DAILY_MOVIE_RATINGS_SQL = f"""
WITH r AS (SELECT *, {_GIVEN_AT} AS given_at FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM ratings WHERE movie_id IS NOT NULL))
SELECT movie_id, CAST(given_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_ratings, count(*) FILTER (WHERE loaded_at - given_at > INTERVAL 7 DAY) AS n_late
FROM r GROUP BY ALL
"""
