"""SQL (DuckDB dialect) stating exactly what parsing submissions, assigning users and appending return."""

from reelrec.plans.catalogue_sql import DISTINCT_CATALOGUE_CTE

_BLANKS = "' ' || chr(9)"


def _digits_id(text: str) -> str:
    """ASCII digits up to 2^31-1 as BIGINT, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]+') AND TRY_CAST({text} AS DECIMAL(38,0)) <= 2147483647 "
        f"THEN CAST(CAST({text} AS DECIMAL(38,0)) AS BIGINT) END"
    )


def _decimal(text: str) -> str:
    """A finite number written as optional sign, digits and optional fraction, as DOUBLE, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"AND NOT isinf(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
    )


# Every non-blank upload line, classified.
UPLOAD_LINES_CTE = f"""
upload_bodies AS (
  SELECT upload_id, user_id, string_split(regexp_replace(body, '^' || chr(65279), ''), chr(10)) AS parts
  FROM rating_uploads
), upload_raw AS (
  SELECT upload_id, user_id, unnest(generate_series(1, len(parts))) AS line_no, unnest(parts) AS line
  FROM upload_bodies
), upload_text AS (
  SELECT upload_id, user_id, CAST(line_no AS INTEGER) AS line_no,
         regexp_replace(line, chr(13) || '$', '') AS raw
  FROM upload_raw
), upload_fields AS (
  SELECT *, string_split(raw, ',') AS f FROM upload_text WHERE NOT regexp_full_match(raw, '[ \t]*')
), upload_lines AS (
  SELECT upload_id, user_id, line_no, raw, len(f) AS n_fields,
         CASE WHEN len(f) = 2 THEN {_digits_id(f"trim(f[1], {_BLANKS})")} END AS movie_id,
         CASE WHEN len(f) = 2 THEN {_decimal(f"trim(f[2], {_BLANKS})")} END AS rating
  FROM upload_fields
)
"""

# Accepted upload lines.
PARSE_UPLOAD_FILES_SQL = f"""
WITH {UPLOAD_LINES_CTE}
SELECT upload_id, line_no, user_id, CAST(movie_id AS INTEGER) AS movie_id, rating
FROM upload_lines WHERE movie_id IS NOT NULL AND rating IS NOT NULL
"""

# Every complete form triple with a non-blank title, classified.
FORM_TRIPLES_CTE = f"""
form_idx AS (
  SELECT post_id, user_id, fields, unnest(generate_series(0, len(fields) // 3 - 1)) AS triple_no
  FROM rating_forms WHERE len(fields) >= 3
), form_triples AS (
  SELECT post_id, CAST(triple_no AS INTEGER) AS triple_no, user_id,
         fields[3 * triple_no + 1] AS title,
         {_digits_id(f"trim(fields[3 * triple_no + 2], {_BLANKS})")} AS movie_id,
         {_decimal(f"trim(fields[3 * triple_no + 3], {_BLANKS})")} AS rating
  FROM form_idx
  WHERE fields[3 * triple_no + 1] IS NOT NULL AND NOT regexp_full_match(fields[3 * triple_no + 1], '[ \t]*')
)
"""

# Accepted form triples.
PARSE_FORM_POSTS_SQL = f"""
WITH {FORM_TRIPLES_CTE}
SELECT post_id, triple_no, user_id, CAST(movie_id AS INTEGER) AS movie_id, rating
FROM form_triples WHERE movie_id IS NOT NULL AND rating IS NOT NULL
"""


def _json_id(e: str) -> str:
    return (
        f"CASE WHEN json_type({e}) IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string({e}, '$') AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string({e}, '$') AS BIGINT) "
        f"WHEN json_type({e}) = 'VARCHAR' THEN {_digits_id(f'json_extract_string({e}, {chr(39)}${chr(39)})')} END"
    )


def _json_rating(e: str) -> str:
    return (
        f"CASE WHEN json_type({e}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"AND NOT isinf(CAST(json_extract_string({e}, '$') AS DOUBLE)) "
        f"AND NOT isnan(CAST(json_extract_string({e}, '$') AS DOUBLE)) "
        f"THEN CAST(json_extract_string({e}, '$') AS DOUBLE) "
        f"WHEN json_type({e}) = 'VARCHAR' THEN {_decimal(f'json_extract_string({e}, {chr(39)}${chr(39)})')} END"
    )


# JSON posts: whole-post validity, then one classified row per element of valid posts.
JSON_PAIRS_CTE = f"""
json_checked AS (
  SELECT post_id, user_id, payload,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
      THEN list_bool_and(list_transform(json_extract(payload, '$[*]'), lambda x: json_type(x) = 'ARRAY'))
      ELSE false END AS post_ok
  FROM rating_json_posts
), json_elems AS (
  SELECT post_id, user_id, json_extract(payload, '$[*]') AS elems FROM json_checked WHERE coalesce(post_ok, true)
), json_raw AS (
  SELECT post_id, user_id, unnest(generate_series(0, len(elems) - 1)) AS pair_no, unnest(elems) AS elem
  FROM json_elems WHERE len(elems) > 0
), json_pairs AS (
  SELECT post_id, CAST(pair_no AS INTEGER) AS pair_no, user_id, json_array_length(elem) AS n_values,
    CASE WHEN json_array_length(elem) = 2 THEN {_json_id("json_extract(elem, '$[0]')")} END AS movie_id,
    CASE WHEN json_array_length(elem) = 2 THEN {_json_rating("json_extract(elem, '$[1]')")} END AS rating
  FROM json_raw
)
"""

# Accepted JSON pairs.
PARSE_JSON_POSTS_SQL = f"""
WITH {JSON_PAIRS_CTE}
SELECT post_id, pair_no, user_id, CAST(movie_id AS INTEGER) AS movie_id, rating
FROM json_pairs WHERE movie_id IS NOT NULL AND rating IS NOT NULL
"""

START_MAX_CTE = """
start_max AS (
  SELECT CAST(coalesce(max(user_id) FILTER (WHERE user_id BETWEEN 0 AND 2147483647), 0) AS BIGINT) AS m0
  FROM ratings
)
"""

# Form posts in arrival order, resolved by the sequential rule itself (a recursive walk).
ASSIGNMENTS_CTE = f"""
{START_MAX_CTE}, ordered_posts AS (
  SELECT row_number() OVER (ORDER BY posted_at, post_id) AS i, post_id, user_id FROM rating_forms
), walk(i, post_id, requested_id, user_id, is_new, m) AS (
  SELECT CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), m0
  FROM start_max
  UNION ALL
  SELECT o.i, o.post_id, o.user_id,
         CASE WHEN o.user_id IS NULL THEN w.m + 1 ELSE o.user_id END,
         o.user_id IS NULL OR o.user_id > w.m,
         CASE WHEN o.user_id IS NULL THEN w.m + 1 WHEN o.user_id > w.m THEN o.user_id ELSE w.m END
  FROM walk w JOIN ordered_posts o ON o.i = w.i + 1
), assignments AS (
  SELECT post_id, requested_id, user_id, is_new FROM walk WHERE i > 0
)
"""

# User id of every form post.
ASSIGN_USER_IDS_SQL = f"WITH RECURSIVE {ASSIGNMENTS_CTE} SELECT * FROM assignments"

# Users named by submissions: known (id at most the highest) and holding ratings.
FLAG_KNOWN_USERS_SQL = f"""
WITH {START_MAX_CTE}, named AS (
  SELECT user_id FROM rating_uploads UNION SELECT user_id FROM rating_forms UNION SELECT user_id FROM rating_json_posts
)
SELECT n.user_id, n.user_id <= (SELECT m0 FROM start_max) AS is_known,
       n.user_id IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL) AS has_ratings
FROM named n WHERE n.user_id IS NOT NULL
"""

APPENDED_CTE = f"""
{UPLOAD_LINES_CTE}, {FORM_TRIPLES_CTE}, {JSON_PAIRS_CTE}, {ASSIGNMENTS_CTE}, appended AS (
  SELECT user_id, movie_id, rating, 'ratings' AS source FROM ratings
  UNION ALL
  SELECT user_id, movie_id, rating, 'upload' FROM upload_lines WHERE movie_id IS NOT NULL AND rating IS NOT NULL
  UNION ALL
  SELECT a.user_id, t.movie_id, t.rating, 'form' FROM form_triples t JOIN assignments a ON t.post_id = a.post_id
  WHERE t.movie_id IS NOT NULL AND t.rating IS NOT NULL
  UNION ALL
  SELECT user_id, movie_id, rating, 'json' FROM json_pairs WHERE movie_id IS NOT NULL AND rating IS NOT NULL
)
"""

# Stored ratings plus every accepted submission.
APPEND_NEW_RATINGS_SQL = f"WITH RECURSIVE {APPENDED_CTE} SELECT * FROM appended"

# The 200 most-rated listed movies after the submissions, with the count before them.
POPULAR_POOL_AFTER_SUBMISSIONS_SQL = f"""
WITH RECURSIVE {APPENDED_CTE}, {DISTINCT_CATALOGUE_CTE}, counts AS (
  SELECT a.movie_id, c.title, count(*) AS n_ratings, count(*) FILTER (WHERE a.source = 'ratings') AS n_before
  FROM appended a JOIN catalogue c ON a.movie_id = c.movie_id
  GROUP BY a.movie_id, c.title
)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, n_before
FROM counts QUALIFY rank <= 200
"""

# Per form post: user, new-user flag, accepted and rejected triples.
SUBMIT_FORM_POSTS_SQL = f"""
WITH RECURSIVE {FORM_TRIPLES_CTE}, {ASSIGNMENTS_CTE}, counts AS (
  SELECT post_id,
         count(*) FILTER (WHERE movie_id IS NOT NULL AND rating IS NOT NULL) AS n_added,
         count(*) FILTER (WHERE movie_id IS NULL OR rating IS NULL) AS n_rejected
  FROM form_triples GROUP BY post_id
)
SELECT a.post_id, a.user_id, a.is_new,
       CAST(coalesce(c.n_added, 0) AS INTEGER) AS n_added, CAST(coalesce(c.n_rejected, 0) AS INTEGER) AS n_rejected
FROM assignments a LEFT JOIN counts c ON a.post_id = c.post_id
"""

# Per upload: accepted and rejected lines.
UPLOAD_COUNTS_SQL = f"""
WITH {UPLOAD_LINES_CTE}, counts AS (
  SELECT upload_id,
         count(*) FILTER (WHERE movie_id IS NOT NULL AND rating IS NOT NULL) AS n_added,
         count(*) FILTER (WHERE movie_id IS NULL OR rating IS NULL) AS n_rejected
  FROM upload_lines GROUP BY upload_id
)
SELECT u.upload_id, u.user_id,
       CAST(coalesce(c.n_added, 0) AS INTEGER) AS n_added, CAST(coalesce(c.n_rejected, 0) AS INTEGER) AS n_rejected
FROM rating_uploads u LEFT JOIN counts c ON u.upload_id = c.upload_id
"""

# Per JSON post: new-id flag against the running highest id, whole-post rejection, pair counts.
JSON_POST_COUNTS_SQL = f"""
WITH {START_MAX_CTE}, {JSON_PAIRS_CTE}, counts AS (
  SELECT post_id,
         count(*) FILTER (WHERE movie_id IS NOT NULL AND rating IS NOT NULL) AS n_added,
         count(*) FILTER (WHERE movie_id IS NULL OR rating IS NULL) AS n_rejected
  FROM json_pairs GROUP BY post_id
), flagged AS (
  SELECT post_id, user_id,
         max(user_id) OVER (ORDER BY posted_at, post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM rating_json_posts
)
SELECT f.post_id, f.user_id,
       coalesce(f.user_id > greatest((SELECT m0 FROM start_max), coalesce(f.before, (SELECT m0 FROM start_max))), false) AS is_new,
       NOT coalesce(j.post_ok, true) AS post_rejected,
       CAST(coalesce(c.n_added, 0) AS INTEGER) AS n_added, CAST(coalesce(c.n_rejected, 0) AS INTEGER) AS n_rejected
FROM flagged f JOIN json_checked j ON f.post_id = j.post_id LEFT JOIN counts c ON f.post_id = c.post_id
"""

# Rejected submissions per source and reason; the first failing check names the reason.
REJECTED_SUBMISSIONS_REPORT_SQL = f"""
WITH {UPLOAD_LINES_CTE}, {FORM_TRIPLES_CTE}, {JSON_PAIRS_CTE}, rejects AS (
  SELECT 'upload' AS source,
         CASE WHEN n_fields <> 2 THEN 'field_count' WHEN movie_id IS NULL THEN 'movie_id' ELSE 'rating' END AS reason
  FROM upload_lines WHERE movie_id IS NULL OR rating IS NULL
  UNION ALL
  SELECT 'form', CASE WHEN movie_id IS NULL THEN 'movie_id' ELSE 'rating' END
  FROM form_triples WHERE movie_id IS NULL OR rating IS NULL
  UNION ALL
  SELECT 'json', 'payload' FROM json_checked WHERE NOT coalesce(post_ok, true)
  UNION ALL
  SELECT 'json', CASE WHEN n_values <> 2 THEN 'pair_shape' WHEN movie_id IS NULL THEN 'movie_id' ELSE 'rating' END
  FROM json_pairs WHERE movie_id IS NULL OR rating IS NULL
)
SELECT source, reason, count(*) AS n_rejected FROM rejects GROUP BY source, reason
"""
