"""Parsing submitted ratings: uploaded files, web forms and JSON posts.

Each parser classifies every candidate (a line, a triple, a pair or a whole
post) as ``accepted`` or ``rejected`` and keeps the raw text of rejects, so a
job can store accepted ratings and set rejects aside from one pass.  All
parsing is built-in Column expressions (split, regex, variant JSON), so it
runs inside whole-stage code generation and each submission is parsed on
its own, in any batch or order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrec.functions.refs import INT32_MAX, decimal_text_value, digits_id_value, is_blank, strip_blanks

ACCEPTED = "accepted"
REJECTED = "rejected"


def _status(ok: Column) -> Column:
    return F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def parse_upload_lines(uploads: DataFrame) -> DataFrame:
    """One row per non-blank line of every upload body.

    Bodies are split at line feeds (``line_no`` from 1, empty lines counted);
    a carriage return ending a line and a byte-order mark opening the body
    are dropped; lines that are empty after trimming spaces and tabs are
    skipped.  A line is accepted when it has exactly two comma-separated
    fields: ASCII digits up to 2^31-1, and a finite decimal number, each
    possibly surrounded by blanks.  Ratings are kept as written.

    Returns ``upload_id, user_id, line_no, raw, status, reason, movie_id, rating``;
    ``reason`` ('field_count', 'movie_id' or 'rating') says why a line was rejected.
    """
    body = F.regexp_replace(F.col("body"), "^﻿", "")
    lines = uploads.select(
        "upload_id", "user_id", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    )
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    fields = F.split(text, ",", -1)
    movie = digits_id_value(strip_blanks(F.get(fields, 0)))
    rating = decimal_text_value(strip_blanks(F.get(fields, 1)))
    ok = (F.size(fields) == 2) & movie.isNotNull() & rating.isNotNull()
    reason = (
        F.when(F.size(fields) != 2, F.lit("field_count"))
        .when(movie.isNull(), F.lit("movie_id"))
        .when(rating.isNull(), F.lit("rating"))
    )
    return (
        lines.where(~is_blank(text))
        .select(
            "upload_id",
            "user_id",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            text.alias("raw"),
            _status(ok).alias("status"),
            reason.alias("reason"),
            F.when(ok, movie).cast("int").alias("movie_id"),
            F.when(ok, rating).alias("rating"),
        )
    )


def parse_form_triples(forms: DataFrame) -> DataFrame:
    """One row per complete (title, movie, rating) triple with a non-blank title.

    Fields are read in threes from position 0 (``triple_no`` from 0); an
    unfinished last triple and triples with a blank title are skipped.  A
    triple is accepted when, after trimming blanks, the movie is ASCII digits
    up to 2^31-1 and the rating a finite decimal number.

    Returns ``post_id, triple_no, user_id, title, movie_raw, rating_raw, status, reason,
    movie_id, rating``; ``reason`` ('movie_id' or 'rating') says why a triple was rejected.
    """
    n = F.size("fields")
    triples = forms.select(
        "post_id", "user_id", "fields", F.posexplode("fields").alias("pos", "title")
    ).where((F.col("pos") % 3 == 0) & (F.col("pos") + 2 < n))
    movie_raw = F.get(F.col("fields"), F.col("pos") + 1)
    rating_raw = F.get(F.col("fields"), F.col("pos") + 2)
    movie = digits_id_value(strip_blanks(F.col("movie_raw")))
    rating = decimal_text_value(strip_blanks(F.col("rating_raw")))
    ok = movie.isNotNull() & rating.isNotNull()
    reason = F.when(movie.isNull(), F.lit("movie_id")).when(rating.isNull(), F.lit("rating"))
    return (
        triples.where(~is_blank(F.col("title")))
        .select(
            "post_id",
            (F.col("pos") / 3).cast("int").alias("triple_no"),
            "user_id",
            "title",
            movie_raw.alias("movie_raw"),
            rating_raw.alias("rating_raw"),
        )
        .select(
            "*",
            _status(ok).alias("status"),
            reason.alias("reason"),
            F.when(ok, movie).cast("int").alias("movie_id"),
            F.when(ok, rating).alias("rating"),
        )
    )


_NUMBER_TYPE = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _json_id(v: Column, written: Column) -> Column:
    """A JSON integer or a string of ASCII digits within the 32-bit range, as BIGINT; else null.

    ``written`` is the value's text: a variant keeps no trailing zeros, so it
    cannot tell ``12.0``, which is no integer, from ``12``.
    """
    kind = F.schema_of_variant(v)
    whole = F.regexp_like(kind, F.lit(_NUMBER_TYPE)) & F.regexp_like(written, F.lit("^-?[0-9]+\\z"))
    number = written.try_cast("decimal(38,0)")
    as_number = F.when(whole & number.between(-INT32_MAX - 1, INT32_MAX), number.cast("bigint"))
    as_text = F.when(kind == "STRING", digits_id_value(F.try_variant_get(v, "$", "string")))
    return F.coalesce(as_number, as_text)


def _json_rating(v: Column) -> Column:
    """A finite JSON number, or a string holding a finite decimal number, as DOUBLE; else null."""
    kind = F.schema_of_variant(v)
    number = F.try_variant_get(v, "$", "double")
    finite = ~F.isnan(number) & (F.abs(number) < F.lit(float("inf")))
    as_number = F.when(F.regexp_like(kind, F.lit(_NUMBER_TYPE)) & finite, number)
    as_text = F.when(kind == "STRING", decimal_text_value(F.try_variant_get(v, "$", "string")))
    return F.coalesce(as_number, as_text)


def parse_json_pairs(posts: DataFrame) -> DataFrame:
    """Posts and their ``[movie_id, rating]`` pairs, classified.

    A post whose payload is null, not JSON, or not an array of arrays
    (blanks around it allowed) is rejected whole: one row with a null
    ``pair_no``.  Otherwise there is one row per element (``pair_no`` from
    0); an element is accepted when it has exactly two values, a whole JSON
    number or ASCII-digit string id in the 32-bit range and a finite JSON
    number or decimal string rating.

    Returns ``post_id, pair_no, user_id, raw, status, reason, movie_id, rating``;
    ``reason`` ('payload', 'pair_shape', 'movie_id' or 'rating') says why.
    """
    # The parser ignores what follows the first value; inside an object and inside an array it cannot.
    alone = F.try_parse_json(F.concat(F.lit('{"p":'), "payload", F.lit("}"))).isNotNull() & F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))).isNotNull()
    v = F.when(alone, F.try_parse_json(F.col("payload")))
    elems = F.try_variant_get(v, "$", "array<variant>")
    all_arrays = F.forall(elems, lambda e: F.coalesce(F.schema_of_variant(e).startswith("ARRAY"), F.lit(False)))
    post_ok = F.coalesce(elems.isNotNull() & all_arrays, F.lit(False))
    checked = posts.select("post_id", "user_id", "payload", elems.alias("elems"), post_ok.alias("post_ok"))

    bad_posts = checked.where(~F.col("post_ok")).select(
        "post_id",
        F.lit(None).cast("int").alias("pair_no"),
        "user_id",
        F.col("payload").alias("raw"),
        F.lit(REJECTED).alias("status"),
        F.lit("payload").alias("reason"),
        F.lit(None).cast("int").alias("movie_id"),
        F.lit(None).cast("double").alias("rating"),
    )
    written = F.from_json("payload", "array<array<string>>")
    pairs = checked.where("post_ok").select(
        "post_id", "user_id", F.posexplode(F.arrays_zip("elems", written.alias("written"))).alias("pair_no", "both")
    ).select("post_id", "user_id", "pair_no", F.col("both.elems").alias("elem"), F.col("both.written").alias("written"))
    values = F.try_variant_get(F.col("elem"), "$", "array<variant>")
    movie = _json_id(F.get(values, 0), F.get(F.col("written"), 0))
    rating = _json_rating(F.get(values, 1))
    two = F.coalesce(F.size(values) == 2, F.lit(False))
    ok = two & movie.isNotNull() & rating.isNotNull()
    reason = (
        F.when(~two, F.lit("pair_shape"))
        .when(movie.isNull(), F.lit("movie_id"))
        .when(rating.isNull(), F.lit("rating"))
    )
    good = pairs.select(
        "post_id",
        F.col("pair_no").cast("int"),
        "user_id",
        F.to_json(F.col("elem")).alias("raw"),
        _status(ok).alias("status"),
        reason.alias("reason"),
        F.when(ok, movie).cast("int").alias("movie_id"),
        F.when(ok, rating).alias("rating"),
    )
    return good.unionByName(bad_posts)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == ACCEPTED)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == REJECTED)


def ratings_from_pairs(spark, user_id: int, pairs: list[tuple[int, float]]) -> DataFrame:
    """Ratings of one user from ``(movie_id, rating)`` pairs given in code, typed like the parsers' output."""
    rows = [(int(user_id), int(m), float(r)) for m, r in pairs]
    return spark.createDataFrame(rows, "user_id bigint, movie_id int, rating double")
