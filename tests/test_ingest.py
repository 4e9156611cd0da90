"""Parsing of uploaded files, form posts and JSON posts on small built rows."""

from reelrec.sources import ingest


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upload_lines(spark):
    # Made-up upload body: byte-order mark, blanks, CRLF, an empty line and bad lines.
    body = "﻿7,2.5  \n 8,3\r\n9 ,3\n\nx,4\n10\n11,1,extra\n12,2\r\n13,inf\n14,4.\n15,+1.5"
    up = spark.createDataFrame([(1, 5, body), (2, 6, "")], "upload_id bigint, user_id bigint, body string")
    parsed = ingest.parse_upload_lines(up)
    assert _rows(ingest.accepted(parsed), "upload_id", "line_no", "movie_id", "rating") == [
        (1, 1, 7, 2.5), (1, 2, 8, 3.0), (1, 3, 9, 3.0), (1, 8, 12, 2.0), (1, 11, 15, 1.5),
    ]
    assert _rows(ingest.rejected(parsed), "line_no", "raw") == [
        (5, "x,4"), (6, "10"), (7, "11,1,extra"), (9, "13,inf"), (10, "14,4."),
    ]


def test_form_triples(spark):
    fields = ["A", "7", "4", " ", "8", "5", "C", "9", "2.5", "D", "10"]
    odd = ["T", " 12 ", "4,5", "U", "99999999999", "3", "V", "13", "NaN", "W", "14", "inf", "X", "15", " -1.5 ", "", "16", "1"]
    forms = spark.createDataFrame(
        [(1, 5, fields), (2, None, []), (3, 1, odd)], "post_id bigint, user_id bigint, fields array<string>"
    )
    parsed = ingest.parse_form_triples(forms)
    assert _rows(ingest.accepted(parsed), "post_id", "triple_no", "movie_id", "rating") == [
        (1, 0, 7, 4.0), (1, 2, 9, 2.5), (3, 4, 15, -1.5),
    ]
    assert _rows(ingest.rejected(parsed), "post_id", "triple_no") == [(3, 0), (3, 1), (3, 2), (3, 3)]


def test_json_pairs(spark):
    posts = spark.createDataFrame(
        [
            (1, 5, "[[7,4],[9,2.5]]"),
            (2, 5, "[]"),
            (3, 5, "[[7.5,4]]"),
            (4, 5, "[[7]]"),
            (5, 5, "oops"),
            (6, 5, None),
            (7, 5, ' [["12","4.0"],[12,null],[13,"1e0"],[14, 3, 1]]\n'),
            (8, 5, "[1,[2,3]]"),
            (9, 5, "[[3000000000,1]]"),
        ],
        "post_id bigint, user_id bigint, payload string",
    )
    parsed = ingest.parse_json_pairs(posts)
    assert _rows(ingest.accepted(parsed), "post_id", "pair_no", "movie_id", "rating") == [
        (1, 0, 7, 4.0), (1, 1, 9, 2.5), (7, 0, 12, 4.0),
    ]
    rejected = _rows(ingest.rejected(parsed).fillna(-1, ["pair_no"]), "post_id", "pair_no")
    assert rejected == [(3, 0), (4, 0), (5, -1), (6, -1), (7, 1), (7, 2), (7, 3), (8, -1), (9, 0)]


def test_reject_reasons(spark):
    up = spark.createDataFrame([(1, 5, "x,4\n10\n12,abc\n13,2")], "upload_id bigint, user_id bigint, body string")
    got = sorted((r.line_no, r.reason) for r in ingest.parse_upload_lines(up).collect())
    assert got == [(1, "movie_id"), (2, "field_count"), (3, "rating"), (4, None)]
    posts = spark.createDataFrame(
        [(1, 5, "oops"), (2, 5, '[[7], ["x", 1], [8, "y"], [9, 1]]')], "post_id bigint, user_id bigint, payload string"
    )
    got = sorted((r.post_id, r.pair_no if r.pair_no is not None else -1, r.reason) for r in ingest.parse_json_pairs(posts).collect())
    assert got == [(1, -1, "payload"), (2, 0, "pair_shape"), (2, 1, "movie_id"), (2, 2, "rating"), (2, 3, None)]
