"""Input that looks valid but is not; all of it is made up for these tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelrec import fs
from reelrec.functions.refs import digits_id_value
from reelrec.operators.model import ROWS_PER_BLOCK, AlsParams, fit_als, recommend_for_users, score_pairs
from reelrec.operators.users import assign_user_ids
from reelrec.plans.state import REPLACING, restore_engine_state
from reelrec.sources import ingest


def test_ids_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("\n12",)], "t string")
    assert [r[0] for r in rows.select(digits_id_value(F.col("t"))).collect()] == [12, None, None, None]


def test_upload_line_with_an_inner_carriage_return(spark):
    body = spark.createDataFrame([(1, 5, "7\r,4\n7,4\r\n")], "upload_id long, user_id long, body string")
    got = ingest.parse_upload_lines(body).orderBy("line_no").select("status", "movie_id").collect()
    assert [tuple(r) for r in got] == [("rejected", None), ("accepted", 7)]


@pytest.mark.parametrize(
    ("payload", "want"),
    [
        ("[[12,4]]", ["accepted"]),
        (' [["12","4.0"],[-3,5]]\n', ["accepted", "accepted"]),
        ("[[12.0,4]]", ["rejected"]),
        ("[[1e1,4]]", ["rejected"]),
        ('[["12\\n","4"]]', ["rejected"]),
        ("[[12,4]]]", ["rejected"]),
        ("[[12,4]] oops", ["rejected"]),
        ("[[12,4]],[[1,2]]", ["rejected"]),
        ("[]", []),
    ],
)
def test_json_payloads(spark, payload, want):
    posts = spark.createDataFrame([(1, 5, payload)], "post_id long, user_id long, payload string")
    assert [r.status for r in ingest.parse_json_pairs(posts).orderBy("pair_no").collect()] == want


def test_ids_outside_32_bits_have_no_factors(spark):
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(1, 8) for m in range(1, 8)]
    model = fit_als(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), AlsParams(rank=2, max_iter=2))
    asked = spark.createDataFrame([(3_000_000_000, 1), (1, 1)], "user_id long, movie_id long")
    assert {r.user_id for r in recommend_for_users(model, asked, 2).collect()} == {1}
    assert {r.user_id: r.is_cold for r in score_pairs(model, asked, keep_cold=True).collect()} == {3_000_000_000: True, 1: False}


def test_blocks_follow_from_the_rows():
    assert AlsParams().block_count(1000) == 10
    assert AlsParams().block_count(40 * ROWS_PER_BLOCK + 1) == 41
    assert str(ROWS_PER_BLOCK) in AlsParams().key()


def test_user_ids_do_not_need_a_reused_exchange(spark):
    start = datetime(2024, 1, 1)
    n = 20_000
    posts = spark.range(n).select(
        F.col("id").alias("post_id"), F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("user_id"), (F.lit(start) + F.make_dt_interval(secs=F.col("id"))).alias("posted_at")
    )
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        new = assign_user_ids(posts, 100).where("requested_id is null").orderBy("post_id").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert [r.user_id for r in new] == list(range(101, 101 + len(new)))


def test_rewritten_file_of_equal_length_changes_the_fingerprint(spark, scratch):
    fs.write_text(spark, f"{scratch}/t/a", "one")
    first = fs.fingerprint(spark, f"{scratch}/t")
    fs.write_text(spark, f"{scratch}/t/a", "two")
    assert fs.fingerprint(spark, f"{scratch}/t") != first


def test_version_being_replaced_is_not_restored(spark, scratch):
    assert restore_engine_state(spark, scratch, scratch).count() == 0
    fs.write_text(spark, f"{scratch}/v=1/_COMPLETE", REPLACING)
    assert restore_engine_state(spark, scratch, scratch).count() == 0
