"""Streaming versions of the service's jobs; each runs to the end of its input and returns the final result.

Inputs are the stored tables read as file streams; ``files_per_batch``
caps how many new files one micro-batch takes (default: all available).  Each job keeps its
checkpoint and outputs below the session's checkpoint folder, keyed by the
input folder, so calling a job again resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrec.functions.times import given_at, utc_date
from reelrec.functions.trainable import in_id_range
from reelrec.operators import catalog
from reelrec.operators.model import SERVED_PARAMS
from reelrec.operators.quality import classify_ratings
from reelrec.operators.requests import validate_requests
from reelrec.operators.users import assign_user_ids, max_user_id_value
from reelrec.plans.common import stored_model
from reelrec.plans.serving import answer_predictions, answer_top_k
from reelrec.plans.startup import evaluate_split, refit_summary, served_model, split_of, startup_train_and_evaluate
from reelrec.session import job_dir
from reelrec.sources import ingest
from reelrec.sources.tables import keyed_ratings, read_keyed_ratings, read_table
from reelrec.streaming.batches import (
    completed_batches,
    latest_row,
    mark_batch,
    read_batch_ids,
    read_batches,
    run_to_end,
    stream_table,
    write_batch,
)

RATINGS_COLS = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"
QUARANTINE_COLS = "user_id bigint, movie_id bigint, rating double, is_trainable boolean, reason string"
UPLOAD_COLS = "upload_id bigint, line_no int, user_id bigint, movie_id int, rating double"
UPLOAD_REJECT_COLS = "upload_id bigint, line_no int, user_id bigint, raw string, reason string"
FORM_COLS = "post_id bigint, triple_no int, user_id bigint, movie_id int, rating double"
FORM_REJECT_COLS = "post_id bigint, triple_no int, user_id bigint, title string, movie_raw string, rating_raw string, reason string"
JSON_COLS = "post_id bigint, pair_no int, user_id bigint, movie_id int, rating double"
JSON_REJECT_COLS = "post_id bigint, pair_no int, user_id bigint, raw string, reason string"
ASSIGN_COLS = "post_id bigint, requested_id bigint, user_id bigint, is_new boolean"
STORED_COLS = "user_id bigint, movie_id bigint, rating double, row_key bigint"
STATE_COLS = "n_stored bigint, max_user_id bigint, rmse double"
POOL_COLS = "rank int, movie_id bigint, title string, n_ratings bigint"
PREDICTION_COLS = "request_id bigint, user_id bigint, movie_id bigint, prediction double, found boolean, rounded double"
POST_COLS = "post_id bigint, user_id bigint, posted_at timestamp, fields array<string>"
DAY_COLS = "movie_id bigint, day date, n_ratings bigint, n_late bigint"
TOP_K_COLS = "request_id bigint, user_id bigint, rank int, movie_id bigint, title string, score float"


def _home(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = job_dir(spark, job, data_dir)
    return base, f"{base}/checkpoint"


def stream_accumulate_ratings(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Land the ratings stream in a store, every row exactly once, all five columns."""
    base, checkpoint = _home(spark, "stream_accumulate_ratings", data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, base, batch_id)
        mark_batch(batch.sparkSession, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "ratings", files_per_batch), base, checkpoint, handle)
    return read_batches(spark, base, RATINGS_COLS)


def stream_quarantine_ratings(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Route streamed ratings to a trainable table and a quarantine table with the reason."""
    base, checkpoint = _home(spark, "stream_quarantine_ratings", data_dir)
    good, bad = f"{base}/trainable", f"{base}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = classify_ratings(batch.select("user_id", "movie_id", "rating")).select(
            "user_id", "movie_id", "rating", "is_trainable", "reason"
        ).persist()
        write_batch(rows.where("is_trainable"), good, batch_id)
        write_batch(rows.where(~F.col("is_trainable")), bad, batch_id)
        rows.unpersist()
        mark_batch(batch.sparkSession, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "ratings", files_per_batch), base, checkpoint, handle)
    done = completed_batches(spark, base)
    return read_batch_ids(spark, good, QUARANTINE_COLS, done).unionByName(
        read_batch_ids(spark, bad, QUARANTINE_COLS, done)
    )


def _stream_parse(spark, data_dir, job, table, parse, accepted_cols, rejected_cols, files_per_batch=None):
    base, checkpoint = _home(spark, job, data_dir)
    good, bad = f"{base}/accepted", f"{base}/rejected"
    acc_names = [c.split()[0] for c in accepted_cols.split(", ")]
    rej_names = [c.split()[0] for c in rejected_cols.split(", ")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist()
        write_batch(ingest.accepted(parsed).select(*acc_names), good, batch_id)
        write_batch(ingest.rejected(parsed).select(*rej_names), bad, batch_id)
        parsed.unpersist()
        mark_batch(batch.sparkSession, base, batch_id)

    run_to_end(stream_table(spark, data_dir, table, files_per_batch), base, checkpoint, handle)
    return read_batch_ids(spark, good, accepted_cols, completed_batches(spark, base))


def stream_parse_upload_files(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse uploaded files as they arrive; bad lines go to their own table."""
    return _stream_parse(
        spark, data_dir, "stream_parse_upload_files", "rating_uploads", ingest.parse_upload_lines, UPLOAD_COLS, UPLOAD_REJECT_COLS, files_per_batch
    )


def stream_parse_form_posts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse form posts as they arrive; bad triples go to their own table."""
    return _stream_parse(
        spark, data_dir, "stream_parse_form_posts", "rating_forms", ingest.parse_form_triples, FORM_COLS, FORM_REJECT_COLS, files_per_batch
    )


def stream_parse_json_posts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Unpack JSON posts as they arrive; bad posts and pairs go to their own table."""
    return _stream_parse(
        spark, data_dir, "stream_parse_json_posts", "rating_json_posts", ingest.parse_json_pairs, JSON_COLS, JSON_REJECT_COLS, files_per_batch
    )


def stream_max_user_id(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The highest issuable user id over all streamed ratings, kept as checkpointed aggregate state."""
    base, checkpoint = _home(spark, "stream_max_user_id", data_dir)
    running = stream_table(spark, data_dir, "ratings", files_per_batch).agg(
        F.max(F.when(in_id_range(F.col("user_id")), F.col("user_id"))).alias("m")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.coalesce("m", F.lit(0)).cast("bigint").alias("max_user_id")), base, batch_id)
        mark_batch(batch.sparkSession, base, batch_id)

    run_to_end(running, base, checkpoint, handle, output_mode="complete")
    latest = latest_row(spark, base, "max_user_id bigint")
    return latest.agg(F.coalesce(F.max("max_user_id"), F.lit(0)).cast("bigint").alias("max_user_id"))


def stream_most_rated_movies(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The 200 most-rated listed movies, from running per-movie counts kept in the state store."""
    base, checkpoint = _home(spark, "stream_most_rated_movies", data_dir)
    counts = (
        stream_table(spark, data_dir, "ratings", files_per_batch)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    titles = catalog.distinct_catalogue(read_table(spark, data_dir, "movies")).select("movie_id", "title")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(catalog.top_ranked(batch.join(titles, "movie_id"), "n_ratings"), base, batch_id)
        mark_batch(batch.sparkSession, base, batch_id)

    run_to_end(counts, base, checkpoint, handle, output_mode="complete")
    return latest_row(spark, base, POOL_COLS)


def stream_assign_user_ids(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Assign user ids to form posts batch by batch, continuing from the previous batch's highest id."""
    base, checkpoint = _home(spark, "stream_assign_user_ids", data_dir)
    highest = f"{base}/highest"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = [b for b in completed_batches(session, base) if b < batch_id]
        if earlier:
            m = int(read_batch_ids(session, highest, "max_user_id bigint", earlier[-1:]).first()[0])
        else:
            # Only the first batch scans the stored ratings for the starting highest id.
            m = max_user_id_value(read_table(session, data_dir, "ratings"))
        assigned = assign_user_ids(batch, m, partitions).persist()
        write_batch(assigned.select("post_id", "requested_id", "user_id", "is_new"), f"{base}/assignments", batch_id)
        top = assigned.agg(F.greatest(F.max("m_after"), F.lit(m).cast("bigint")).alias("max_user_id"))
        write_batch(top, highest, batch_id)
        assigned.unpersist()
        mark_batch(session, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "rating_forms", files_per_batch), base, checkpoint, handle)
    return read_batch_ids(spark, f"{base}/assignments", ASSIGN_COLS, completed_batches(spark, base))


def _refit_state(session, base: str, batch_id: int, rows: DataFrame) -> None:
    """Split all stored rows (a projection over the stored files), refit, evaluate, and write the batch's model and state row."""
    split = split_of(rows)
    model = stored_model(session, f"{base}/models/batch_id={batch_id}", lambda: split.where("is_train"), SERVED_PARAMS)
    found = refit_summary(rows)
    rmse = evaluate_split(model, split, found["train_mean"]).first()["rmse"]
    state = session.createDataFrame([(found["n_ratings"], found["max_user_id"], rmse)], STATE_COLS)
    write_batch(state, f"{base}/state", batch_id)


def retrain_on_rating_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Store each arriving batch of ratings, then refit and re-evaluate on everything stored."""
    base, checkpoint = _home(spark, "retrain_on_rating_stream", data_dir)
    store = f"{base}/store"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        session = batch.sparkSession
        write_batch(keyed_ratings(batch), store, batch_id)
        earlier = [b for b in completed_batches(session, base) if b < batch_id]
        rows = read_batch_ids(session, store, STORED_COLS, earlier + [batch_id])
        _refit_state(session, base, batch_id, rows)
        mark_batch(session, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "ratings", files_per_batch, with_origin=True), base, checkpoint, handle)
    return latest_row(spark, f"{base}/state", STATE_COLS, marker_root=base)


def stream_uploads_retrain(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each batch of uploaded files to the ratings, then refit and re-evaluate per batch."""
    base, checkpoint = _home(spark, "stream_uploads_retrain", data_dir)
    store = f"{base}/store"
    stored = read_keyed_ratings(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        session = batch.sparkSession
        parsed = ingest.parse_upload_lines(batch).persist()
        write_batch(ingest.rejected(parsed).select("upload_id", "line_no", "user_id", "raw", "reason"), f"{base}/rejected", batch_id)
        added = ingest.accepted(parsed).select(
            "user_id",
            F.col("movie_id").cast("bigint").alias("movie_id"),
            "rating",
            F.xxhash64(F.lit("upload"), "upload_id", "line_no").alias("row_key"),
        )
        write_batch(added, store, batch_id)
        parsed.unpersist()
        earlier = [b for b in completed_batches(session, base) if b < batch_id]
        rows = stored.unionByName(read_batch_ids(session, store, STORED_COLS, earlier + [batch_id]))
        _refit_state(session, base, batch_id, rows)
        mark_batch(session, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "rating_uploads", files_per_batch), base, checkpoint, handle)
    if completed_batches(spark, base):
        return latest_row(spark, f"{base}/state", STATE_COLS, marker_root=base)
    started = startup_train_and_evaluate(spark, data_dir).first()
    n = read_table(spark, data_dir, "ratings").count()
    return spark.createDataFrame([(n, started["max_user_id"], started["rmse"])], STATE_COLS)


def stream_serve_prediction_requests(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Answer predict requests as they arrive with the published model, loaded once."""
    base, checkpoint = _home(spark, "stream_serve_prediction_requests", data_dir)
    model = served_model(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = validate_requests(batch.where(F.col("kind") == "predict")).where("is_valid")
        write_batch(answer_predictions(model, valid), base, batch_id)
        mark_batch(batch.sparkSession, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "api_requests", files_per_batch), base, checkpoint, handle)
    return read_batches(spark, base, PREDICTION_COLS)


def stream_serve_top_k_requests(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Answer top-k requests as they arrive with the published model, loaded once."""
    base, checkpoint = _home(spark, "stream_serve_top_k_requests", data_dir)
    model = served_model(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = validate_requests(batch.where(F.col("kind") == "top")).where("is_valid")
        write_batch(answer_top_k(model, valid, movies), base, batch_id)
        mark_batch(batch.sparkSession, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "api_requests", files_per_batch), base, checkpoint, handle)
    return read_batches(spark, base, TOP_K_COLS)


def stream_unique_form_posts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, minutes: int = 10) -> DataFrame:
    """Form posts without those that repeat a post of the same user and fields at most ``minutes`` before.

    Files arrive in the order of their posts.  A batch is compared with itself and
    with the last minutes of the posts before it; dropped posts are written with
    the ``repeats_post_id`` they repeat.
    """
    base, checkpoint = _home(spark, "stream_unique_form_posts", data_dir)
    span = F.expr(f"interval {int(minutes)} minutes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        session = batch.sparkSession
        earlier = [b for b in completed_batches(session, base) if b < batch_id]
        before = read_batch_ids(session, f"{base}/recent", POST_COLS, earlier[-1:])
        posts = batch.select("post_id", "user_id", "posted_at", "fields").withColumn("is_new", F.lit(True)).unionByName(before.withColumn("is_new", F.lit(False)))
        same = Window.partitionBy("user_id", "fields").orderBy("posted_at", "post_id")
        marked = posts.withColumns({"repeats_post_id": F.lag("post_id").over(same), "last_at": F.lag("posted_at").over(same)})
        is_double = F.coalesce(F.col("last_at") + span >= F.col("posted_at"), F.lit(False))
        new = marked.where("is_new").persist()
        write_batch(new.where(~is_double).select("post_id", "user_id", "posted_at", "fields"), f"{base}/unique", batch_id)
        write_batch(new.where(is_double).select("post_id", "repeats_post_id"), f"{base}/doubles", batch_id)
        new.unpersist()
        latest = posts.agg(F.max("posted_at")).withColumnRenamed("max(posted_at)", "latest")
        recent = posts.join(F.broadcast(latest), F.col("posted_at") + span >= F.col("latest"))
        write_batch(recent.select("post_id", "user_id", "posted_at", "fields"), f"{base}/recent", batch_id)
        mark_batch(session, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "rating_forms", files_per_batch), base, checkpoint, handle)
    return read_batch_ids(spark, f"{base}/unique", POST_COLS, completed_batches(spark, base))


def stream_daily_movie_ratings(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, late_days: int = 7) -> DataFrame:
    """``movie_id, day, n_ratings, n_late``: ratings per movie and the UTC day they were given, however late they arrive.

    A replayed row counts once.  Each batch publishes what it adds to each day,
    so late ratings correct days published before; a day's count is the sum.
    """
    base, checkpoint = _home(spark, "stream_daily_movie_ratings", data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        loads = batch.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).select(F.unix_micros("first"), F.unix_micros("last")).first()
        if loads[0] is None:
            return
        earlier = [b for b in completed_batches(session, base) if b < batch_id]
        columns = [c.split()[0] for c in RATINGS_COLS.split(", ")]
        # Copies share their load, so only rows of the batch's loads are compared.
        seen = read_batch_ids(session, f"{base}/rows", RATINGS_COLS, earlier).where(F.col("loaded_at").between(*(F.timestamp_micros(F.lit(t)) for t in loads)))
        write_batch(batch.select(*columns).subtract(seen.select(*columns)), f"{base}/rows", batch_id)
        given = given_at(F.col("rated_at"), F.col("loaded_at"))
        is_late = F.unix_micros("loaded_at") - F.unix_micros(given) > late_days * 86_400_000_000
        rows = read_batch_ids(session, f"{base}/rows", RATINGS_COLS, [batch_id]).where("movie_id is not null")
        days = rows.groupBy("movie_id", utc_date(given).alias("day")).agg(F.count(F.lit(1)).alias("n_ratings"), F.count_if(is_late).alias("n_late"))
        write_batch(days, f"{base}/days", batch_id)
        mark_batch(session, base, batch_id)

    run_to_end(stream_table(spark, data_dir, "ratings", files_per_batch), base, checkpoint, handle)
    days = read_batch_ids(spark, f"{base}/days", DAY_COLS, completed_batches(spark, base))
    return days.groupBy("movie_id", "day").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("n_late").alias("n_late"))
