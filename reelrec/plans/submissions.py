"""Submitted ratings: parse, assign users, append to the store, refit.

The stored ratings are never rewritten.  Accepted submissions are written
as a separate batch of the ratings store (one folder per set of inputs), and
"the ratings" of a refit are the stored table plus that batch.  Each parse
is written once, split by status, so accepted rows feed the store and
rejected rows stay aside with their raw text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.operators import catalog
from reelrec.operators.model import DRAFT_PARAMS, SERVED_PARAMS, AlsParams
from reelrec.operators.recommend import top_k_for_users
from reelrec.operators.split import DRAFT_SPLIT_SEED, SERVED_SPLIT_SEED
from reelrec.operators.users import assign_user_ids as assign_ids
from reelrec.operators.users import flag_ids_above_running_max, max_user_id_value
from reelrec.operators.users import flag_known_users as flag_users
from reelrec.plans.common import inputs_dir, materialize, one_row, stored_model
from reelrec.plans.startup import evaluate_split, refit_summary, split_of
from reelrec.sources import ingest
from reelrec.sources.tables import read_keyed_ratings, read_table

STATUS = {"status": "string"}
SOURCE_TABLES = {"upload": "rating_uploads", "form": "rating_forms", "json": "rating_json_posts"}
ALL_SOURCES = ("upload", "form", "json")


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank upload line, classified, written once split by status."""
    out = inputs_dir(spark, "parsed_uploads", data_dir, ("rating_uploads",))
    uploads = read_table(spark, data_dir, "rating_uploads")
    return materialize(spark, out, lambda: ingest.parse_upload_lines(uploads), STATUS)


def parsed_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete, titled form triple, classified, written once split by status."""
    out = inputs_dir(spark, "parsed_forms", data_dir, ("rating_forms",))
    forms = read_table(spark, data_dir, "rating_forms")
    return materialize(spark, out, lambda: ingest.parse_form_triples(forms), STATUS)


def parsed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON post's pairs (or the post, when rejected whole), classified, written once."""
    out = inputs_dir(spark, "parsed_json", data_dir, ("rating_json_posts",))
    posts = read_table(spark, data_dir, "rating_json_posts")
    return materialize(spark, out, lambda: ingest.parse_json_pairs(posts), STATUS)


def parse_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload lines: ``upload_id, line_no, user_id, movie_id, rating``."""
    return ingest.accepted(parsed_uploads(spark, data_dir)).select(
        "upload_id", "line_no", "user_id", "movie_id", "rating"
    )


def parse_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted form triples: ``post_id, triple_no, user_id, movie_id, rating``."""
    return ingest.accepted(parsed_forms(spark, data_dir)).select(
        "post_id", "triple_no", "user_id", "movie_id", "rating"
    )


def parse_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted JSON pairs: ``post_id, pair_no, user_id, movie_id, rating``."""
    return ingest.accepted(parsed_json(spark, data_dir)).select(
        "post_id", "pair_no", "user_id", "movie_id", "rating"
    )


def form_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids of all form posts in arrival order, written once with the final highest id."""
    out = inputs_dir(spark, "assign_user_ids", data_dir, ("rating_forms", "ratings"))
    forms = read_table(spark, data_dir, "rating_forms")
    m0 = max_user_id_value(read_table(spark, data_dir, "ratings"))
    stored = materialize(
        spark, f"{out}/assignments", lambda: assign_ids(forms, m0, _shuffle_partitions(spark))
    )
    materialize(
        spark,
        f"{out}/max_user_id",
        lambda: stored.agg(F.greatest(F.max("m_after"), F.lit(m0).cast("bigint")).alias("max_user_id")),
    )
    return stored


def assign_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``post_id, requested_id, user_id, is_new`` for every form post."""
    return form_assignments(spark, data_dir).select("post_id", "requested_id", "user_id", "is_new")


def flag_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user named by a submission: known to the service, and holding ratings."""
    named = reduce(
        DataFrame.unionByName,
        [read_table(spark, data_dir, t).select("user_id") for t in SOURCE_TABLES.values()],
    )
    ratings = read_table(spark, data_dir, "ratings")
    return flag_users(named, ratings, max_user_id_value(ratings))


def submission_rows(spark: SparkSession, data_dir: str, sources: tuple[str, ...]) -> DataFrame:
    """Accepted ratings of the chosen sources as ``user_id, movie_id, rating, source, row_key``.

    Form ratings take the user id their post was assigned.  ``row_key``
    names the submission and position, so the split treats every submitted
    rating as its own row.
    """
    parts = []
    if "upload" in sources:
        up = parse_upload_files(spark, data_dir)
        parts.append(
            up.select("user_id", "movie_id", "rating", F.lit("upload").alias("source"),
                      F.xxhash64(F.lit("upload"), "upload_id", "line_no").alias("row_key"))
        )
    if "form" in sources:
        forms = parse_form_posts(spark, data_dir).drop("user_id")
        ids = assign_user_ids(spark, data_dir).select("post_id", "user_id")
        parts.append(
            forms.join(ids, "post_id").select(
                "user_id", "movie_id", "rating", F.lit("form").alias("source"),
                F.xxhash64(F.lit("form"), "post_id", "triple_no").alias("row_key"),
            )
        )
    if "json" in sources:
        js = parse_json_posts(spark, data_dir)
        parts.append(
            js.select("user_id", "movie_id", "rating", F.lit("json").alias("source"),
                      F.xxhash64(F.lit("json"), "post_id", "pair_no").alias("row_key"))
        )
    rows = reduce(DataFrame.unionByName, parts)
    return rows.select(
        F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"), "rating", "source", "row_key"
    )


def _source_tables(sources: tuple[str, ...]) -> tuple[str, ...]:
    return ("ratings",) + tuple(SOURCE_TABLES[s] for s in sources)


def appended_ratings(spark: SparkSession, data_dir: str, sources: tuple[str, ...] = ALL_SOURCES) -> DataFrame:
    """The stored ratings plus the accepted submissions of ``sources``, repeats kept.

    The submissions are appended as their own batch folder of the ratings
    store; the stored table itself is read in place and never rewritten.
    """
    store = inputs_dir(spark, "ratings_store", data_dir, _source_tables(sources), sources)
    batch = materialize(spark, f"{store}/batch", lambda: submission_rows(spark, data_dir, sources))
    base = read_keyed_ratings(spark, data_dir).withColumn("source", F.lit("ratings"))
    return base.unionByName(batch)


def append_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, source`` of the stored ratings and every accepted submission."""
    return appended_ratings(spark, data_dir).select("user_id", "movie_id", "rating", "source")


def popular_pool_after_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most-rated listed movies after all submissions, with each movie's count before them."""
    rows = appended_ratings(spark, data_dir)
    counts = (
        rows.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count(F.when(F.col("source") == "ratings", 1)).alias("n_before"),
        )
    )
    titles = catalog.distinct_catalogue(read_table(spark, data_dir, "movies")).select("movie_id", "title")
    return catalog.top_ranked(counts.join(titles, "movie_id"), "n_ratings", extra=["n_before"])


def refit(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...],
    params: AlsParams = SERVED_PARAMS,
    seed: int = SERVED_SPLIT_SEED,
    evaluate: bool = True,
) -> tuple[ALSModel, DataFrame]:
    """Split the appended ratings again, refit from scratch and (optionally) evaluate.

    The split is a seeded hash of each row's values and key, so it is
    computed on the fly over the stored files and the appended batch: a refit
    writes only the new rows, never a second copy of the stored ratings.
    The model and metrics are written under one folder per inputs and
    parameters; returns the model and the stored one-row summary
    ``n_ratings, n_trainable, max_user_id, n_train, n_test, rmse``.
    """
    rows = appended_ratings(spark, data_dir, sources)
    path = inputs_dir(spark, "refit", data_dir, _source_tables(sources), sources, seed, params.key())
    split = split_of(rows, seed)
    model = stored_model(spark, f"{path}/model", lambda: split.where(F.col("is_train")), params)

    def measure() -> DataFrame:
        found = refit_summary(rows, seed)
        rmse = evaluate_split(model, split, found["train_mean"]).first()["rmse"] if evaluate else None
        return one_row(
            spark,
            "n_ratings bigint, n_trainable bigint, max_user_id bigint, n_train bigint, n_test bigint, rmse double",
            (found["n_ratings"], found["n_train"] + found["n_test"], found["max_user_id"], found["n_train"], found["n_test"], rmse),
        )

    return model, materialize(spark, f"{path}/metrics", measure)


def retrain_with_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the stored ratings plus every accepted submission; one summary row."""
    return refit(spark, data_dir, ALL_SOURCES)[1]


def _per_source_counts(parsed: DataFrame, key: str, counted: str | None = None) -> DataFrame:
    rows = parsed if counted is None else parsed.where(F.col(counted).isNotNull())
    return rows.groupBy(key).agg(
        F.count(F.when(F.col("status") == ingest.ACCEPTED, 1)).cast("int").alias("n_added"),
        F.count(F.when(F.col("status") == ingest.REJECTED, 1)).cast("int").alias("n_rejected"),
    )


def submit_form_ratings_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form job: per post its user id, whether it is new, and accepted and rejected triples; then refit."""
    counts = _per_source_counts(parsed_forms(spark, data_dir), "post_id")
    posts = assign_user_ids(spark, data_dir).join(counts, "post_id", "left")
    refit(spark, data_dir, ("form",))
    return posts.select(
        "post_id",
        "user_id",
        "is_new",
        F.coalesce(F.col("n_added"), F.lit(0)).alias("n_added"),
        F.coalesce(F.col("n_rejected"), F.lit(0)).alias("n_rejected"),
    )


def upload_rating_files_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload job: per upload its accepted and rejected lines; then refit."""
    counts = _per_source_counts(parsed_uploads(spark, data_dir), "upload_id")
    uploads = read_table(spark, data_dir, "rating_uploads").select("upload_id", "user_id")
    refit(spark, data_dir, ("upload",))
    return uploads.join(counts, "upload_id", "left").select(
        "upload_id",
        "user_id",
        F.coalesce(F.col("n_added"), F.lit(0)).alias("n_added"),
        F.coalesce(F.col("n_rejected"), F.lit(0)).alias("n_rejected"),
    )


def submit_json_ratings_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier JSON job: per post its user, new-id flag, rejection and pair counts; then refit (draft preset)."""
    parsed = parsed_json(spark, data_dir)
    counts = _per_source_counts(parsed, "post_id", counted="pair_no")
    whole = parsed.where(F.col("pair_no").isNull()).select("post_id", F.lit(True).alias("post_rejected"))
    posts = read_table(spark, data_dir, "rating_json_posts")
    m0 = max_user_id_value(read_table(spark, data_dir, "ratings"))
    flagged = flag_ids_above_running_max(posts, m0, _shuffle_partitions(spark))
    refit(spark, data_dir, ("json",), params=DRAFT_PARAMS, seed=DRAFT_SPLIT_SEED, evaluate=False)
    return (
        flagged.join(whole, "post_id", "left")
        .join(counts, "post_id", "left")
        .select(
            "post_id",
            "user_id",
            "is_new",
            F.coalesce(F.col("post_rejected"), F.lit(False)).alias("post_rejected"),
            F.coalesce(F.col("n_added"), F.lit(0)).alias("n_added"),
            F.coalesce(F.col("n_rejected"), F.lit(0)).alias("n_rejected"),
        )
    )


def new_user_first_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten recommendations of every user created by a form post, after the refit."""
    new_users = assign_user_ids(spark, data_dir).where("is_new").select("user_id").distinct()
    n_new = new_users.count()
    model, _ = refit(spark, data_dir, ALL_SOURCES)
    recs = top_k_for_users(model, new_users, read_table(spark, data_dir, "movies"), 10)
    out = recs.withColumn("n_new_users", F.lit(n_new).cast("bigint"))
    return out.select("user_id", "rank", "movie_id", "title", "score", "n_new_users")


def rejected_submissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected upload lines, form triples and JSON posts or pairs, counted per source and reason.

    Returns ``source, reason, n_rejected``; a data-quality view over the
    reject tables the parse jobs write.
    """
    parts = [
        ingest.rejected(parsed_uploads(spark, data_dir)).select(F.lit("upload").alias("source"), "reason"),
        ingest.rejected(parsed_forms(spark, data_dir)).select(F.lit("form").alias("source"), "reason"),
        ingest.rejected(parsed_json(spark, data_dir)).select(F.lit("json").alias("source"), "reason"),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("n_rejected")
    )
