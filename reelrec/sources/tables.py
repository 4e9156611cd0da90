"""Typed readers of the service's stored tables.

Every reader declares the schema it expects instead of inferring it, so a
malformed file fails loudly rather than silently changing column types, and
the scan reads only the columns the caller keeps (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrec.functions.hashing import row_key_of_stored

# Stored layouts of the tables, as written by the service.
MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
FORMS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)
JSON_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("user_ref", T.StringType()),
        T.StructField("movie_ref", T.StringType()),
        T.StructField("k_ref", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_uploads": UPLOADS_SCHEMA,
    "rating_forms": FORMS_SCHEMA,
    "rating_json_posts": JSON_POSTS_SCHEMA,
    "api_requests": REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_inferred(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the types stored in its files, keeping every column."""
    return spark.read.parquet(table_path(data_dir, name))


def to_int_id(c) -> F.Column:
    """A 64-bit id as a 32-bit integer; values outside the int range become null."""
    return c.try_cast("int")


def typed_movies(movies: DataFrame) -> DataFrame:
    """Catalogue as ``movie_id INT, title, genres``; titles and genres untouched."""
    return movies.select(
        to_int_id(F.col("movie_id")).alias("movie_id"), "title", "genres"
    )


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings as ``user_id INT, movie_id INT, rating``; the event time is dropped."""
    return ratings.select(
        to_int_id(F.col("user_id")).alias("user_id"),
        to_int_id(F.col("movie_id")).alias("movie_id"),
        "rating",
    )


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with its declared schema, one row per stored row."""
    return typed_movies(read_table(spark, data_dir, "movies"))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings as the recommender loads them: three typed columns, no row dropped."""
    return typed_ratings(read_table(spark, data_dir, "ratings"))


def with_row_origin(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``source_row``: each row's file name and index within that file.

    Works on batch and streaming reads of Parquet files (Spark's hidden
    ``_metadata`` column); apply it directly to the reader's DataFrame.
    """
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.row_index").alias("source_row"),
    )


def keyed_ratings(ratings: DataFrame) -> DataFrame:
    """Stored ratings with the row key the split hashes: ``user_id, movie_id, rating, row_key``.

    ``ratings`` must carry the columns of :func:`with_row_origin`.
    """
    key = row_key_of_stored(F.col("source_file"), F.col("source_row"))
    return ratings.select("user_id", "movie_id", "rating", key.alias("row_key"))


def read_keyed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ratings as the recommender loads them (event and load times dropped), with their row keys."""
    stored = with_row_origin(read_table(spark, data_dir, "ratings")).drop("rated_at", "loaded_at")
    return keyed_ratings(stored)


# Layouts of the catalogue and ratings exported as CSV with a header row.
MOVIES_CSV_SCHEMA = "movieId INT, title STRING, genres STRING"
RATINGS_CSV_SCHEMA = "userId INT, movieId INT, rating DOUBLE, timestamp BIGINT"


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV catalogue (header ``movieId,title,genres``) as ``movie_id INT, title, genres``.

    Quotes inside titles are escaped by doubling them, as CSV writers do.
    """
    raw = spark.read.schema(MOVIES_CSV_SCHEMA).option("header", True).option("escape", '"').csv(path)
    return raw.select(F.col("movieId").alias("movie_id"), "title", "genres")


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV ratings export (header ``userId,movieId,rating,timestamp``) as ``user_id, movie_id, rating``."""
    raw = spark.read.schema(RATINGS_CSV_SCHEMA).option("header", True).csv(path)
    return raw.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating")


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded rating files as rows ``upload_id, user_id, file_name, body``, one per file.

    Files sit in ``user_id=<id>`` folders below ``path``; each file is read
    whole, and ``upload_id`` is a hash of its path.
    """
    files = spark.read.option("wholetext", True).text(path)
    return files.select(
        F.xxhash64(F.input_file_name()).alias("upload_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.input_file_name().alias("file_name"),
        F.col("value").alias("body"),
    )
