"""Readers of CSV exports and upload folders."""

import os

from pyspark.sql import functions as F

from reelrec.sources import ingest
from reelrec.sources.ingest import ratings_from_pairs
from reelrec.sources.tables import read_movies_csv, read_ratings_csv, read_upload_folder
from tests.conftest import data_dir


def test_quoted_title(spark, scratch):
    # Made-up catalogue row with doubled quotes and a comma inside the title.
    with open(f"{scratch}/movies.csv", "w") as f:
        f.write('movieId,title,genres\n1,"Say ""Hi"", Bob (1999)",X|Y\n')
    row = read_movies_csv(spark, f"{scratch}/movies.csv").first()
    assert (row.movie_id, row.title, row.genres) == (1, 'Say "Hi", Bob (1999)', "X|Y")


def test_catalogue_round_trip(spark, scratch):
    movies = spark.read.parquet(f"{data_dir('sf0.01')}/movies.parquet").where(
        F.col("title").isNotNull() & (F.col("title") != "") & F.col("genres").isNotNull()
    )
    out = f"{scratch}/movies_csv"
    movies.select(F.col("movie_id").alias("movieId"), "title", "genres").write.option("header", True).option(
        "escape", '"'
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    back = read_movies_csv(spark, out)
    want = movies.select(F.col("movie_id").cast("int"), "title", "genres")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_ratings_csv_drops_time(spark, scratch):
    # Made-up ratings export.
    with open(f"{scratch}/ratings.csv", "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,10,4.5,1112486027\n2,11,,1112484676\n")
    rows = read_ratings_csv(spark, f"{scratch}/ratings.csv").orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(1, 10, 4.5), (2, 11, None)]


def test_upload_folder(spark, scratch):
    # Made-up uploads of two users.
    for user, text in [(7, "10,4\r\n11, 3.5\r\n"), (8, "x,4\n12,2")]:
        os.makedirs(f"{scratch}/up/user_id={user}")
        with open(f"{scratch}/up/user_id={user}/ratings.csv", "w") as f:
            f.write(text)
    parsed = ingest.parse_upload_lines(read_upload_folder(spark, f"{scratch}/up"))
    got = sorted((r.user_id, r.movie_id, r.rating) for r in ingest.accepted(parsed).collect())
    assert got == [(7, 10, 4.0), (7, 11, 3.5), (8, 12, 2.0)]
    assert ingest.rejected(parsed).count() == 1


def test_ratings_from_pairs(spark):
    rows = ratings_from_pairs(spark, 3, [(10, 4), (11, 2.5)]).collect()
    assert [tuple(r) for r in rows] == [(3, 10, 4.0), (3, 11, 2.5)]
