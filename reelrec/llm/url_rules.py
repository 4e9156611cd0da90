"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path.  It fits the host itself and all of
its subdomains.  Every URL is expanded into the (host suffix, path prefix) pairs
that some rule could name, the pairs meet the rules by an equi-join on a short
prefix of their digest, and the full digest confirms each match.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rule lists up to this many rows are sent to every executor; longer ones are shuffled.
BROADCAST_RULES = 100_000
PREFIX_HEX = 8

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """One row per row of ``urls``: id, host, path, the rule that decides (or null) and the verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule
    wins, then the one with the longer host, then ``block`` over ``allow``.
    A URL that no rule fits, and a null URL, get ``default`` and a null rule.
    Repeated rows are judged and returned each; other columns of ``urls`` are
    not read.  With no rules, every URL gets ``default``.
    """
    rules = rules.select(F.lower("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict"))
    rules = rules.where("r_host is not null and r_path is not null").withColumns(
        {"labels": F.size(F.split("r_host", r"\.")), "chars": F.length("r_path"), "digest": _digest(F.col("r_host"), F.col("r_path"))}
    )
    # Rules differ in few shapes (host labels, path length); only pairs of such a shape are built.
    shapes = rules.select("labels", "chars").distinct().collect()
    small = rules.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES

    parsed = (
        urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .groupBy("id", "url")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("id", "copies", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "url")
    )
    # One array literal, so the expression stays small with many shapes.
    named = F.from_json(F.lit(json.dumps([{"labels": labels, "chars": chars} for labels, chars in shapes])), "array<struct<labels: int, chars: int>>")
    fitting = F.filter(named, lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["chars"] <= F.length("path")))
    suffix = lambda s: F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"])
    pairs = F.transform(fitting, lambda s: _digest(suffix(s), F.substring(F.col("path"), F.lit(1), s["chars"])))
    expanded = parsed.withColumn("digest", F.explode_outer(F.array_distinct(pairs)))
    keyed = rules.select(
        F.substring("digest", 1, PREFIX_HEX).alias("prefix"),
        F.col("digest").alias("r_digest"),
        F.struct(
            (F.length("r_host") + F.length("r_path")).alias("size"),
            F.length("r_host").alias("host_size"),
            F.col("r_verdict").alias("verdict"),
            F.concat("r_host", "r_path").alias("rule"),
        ).alias("best"),
    )
    hit = (F.substring("digest", 1, PREFIX_HEX) == F.col("prefix")) & (F.col("digest") == F.col("r_digest"))
    judged = (
        expanded.join(F.broadcast(keyed) if small else keyed, hit, "left")
        .groupBy("id", "url")
        .agg(F.first("copies").alias("copies"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("best").alias("best"))
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every stored page by the built-in rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules, "page_id", "url")
