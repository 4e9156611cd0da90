"""Exact duplicates against a history of digests held in a minimal perfect hash.

The history's distinct digests are dealt to shards of bounded size.  Each shard
gets a minimal perfect hash by hash and displace: digests fall into small buckets
and every bucket has a seed that sends its digests to free slots, so that n
digests fill exactly n slots.  A slot holds the full digest and where the text
that stays is found.  Looking a document up takes its bucket's seed, one slot and
a comparison of whole digests; what is not in the history is grouped on its own.
Seeds and slots are tables, so neither has to fit in a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.llm.stored import stored

SHARD_DIGESTS = 50_000
BUCKET_DIGESTS = 4
PRIME = (1 << 31) - 1
#: No bucket of different digests needs a seed near this one.
MAX_SEED = 1 << 24


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def document_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, digest, chars)`` of every row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text_digest(text).alias("digest"), F.length(text).alias("chars"))


def group_winners(keys: DataFrame) -> DataFrame:
    """``(digest, keep, rows)``: the row with most characters stays, then the smallest id (null last)."""
    order = F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("none"), "id")
    return keys.groupBy("digest").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("rows")).select("digest", F.col("best.id").alias("keep"), "rows")


def _hashed(digest: Column) -> tuple[Column, Column]:
    """Two numbers below ``PRIME`` that a digest's slot is made of."""
    return F.pmod(F.xxhash64(digest), F.lit(PRIME)), F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(PRIME - 1)) + 1


def _placed(a: np.ndarray, b: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A seed for each digest's bucket and the slot it gives."""
    n = len(a)
    seeds, slots, taken = np.full(n, -1), np.full(n, -1), np.zeros(n, bool)
    by = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[by], prepend=-1))
    sizes = np.diff(starts, append=n)
    for i in np.argsort(-sizes, kind="stable"):
        own = by[starts[i] : starts[i] + sizes[i]]
        low, step = 0, 64
        while True:
            if low >= MAX_SEED:
                raise ValueError("no seed places a bucket of digests; the history may hold a digest twice")
            at = (a[own, None] + np.arange(low, low + step) * b[own, None]) % PRIME % n
            good = ~taken[at].any(axis=0)
            if len(own) > 1:
                good &= (np.diff(np.sort(at, axis=0), axis=0) > 0).all(axis=0)
            if good.any():
                first = int(good.argmax())
                seeds[own], slots[own] = low + first, at[:, first]
                taken[at[:, first]] = True
                break
            low, step = low + step, min(4 * step, 1 << 16)
    return seeds, slots


def build_index(history: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The minimal perfect hash of ``history(digest, keep, rows)``, whose digests are distinct.

    Returns ``(bucket, seed, shard, size)``, ``(shard, slot, digest, keep, rows)``
    and the number of buckets.
    """
    n = history.count()
    buckets, shards = max(1, n // BUCKET_DIGESTS), max(1, -(-n // SHARD_DIGESTS))
    a, b = _hashed(F.col("digest"))
    bucket = F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(buckets))
    rows = history.select("digest", "keep", "rows", a.alias("a"), b.alias("b"), bucket.alias("bucket"), (bucket % shards).alias("shard"))

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        seeds, slots = _placed(shard.a.to_numpy(), shard.b.to_numpy(), shard.bucket.to_numpy())
        return shard.assign(seed=seeds, slot=slots, size=len(shard)).drop(columns=["a", "b"])

    kind = history.schema["keep"].dataType.simpleString()
    index = stored(
        rows.groupBy("shard").applyInPandas(place, f"digest string, keep {kind}, rows long, bucket long, shard long, seed long, slot long, size long"),
        "digest-index",
    )
    return index.select("bucket", "seed", "shard", "size").distinct(), index.select("shard", "slot", "digest", "keep", "rows"), buckets


def find_repeats(keys: DataFrame, history: DataFrame) -> DataFrame:
    """``(id, digest, keep, rows)`` for every row of ``keys``.

    Rows whose digest is in ``history`` get its ``keep`` and ``rows``; the others
    are grouped among themselves.
    """
    seeds, slots, buckets = build_index(history)
    a, b = _hashed(F.col("digest"))
    looked_up = (
        keys.withColumn("own_bucket", F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(buckets)))
        .join(stored(seeds, "seeds"), F.col("own_bucket") == F.col("bucket"), "left")
        .withColumn("own_slot", (a + F.col("seed") * b) % PRIME % F.col("size"))
        .select("id", "digest", "chars", F.col("shard").alias("own_shard"), "own_slot")
    )
    held = slots.select("shard", "slot", F.col("digest").alias("held"), "keep", "rows")
    same = (F.col("own_shard") == F.col("shard")) & (F.col("own_slot") == F.col("slot")) & (F.col("digest") == F.col("held"))
    met = stored(looked_up.join(held, same, "left").select("id", "digest", "chars", "keep", "rows"), "lookups")
    new = met.where("rows is null").select("id", "digest", "chars")
    groups = stored(group_winners(new), "new-digests").withColumnRenamed("digest", "group")
    return met.where("rows is not null").drop("chars").unionByName(new.join(groups, F.col("digest") == F.col("group")).select("id", "digest", "keep", "rows"))


def mark_duplicates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal if they are the same without ASCII white space; a null text
    counts as empty.  Of equal texts the longest as written stays, then the one
    with the smallest id.  A row that repeats the id that stays is kept too.
    Other columns are not read.
    """
    keys = stored(document_keys(docs, id_col, text_col), "keys")
    repeated = stored(group_winners(keys).where("rows > 1"), "repeated")
    return find_repeats(keys, repeated).select(
        F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("rows").alias("group_size"), F.col("id").eqNullSafe(F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored documents repeat another one exactly, and which of them stays."""
    return mark_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
