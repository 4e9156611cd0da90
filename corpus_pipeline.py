"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, in the columns of ``docs``; the last returns the
packed pieces.  ``run`` writes every step's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrec.llm import exact_dedup, language, mixing, packing, simhash
from reelrec.llm.stored import stored
from reelrec.llm.tokens import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language; those without a letter go."""
    model = language.fit(docs.where(~language.held_out(F.col("doc_id"))), "text", "lang", F.col("doc_id"))
    if not model.families:  # nothing to learn from: only texts without a letter are known to be none
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predicted(F.col("text"), model)["lang"] != language.UNKNOWN)


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in the only column of ``ids``."""
    ids = ids.toDF("kept_id").distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal text; a row delivered twice stays once."""
    marked = exact_dedup.mark_duplicates(docs, "doc_id", "text").where("kept").groupBy("doc_id").count()
    once, again = (_keep(docs, stored(ids.select("doc_id"), "kept-ids")) for ids in (marked.where("count = 1"), marked.where("count > 1")))
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    found = simhash.near_duplicates(docs, "doc_id", "text")
    return _keep(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component"))).select("doc_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them.

    A document taken in part counts as taken if that is at least half of it.
    """
    own = docs.select("doc_id", "text", F.array("source").alias("sources"))
    chosen, _ = mixing.mix_documents(own, "doc_id", "text", "sources")
    copies = chosen.groupBy(F.col("id").alias("_id")).agg(F.max(F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0)).cast("int").alias("_copies")).where("_copies > 0")
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"])).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*(docs[c] for c in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("known language", known_language),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stored(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
