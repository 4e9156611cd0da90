import os

from pyspark.sql import functions as F

from reelrec.llm.language import document_languages, fit, identify_languages, predicted


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_and_nothing_to_learn(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the hat", "en"), ("der hund und die katze", "de"), (None, "de"), ("12 !", "en"), ("", None), ("the " * 300_000, None), ("und die katze", None)] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs).collect()
    assert {r.lang_pred for r in got if r.text in (None, "12 !", "")} == {"und"}
    assert {r.lang_pred for r in got if r.text and r.text.startswith("the ")} == {"en"}
    assert {r.lang_pred for r in got if r.text == "und die katze"} == {"de"}
    nothing = fit(docs.where("lang is null"), "text", "lang", F.col("doc_id"))
    assert {r[0] for r in docs.select(predicted(F.col("text"), nothing)["lang"]).collect()} == {"und"}
