import corpus_pipeline
from reelrec.llm.stored import stored


def test_each_step_keeps_clean_documents(spark, words):
    near = words(400, 1).split()
    rows = [(i, words(60 + i, 10 + i), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, rows[0][1] + " ", "en", "s0", 1), (101, " ".join(near), "en", "s1", 1), (102, " ".join([*near[:399], "else"]), "en", "s1", 1)]
    rows += [(103, None, None, None, None), (104, "...", None, None, 3), rows[7], (None, words(80, 999), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for name, step in corpus_pipeline.STAGES:
        docs, columns = stored(step(spark, docs, ""), "step"), docs.columns
        left.append({r.doc_id for r in docs.collect()})
        if name != "packed sequences":
            assert docs.columns == columns
        if name == "exact duplicates":
            assert docs.count() == len(left[-1])
    assert left[0] == {r[0] for r in rows} - {103, 104}
    assert left[1] == left[0] - {0}  # 100 is the longer copy
    assert left[2] == left[1] - {102}
    assert left[3] <= left[2] and left[4] == left[3]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs, "").count() == 0
