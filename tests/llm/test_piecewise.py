"""Piecewise fingerprints: edits, odd texts and the distance between them.  All texts are made up for the test."""

import random

import pytest

from reelrec.llm import piecewise
from reelrec.llm.piecewise import _in_common, fingerprint, fingerprint_of, likeness, likeness_of


def test_common_subsequence_equals_the_table_method():
    r = random.Random(3)
    for _ in range(200):
        a, b = ([r.choice("abcd") for _ in range(r.randint(0, 12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        assert _in_common(a, b) == row[-1]


def _next_row(row, x, b):
    out = [0]
    for j, y in enumerate(b):
        out.append(row[j] + 1 if x == y else max(out[-1], row[j + 1]))
    return out


@pytest.mark.parametrize("n", [5, 30, 300, 3000, 100_000])
def test_edits_keep_texts_alike(words, n):
    text, other = words(n, 1), words(n, 2)
    half = len(text) // 2
    inserted = text[:half] + " something new " + text[half:]
    assert likeness_of(fingerprint_of(text), fingerprint_of(text)) == 1
    assert likeness_of(fingerprint_of(text), fingerprint_of(inserted)) > (0.9 if n > 30 else 0.5)
    assert likeness_of(fingerprint_of(text), fingerprint_of(text[: half * 3 // 2])) > 0.5
    assert likeness_of(fingerprint_of(text), fingerprint_of(other)) < 0.3


def test_slices_do_not_change_a_fingerprint(words, monkeypatch):
    text = words(5000, 4)
    whole = fingerprint_of(text)
    monkeypatch.setattr(piecewise, "SLICE", 1000)
    assert fingerprint_of(text) == whole


def test_repeated_lines_do_not_fill_a_fingerprint(words):
    text = "the same line over and over\n" * 20_000
    assert len(fingerprint_of(text)) < 1000
    assert likeness_of(fingerprint_of(text), fingerprint_of(text + words(50, 5))) > 0.1


def test_columns_take_odd_texts(spark):
    texts = [None, "", "a", "aaaaaaaaaaaaaaaaaaaaa", "é\x00\U0001f600", " "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "id long, text string").withColumn("own", fingerprint("text"))
    prints = [r.own for r in rows.orderBy("id").collect()]
    assert prints[: len(texts)] == prints[len(texts) :] == [fingerprint_of(t or "") for t in texts]
    assert len(set(prints)) == len(texts) - 1
    pairs = spark.createDataFrame([(prints[0], prints[0]), (prints[0], prints[2]), (None, prints[0])], "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1, 0, None]
    assert rows.limit(0).select(fingerprint("text")).isEmpty()
