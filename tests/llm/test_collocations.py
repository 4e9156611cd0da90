"""Collocations against a plain count of all phrases.  All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from reelrec.llm import collocations as mining

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, longest, least, top):
    total, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    f[lang, tuple(words[i : i + size])] += 1
    out = {}
    often = {p: a for p, a in f.items() if a >= least and len(p[1]) > 1}
    for (lang, p), a in often.items():
        around = [b for (other, q), b in often.items() if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if any(100 * b >= 100 * a for b in around):
            continue
        cuts = [(1000 * a * total[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], total[lang]))
    return sorted((lang, i, p.decode(), -a, l, r, n, -s) for lang, found in out.items() for i, (s, a, p, l, r, n) in enumerate(sorted(found)[:top], 1))


def made_up(n, seed):
    r = random.Random(seed)
    words = ["New", "york", "the", "of", "a", "é", "z z", "ÀB", "x\x00", "the"]
    return [(r.choice(["en", "en", None, "fr"]), r.choice([" ", ", ", "  ", "\t", ". ", "\r\n"]).join(r.choice(words) for _ in range(r.randint(0, 30)))) for _ in range(n)]


@pytest.mark.parametrize("block_bytes", [64, 8 << 20])
def test_equals_a_plain_count(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(mining, "BLOCK_BYTES", block_bytes)
    rows = made_up(400, 1) + [("en", None), ("en", ""), (None, " \t"), ("en", "new york city " * 2000), ("de", "in. in, in")] + [("fr", "au revoir mes amis chers")] * 20
    docs = spark.createDataFrame([(lang, text, "a column with another name's meaning") for lang, text in rows], "lang string, text string, word string")
    found = mining.collocations(docs.repartition(5), "text", "lang", least=12, top=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 12, 40)


def test_empty_table_and_no_frequent_phrase(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert mining.collocations(empty, "text", "lang").isEmpty()
    assert mining.collocations(spark.createDataFrame([("en", "one two three")], "lang string, text string"), "text", "lang").isEmpty()


def test_phrases_that_share_a_key_are_noticed(spark):
    counts = spark.createDataFrame([(1, 10, 3), (1, 10, 4), (2, 10, 3), (2, 11, 4), (3, 12, 1), (3, 13, 1)], "key long, first long, n long")
    found = mining._often(counts, 5, counts["first"])
    assert sorted(map(tuple, found.select("key", "f", "shared").collect())) == [(1, 7, False), (2, 7, True)]


def test_counts_again_with_other_keys(spark, monkeypatch):
    docs = spark.createDataFrame(made_up(200, 3), "lang string, text string")
    often, tried = mining._often, []

    def first_time_shared(counts, *rest):
        tried.append(counts)
        return often(counts, *rest).withColumn("shared", mining.F.lit(len(tried) == 2))

    monkeypatch.setattr(mining, "_often", first_time_shared)
    found = mining.collocations(docs, "text", "lang", least=9, top=30)
    assert sorted(map(tuple, found.collect())) == expected(docs.collect(), 5, 9, 30)
    assert len(tried) > 3


def test_rare_words_and_phrases_are_not_shuffled_one_by_one(spark, monkeypatch):
    # 3,000 words that occur once, next to one frequent pair.
    rows = [("en", f"rare{i} new york") for i in range(3000)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    often, counted = mining._often, []

    def watched(counts, *rest):
        counted.append(counts.count())
        return often(counts, *rest)

    monkeypatch.setattr(mining, "_often", watched)
    found = mining.collocations(docs, "text", "lang")
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 100, 2000)
    assert max(counted) < 100


@pytest.mark.parametrize("together", [1, 1 << 21])
def test_half_keys_are_added_up_over_blocks(spark, monkeypatch, together):
    monkeypatch.setattr(mining, "TOGETHER", together)
    keys = [mining.np.array(k, mining.np.uint64) for k in ([5, 1 << 31, (1 << 63) + 5], [1 << 31, 7], [(1 << 32) - 1])]
    codes = [[0, 1, 2], [0, 0, 1], [0] * 4]
    relations = [mining.Relation(mining.np.arange(len(c)), mining.np.array(c), k) for k, c in zip(keys, codes)]
    packed = sorted((row for batch in mining._packed_counts(iter(relations)) for row in batch.to_pylist()), key=lambda row: row["range"])
    schema = mining.pa.schema([("range", mining.pa.int32()), ("n", mining.pa.int64()), ("data", mining.pa.binary())])
    batches = [mining.pa.RecordBatch.from_pylist([row], schema) for row in packed]
    found = [key for batch in mining._frequent_halves(iter(batches), 2) for key in batch.column(0).to_pylist()]
    assert found == [5, 1 << 31, (1 << 32) - 1]


@pytest.mark.parametrize("together", [1, 1 << 21])
def test_words_are_added_up_over_blocks(monkeypatch, together):
    monkeypatch.setattr(mining, "TOGETHER", together)
    kinds = {"lang": mining.pa.string(), "part": mining.pa.int32(), "words": mining.pa.list_(mining.pa.string()), "n": mining.pa.list_(mining.pa.int64())}
    rows = [("en", -1, [None], [1]), ("en", 0, ["a", "b"], [2, 3]), ("en", 0, ["b", "c"], [2, 9]), ("en", 0, ["a"], [2]), ("fr", 0, ["a"], [5])]
    batches = [mining.pa.RecordBatch.from_arrays([mining.pa.array(c, k) for c, k in zip(zip(*part), kinds.values())], list(kinds)) for part in (rows[:3], rows[3:])]
    found = [tuple(row.values()) for batch in mining._summed_words(iter(batches), 5) for row in batch.to_pylist()]
    assert sorted(found, key=str) == [("en", "b", 5), ("en", "c", 9), ("en", None, 1), ("fr", "a", 5)]


@pytest.mark.parametrize("together", [1, 1 << 21])
def test_phrases_are_added_up_over_blocks(monkeypatch, together):
    monkeypatch.setattr(mining, "TOGETHER", together)
    kinds = {"part": mining.pa.int32(), **dict.fromkeys(["key", "first", "n"], mining.pa.list_(mining.pa.int64()))}
    # Key 2 belongs to two phrases, which are frequent together.
    rows = [(0, [1, 2], [7, 8], [3, 2]), (0, [1, 2], [7, -9], [2, 3]), (0, [3], [7], [4]), (255, [-1], [7], [5])]
    batches = [mining.pa.RecordBatch.from_arrays([mining.pa.array(c, k) for c, k in zip(zip(*part), kinds.values())], list(kinds)) for part in (rows[:2], rows[2:])]
    found = [tuple(row.values()) for batch in mining._summed_phrases(iter(batches), 5) for row in batch.to_pylist()]
    assert sorted(found) == [(-1, 7, 5), (1, 7, 5), (2, -9, 3), (2, 8, 2)]


def test_phrases_of_many_blocks_make_few_rows():
    # 40 blocks with the same 5,000 words in a row, so the same 4,999 pairs.
    n = 5000
    keys = mining.np.random.default_rng(1).integers(0, 1 << 64, n, mining.np.uint64)
    block = mining.Relation(mining.np.arange(n), mining.np.arange(n), keys).packed()
    batch = mining.pa.RecordBatch.from_arrays([mining.pa.array([n] * 40), *(mining.pa.array([x] * 40, mining.pa.binary()) for x in block)], ["n", "data", "keys"])
    made = list(mining._key_counts(iter([batch]), mining.np.full(128, 255, mining.np.uint8)))
    assert sum(len(b) for b in made) <= 256
    assert sum(sum(b.column(3).flatten().to_pylist()) for b in made) == 40 * (n - 1)
