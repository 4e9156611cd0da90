import random
import re

import pytest
import xxhash

from reelrec.llm.components import connected_components
from reelrec.llm.simhash import fingerprint, near_duplicates


def slow_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition(words):
    for text in (None, "", " \n", "One", "a b c", "A b c D", "É é\x0b\x1c x\u00a0y z w", words(300, 1), "a a a a a a"):
        assert fingerprint(text and text.encode()) & (2**64 - 1) == slow_fingerprint(text)


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, words, seed):
    r, rows = random.Random(seed), []
    for family in range(12):
        base = words(120, 100 * seed + family).split()
        for _ in range(12):
            own = list(base)
            for _ in range(r.randint(0, 2)):
                own[r.randrange(len(own))] = "changed"
            rows.append((len(rows), " ".join(own), "clash"))
    rows += [(900, None, ""), (901, "  ", ""), (5, rows[5][1], "")]
    got = near_duplicates(spark.createDataFrame(rows, "id long, text string, component string"), "id", "text").collect()
    assert len(got) == len(rows)
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    root = {i: i for i in prints}
    for _ in range(len(root)):
        new = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == root:
            break
        root = new
    assert {r.id: r.component for r in got} == root


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0


def test_long_chains_and_stars_connect(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(7, 7), (5000, 5001), (5001, 5000)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    parts = {}
    for r in got:
        parts.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, parts.values())) == [2, 200, 301]
