import hashlib
import re

import numpy as np

from reelrec.llm.exact_dedup import _placed, document_keys, find_repeats, group_winners, mark_duplicates


def test_hash_is_minimal_and_perfect():
    r = np.random.default_rng(1)
    for n in (1, 2, 5, 3000):
        a, b = r.integers(0, 2**31 - 1, n), r.integers(1, 2**31 - 1, n)
        seeds, slots = _placed(a, b, a % max(1, n // 4))
        assert sorted(slots) == list(range(n))
        assert ((a + seeds * b) % (2**31 - 1) % n == slots).all()


def test_groups_match_brute_force(spark):
    texts = ["a b", "ab", "a  b", "\u00a0ab", None, "", " \n\x0b", "x" * 2_000_000, *(f"t{i % 40}" + " " * (i % 3) for i in range(300)), "ab "]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in mark_duplicates(spark.createDataFrame(rows, "id long, text string, keep string"), "id", "text").collect()}
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, i in g}
    assert got == want


def test_rows_outside_the_history_group_on_their_own(spark):
    old = group_winners(document_keys(spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string"), "id", "text"))
    new = document_keys(spark.createDataFrame([(5, "a"), (6, "c"), (7, "c"), (None, "c")], "id long, text string"), "id", "text")
    assert {(r.id, r.keep) for r in find_repeats(new, old).collect()} == {(5, 1), (6, 6), (7, 6), (None, 6)}
    assert find_repeats(new.limit(0), old.limit(0)).count() == 0
