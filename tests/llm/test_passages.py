import random
import re

from reelrec.llm.passages import remove_repeats


def slow(rows):
    seen, out = {}, {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for a in range(len(words) - 19):
            if seen.setdefault(tuple(words[a : a + 20]), (i, a)) != (i, a):
                gone |= set(range(a, a + 20))
        out[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


def test_removal_matches_brute_force(spark, words):
    r = random.Random(3)
    shared = [words(n, 50 + n).split() for n in (19, 20, 21, 60, 400)]
    rows = []
    for i in range(150):
        own = words(r.randint(0, 120), i).split()
        for _ in range(r.randint(0, 3)):
            at, part = r.randint(0, len(own)), list(r.choice(shared))
            if r.random() < 0.5:
                part[r.randrange(len(part))] = "changed"
            own[at:at] = part
        rows.append((i, r.choice([" ", "\n", " \t "]).join(own)))
    rows += [(200, "la " * 70), (201, "a b c d e " * 6), (202, None), (203, " "), (204, "x" * 3_000_000 + " " + rows[3][1]), (205, words(60_000, 9)), (206, words(60_000, 9))]
    got = remove_repeats(spark.createDataFrame([(i, t, "clash") for i, t in rows], "id long, text string, kept string"), "id", "text").collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in got} == slow(rows)


def test_repeated_ids_stay_apart(spark, words):
    text = words(30, 1)
    rows = [(1, text), (1, text), (1, words(40, 2)), (None, text)]
    got = sorted((r.id or 0, r.n_words, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect())
    assert got == [(0, 30, 30), (1, 30, 0), (1, 30, 0), (1, 40, 0)]
    assert remove_repeats(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0
