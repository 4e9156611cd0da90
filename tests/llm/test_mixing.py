import pytest

from reelrec.llm.mixing import mix_documents, route, with_targets


def test_targets_stop_at_the_cap(spark):
    def targets(sizes, weights, total):
        rows = [(i, s, float(w)) for i, (s, w) in enumerate(zip(sizes, weights))]
        return [r.target for r in with_targets(spark.createDataFrame(rows, "i long, source_size long, weight double"), total).orderBy("i").collect()]

    assert targets([100, 100], [3, 1], 200) == [150, 50]
    assert targets([10, 100, 100], [3, 1, 2], 210) == pytest.approx([20, 190 / 3, 380 / 3])
    assert targets([10, 10], [1, 1], 100) == [20, 20]


def test_overlapping_sets_make_room_for_each_other():
    # The shared set has to serve the second source, though the first could use it up.
    assert route([50, 50], [[0], [0, 1]], [50, 50]) == [50, 50]
    assert route([50, 50], [[0, 1], [0]], [50, 50]) == [50, 50]
    assert route([10], [[0]], [100]) == [20]
    assert route([40, 40], [[0], [0]], [100]) == [60, 40]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 7), ["a"] if i % 3 else ["b"]) for i in range(300)] + [(300, None, [None]), (301, "x y", None), (302, "\u00a0 z", [None])]
    docs = spark.createDataFrame(rows, "id long, text string, sources array<string>")
    chosen, goals = mix_documents(docs, "id", "text", "sources")
    first = {r.id: (r.size, r.taken) for r in chosen.collect()}
    assert len(first) == 303 and first[300] == (0, 0) and first[301] == (2, 0) and first[302][0] == 2
    assert all(0 <= taken <= 2 * size for size, taken in first.values())
    for goal in goals.collect():
        taken = sum(first[i][1] for i, _, s in rows if s == [goal.source])
        assert abs(taken - goal.target) <= 1
    again, _ = mix_documents(docs.repartition(5), "id", "text", "sources")
    assert {r.id: (r.size, r.taken) for r in again.collect()} == first
    assert mix_documents(docs.limit(0), "id", "text", "sources")[0].count() == 0


def test_every_document_may_have_its_own_source(spark):
    # Made-up site names; two words each, so that weights of 3, 1 and 2 give 4 (the most), 5/3 and 10/3 words.
    docs = spark.range(10_200).selectExpr("id", "'a b' as text", "array(format_string('site%05d.example', id)) as sources")
    chosen, goals = mix_documents(docs, "id", "text", "sources")
    assert {(r.id % 3, r.taken) for r in chosen.collect()} == {(0, 4), (1, 2), (2, 3)}
    assert goals.count() == 10_200


def test_shared_documents_leave_other_sources_alone(spark):
    rows = [(1, "w " * 50, ["a"]), (2, "w " * 50, ["b", "a"]), (3, "w " * 80, ["c"]), (4, "w " * 9, [])]
    chosen, goals = mix_documents(spark.createDataFrame(rows, "id long, text string, sources array<string>"), "id", "text", "sources", (1, 1, 1), 150 / 189)
    assert [tuple(r) for r in goals.orderBy("source").collect()] == [("a", 100, 50), ("b", 50, 50), ("c", 80, 50)]
    assert {r.id: r.taken for r in chosen.collect()} == {1: 50, 2: 50, 3: 50, 4: 0}


def test_takings_are_those_of_the_flow(spark):
    """Every set of sources takes what ``route`` gives it, single sources included; repeated rows count each."""
    rows = [(i % 40, "w " * (i % 9), s) for i, s in enumerate([["a"], ["a", "b"], ["b", "c"], ["d"], ["e", "f"], ["f"], [None, "a"]] * 12)]
    chosen, goals = mix_documents(spark.createDataFrame(rows, "id long, text string, sources array<string>"), "id", "text", "sources")
    quota = {r.source: round(r.target) for r in goals.collect()}
    names = sorted(quota, key=lambda s: (s is None, s))
    taken, sizes = {}, {}
    for r in chosen.collect():
        own = tuple(sorted((names.index(s) for s in r.sources)))
        taken[own], sizes[own] = taken.get(own, 0) + r.taken, sizes.get(own, 0) + r.size
    assert chosen.count() == len(rows) and sum(taken.values()) == sum(route(list(sizes.values()), [list(s) for s in sizes], [quota[n] for n in names]))
    for own in ((3,),):
        assert taken[own] == min(quota["d"], 2 * sizes[own])


def test_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "word " * 2_000_000, ["a"]), (2, "one", ["a"])], "id long, text string, sources array<string>")
    chosen, _ = mix_documents(docs, "id", "text", "sources")
    assert {r.id: r.size for r in chosen.collect()} == {1: 2_000_000, 2: 1}
