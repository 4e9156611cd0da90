import numpy as np

from reelrec.llm.top_k import nearest


def test_search_matches_brute_force(spark):
    r = np.random.default_rng(5)
    vectors = np.round(r.normal(size=(1500, 6)), 1)
    vectors[300:900] = vectors[300]
    odd = [(9000, None), (9001, [1.0, None, 0, 0, 0, 0]), (9002, [float("nan")] * 6), (9003, [float("inf")] * 6), (9004, []), (9005, [1.0]), (None, [1.0] * 6), (9006, [1e30] + [0.0] * 5)]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(i, v and [None if x is None else float(x) for x in v], "") for i, v in odd]
    table = spark.createDataFrame(rows, "id long, v array<double>, score string")
    got = {}
    for x in nearest(table, table.where("id % 50 = 0"), "id", "v", 5).orderBy("rank").collect():
        got.setdefault(x.query_id, []).append((x.rank, x.id, x.score))
    whole = np.floor(vectors * 256).astype(np.int64).astype(object)
    whole = np.vstack([whole, [[int(1e30) * 256] + [0] * 5]])
    ids = np.array([*range(1500), 9006])
    assert sorted(got) == list(range(0, 1500, 50))
    for q, found in got.items():
        scores = np.clip(whole @ whole[q], -(1 << 63), (1 << 63) - 1).astype(np.int64)
        best = [j for j in np.lexsort((ids, ~scores)) if ids[j] != q][:5]
        assert found == [(n, ids[j], scores[j]) for n, j in enumerate(best, 1)]


def test_few_candidates(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id long, v array<float>")
    assert [tuple(r) for r in nearest(table, table, "id", "v", 5).orderBy("query_id").collect()] == [(1, 1, 2, 131072), (2, 1, 1, 131072)]
    assert nearest(table.limit(0), table, "id", "v", 5).count() == 0


def test_large_components_count_in_full(spark):
    r = np.random.default_rng(6)
    vectors = r.normal(size=(400, 4)) * 10.0 ** r.integers(0, 9, size=(400, 1))
    vectors[7] = [300_000.0, -300_000.5, 0, 1]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())], "id long, v array<double>")
    whole = [[int(np.floor(x * 256)) for x in v] for v in vectors] + [[int(np.floor(x * 256)) for x in vectors[7]]]
    ids = [*range(400), 7]
    found = {}
    for x in nearest(table, table.where("id < 20"), "id", "v", 3).orderBy("rank").collect():
        found.setdefault(x.query_id, []).append((-x.score, x.id))
    for q in range(20):
        assert found[q] == sorted((-max(-(1 << 63), min((1 << 63) - 1, sum(a * b for a, b in zip(whole[q], v)))), i) for v, i in zip(whole, ids) if i != q)[:3]


def test_repeated_queries_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(50)], "id long, v array<double>")
    plan = nearest(table, table, "id", "v", 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
