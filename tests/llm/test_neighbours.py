import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.llm.neighbours import hadamard, nearest_neighbours


@pytest.fixture
def vectors(spark):
    schema = "vec_id long, embedding array<float>, cell long, vector string"
    return lambda rows: spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in rows], schema)


def brute_force(rows, queries, k):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for q, a in usable:
        if q in queries:
            scored = [(-float((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())), i) for i, b in usable if i != q and len(a) == len(b)]
            out[q] = [(i, round(-s, 9)) for s, i in sorted((round(s, 12), i) for s, i in scored)[:k]]
    return out


def result(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(out[r.query_id])
    return out


def test_hadamard_keeps_lengths_and_inverts_itself():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x)


def test_recall_on_hard_vectors(vectors):
    rng = np.random.default_rng(1)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(3000, 64)).astype(np.float32).tolist())]
    want = brute_force(rows, set(range(0, 3000, 50)), 5)
    got = result(nearest_neighbours(vectors(rows), F.col("vec_id") % 50 == 0))
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_ties_and_unusable_vectors(vectors):
    rows = [(i, [1, 2, 3]) for i in range(40)] + [(i, [3, 1, 0.5]) for i in range(40, 44)]
    rows += [(50, None), (51, [0, 0, 0]), (52, [1, None, 2]), (53, [float("nan"), 1, 1]), (54, [float("inf"), 1, 1]), (55, []), (56, [1, 1]), (60, [1, 2])]
    queries = {0, 3, 30, 41, 50, 51, 52, 53, 56}
    got = result(nearest_neighbours(vectors(rows), F.col("vec_id").isin(*queries)))
    want = brute_force([r for r in rows if r[0] != 55], queries, 5)
    assert got == want and len(got[56]) == 1


def test_repeated_ids_leave_room_for_others(vectors):
    rng = np.random.default_rng(2)
    rows = [(1, [1, 2, 3])] * 7 + [(2, [1, 2, 3 + i / 1000]) for i in range(30)] + [(i, rng.normal(size=3).tolist()) for i in range(3, 12)]
    got = result(nearest_neighbours(vectors([(0, [1, 2, 3]), *rows]), F.col("vec_id") == 0))[0]
    best = {}
    for i, score in brute_force([(0, [1, 2, 3]), *rows], {0}, 1000)[0]:
        best[i] = max(score, best.get(i, -2))
    assert got == sorted(best.items(), key=lambda pair: (-pair[1], pair[0]))[:5]


def test_empty_table(vectors):
    assert nearest_neighbours(vectors([]), F.lit(True)).count() == 0
