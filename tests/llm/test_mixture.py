import random

import pytest
from pyspark.sql import functions as F

from curata.llm.mixture import mix_sources


def targets(sizes):
    """Share by weight, cap, and share the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    out, free, left = {}, set(names), sum(sizes.values())
    while True:
        whole = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / whole > 3 * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / whole for s in free}
        for s in over:
            out[s] = 3 * sizes[s]
            left -= out[s]
        free -= over


def test_sources_reach_their_targets(documents):
    rng = random.Random(9)
    rows = {s: [(s_no * 10_000 + i, "w " * rng.randrange(1, 60)) for i in range(n)] for s_no, (s, n) in enumerate([("é", 900), ("a", 40), ("B", 300), (None, 500), ("z", 3)])}
    table = None
    for source, part in rows.items():
        df = documents(part, source)
        table = df if table is None else table.unionByName(df)
    table = table.unionByName(documents([(99_999, None), (99_998, "")], "empty"))
    got = mix_sources(table).collect()
    assert len(got) == sum(map(len, rows.values())) + 2
    sizes = {s: sum(len(t.split()) for _, t in part) for s, part in rows.items()} | {"empty": 0}
    want = targets(sizes)
    source_of = {i: s for s, part in rows.items() for i, _ in part} | {99_999: "empty", 99_998: "empty"}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[source] += r.taken
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 60  # one document
    again = {r.doc_id: r.taken for r in mix_sources(table.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in got}


def test_expected_copies_do_not_depend_on_size(documents):
    rows = documents([(i, "w " * (1 if i % 2 else 40)) for i in range(4000)], "a").unionByName(
        documents([(i + 5000, "w " * 20) for i in range(4000)], "b")
    )
    mixed = mix_sources(rows).where("doc_id < 5000").groupBy("size").agg(F.avg(F.col("taken") / F.col("size")).alias("copies"))
    assert all(abs(r.copies - 2 / 3) < 0.05 for r in mixed.collect())


def test_repeated_rows_are_all_kept(documents):
    rows = documents([(None, "w w")] * 1500, "a").unionByName(documents([(2, "w " * 3000)], "b"))
    got = {r.doc_id: r for r in mix_sources(rows).groupBy("doc_id").agg(F.count("*").alias("n"), F.sum("taken").alias("taken")).collect()}
    assert {i: r.n for i, r in got.items()} == {None: 1500, 2: 1}
    assert abs(got[None].taken - 2000) <= 2


def test_empty_table(documents):
    assert mix_sources(documents([])).count() == 0
