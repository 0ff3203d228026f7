"""Version histories and change-set audits against plain loops over the same rows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from curata.operators.change_audit import audit_change_sets
from curata.operators.history import version_history


def test_version_history_matches_a_loop(spark):
    rng = random.Random(5)
    start = datetime(2026, 3, 1)
    rows = [
        (rng.choice("AAAB"), rng.choice(["x", "y", None]), start + timedelta(hours=rng.randrange(100)), n)
        for n in range(200)
    ]
    df = spark.createDataFrame(rows, "k STRING, v STRING, at TIMESTAMP, n INT")
    expected = []
    for key in "AB":
        versions, last = [], ()
        for _, v, at, _ in sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[3])):
            if last != (v,):
                versions.append([key, len(versions) + 1, v, at, None])
                last = (v,)
        for one, two in zip(versions, versions[1:]):
            one[4] = two[3]
        expected += map(tuple, versions)
    found = version_history(df, "k", ["v"], ["at", "n"])
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected


def test_change_set_audit_matches_a_loop(spark):
    rng = random.Random(8)
    target = ["A", "A", "B", None]
    changes = [(b, rng.choice(["A", "B", *"CDEFGHIJKLMN", None])) for b in range(4090, 4102) for _ in range(rng.randrange(1, 5))]
    table, expected = list(target), []
    for b in sorted({b for b, _ in changes}):
        keys = [k for c, k in changes if c == b]
        clash = sorted({k for k in keys if k is not None and k in table and keys.count(k) > 1})
        old = [k for k in keys if k is not None and k in table] if not clash else []
        new = [k for k in keys if k is None or k not in table] if not clash else []
        size = len(table)
        table += new
        expected.append(
            (b, len(keys), len(old), len(new), len(keys) if clash else 0, sorted(set(old)), sorted({k for k in new if k}), clash, size, len(table))
        )
    assert any(row[4] for row in expected) and not all(row[4] for row in expected)
    found = audit_change_sets(
        spark.createDataFrame([(k,) for k in target], "regulation_id STRING"),
        spark.createDataFrame(changes, "batch_id BIGINT, regulation_id STRING"),
    )
    assert [tuple(r) for r in found.orderBy(F.col("batch_id")).collect()] == expected
