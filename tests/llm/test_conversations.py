import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from curata.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, id long, part string"


def cheapest(turns):
    """Edits, cost and result by Dijkstra over (position, state), with the edits as tie-break."""
    queue, done = [(0, "", 0, 0, ())], set()
    while queue:
        cost, edits, at, state, kept = heapq.heappop(queue)
        if at == len(turns) and state in (0, 3):
            return edits, cost, kept
        if (at, state) in done:
            continue
        done.add((at, state))
        new = 3 if state == 2 else 2
        name = "assistant" if state == 2 else "user"
        heapq.heappush(queue, (cost + 3, edits + "I", at, new, (*kept, (name, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, state, kept))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more + 3, edits + "R", at + 1, new, (*kept, (name, text))))
                after = {("s", 0): 1, ("a", 2): 3}.get((role[:1], state), 2 if role[:1] == "u" and state != 2 else None)
                if after:
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, after, (*kept, (role, text))))


def expected(rows):
    """Per conversation what its report should say."""
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in groups.items():
        turns.sort()
        seen, faulty = set(), []
        for _, _, role, text in turns:
            end = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faulty.append((role, text, fault))
        edits, cost, kept = cheapest(faulty)
        numbers = {n for known, n, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [role[:1] for role, _, _ in faulty]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        counts = [sum(f == name for _, _, f in faulty) for name in ("blank", "duplicate", "truncated")]
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        out[conv] = (gaps, *counts, illegal, cost, edits, digest)
    return out


def reports(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = c.conversation_reports(c.repair_conversations(table)).collect()
    assert len({r.conv_id for r in got}) == len(got)
    return {r.conv_id: tuple(r)[1:] for r in got}


def invented(rng, conv, n):  # chat turns made up for the test
    for turn in range(n):
        role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
        text = rng.choice([f"Line {rng.randrange(9)}.", f"line {turn}", "Really?", f"No {turn}! ", "", " \n", None, f"Yes {turn}."])
        yield conv, rng.choice([turn * 50 + conv % 7, turn * 50, turn * 50]), role, text


def test_reports_equal_a_shortest_path_search(spark):
    rng = random.Random(7)
    rows = [row for conv in range(150) for row in invented(rng, conv, rng.randrange(1, 9))]
    rows += [(None, None, "user", "Who is this?"), (None, 3, "assistant", "Nobody."), (900, None, None, None)]
    rows += [(901, 5, "user", "Same."), (901, 5, "user", "Same."), (901, 2**40, "assistant", "Far away.")]
    assert reports(spark, rows) == expected(rows)


@pytest.mark.parametrize("pattern", ["mixed", "user", "blank"])
def test_long_conversations_are_stitched(spark, pattern):
    rng = random.Random(8)
    rows = list(invented(rng, 1, 400)) + list(invented(rng, 2, 5)) + list(invented(rng, 3, 90))
    if pattern != "mixed":  # no chunk forgets what follows it
        rows = [(conv, turn, "user", f"Turn {i}." if pattern == "user" else " ") for i, (conv, turn, _, _) in enumerate(rows)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        assert reports(spark, rows) == expected(rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_empty_table(spark):
    assert reports(spark, []) == {}
