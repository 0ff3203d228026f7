import random
import re

import pytest

from curata.llm import near_duplicates as nd
from curata.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute_force(rows, n, percent):
    """Compare all pairs of sets and follow the links."""
    sets = {i: shingles(t, n) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    pairs = [
        (i, j)
        for i in sets
        for j in sets
        if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    while changed:
        changed = False
        for i, j in pairs:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


def corpus(seed):
    rng = random.Random(seed)
    rows = [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "ONE "), (505, "one two"), (506, "one two\tthree")]
    at = 0
    for size in (7, 12, 30, 80, 200):
        for _ in range(4):
            base = [f"w{rng.randrange(4000)}" for _ in range(size)]
            for _ in range(rng.randrange(1, 9)):
                words = list(base)
                for _ in range(rng.randrange(1 + size // 15)):
                    words[rng.randrange(size)] = f"v{rng.randrange(4000)}"
                rows.append((at, " ".join(words)))
                at += 1
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_bytes", [4 << 20, 1500])
def test_groups_match_comparison_of_all_pairs(documents, monkeypatch, block_bytes):
    monkeypatch.setattr(nd, "BLOCK_BYTES", block_bytes)
    rows = corpus(block_bytes)
    got = nd.near_duplicates(documents(rows), shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 3, 85)
    assert len(got) == len(rows)


def test_empty_table_and_null_ids(documents):
    assert nd.near_duplicates(documents([])).count() == 0
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (2, "A b c")]
    got = sorted((r.doc_id or 0, r.component_id) for r in nd.near_duplicates(documents(rows)).collect())
    assert got == [(0, None), (2, 2), (3, 2), (3, 2)]


def test_a_large_group_needs_few_links_per_text(documents, monkeypatch):
    rng, links = random.Random(8), []

    def counted(edges):
        links.append(edges.count())
        return components(edges)

    components = nd.connected_components
    monkeypatch.setattr(nd, "connected_components", counted)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        words = list(base)
        words[rng.randrange(150)] = f"v{i}"
        rows.append((i, " ".join(words)))
    got = nd.near_duplicates(documents(rows), shingle=3, percent=85).collect()
    assert {r.component_id for r in got} == {0}
    assert links[0] < 2 * len(rows)


def test_components_of_paths_hubs_and_loops(spark):
    rng = random.Random(2)
    names = rng.sample(range(1000), 200)
    edges = list(zip(names[:60], names[1:61], strict=False))  # a path through shuffled ids
    edges += [(max(names) + 1, x) for x in names[70:100]]  # a hub above its neighbours
    edges += [(names[150], names[150]), (names[151], names[152]), (names[152], names[151])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    want = {}
    for part in (names[:61], [max(names) + 1, *names[70:100]], names[151:153]):
        want |= dict.fromkeys(part, min(part))
    assert got == want
