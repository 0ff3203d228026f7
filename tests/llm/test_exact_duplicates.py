import hashlib
import random
import re

from curata.llm.exact_duplicates import exact_duplicates


def brute_force(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i))
    return {
        i: (min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(content.encode()).hexdigest())
        for content, group in groups.items()
        for _, i in group
    }


def test_matches_comparison_of_contents(documents):
    rng = random.Random(2)
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "a\x1cb"), (1004, "a b"), (1005, "é "), (1006, "é")]
    rows += [(i, rng.choice(["", " ", "\x0b"]).join("ab" * rng.randrange(3)) + rng.choice(["", " ", "  "])) for i in range(300)]
    rng.shuffle(rows)
    got = exact_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == brute_force(rows)


def test_empty_table_repeated_rows_and_null_ids(documents):
    assert exact_duplicates(documents([])).count() == 0
    got = exact_duplicates(documents([(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True),
        (0, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]
