import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from curata.llm.repeated_passages import repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(rows, width):
    """Judge every window against all that start earlier, by comparing word lists."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in df.collect()}


def test_matches_comparison_of_word_lists(documents):
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(9, None), (2, ""), (4, " \t\n"), (5, "one two"), (1, "a " * 50), (7, "x y " + passage)]
    for i in range(10, 60):
        words = [rng.choice("abc") for _ in range(rng.randrange(60))]
        rows.append((i, " ".join(words) + rng.choice(["", " " + passage, "\n" + passage + " end"])))
    rows += [(i + 100, t) for i, t in rows[5:15]]
    for width in (3, 20):
        assert result(repeated_passages(documents(rows), width=width)) == brute_force(rows, width)


def test_intervals_are_maximal(documents):
    text = " ".join(map(str, range(40)))
    rows = repeated_passages(documents([(1, text), (2, "new " + text + " tail")]), width=20).collect()
    assert {r.doc_id: [tuple(x) for x in r.removed] for r in rows} == {1: [], 2: [(1, 41)]}


def test_empty_table_and_repeated_rows(documents):
    assert repeated_passages(documents([])).count() == 0
    rows = repeated_passages(documents([(1, "a b c d"), (1, "a b c d")]), width=3).collect()
    assert sorted(r.n_removed for r in rows) == [0, 4]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("ab \n", max_size=25), min_size=1, max_size=8))
def test_any_texts(documents, texts):
    rows = list(enumerate(texts))
    assert result(repeated_passages(documents(rows), width=4)) == brute_force(rows, 4)
