import collections
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from curata.llm.class_lm import exchange_classes, score_texts

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*WORD.findall(lower), None]


def test_unigram_scores_match_counts(documents):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["The", "the", "É", "é", "a.", "b", f"w{rng.randrange(99)}"]) for _ in range(rng.randrange(40)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " \n"), (7, "repeated id"), (104, "x" * 400_000)]
    counts = collections.Counter(t for i, x in rows if i % 4 for t in tokens(x))
    n, v = counts.total(), len(counts)
    got = score_texts(documents(rows), F.col("doc_id") % 4 != 0).collect()
    assert len(got) == len(rows)
    want = {}
    for i, x in rows:
        own = tokens(x)
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        want.setdefault(i, []).append((len(own), sum(counts[t] > 0 for t in own), n, round(base, 6)))
    seen = {}
    for r in got:
        assert r.training == (r.doc_id % 4 != 0)
        seen.setdefault(r.doc_id, []).append((r.n_tokens, r.n_known, r.train_tokens, round(r.unigram_score, 6)))
    assert {k: sorted(x) for k, x in seen.items()} == {k: sorted(x) for k, x in want.items()}


def test_word_order_helps_on_held_out_texts(documents):
    rng = random.Random(4)
    kinds = [[f"{k}{i}" for i in range(8)] for k in "xyz"]
    rows = [(i, " ".join(rng.choice(kinds[j % 3]) for j in range(60))) for i in range(200)]
    got = score_texts(documents(rows), F.col("doc_id") % 10 != 0, share=0.01, classes=6).where("not training").collect()
    assert all(r.score > 0.8 * r.unigram_score for r in got)  # log10: about a third of the choices are left


def test_rare_words_get_classes_of_their_own(documents):
    rng = random.Random(6)  # a's follow "the" and b's "of": two frequent words and 1000 rare ones of one form

    def word(kind):
        return kind * 4 if rng.random() < 0.5 else f"{kind}{rng.randrange(500):03}"

    texts = [" ".join(f"the {word('a')} of {word('b')}" for _ in range(15)) for _ in range(500)]
    got = score_texts(documents(list(enumerate(texts))), F.col("doc_id") % 10 != 0, classes=8).where("not training").collect()
    rare = {i: len(re.findall(r"\d+", text)) for i, text in enumerate(texts)}
    lost = [-r.score - 30 * math.log10(2) - rare[r.doc_id] * math.log10(500) for r in got]
    assert sum(lost) / len(lost) < 4  # log10, beyond what nobody can know; with one class for all rare words it is 11


def test_classes_group_words_that_occur_alike():
    bigrams = np.zeros((12, 12), np.int64)
    for u in range(12):
        for v in range(12):
            bigrams[u, v] = 50 + u if v % 3 == (u + 1) % 3 else 1
    own = exchange_classes(bigrams, 3)
    assert all(len(set(own[k::3])) == 1 for k in range(3)) and len(set(own)) == 3


def test_no_rows_and_no_training(documents):
    assert score_texts(documents([]), F.lit(True)).count() == 0
    (row,) = score_texts(documents([(1, "a b")]), F.lit(None).cast("boolean")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
