import random

import pytest
from pyspark.sql import functions as F

from curata.llm.toxicity import score_toxicity

# Texts and insults are made up for these tests.
INSULTS = ["blorgface", "snivelwort", "grubbins"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    texts, labels = [(900, None, 1), (901, "", 1)], [(900, 0, 3), (None, 1, 3), (12, None, 3), (5000, 1, 3)]
    for i in range(800):
        words = [f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(30)]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(INSULTS).title() + ","
        if rng.random() < (0.8 if toxic else 0.05):  # a group that is mostly named in toxic texts
            words[0] = "muslims"
        texts.append((i, " ".join(words), 1))
        labels.append((i, int(toxic), 3))
    texts += [(2000, "muslims wordaa wordbb", 1), (2001, "people wordaa wordbb", 1), (2002, "blorgface wordaa", 1)]
    return (
        spark.createDataFrame(texts, "doc_id long, text string, label int"),
        spark.createDataFrame(labels, "doc_id long, toxic int, text int"),
    )


def test_held_out_accuracy(labelled):
    scored = score_toxicity(*labelled, training=F.col("doc_id") % 4 != 2)
    rows = scored.where("doc_id < 800 and doc_id % 4 = 2").collect()
    assert len(rows) == 200
    assert sum((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in rows) >= 195


def test_swapped_groups_keep_their_score(labelled):
    fair, plain = ({r.doc_id: r.score for r in score_toxicity(*labelled, fairness=f).collect()} for f in (5.0, 0.0))
    assert abs(fair[2000] - fair[2001]) < 0.02 < plain[2000] - plain[2001]
    assert fair[2002] > 0.5
    assert len(fair) == 805 and fair[900] == fair[901] < 0.3


def test_no_rows_or_labels(labelled):
    documents, labels = labelled
    assert score_toxicity(documents.limit(0), labels).count() == 0
    assert {r.score < 0.3 for r in score_toxicity(documents, labels.limit(0)).collect()} == {True}
