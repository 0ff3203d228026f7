"""Every stage on rows whose ids repeat or are missing; all texts are made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

LONG = "the harbour office lists every boat that leaves before noon and returns after dark with its crew and cargo"


@pytest.fixture()
def stage(spark, scratch):
    """Runs a stage on a written table, as the pipeline does."""

    def run(function, docs, name="docs"):
        docs.write.parquet(f"{scratch}/{name}")
        out = function(spark, spark.read.parquet(f"{scratch}/{name}"), scratch)
        if function is not pipeline.tokenize:
            assert out.columns == docs.columns
        return out.collect()

    return run


def texts(rows):
    return Counter((r.doc_id, r.text) for r in rows)


def test_toxicity_keeps_clean_and_missing_texts(spark, documents, stage, scratch):
    rows = [(i, f"you are a worthless idiot {i}" if i % 3 == 0 else f"the boats leave at {i}") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    odd = [(None, "the boats leave at noon"), (None, None), (1, ""), (None, "you are a worthless idiot")]
    kept = texts(stage(pipeline.drop_toxic, documents(rows + odd)))
    assert kept == Counter([r for r in rows if r[0] % 3] + odd[:3])


def test_exact_duplicates_lose_no_text(documents, stage):
    rows = [(1, "some words"), (1, "other words here"), (2, "some  words"), (None, "no id"), (None, "no id either"), (None, "no id"), (3, None), (4, "")]
    kept = stage(pipeline.drop_exact_duplicates, documents(rows))
    assert Counter("".join((r.text or "").split()) for r in kept) == Counter(["somewords", "otherwordshere", "noid", "noideither", ""])


def test_near_duplicates_lose_no_text(documents, stage):
    rows = [(1, LONG), (1, "an entirely different text with seven words"), (None, LONG + " today"), (None, "one without an id"), (2, None), (2, "")]
    kept = texts(stage(pipeline.drop_near_duplicates, documents(rows)))
    assert kept[1, LONG] + kept[None, LONG + " today"] == 1
    assert all(kept[row] == 1 for row in [rows[1], *rows[3:]]) and kept.total() == 5


def test_mix_keeps_documents_without_an_id(documents, stage):
    rows = [(None if i % 2 else 7, f"{i} " * (i + 1)) for i in range(40)] + [(8, None), (9, " ")]
    mixed = texts(stage(pipeline.mix, documents(rows)))  # a single source is taken once, whole
    assert mixed == Counter(rows[:40])


def test_tokens_decode_to_the_text(documents, stage):
    rows = [(None, "naïve"), (1, LONG), (1, "again"), (2, "")]
    assert texts(stage(pipeline.tokenize, documents(rows))) == Counter(rows)


@pytest.mark.parametrize("name, function", pipeline.STAGES[1:])
def test_empty_tables_stay_empty(documents, stage, name, function):
    assert stage(function, documents([])) == []
