"""Answers from a stored index, and search scores against labels."""

import math
from dataclasses import replace

import pytest
from curata.plans import search


def test_stored_index_answers_like_a_fresh_one(spark, small, scratch):
    search.build_search_index(spark, small, out_dir=f"{scratch}/index")
    stored = search.answer_from_index(spark, small, f"{scratch}/index")
    fresh = search.run_search(search.corpus(spark, small), search.questions(spark, small)).answers
    assert sorted(stored.collect(), key=str) == sorted(fresh.select(stored.columns).collect(), key=str)
    other = replace(search.DEFAULT_EMBEDDER, name="another model")
    with pytest.raises(search.EmbedderMismatchError):
        search.load_search_index(spark, f"{scratch}/index", other)
