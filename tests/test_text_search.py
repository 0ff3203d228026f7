"""Chunking, tokens and BM25 against plain-Python models and a small invented corpus."""

import math
import unicodedata

from curata.operators import keyword, text_index


def py_sentences(text):
    """Walk the characters: a sentence ends where white space follows a closing mark."""
    found, begin = [], 0
    for at, ch in enumerate(text):
        if ch.isspace() and begin < at and text[at - 1] in ".!?":
            found.append(text[begin:at])
            begin = at + 1
        elif ch.isspace() and begin == at:
            begin = at + 1
    tail = text[begin:].strip()
    found = [f.strip() for f in found] + ([tail] if tail else [])
    return [f for f in found if f] or [text]


def py_tokens(text):
    out, cur = [], []
    for ch in (text or "").lower():
        if ch == "_" or unicodedata.category(ch)[0] in "LN":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


# An invented corpus of house rules, with one question that a single rule answers.
DOCS = [
    ("H-1", "Quiet hours", "Noise", "Music stops at ten in the evening. Drums stay in the cellar."),
    ("H-2", "Bicycles", "Storage", "Every bicycle hangs on its numbered hook."),
    ("H-3", "Lost keys", "Security", "Whoever loses a key tells the caretaker within a day and pays for the new lock."),
    ("H-4", "Laundry", "Shared rooms", "The drying room is free on Mondays! Bring your own pegs."),
    ("H-5", "Plants", "Balcony", "Flower boxes hang on the inner side of the railing."),
]
QUESTION = "Who pays when a resident loses a key?"


def _corpus(spark):
    return spark.createDataFrame(DOCS, "regulation_id STRING, title STRING, category STRING, text STRING")


def test_sentences_match_python(spark):
    # Invented texts exercising marks, abbreviations, decimals and unusual spaces.
    texts = ["A b. C d!  E? f g. H 3.5 e.g. x", "No mark\nhere", "   ", "Trail. ", "x.\x1cy"]
    df = spark.createDataFrame([(f"T{i}", "t", "c", t) for i, t in enumerate(texts)], "regulation_id STRING, title STRING, category STRING, text STRING")
    rows = text_index.chunk_sentences(df).orderBy("source", "chunk_index").collect()
    got = {}
    for r in rows:
        got.setdefault(r.source, []).append(r.text)
        assert r.chunk_id == f"{r.source}_chunk_{r.chunk_index}"
    for i, t in enumerate(texts):
        assert got[f"T{i}"] == py_sentences(t)


def test_tokens_match_python(spark):
    texts = ["Été ça 3.5 student's naïve x_y", "ΣΑΣ İstanbul", "", None, "STRASSE Straße"]
    df = spark.createDataFrame(list(enumerate(texts)), "query_id INT, question STRING")
    got = {r.query_id: r.tokens for r in text_index.tokenize(df, "query_id", "question").collect()}
    for i, t in enumerate(texts):
        assert got[i] == py_tokens(t)


def test_bm25_pads_with_zero_scores(spark):
    chunks = text_index.chunk_sentences(_corpus(spark))
    index = text_index.build_keyword_index(chunks)
    assert index.stats.n_chunks == 7
    q = text_index.tokenize(spark.createDataFrame([(1, "railing pegs")], "query_id BIGINT, question STRING"), "query_id", "question")
    top = keyword.keyword_topk(index, q, 5).orderBy("rank").collect()
    # "pegs" stands in the shorter chunk; the other three share no word and go by id.
    assert [r.chunk_id for r in top] == ["H-4_chunk_1", "H-5_chunk_0", "H-1_chunk_0", "H-1_chunk_1", "H-2_chunk_0"]
    assert [r.score > 0 for r in top] == [True, True, False, False, False]


def test_bm25_matches_brute_force(spark, small):
    from curata.plans import search

    index = search.keyword_index(spark, small)
    qt = search.question_tokens(spark, small)
    chunks = {r.chunk_id: r.tokens for r in index.chunk_tokens.collect()}
    questions = {r.query_id: r.tokens for r in qt.collect()}
    n = len(chunks)
    avgdl = sum(len(t) for t in chunks.values()) / n
    df = {}
    for toks in chunks.values():
        for t in set(toks):
            df[t] = df.get(t, 0) + 1
    raw = {t: math.log(n - d + 0.5) - math.log(d + 0.5) for t, d in df.items()}
    floor = 0.25 * sum(raw.values()) / len(raw)
    idf = {t: (v if v >= 0 else floor) for t, v in raw.items()}
    got = {(r.query_id, r.chunk_id): r.score for r in keyword.bm25_scores(index, qt).collect()}
    expected = {}
    for qid, qtoks in questions.items():
        for cid, ctoks in chunks.items():
            shared = set(qtoks) & set(ctoks)
            if not shared:
                continue
            s = 0.0
            for t in qtoks:
                tf = ctoks.count(t)
                if tf:
                    s += idf[t] * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * len(ctoks) / avgdl))
            expected[(qid, cid)] = s
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
    top = keyword.keyword_topk(index, qt, 5).collect()
    by_q = {}
    for r in top:
        by_q.setdefault(r.query_id, []).append((r.rank, r.chunk_id, r.score))
    for qid in questions:
        ranked = sorted(((-expected.get((qid, c), 0.0), c) for c in chunks))[:5]
        assert [c for _, c, _ in sorted(by_q[qid])] == [c for _, c in ranked]


def test_bounds_keep_the_best_chunks_and_skip_most_others(spark):
    # Invented rules: one common word everywhere, one rare word in a few, repeated texts that tie.
    words = ["oven", "gate", "roof", "lamp", "desk", "bell", "pipe", "sofa"]
    rows = [
        (f"R{i:03}", "t", "c", " ".join(["rule"] * (1 + i % 3) + [words[i % 8], words[i // 8 % 8]] + ["siren"] * (i % 40 == 7)))
        for i in range(400)
    ]
    corpus = spark.createDataFrame(rows, "regulation_id STRING, title STRING, category STRING, text STRING")
    index = text_index.build_keyword_index(text_index.chunk_sentences(corpus))
    asked = [(1, "rule siren"), (2, "rule oven gate gate"), (3, "siren bell"), (4, "rule"), (5, "nothing here"), (6, None)]
    qt = text_index.tokenize(spark.createDataFrame(asked, "query_id BIGINT, question STRING"), "query_id", "question")
    scores = {(r.query_id, r.chunk_id): round(r.score, 9) for r in keyword.bm25_scores(index, qt).collect()}
    chunks = [r.chunk_id for r in index.chunks.collect()]
    for k in (1, 5, 30):
        got = {}
        for r in keyword.keyword_topk(index, qt, k).orderBy("rank").collect():
            got.setdefault(r.query_id, []).append((-round(r.score, 9), r.chunk_id))
        for query, _ in asked:
            assert got[query] == sorted((-scores.get((query, c), 0.0), c) for c in chunks)[:k]
    weighted = keyword.weighted_terms(index, keyword.question_terms(qt.where("query_id = 1")))
    assert keyword.promising_scores(index, weighted, 5).count() < keyword.term_contributions(index, weighted).count() / 10


def test_answers_cite_in_rank_order(spark):
    from curata.plans.search import run_search

    qs = spark.createDataFrame([(1, QUESTION)], "query_id BIGINT, question STRING")
    run = run_search(_corpus(spark), qs)
    answer = run.answers.first()
    assert answer.citations[0].source == "H-3"
    assert answer.grounded_answer == answer.citations[0].text
    assert len(answer.citations) == 3
    reranked = run.reranked.orderBy("rank").collect()
    scores = [r.rerank_score for r in reranked]
    assert scores == sorted(scores, reverse=True)


def test_corpus_chunks_match_python(spark, small):
    from curata.plans import search

    corpus = {r.regulation_id: r.text for r in search.corpus(spark, small).collect()}
    got = {}
    for r in search.chunk_sentences(spark, small).collect():
        got.setdefault(r.source, {})[r.chunk_index] = r.text
    assert got.keys() == corpus.keys()
    for rid, text in corpus.items():
        assert [got[rid][i] for i in range(len(got[rid]))] == py_sentences(text)
    tokens = {r.chunk_id: r.tokens for r in search.tokenize_chunks(spark, small).collect()}
    for rid, pieces in got.items():
        for i, piece in pieces.items():
            assert tokens[f"{rid}_chunk_{i}"] == py_tokens(piece)


def _search(spark, texts, question):
    rows = [(f"R{i:03}", "t", "c", text) for i, text in enumerate(texts)]
    corpus = spark.createDataFrame(rows, "regulation_id STRING, title STRING, category STRING, text STRING")
    index = text_index.build_keyword_index(text_index.chunk_sentences(corpus))
    asked = spark.createDataFrame([(1, question)], "query_id BIGINT, question STRING")
    return index, text_index.tokenize(asked, "query_id", "question")


def test_common_words_leave_only_the_best_chunks(spark):
    # Invented rules that all hold the word asked for.
    index, qt = _search(spark, ["rule " * (1 + i % 3) + f"w{i}" for i in range(300)], "rule")
    weighted = keyword.weighted_terms(index, keyword.question_terms(qt))
    assert keyword.promising_scores(index, weighted, 5).count() == 5


def test_parallel_token_counts_tie_by_chunk_id(spark):
    # Invented texts with the same mix of words at different lengths: all cosines are equal.
    index, qt = _search(spark, [("oven " * n + "gate " * n).strip() for n in (8, 1, 4, 2, 16, 32)], "oven")
    found = keyword.token_cosine_topk(index, qt, 4)
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()  # no row per pair
    top = found.orderBy("rank").collect()
    assert [r.chunk_id for r in top] == [f"R{i:03}_chunk_0" for i in range(4)]


def test_scores_are_summed_where_the_chunks_are(spark):
    index, qt = _search(spark, [f"oven gate w{i}" for i in range(20)], "oven gate")
    scores = keyword.bm25_scores(index, qt)
    assert "hashpartitioning(query_id" not in scores._jdf.queryExecution().executedPlan().toString()
    assert scores.count() == 20


def test_postings_are_counted_where_the_chunks_are(spark):
    tokens = spark.createDataFrame([("a", ["oven", "gate", "oven"], 3), ("b", [], 0)], "chunk_id STRING, tokens ARRAY<STRING>, n_tokens INT")
    posted = text_index.postings(tokens)
    assert "Exchange" not in posted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, posted.collect())) == [("a", "gate", 1, 3), ("a", "oven", 2, 3)]


def test_answers_join_stored_hits(spark, small):
    from curata.plans import search

    for query in (search.attach_chunk_metadata, search.keyword_answers, search.grounded_answers):
        assert "CoGroups" not in query(spark, small)._jdf.queryExecution().executedPlan().toString()


def test_reranked_chunks_are_stored(spark):
    from curata.plans.search import run_search

    run = run_search(_corpus(spark), spark.createDataFrame([(1, QUESTION)], "query_id BIGINT, question STRING"))
    assert "Window" not in run.reranked._jdf.queryExecution().executedPlan().toString()


def test_index_tables_are_searched_where_they_were_written(spark, scratch):
    from curata.plans.search import run_search

    run = run_search(_corpus(spark), spark.createDataFrame([(1, QUESTION)], "query_id BIGINT, question STRING"), out=scratch)
    for frame, name in ((run.chunks, "chunks"), (run.chunk_vectors, "vectors")):
        assert all(f"{scratch}/{name}/" in path for path in frame.inputFiles())
