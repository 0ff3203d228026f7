"""Search jobs over the active corpus: chunking, keyword and vector search, fusion,
reranking and cited answers for a whole table of questions.

The corpus is silver: per regulation the latest bronze row, kept if active.  Questions
are ``query_id, question``; a null question counts as empty text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import fusion, keyword, relevance, text_index, vectors
from curata.plans.curation import GateResult, silver_rows
from curata.session import configure, fresh_dir, spread, table_path, materialize
from curata.sources.tables import overwrite_table, scan_table, write_json

DEFAULT_EMBEDDER = vectors.HashingEmbedder()
DEFAULT_SCORER = fusion.TokenOverlapScorer()


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active corpus: id, title, category and text of each silver regulation."""
    return text_index.corpus_of(silver_rows(_read(spark, tables_dir, "bronze_regulations")))


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The question table: ``query_id, question``."""
    return spread(_read(spark, tables_dir, "questions").select("query_id", "question"))


def chunks_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_index.chunk_sentences(corpus(spark, tables_dir))


def chunk_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence chunks of every active regulation with id, title and category."""
    return chunks_of(spark, tables_dir)


def tokenize_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every chunk."""
    return text_index.tokenize(chunks_of(spark, tables_dir), "chunk_id")


def tokenize_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every question, the same way as chunks."""
    return text_index.tokenize(questions(spark, tables_dir), "query_id", "question")


def keyword_index(spark: SparkSession, tables_dir: str) -> text_index.KeywordIndex:
    """The keyword index over the active corpus (chunks checkpointed once)."""
    return text_index.build_keyword_index(materialize(chunks_of(spark, tables_dir), "chunks"))


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk count, mean chunk length, vocabulary size and the IDF floor, in one row."""
    c = materialize(corpus(spark, tables_dir), "c")
    index = text_index.build_keyword_index(text_index.chunk_sentences(c))
    return text_index.stats_frame(spark, index.stats, c.count())


def bm25_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency, raw IDF and floored IDF of every token."""
    return keyword_index(spark, tables_dir).terms


def question_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize_questions(spark, tables_dir)


def bm25_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Okapi BM25 score of every chunk sharing a word with a question."""
    return keyword.bm25_scores(keyword_index(spark, tables_dir), question_tokens(spark, tables_dir))


def keyword_topk(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best chunks per question by BM25, zero scores included."""
    return keyword.keyword_topk(keyword_index(spark, tables_dir), question_tokens(spark, tables_dir), k)


def attach_chunk_metadata(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Keyword hits with their chunk's text, source, title and category."""
    index = keyword_index(spark, tables_dir)
    hits = materialize(keyword.keyword_topk(index, question_tokens(spark, tables_dir), k), "hits")
    return keyword.attach_metadata(hits, index.chunks).select(
        "query_id", "rank", "chunk_id", "score", "text", "source", "title", "category"
    )


def keyword_answers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Answers from keyword search alone: the best chunk verbatim plus ``k`` citations."""
    index = keyword_index(spark, tables_dir)
    hits = materialize(keyword.keyword_topk(index, question_tokens(spark, tables_dir), k), "hits")
    return fusion.grounded_answers(hits, questions(spark, tables_dir), index.chunks)


def unanswerable_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions sharing no word with the corpus."""
    return keyword.unanswerable(keyword_index(spark, tables_dir), question_tokens(spark, tables_dir), questions(spark, tables_dir))


def embed_chunks(spark: SparkSession, tables_dir: str, embedder=DEFAULT_EMBEDDER, out_dir: str | None = None) -> DataFrame:
    """Embed every chunk and replace the stored vector collection with the result."""
    vecs = vectors.chunk_vectors(chunks_of(spark, tables_dir), embedder).select(
        "chunk_id", "source", "title", "category", "text", "embedding"
    )
    path = out_dir or fresh_dir(spark, "vectors")
    overwrite_table(vecs, path)
    return scan_table(spark, path)


def vector_topk(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Exact ``k`` nearest other vectors of every stored vector."""
    emb = spread(_read(spark, tables_dir, "embeddings"))
    v = emb.select(F.col("vec_id").alias("qid"), F.col("embedding").alias("vec"))
    hits = vectors.nearest_neighbours(v, v.withColumnRenamed("qid", "cid"), k=k, exclude_self=True)
    return hits.select(F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("neighbor_id"), "distance")


def vector_topk_approx(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Approximate ``k`` nearest other vectors of every stored vector, from an inverted-file index."""
    emb = spread(_read(spark, tables_dir, "embeddings"))
    v = emb.select(F.col("vec_id").alias("qid"), F.col("embedding").alias("vec"))
    hits = vectors.ivf_neighbours(v, k=k)
    return hits.select(F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("neighbor_id"), "distance")


def _vector_hits(qs: DataFrame, chunk_vecs: DataFrame, embedder, k: int) -> DataFrame:
    qv = embedder.embed(qs.select("query_id", "question"), "query_id", "question")
    return vectors.vector_search(qv, chunk_vecs, k)


def vector_search(spark: SparkSession, tables_dir: str, k: int = 5, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """The ``k`` chunks nearest to each question in the embedding space."""
    chunk_vecs = vectors.chunk_vectors(chunks_of(spark, tables_dir), embedder)
    chunk_vecs = materialize(chunk_vecs.select("chunk_id", "embedding"), "chunk_vecs")
    return _vector_hits(questions(spark, tables_dir), chunk_vecs, embedder, k)


def rrf_fuse(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Token-cosine and BM25 lists fused by reciprocal rank fusion, per question."""
    index = keyword_index(spark, tables_dir)
    qt = materialize(question_tokens(spark, tables_dir), "qt")
    return fusion.rrf_fuse(keyword.token_cosine_topk(index, qt, k), keyword.keyword_topk(index, qt, k))


@dataclass
class SearchRun:
    """Intermediate and final frames of one search run."""

    chunks: DataFrame
    chunk_vectors: DataFrame
    vector_hits: DataFrame
    keyword_hits: DataFrame
    fused: DataFrame
    reranked: DataFrame
    answers: DataFrame


@dataclass
class SearchIndex:
    """What questions are answered from: the keyword index and a vector per chunk."""

    keyword: text_index.KeywordIndex
    chunk_vectors: DataFrame


class EmbedderMismatchError(ValueError):
    """A stored index holds vectors of another embedder than the one given."""


def index_corpus(corpus_rows: DataFrame, embedder=DEFAULT_EMBEDDER, out: str | None = None) -> SearchIndex:
    """Chunk, tokenize and embed a corpus.

    The tables ``chunks``, ``vectors`` and ``postings`` are written once, to ``out`` (by
    default a new folder), and searched there.
    """
    out = out or fresh_dir(corpus_rows.sparkSession, "search-index")
    chunks = materialize(text_index.chunk_sentences(corpus_rows), path=f"{out}/chunks")
    chunk_vecs = materialize(vectors.chunk_vectors(chunks, embedder).select("chunk_id", "embedding"), path=f"{out}/vectors")
    return SearchIndex(text_index.build_keyword_index(chunks, f"{out}/postings"), chunk_vecs)


def load_search_index(spark: SparkSession, path: str, embedder=DEFAULT_EMBEDDER) -> SearchIndex:
    """The index that :func:`build_search_index` wrote to ``path``; its corpus is not read again.

    Raises :class:`EmbedderMismatchError` if another embedder made its vectors.
    """
    made_by = scan_table(spark, f"{path}/embedder").first()["name"]
    if made_by != embedder.name:
        raise EmbedderMismatchError(f"the index at {path} was made with {made_by}, not {embedder.name}")
    row = scan_table(spark, f"{path}/statistics").first()
    stats = text_index.CorpusStats(row.n_chunks, row.n_tokens, row.avgdl, row.vocabulary_size, row.mean_raw_idf)
    chunks, lengths, posted, terms, vecs = (
        scan_table(spark, f"{path}/{name}") for name in ("chunks", "lengths", "postings", "terms", "vectors")
    )
    return SearchIndex(text_index.KeywordIndex(chunks, lengths, posted, terms, stats), vecs)


def run_search(
    corpus_rows: DataFrame,
    question_rows: DataFrame,
    embedder=DEFAULT_EMBEDDER,
    scorer=DEFAULT_SCORER,
    k: int = 5,
    keep: int = 3,
    out: str | None = None,
) -> SearchRun:
    """Index a corpus in ``out`` and answer questions from it; see :func:`index_corpus` and :func:`search_index`."""
    return search_index(index_corpus(corpus_rows, embedder, out), question_rows, embedder, scorer, k, keep)


def search_index(
    index: SearchIndex,
    question_rows: DataFrame,
    embedder=DEFAULT_EMBEDDER,
    scorer=DEFAULT_SCORER,
    k: int = 5,
    keep: int = 3,
) -> SearchRun:
    """Hybrid search: vector and keyword top-``k`` fused, reranked, top ``keep`` cited."""
    chunks, chunk_vecs = index.keyword.chunks, index.chunk_vectors
    qs = materialize(question_rows.select("query_id", "question"), "qs")
    qt = text_index.tokenize(qs, "query_id", "question")
    vector_hits = materialize(_vector_hits(qs, chunk_vecs, embedder, k), "vector_hits")
    keyword_hits = materialize(keyword.keyword_topk(index.keyword, qt, k), "keyword_hits")
    fused = materialize(fusion.rrf_fuse(vector_hits, keyword_hits), "fused")
    reranked = materialize(fusion.rerank_topk(fused, qs, chunks, scorer, keep), "reranked")
    steps = [
        "sentence chunking",
        embedder.name,
        "exact vector search",
        "BM25 keyword search",
        "reciprocal rank fusion",
        scorer.name,
    ]
    answers = fusion.grounded_answers(reranked, qs, chunks, steps)
    return SearchRun(chunks, chunk_vecs, vector_hits, keyword_hits, fused, reranked, answers)


def rerank_topk(spark: SparkSession, tables_dir: str, embedder=DEFAULT_EMBEDDER, scorer=DEFAULT_SCORER) -> DataFrame:
    """The best three fused candidates per question by the pair scorer."""
    run = run_search(corpus(spark, tables_dir), questions(spark, tables_dir), embedder, scorer)
    return run.reranked


def grounded_answers(spark: SparkSession, tables_dir: str, embedder=DEFAULT_EMBEDDER, scorer=DEFAULT_SCORER) -> DataFrame:
    """Answers from the first three fused candidates, with ordered citations."""
    index = keyword_index(spark, tables_dir)
    qs = questions(spark, tables_dir)
    qt = materialize(text_index.tokenize(qs, "query_id", "question"), "qt")
    fused = fusion.rrf_fuse(keyword.token_cosine_topk(index, qt, 5), keyword.keyword_topk(index, qt, 5))
    ranked = materialize(fused.filter(F.col("fused_rank") <= 3).select("query_id", F.col("fused_rank").alias("rank"), "chunk_id"), "ranked")
    steps = ["sentence chunking", "token-count cosine search", "BM25 keyword search", "reciprocal rank fusion", "fused-rank ordering"]
    return fusion.grounded_answers(ranked, qs, index.chunks, steps)


def hybrid_search(
    spark: SparkSession,
    tables_dir: str,
    embedder=DEFAULT_EMBEDDER,
    scorer=DEFAULT_SCORER,
    out_dir: str | None = None,
    gate: GateResult | None = None,
) -> DataFrame:
    """Whole search job: write the chunk and vector index and the answers (JSON lines).

    With the result of a quality gate that failed, it raises and writes nothing.  Without
    one it searches whatever silver holds; ``gated_run`` is the job that enforces the gate.
    """
    if gate:
        gate.enforce()
    out = out_dir or fresh_dir(spark, "search")
    run = run_search(corpus(spark, tables_dir), questions(spark, tables_dir), embedder, scorer, out=out)
    write_json(run.answers, f"{out}/answers")
    return spark.read.schema(run.answers.schema).json(f"{out}/answers")


def build_search_index(spark: SparkSession, tables_dir: str, embedder=DEFAULT_EMBEDDER, out_dir: str | None = None) -> DataFrame:
    """Index job: write chunk, vector, posting and term tables and the corpus statistics once.

    Later question batches only join against these tables.  Returns one row per chunk
    with ``chunk_id, source, chunk_index, n_tokens``.
    """
    out = out_dir or fresh_dir(spark, "search-index")
    index = index_corpus(corpus(spark, tables_dir), embedder, out)
    write_index_figures(index, embedder, out)
    written, lengths = scan_table(spark, f"{out}/chunks"), scan_table(spark, f"{out}/lengths")
    return written.select("chunk_id", "source", "chunk_index").join(lengths, "chunk_id")


def write_search_index(index: SearchIndex, embedder, out: str) -> None:
    """Write the tables that :func:`load_search_index` reads."""
    words = index.keyword
    chunks = materialize(words.chunks, path=f"{out}/chunks")
    materialize(index.chunk_vectors.select("chunk_id", "embedding"), path=f"{out}/vectors")
    materialize(words.postings, path=f"{out}/postings")
    write_index_figures(SearchIndex(replace(words, chunks=chunks), index.chunk_vectors), embedder, out)


def write_index_figures(index: SearchIndex, embedder, out: str) -> None:
    """Write the small tables beside those of :func:`index_corpus`: terms, statistics, chunk lengths and embedder."""
    words = index.keyword
    spark = words.chunks.sparkSession
    n_regulations = words.chunks.where("chunk_index = 0").count()  # every regulation has a first chunk
    overwrite_table(words.terms, f"{out}/terms")
    overwrite_table(text_index.stats_frame(spark, words.stats, n_regulations), f"{out}/statistics")
    overwrite_table(words.chunk_tokens.select("chunk_id", "n_tokens"), f"{out}/lengths")
    overwrite_table(spark.createDataFrame([(embedder.name,)], "name STRING"), f"{out}/embedder")


def answer_from_index(
    spark: SparkSession,
    tables_dir: str,
    index_dir: str | None = None,
    embedder=DEFAULT_EMBEDDER,
    scorer=DEFAULT_SCORER,
    out_dir: str | None = None,
) -> DataFrame:
    """Answer the question table from a stored index and write the answers as JSON lines.

    Only the questions are tokenized and embedded.  Without ``index_dir``, the index is
    first built and stored.
    """
    if index_dir is None:
        index_dir = fresh_dir(spark, "search-index")
        build_search_index(spark, tables_dir, embedder, index_dir)
    run = search_index(load_search_index(spark, index_dir, embedder), questions(spark, tables_dir), embedder, scorer)
    answers = run.answers.select("query_id", "question", "grounded_answer", "citations")
    out = out_dir or fresh_dir(spark, "answers")
    write_json(answers, out)
    return spark.read.schema(answers.schema).json(out)


def search_quality_metrics(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    embedder=DEFAULT_EMBEDDER,
    scorer=DEFAULT_SCORER,
    out_dir: str | None = None,
) -> DataFrame:
    """Recall, reciprocal rank and nDCG of each ranking over the questions that have labels.

    Regulations are ranked by their best chunk, ``k`` per question.  Each question's list
    and scores are written to ``out_dir``; the means over questions are returned.
    """
    asked = questions(spark, tables_dir)
    run = run_search(corpus(spark, tables_dir), asked, embedder, scorer)
    rankings = {
        "keyword": run.keyword_hits,
        "vector": run.vector_hits,
        "fused": run.fused.withColumnRenamed("fused_rank", "rank"),
        "reranked": run.reranked,
    }
    lists = [hits.select(F.lit(name).alias("ranking"), "query_id", "rank", "chunk_id") for name, hits in rankings.items()]
    labels = _read(spark, tables_dir, "question_labels").join(asked, "query_id", "left_semi")
    relevant = labels.select("query_id", F.col("regulation_id").alias("source")).distinct()
    ranked = relevance.ranked_sources(reduce(DataFrame.unionByName, lists), run.chunks, k)
    out = out_dir or fresh_dir(spark, "search-quality")
    overwrite_table(relevance.relevance_scores(ranked, relevant, list(rankings), k), out)
    return scan_table(spark, out).groupBy("ranking").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.avg("recall").alias("recall_at_k"),
        F.avg("reciprocal_rank").alias("mrr"),
        F.avg("ndcg").alias("ndcg_at_k"),
    )


# SQL statement (DuckDB dialect, tables as views under their names) of what
# tokenize_questions returns; the tests compare the query with it.
TOKENIZE_QUESTIONS_SQL = r"""
SELECT query_id,
       regexp_extract_all(lower(coalesce(question, '')), '[\pL\pN_]+') AS tokens,
       CAST(len(regexp_extract_all(lower(coalesce(question, '')), '[\pL\pN_]+')) AS INTEGER) AS n_tokens
FROM questions
"""

# Splitting a text into sentences never changes which tokens it holds, so the corpus
# vocabulary is the token set of the silver texts.
UNANSWERABLE_QUESTIONS_SQL = r"""
WITH silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY regulation_id
            ORDER BY ingested_at DESC, text DESC, title DESC, category DESC, status DESC, effective_year DESC
        ) AS rn
        FROM bronze_regulations
    ) WHERE rn = 1 AND status = 'active'
),
vocabulary AS (SELECT DISTINCT unnest(regexp_extract_all(lower(text), '[\pL\pN_]+')) AS term FROM silver),
q AS (SELECT query_id, question, regexp_extract_all(lower(coalesce(question, '')), '[\pL\pN_]+') AS tokens FROM questions),
hits AS (SELECT DISTINCT query_id FROM (SELECT query_id, unnest(tokens) AS term FROM q) JOIN vocabulary USING (term))
SELECT query_id, question, CAST(len(tokens) AS INTEGER) AS n_tokens
FROM q WHERE query_id NOT IN (SELECT query_id FROM hits)
"""

# Chunks in SQL: each sentence break (a mark, then whitespace) is replaced by a
# private-use separator and the text is split on it; pieces are stripped of the same
# Unicode whitespace and empty ones dropped.
_WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
CHUNKS_CTE = rf"""
silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY regulation_id
            ORDER BY ingested_at DESC, text DESC, title DESC, category DESC, status DESC, effective_year DESC
        ) AS rn
        FROM bronze_regulations
    ) WHERE rn = 1 AND status = 'active'
),
pieces AS (
    SELECT regulation_id, title, category, text,
           list_filter(
               list_transform(
                   string_split(regexp_replace(text, '([.!?]){_WS}+', '\1' || chr(57344), 'g'), chr(57344)),
                   lambda p: regexp_replace(p, '^{_WS}+|{_WS}+$', '', 'g')),
               lambda p: p <> '') AS ps
    FROM silver
),
arrays AS (
    SELECT regulation_id AS source, title, category, CASE WHEN len(ps) > 0 THEN ps ELSE [text] END AS arr
    FROM pieces
),
chunks AS (
    SELECT source, title, category, unnest(arr) AS text, generate_subscripts(arr, 1) - 1 AS chunk_index FROM arrays
)"""

CHUNK_SENTENCES_SQL = f"""
WITH {CHUNKS_CTE}
SELECT source || '_chunk_' || CAST(chunk_index AS VARCHAR) AS chunk_id, source,
       CAST(chunk_index AS INTEGER) AS chunk_index, text, title, category
FROM chunks
"""
