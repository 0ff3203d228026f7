"""Keyword search: BM25 scores and each question's best chunks, by BM25 or token cosine.

The best chunks are found block by block: chunks and questions are dealt into blocks, and
a pair of blocks returns only its best scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.operators.text_index import B, K1, KeywordIndex
from curata.session import materialize

# Chunks and question terms that meet in one group.
CHUNKS_PER_BLOCK = 100_000
TERMS_PER_BLOCK = 2_000_000
# Scores that one task holds while it sums them.
PAIRS_PER_TASK = 2_000_000
# Smaller blocks cost more in copied questions than they gain.
LEAST_CHUNKS = 1_000
# Bounds give way by more than sums of the same parts in another order can differ.
SLACK = 1e-8


def question_terms(question_tokens: DataFrame) -> DataFrame:
    """``query_id, term, qtf``: repeated question words become a weight, not extra rows."""
    return (
        question_tokens.select("query_id", F.explode("tokens").alias("term"))
        .groupBy("query_id", "term")
        .agg(F.count(F.lit(1)).alias("qtf"))
    )


def weighted_terms(index: KeywordIndex, qterms: DataFrame) -> DataFrame:
    """``query_id, term, weight``: IDF times repetitions of each question term in the corpus.

    Written as a table, so that Spark knows its size, broadcasts it if that allows, and
    scans the postings in place.
    """
    weighted = qterms.join(index.terms.select("term", "idf"), "term")
    return materialize(weighted.select("query_id", "term", (F.col("qtf") * F.col("idf")).alias("weight")), "question-terms")


def saturated_postings(index: KeywordIndex) -> DataFrame:
    """``chunk_id, term, gain``: what a term's weight is multiplied by in each chunk's score."""
    tf = F.col("tf").cast("double")
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * F.col("n_tokens") / F.lit(index.stats.avgdl or 1.0))
    return index.postings.select("chunk_id", "term", (tf * F.lit(K1 + 1.0) / (tf + norm)).alias("gain"))


def term_contributions(index: KeywordIndex, weighted: DataFrame) -> DataFrame:
    """``query_id, chunk_id, part``: each shared term's share of a BM25 score."""
    joined = saturated_postings(index).join(weighted, "term")
    return joined.select("query_id", "chunk_id", (F.col("weight") * F.col("gain")).alias("part"))


def bm25_scores(index: KeywordIndex, question_tokens: DataFrame) -> DataFrame:
    """``query_id, chunk_id, score`` for every chunk sharing at least one word with a question.

    There are about as many rows as pairs of question and chunk.  Postings are dealt by
    chunk, so that each task sums the scores of its own chunks, for a bounded number of
    pairs, and no pair is shuffled.
    """
    weighted = weighted_terms(index, question_terms(question_tokens))
    pairs = index.stats.n_chunks * weighted.select("query_id").distinct().count()
    tasks = max(weighted.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK))
    posted = replace(index, postings=index.postings.repartition(tasks, "chunk_id"))
    return term_contributions(posted, F.broadcast(weighted)).groupBy("query_id", "chunk_id").agg(F.sum("part").alias("score"))


def rank_topk(candidates: DataFrame, k: int, score: str = "score", more: Sequence[str] = ()) -> DataFrame:
    """``query_id, rank, chunk_id, score`` and ``more`` columns: the ``k`` best candidates per question, ties by
    chunk id; Spark limits each partition to ``k`` rows per question before the shuffle."""
    w = Window.partitionBy("query_id").orderBy(F.col(score).desc(), F.col("chunk_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int"), "chunk_id", score, *more)
    )


def _packed(postings: DataFrame) -> DataFrame:
    """``chunk_id, words, n_tokens``: neighbouring postings of a chunk in one row.

    ``words`` repeats each term as often as the chunk holds it, with spaces between.  A
    chunk whose postings do not stand together has several rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["chunk_id"].dictionary_encode("encode").indices.to_numpy()
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            tf = batch["tf"].to_numpy()
            terms = batch["term"].take(pa.array(np.repeat(np.arange(len(ids)), tf)))
            edges = np.append(0, np.cumsum(tf))[np.append(starts, len(ids))]
            words = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), terms), " ")
            first = pa.array(starts)
            yield pa.RecordBatch.from_arrays([batch["chunk_id"].take(first), words, batch["n_tokens"].take(first)], ["chunk_id", "words", "n_tokens"])

    return postings.select("chunk_id", "term", "tf", "n_tokens").mapInArrow(pack, "chunk_id string, words string, n_tokens int")


def _best_of_block(k: int, avgdl: float | None):
    """Group function: the ``k`` best chunks of a block for each question of a block.

    ``asked`` has ``query_id, terms`` (a list of ``term, weight``) and ``posted`` has
    ``chunk_id, words, n_tokens``; rows without words only tell that the chunk exists.  A
    score is the sum of weight times gain over shared terms.

    With ``avgdl`` gains are those of BM25, and scores that agree to nine decimals are ties.
    Without it the score is the cosine of token counts.  Weights are then counts divided by
    the question's norm, which is the weight of its null term; the score is the whole number
    of shared counts over both norms, and only equal scores tie.

    If ``k`` chunks score ``reach`` by one term alone, lower scores are out.  A question's
    weakest terms, whose greatest parts add up to less than that, are therefore looked up
    only for chunks that its other terms bring near enough.
    """

    def run(asked: pa.Table, posted: pa.Table) -> pa.Table:
        lists_asked = asked["terms"].combine_chunks()
        asked_term, asked_weight = lists_asked.flatten().flatten()
        names = posted["chunk_id"].combine_chunks().dictionary_encode("encode")
        by_name = pc.array_sort_indices(names.dictionary, null_placement="at_start").to_numpy()
        place = np.empty(len(by_name), np.int64)
        place[by_name] = np.arange(len(by_name))
        row_place = place[names.indices.to_numpy()]

        # Postings by term, each term's chunks in order of their ids.
        bags = pc.split_pattern(posted["words"].combine_chunks(), " ")
        held = bags.flatten().dictionary_encode()
        cells = held.indices.to_numpy().astype(np.int64) * len(place) + row_place[pc.list_parent_indices(bags).to_numpy()]
        cells, tf = np.unique(cells, return_counts=True)
        of_term, chunk = np.divmod(cells, max(len(place), 1))
        norm = np.sqrt(np.bincount(chunk, tf * tf, minlength=len(place)))
        words = pc.unique(asked_term.drop_null())
        words = words.filter(pc.is_in(words, held.dictionary))
        number = pc.fill_null(pc.index_in(held.dictionary, words), len(words)).to_numpy()[of_term]
        by_number = np.argsort(number, kind="stable")[: np.count_nonzero(number < len(words))]
        of_term, chunk, tf = number[by_number], chunk[by_number], tf[by_number].astype(np.float64)
        if avgdl is None:
            gains = tf / norm[chunk]
        else:
            size = np.zeros(len(place))
            np.maximum.at(size, row_place, pc.fill_null(posted["n_tokens"], 0).to_numpy())
            gains = tf * (K1 + 1.0) / (tf + K1 * (1.0 - B + B * size[chunk] / avgdl))
        edges = np.searchsorted(of_term, np.arange(len(words) + 1))
        lists = [(chunk[a:b], gains[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        most = np.array([g.max() for _, g in lists])
        kth = np.array([np.partition(g, -k)[-k] if len(g) >= k else 0.0 for _, g in lists])
        rows = {}  # all chunks' gains for terms that many chunks hold
        for t, (c, g) in enumerate(lists):
            if len(c) * 8 > len(place):
                rows[t] = np.zeros(len(place))
                rows[t][c] = g

        def gains_at(t: int, chunks: np.ndarray) -> np.ndarray:
            if t in rows:
                return rows[t][chunks]
            c, g = lists[t]
            near = np.minimum(np.searchsorted(c, chunks), len(c) - 1)
            return np.where(c[near] == chunks, g[near], 0.0)

        def best(terms: np.ndarray, weights: np.ndarray, own_norm: float) -> tuple[np.ndarray, np.ndarray]:
            reach, rest, weak = -np.inf, 0.0, 0
            if len(terms) and weights.min() >= 0:
                order = np.lexsort((-np.diff(edges)[terms], weights * most[terms]))
                terms, weights = terms[order], weights[order]
                reach = (weights * kth[terms]).max() - SLACK
                up_to = np.cumsum(weights * most[terms])
                weak = int(np.searchsorted(up_to, reach))
                rest = up_to[weak - 1] if weak else 0.0
            score = np.zeros(len(place))
            for t, w in zip(terms[weak:].tolist(), weights[weak:].tolist()):
                if t in rows:
                    score += w * rows[t]
                else:
                    c, g = lists[t]
                    score[c] += w * g
            found = np.flatnonzero(score >= reach - rest)
            score = score[found]
            if weak and len(found) > k:
                near = score >= max(reach, np.partition(score, -k)[-k] - SLACK) - rest
                found, score = found[near], score[near]
            for t, w in zip(terms[:weak].tolist(), weights[:weak].tolist()):
                score += w * gains_at(t, found)
            if own_norm:
                norms = own_norm * norm[found]
                ranked = score = np.divide(np.rint(score * norms), norms, out=np.zeros(len(found)), where=norms > 0)
            else:
                ranked = np.round(score, 9)
            if len(found) > k:
                last = np.partition(ranked, -k)[-k]
                above = np.flatnonzero(ranked > last)
                keep = np.append(above, np.flatnonzero(ranked == last)[: k - len(above)])
                found, score = found[keep], score[keep]
            return found, score

        number, weight = pc.fill_null(pc.index_in(asked_term, words), -1).to_numpy(), asked_weight.to_numpy()
        own_norms = np.where(asked_term.is_null().to_numpy(zero_copy_only=False), weight, 0.0)
        starts = np.append(0, np.cumsum(lists_asked.value_lengths().to_numpy()))
        found, scores, counts = [np.empty(0, np.int64)], [np.empty(0)], []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            known = number[a:b] >= 0
            chunks, score = best(number[a:b][known], weight[a:b][known], own_norms[a:b].max())
            found.append(chunks)
            scores.append(score)
            counts.append(len(chunks))
        return pa.table(
            {
                "query_id": asked["query_id"].take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                "chunk_id": names.dictionary.take(pa.array(by_name[np.concatenate(found)])),
                "score": np.concatenate(scores),
            }
        )

    return run


def block_scores(index: KeywordIndex, weighted: DataFrame, k: int, avgdl: float | None) -> DataFrame:
    """``query_id, chunk_id, score``: each question's ``k`` best chunks of every block of chunks.

    ``weighted`` has ``query_id, term, weight``; see :func:`_best_of_block` for ``avgdl``.
    Chunks and questions are dealt into blocks of bounded size, and only the best scores
    leave a pair of blocks: no row is made for the other pairs of question and chunk.  A
    chunk's and a question's words move as one row.
    """
    cores = weighted.sparkSession.sparkContext.defaultParallelism
    n_chunks, n_terms = index.stats.n_chunks, weighted.count()
    chunk_blocks = max(1, math.ceil(n_chunks / CHUNKS_PER_BLOCK), min(cores, n_chunks // LEAST_CHUNKS))
    question_blocks = max(1, math.ceil(n_terms / TERMS_PER_BLOCK))

    def dealt(rows: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(own)  # as the other side's, or partitions would differ
        return rows.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    every = index.chunks.select("chunk_id", F.lit(None).cast("string").alias("words"), F.lit(None).cast("int").alias("n_tokens"))
    posted = dealt(_packed(index.postings).unionByName(every), "chunk_id", "_cb", chunk_blocks, "_qb", question_blocks)
    questions = weighted.groupBy("query_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    asked = dealt(questions, "query_id", "_qb", question_blocks, "_cb", chunk_blocks)
    schema = T.StructType([weighted.schema["query_id"], index.chunks.schema["chunk_id"], T.StructField("score", T.DoubleType())])
    return asked.groupBy("_qb", "_cb").cogroup(posted.groupBy("_qb", "_cb")).applyInArrow(_best_of_block(k, avgdl), schema)


def promising_scores(index: KeywordIndex, weighted: DataFrame, k: int) -> DataFrame:
    """``query_id, chunk_id, score``: BM25 scores of all chunks that can be among a question's ``k`` best."""
    return block_scores(index, weighted, k, index.stats.avgdl or 1.0)


def with_silent(weighted: DataFrame, questions: DataFrame) -> DataFrame:
    """Weighted terms and a row without a term per question, so that questions without known words stay."""
    silent = questions.select("query_id", F.lit(None).cast("string").alias("term"), F.lit(0.0).alias("weight"))
    return weighted.select("query_id", "term", "weight").unionByName(silent)


def keyword_topk(index: KeywordIndex, question_tokens: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, chunk_id, score``: the ``k`` best chunks by BM25, zero scores included.

    Scores that agree to nine decimals are ties, which go to the smaller chunk id.
    """
    weighted = with_silent(weighted_terms(index, question_terms(question_tokens)), question_tokens)
    scores = promising_scores(index, weighted, k).withColumn("rounded", F.round("score", 9))
    return rank_topk(scores, k, "rounded", ["score"]).select("query_id", "rank", "chunk_id", "score")


def token_cosine_topk(index: KeywordIndex, question_tokens: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, chunk_id, score``: the ``k`` chunks most similar to each question by
    cosine between token-count vectors (a zero vector gives 0), ties by chunk id."""

    def squares(n: str):
        return F.sum(F.col(n) * F.col(n))

    counted = question_terms(question_tokens)
    own = F.col("qtf") / F.sqrt(squares("qtf").over(Window.partitionBy("query_id")))
    lengths = counted.groupBy("query_id").agg(F.sqrt(squares("qtf")).alias("weight")).withColumn("term", F.lit(None).cast("string"))
    weighted = with_silent(counted.withColumn("weight", own), question_tokens).unionByName(lengths)
    weighted = materialize(weighted, "question-terms")
    return rank_topk(block_scores(index, weighted, k, None), k)


def unanswerable(index: KeywordIndex, question_tokens: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions none of whose tokens occurs in the corpus, with their token counts."""
    vocabulary = index.terms.select("term")
    hits = question_terms(question_tokens).join(vocabulary, "term", "left_semi").select("query_id").distinct()
    return (
        question_tokens.join(hits, "query_id", "left_anti")
        .join(questions.select("query_id", "question"), "query_id")
        .select("query_id", "question", "n_tokens")
    )


def attach_metadata(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Ranked hits joined to their chunk's text, source, title and category."""
    return chunks.select("chunk_id", "text", "source", "title", "category").join(hits, "chunk_id")
