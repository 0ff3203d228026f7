"""Sentence chunks and the keyword index over them.

The index is three tables: postings ``(chunk_id, term, tf, n_tokens)``, chunk lengths
``(chunk_id, n_tokens)`` and terms ``(term, df, raw_idf, idf)``, plus one row of
corpus statistics.  BM25 uses the Okapi defaults with an IDF floor::

    raw(t) = ln(N - df(t) + 0.5) - ln(df(t) + 0.5)
    idf(t) = raw(t) if raw(t) >= 0 else epsilon * mean(raw over the whole vocabulary)

``N`` and the mean chunk length count every chunk, including chunks without tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.text import sentences, tokens
from curata.session import materialize

# Okapi BM25 defaults: term-frequency saturation, length normalisation, IDF floor factor.
K1 = 1.5
B = 0.75
EPSILON = 0.25


def corpus_of(silver_rows: DataFrame) -> DataFrame:
    """The search corpus: id, title, category and text of each curated regulation."""
    return silver_rows.select("regulation_id", "title", "category", "text")


def chunk_sentences(corpus: DataFrame, key: str = "regulation_id") -> DataFrame:
    """One row per sentence chunk: ``chunk_id, source, chunk_index, text, title, category``.

    The id is ``<key>_chunk_<index>``; the title is the raw, untrimmed title.
    """
    exploded = corpus.select(
        F.col(key).alias("source"),
        "title",
        "category",
        F.posexplode(sentences(F.col("text"))).alias("chunk_index", "piece"),
    )
    return exploded.select(
        F.concat(F.col("source"), F.lit("_chunk_"), F.col("chunk_index").cast("string")).alias("chunk_id"),
        "source",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        F.col("piece").alias("text"),
        "title",
        "category",
    )


def tokenize(df: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """``id, tokens, n_tokens`` for every row; rows without tokens get an empty list."""
    t = tokens(F.col(text_col))
    return df.select(F.col(id_col), t.alias("tokens")).withColumn("n_tokens", F.size("tokens").cast("int"))


def postings(chunk_tokens: DataFrame) -> DataFrame:
    """``chunk_id, term, tf, n_tokens``: how often each term occurs in each chunk.

    Each posting carries its chunk's length, so scoring needs no join back to chunks.  A
    row's tokens are counted where the row is: nothing is shuffled, and the postings of a
    chunk stand together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["tokens"].flatten().dictionary_encode()
            kinds = max(len(held.dictionary), 1)
            row = pc.list_parent_indices(batch["tokens"]).to_numpy().astype(np.int64)
            cells, tf = np.unique(row * kinds + held.indices.to_numpy(), return_counts=True)
            row, term = np.divmod(cells, kinds)
            at = pa.array(row)
            columns = [batch["chunk_id"].take(at), held.dictionary.take(pa.array(term)), pa.array(tf, pa.int32()), batch["n_tokens"].take(at)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk_id", "term", "tf", "n_tokens"])

    return chunk_tokens.select("chunk_id", "tokens", "n_tokens").mapInArrow(count, "chunk_id string, term string, tf int, n_tokens int")


@dataclass(frozen=True)
class CorpusStats:
    """Whole-corpus figures that every score needs."""

    n_chunks: int
    n_tokens: int
    avgdl: float | None
    vocabulary_size: int
    mean_raw_idf: float | None

    @property
    def idf_floor(self) -> float | None:
        return None if self.mean_raw_idf is None else EPSILON * self.mean_raw_idf


def _raw_idf(df_col, n: int):
    return F.log(F.lit(float(n)) - df_col + 0.5) - F.log(df_col + 0.5)


def document_frequencies(posting: DataFrame) -> DataFrame:
    """``term, df``: number of chunks containing each term."""
    return posting.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_stats(chunk_tokens: DataFrame, dfs: DataFrame) -> CorpusStats:
    """Compute the corpus figures (two small aggregates brought back as scalars)."""
    c = chunk_tokens.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("t")).first()
    n, t = int(c["n"]), int(c["t"])
    v = dfs.agg(F.count(F.lit(1)).alias("v"), F.avg(_raw_idf(F.col("df"), n)).alias("m")).first()
    return CorpusStats(
        n_chunks=n,
        n_tokens=t,
        avgdl=(t / n) if n else None,
        vocabulary_size=int(v["v"]),
        mean_raw_idf=None if v["m"] is None else float(v["m"]),
    )


def term_table(dfs: DataFrame, stats: CorpusStats) -> DataFrame:
    """``term, df, raw_idf, idf`` with the IDF floor applied to negative raw values."""
    raw = _raw_idf(F.col("df"), stats.n_chunks)
    floor = F.lit(stats.idf_floor if stats.idf_floor is not None else 0.0)
    return dfs.select(
        "term",
        F.col("df").cast("bigint").alias("df"),
        raw.alias("raw_idf"),
    ).withColumn("idf", F.when(F.col("raw_idf") >= 0, F.col("raw_idf")).otherwise(floor))


def stats_frame(spark, stats: CorpusStats, n_regulations: int) -> DataFrame:
    """The corpus statistics as one row."""
    return spark.createDataFrame(
        [
            (
                n_regulations,
                stats.n_chunks,
                stats.n_tokens,
                stats.avgdl,
                stats.vocabulary_size,
                stats.mean_raw_idf,
                stats.idf_floor,
            )
        ],
        "n_regulations BIGINT, n_chunks BIGINT, n_tokens BIGINT, avgdl DOUBLE, vocabulary_size BIGINT, "
        "mean_raw_idf DOUBLE, idf_floor DOUBLE",
    )


@dataclass
class KeywordIndex:
    """Chunks with their tokens, postings, terms and statistics."""

    chunks: DataFrame
    chunk_tokens: DataFrame
    postings: DataFrame
    terms: DataFrame
    stats: CorpusStats


def build_keyword_index(chunks: DataFrame, postings_path: str | None = None) -> KeywordIndex:
    """Tokenize chunks and derive postings, document frequencies and IDF.

    Postings and chunk tokens are checkpointed so that later question batches and the
    statistics reuse them instead of re-tokenizing the corpus; ``postings_path`` is where
    the postings are to stay.
    """
    chunk_tokens = materialize(tokenize(chunks, "chunk_id"), "chunk_tokens")
    post = materialize(postings(chunk_tokens), "post", postings_path)
    dfs = document_frequencies(post)
    stats = corpus_stats(chunk_tokens, dfs)
    return KeywordIndex(chunks, chunk_tokens, post, term_table(dfs, stats), stats)
