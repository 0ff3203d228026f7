"""The operators of this subpackage applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.alignment import align_tokenizers
from curata.llm.byte_bpe import encode
from curata.llm.class_lm import score_texts
from curata.llm.exact_duplicates import exact_duplicates
from curata.llm.mixture import mix_sources
from curata.llm.near_duplicates import near_duplicates
from curata.llm.neighbours import nearest_neighbours
from curata.llm.packing import pack_documents
from curata.llm.repeated_passages import repeated_passages
from curata.llm.secret_spans import KINDS, secret_spans
from curata.llm.toxicity import score_toxicity
from curata.llm.warc import archive_folder, read_archives, write_archives
from curata.session import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(id_col: str, folds: int) -> Column:
    """A fold number that depends on the id alone."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words and more that occurred earlier in ``documents``."""
    cleaned = repeated_passages(_read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``; every tenth is held out from training."""
    scored = score_texts(_read(spark, tables_dir, "documents"), _fold("doc_id", 10) != 0)
    return scored.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` whose sets of 3-word shingles are at least 85 % alike."""
    groups = near_duplicates(_read(spark, tables_dir, "documents"), shingle=3, percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def encode_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-pair token ids of all ``documents`` and what they decode to.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    ranks = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(_read(spark, tables_dir, "documents"), ranks, with_decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from three quarters of ``labels``."""
    documents, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    scored = score_toxicity(documents, labels, training=_fold("doc_id", 4) != 2)
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all ``documents``: counts by pattern, a digest of those, and all spans."""
    found = secret_spans(_read(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` that are equal but for white space, and which of them stays."""
    return exact_duplicates(_read(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` with source weights 1, 2, 3 takes of each."""
    return mix_sources(_read(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``pages`` to WARC archives and report what reading them back gives."""
    pages = _read(spark, tables_dir, "pages")
    chunks = read_archives(write_archives(pages, archive_folder(pages)), with_data=False)
    return chunks.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` to every fiftieth."""
    return nearest_neighbours(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0).select(
        "query_id", "rank", "vec_id", "score"
    )


def pack_training_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All ``documents`` as pieces of training sequences of 2048 tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(_read(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` align on all ``documents``.

    ``tokenizer_dir`` has both files; it defaults to the folder TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokenizers(_read(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)
