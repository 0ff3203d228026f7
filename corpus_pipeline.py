"""Turn a folder's ``documents`` into a tokenized training mix.

Each stage reads what the stage before it kept, as a table.  All but the last return the
columns of ``documents``.  A document appears as often in the mix as it was drawn.

Stages tell rows apart by their place in the table, so that documents whose ids repeat or
are missing stay documents of their own.  Null texts count as empty: they are not toxic,
are copies of each other, have no near duplicates, and leave at the mix, which takes words.
An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.byte_bpe import encode
from curata.llm.exact_duplicates import exact_duplicates
from curata.llm.mixture import mix_sources
from curata.llm.near_duplicates import near_duplicates
from curata.llm.toxicity import ToxicityModel
from curata.session import materialize, table_path

REJECTED_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is under REJECTED_FROM; all labels train the model."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where("toxic is not null and doc_id is not null")
    model = ToxicityModel.fit(docs.select("doc_id", "text"), labels.select("doc_id", F.col("toxic").cast("int").alias("label")))
    return docs.where(model.score(F.col("text")) < REJECTED_FROM)


def numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number per row, ``_row``, which is the same in every read of a table."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    rows = numbered(docs)
    dropped = exact_duplicates(rows, "_row").where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = numbered(docs)
    dropped = near_duplicates(rows, "_row").where("component_id != doc_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words go."""
    rows = numbered(docs)
    copies = mix_sources(rows, "_row").where("taken > 0").select(F.col("doc_id").alias("_row"), F.expr("int(taken div size)").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(docs, ranks, with_decoded=True)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the folder's ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
