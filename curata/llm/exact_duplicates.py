"""Groups of texts that are equal once white space is deleted.

Copies are combined in three steps, and each compares full contents, not only digests:
within a task before anything is shuffled, then among a fixed number of salts per
content, then between the salts' winners.  A text that makes up a third of all rows is
therefore spread over all salts, and reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32
WHITE_SPACE = r"[\x20\x09-\x0D]"


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays for its content.

    Returns ``doc_id``, ``keep_id`` (of equal texts, the one with the most code points in
    the original, then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` (of
    the text without white space).

    A null text counts as empty, and all empty texts are equal.  Rows that share an id
    and content all count in ``group_size`` and are kept or dropped together.  A null id
    only stays if its group has no other of that length; it is then kept.  Other columns
    are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.regexp_replace(text, WHITE_SPACE, "")
    read = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.length(text).alias("length"), content.alias("content"))
    keyed = read.withColumns({"text_sha256": F.sha2("content", 256), "check": F.xxhash64("content")})
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("id"))).alias("best")
    salted = (
        keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
        .groupBy("text_sha256", "check", "salt", "content")
        .agg(best, F.count("*").alias("n"))
    )
    groups = (
        salted.groupBy("text_sha256", "check", "content")
        .agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
        .select("text_sha256", "check", (-F.col("best.id")).alias("keep_id"), "group_size")
    )
    return (
        keyed.select("doc_id", "text_sha256", "check")
        .join(groups, ["text_sha256", "check"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
