"""Curation operators: one row per key, silver and gold tables.

Picking a row per key is a grouped ``max_by`` rather than a window, so a hot key (one
regulation republished all the time) is reduced by partial aggregation on the map side
instead of being sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.text import code_points, strip_spaces

# Survivor order of a bronze key: latest load first, then the greatest text, title,
# category, status and year, so the choice is repeatable when one load holds two rows.
BRONZE_SURVIVOR_ORDER = ["ingested_at", "text", "title", "category", "status", "effective_year"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row with the greatest ``order`` tuple, all columns unchanged."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def dedup_by_key(df: DataFrame, key: str = "regulation_id", order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key.

    Without ``order`` the survivor is any row of the key.  With ``order`` (column names,
    ascending) the first row in that order is kept.
    """
    if not order:
        return df.dropDuplicates([key])
    keys = [key]
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def filter_active(df: DataFrame, status: str = "status", value: str = "active") -> DataFrame:
    """Keep rows whose status is exactly ``value``."""
    return df.filter(F.col(status) == value)


def derive_text_features(df: DataFrame) -> DataFrame:
    """Add ``title_clean`` (title without outer U+0020 spaces) and ``text_length`` (code points)."""
    return df.withColumns(
        {
            "title_clean": strip_spaces(F.col("title")),
            "text_length": code_points(F.col("text")).cast("int"),
        }
    )


def gold(silver_df: DataFrame, category: str = "category") -> DataFrame:
    """Per category: number of silver rows and mean text length in code points."""
    length = F.col("text_length") if "text_length" in silver_df.columns else code_points(F.col("text"))
    return silver_df.groupBy(category).agg(
        F.count(F.lit(1)).alias("regulation_count"),
        F.avg(length).cast("double").alias("average_text_length"),
    )
