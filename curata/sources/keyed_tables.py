"""Tables stored in parts by a hash of their key, so that a change rewrites only the parts it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.session import materialize

PARTS, PART = "key_parts", "key_part"


def _in_parts(df: DataFrame, key: str, parts: int) -> DataFrame:
    return df.withColumns({PARTS: F.lit(parts), PART: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")})


def write_keyed(df: DataFrame, path: str, key: str, parts: int = 64) -> None:
    """Replace the table at ``path`` with ``df`` in up to ``parts`` parts; the table remembers their number."""
    _in_parts(df, key, parts).repartition(PART).write.mode("overwrite").partitionBy(PARTS, PART).parquet(path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table that :func:`write_keyed` wrote; it must have had some."""
    return spark.read.parquet(path).drop(PARTS, PART)


def update_keyed(spark: SparkSession, path: str, key: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
    """Rewrite the parts that hold ``keys`` and return how many there are.

    ``change`` gets the rows of these parts and returns all that shall stand there; it may
    change rows of the given keys only.  The new rows are written elsewhere first, so an error
    in ``change`` leaves the table as it was.  Null keys share a part.
    """
    stored = spark.read.parquet(path)
    parts = stored.select(PARTS).first()[0]
    touched = [r[0] for r in _in_parts(keys.select(key), key, parts).select(PART).distinct().collect()]
    new = materialize(change(stored.where(F.col(PART).isin(touched)).drop(PARTS, PART)), "changed-parts")
    placed = _in_parts(new, key, parts).repartition(PART)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTS, PART).parquet(path)
    return len(touched)
