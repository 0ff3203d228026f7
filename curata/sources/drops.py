"""Dropped JSON array files: audit each file and publish each element as a message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import json_values as J


def _elements(value):
    return F.call_function("try_variant_get", value, F.lit("$"), F.lit("array<variant>"))


def audit_files(drops: DataFrame, name: str = "file_name", body: str = "body") -> DataFrame:
    """Per file: 'ok' for one JSON array, 'not_array' for one other JSON value, else
    'invalid_json'; with the element and object counts of arrays."""
    v = J.parse_one_value(F.col(body))
    parsed = drops.select(F.col(name).alias("file_name"), v.alias("_v"))
    kind = J.json_kind(F.col("_v"))
    elems = _elements(F.col("_v"))
    is_array = kind == "array"
    return parsed.select(
        "file_name",
        F.when(is_array, "ok").when(F.col("_v").isNotNull(), "not_array").otherwise("invalid_json").alias("status"),
        F.when(is_array, F.size(elems)).cast("int").alias("n_elements"),
        F.when(is_array, F.size(F.filter(elems, lambda x: J.json_kind(x) == "object"))).cast("int").alias("n_objects"),
    )


def explode_elements(drops: DataFrame, name: str = "file_name", body: str = "body") -> DataFrame:
    """One row per element of every file that is exactly one JSON array, in file order:
    ``file_name, position, value`` with the element re-serialized as JSON text."""
    v = J.parse_one_value(F.col(body))
    parsed = drops.select(F.col(name).alias("file_name"), v.alias("_v")).filter(J.json_kind(F.col("_v")) == "array")
    return parsed.select("file_name", F.posexplode(_elements(F.col("_v"))).alias("position", "_e")).select(
        "file_name", F.col("position").cast("int"), F.to_json(F.col("_e")).alias("value")
    )
