"""Mend dead letters that have a harmless defect.

Two defects are harmless: a payload that is an array of records instead of one record, and
a status with outer spaces or capital letters.  Every record is checked again by the whole
contract; nothing else about it changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import json_values as J
from curata.operators import contract as C
from curata.session import materialize

FIELDS = [rule.name for rule in C.REGULATION_CONTRACT]
STATUSES = next(rule.allowed for rule in C.REGULATION_CONTRACT if rule.name == "status")
PLACE = [*C.POSITION, "position"]


@dataclass
class Redrive:
    """``mended``: records that pass, with ``superseded``.  ``rejected``: those that stay dead letters."""

    mended: DataFrame
    rejected: DataFrame


def _elements(arrays: DataFrame) -> DataFrame:
    """One row per array element, checked as a payload of its own; an empty array keeps one row."""
    value = J.parse_one_value(J.payload_text(F.col("payload")))
    parts = F.call_function("try_variant_get", value, F.lit("$"), F.lit("array<variant>"))
    rows = arrays.select(*C.POSITION, "produced_at", F.posexplode_outer(parts).alias("position", "part"))
    return C.check(rows.select(*C.POSITION, "produced_at", "position", F.to_json("part").cast("binary").alias("payload")))


def redrive(checked: DataFrame) -> Redrive:
    """Mend the dead letters of checked messages.

    A record is ``superseded`` if a later one of its key was valid as sent or is mended
    here; later means a greater time of production, then partition, offset, topic and
    position.  Copies of a message count once.  Only each key's latest place is compared,
    so a key that is sent all the time needs no sort.
    """
    dead = ~F.col("_a.valid")
    seen = checked.select(
        *C.POSITION,
        "produced_at",
        F.when(~dead, F.col("_a.key")).alias("valid_key"),
        F.when(dead, F.col("payload")).alias("payload"),
        F.when(dead, F.col("_a")).alias("_a"),
    )
    seen = materialize(seen, "checked-messages")
    letters = seen.where("valid_key is null").drop("valid_key").dropDuplicates(C.POSITION)
    is_array = F.col("_a.kind").eqNullSafe("array")
    whole = letters.where(~is_array).withColumn("position", F.lit(0))
    records = whole.unionByName(_elements(letters.where(is_array)))

    status = F.translate(F.btrim(F.col("_a.status.str"), F.lit(" ")), ascii_uppercase, ascii_lowercase)
    mends = lambda e: e["field"].eqNullSafe("status") & (e["code"] == "allowed_values") & F.col("status").isin(*STATUSES)
    told = (
        records.withColumn("status", status)
        .withColumn("errors", F.filter("_a.errors", lambda e: ~mends(e)))
        .select(
            *C.POSITION,
            F.coalesce("position", F.lit(0)).alias("position"),
            "produced_at",
            *[F.col(f"_a.{name}.str").alias(name) for name in FIELDS if name not in ("effective_year", "status")],
            F.col("_a.effective_year.num").alias("effective_year"),
            "status",
            J.lenient_text(F.col("payload")).alias("original_event"),
            F.when(F.col("position").isNull(), "not_object").otherwise(C.rejection_reason(F.col("errors"))).alias("rejection_reason"),
        )
    )
    told = materialize(told, "mended-records")
    mended = told.where("rejection_reason = ''").withColumn("effective_year", F.col("effective_year").cast("int"))

    at = F.struct("produced_at", "partition_id", "offset_id", "topic", "position")
    sent = seen.where("valid_key is not null").withColumn("position", F.lit(0)).select(F.col("valid_key").alias("regulation_id"), at.alias("at"))
    last = sent.unionByName(mended.select("regulation_id", at.alias("at"))).groupBy("regulation_id").agg(F.max("at").alias("last"))
    return Redrive(
        mended.join(last, "regulation_id").select(*PLACE, *FIELDS, (at < F.col("last")).alias("superseded")),
        told.where("rejection_reason != ''").select(*PLACE, "original_event", "rejection_reason"),
    )
