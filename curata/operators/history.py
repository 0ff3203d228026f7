"""Version histories of keyed records.

A key that is sent all the time may hold a large share of all records, so no step sorts a
whole key.  Records are compared with the one before them within a day; what a day has to
know of its key's other days (the content before it, the versions so far, the start of the
next version) is worked out on one narrow row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.session import materialize


def version_history(records: DataFrame, key: str, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per version of each key: ``version_no``, its values, ``valid_from`` and ``valid_to``.

    ``order`` names the columns that put a key's records in order, a timestamp first.  A
    record opens a version if it is the key's first or differs in any of ``values`` from
    the record just before it.  ``valid_to`` is the start of the next version, null for
    the last.
    """
    time = order[0]
    content = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
    rows = records.select(
        key, *values, F.struct(*order).alias("_at"), F.to_date(time).alias("_day"), content.alias("_content")
    )
    rows = materialize(rows, "records")
    within = Window.partitionBy(key, "_day").orderBy("_at")
    over_days = Window.partitionBy(key).orderBy("_day")

    ends = rows.groupBy(key, "_day").agg(F.max_by("_content", "_at").alias("_last"))
    ends = ends.select(key, "_day", F.lag("_last").over(over_days).alias("_earlier"))
    before = F.coalesce(F.lag("_content").over(within), F.col("_earlier"))
    opened = rows.join(ends, [key, "_day"]).withColumn("_before", before)
    opened = opened.filter(~F.col("_before").eqNullSafe(F.col("_content"))).select(key, *values, "_at", "_day")
    opened = materialize(opened, "versions")

    days = opened.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.min(f"_at.{time}").alias("_first"))
    days = days.select(
        key,
        "_day",
        F.coalesce(F.sum("_n").over(over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_done"),
        F.lead("_first").over(over_days).alias("_next"),
    )
    return opened.join(days, [key, "_day"]).select(
        key,
        (F.col("_done") + F.row_number().over(within)).cast("int").alias("version_no"),
        *values,
        F.col(f"_at.{time}").alias("valid_from"),
        F.coalesce(F.lead(f"_at.{time}").over(within), F.col("_next")).alias("valid_to"),
    )
