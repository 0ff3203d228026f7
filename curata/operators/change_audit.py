"""What each change set does to a table when all are applied in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.operators.upsert import refused_keys
from curata.session import materialize

# Running totals are taken within so many consecutive set ids, then over these ranges.
IDS_PER_RANGE = 4096


def audit_change_sets(target: DataFrame, changes: DataFrame, key: str = "regulation_id", batch: str = "batch_id") -> DataFrame:
    """One row per change set: rows updated, inserted or refused, the keys, and table sizes.

    A row updates if its key is in the table just before its set, which means in
    ``target`` or in an earlier set that was applied; all others insert, null keys too.
    ``conflict_keys`` are the keys for which a set was refused.  Keys are listed in order.
    """
    refused = refused_keys(target, changes, key, batch).select(batch).distinct().withColumn("_refused", F.lit(True))
    touched = changes.groupBy(batch, key).agg(F.count(F.lit(1)).alias("_n")).join(refused, batch, "left")
    touched = materialize(touched.withColumn("_refused", F.coalesce("_refused", F.lit(False))), "touched")
    first = touched.filter(~F.col("_refused")).groupBy(key).agg(F.min(batch).alias("_first"))
    existing = target.select(key).distinct().withColumn("_exists", F.lit(True))

    known = F.coalesce("_exists", F.lit(False)) | F.coalesce(F.col("_first") < F.col(batch), F.lit(False))
    rows = touched.join(existing, key, "left").join(first, key, "left").withColumn("_known", known)
    updates, inserts = ~F.col("_refused") & F.col("_known"), ~F.col("_refused") & ~F.col("_known")
    conflicts = F.col("_refused") & F.col("_known") & (F.col("_n") > 1)

    def total(rows_that):
        return F.sum(F.when(rows_that, F.col("_n")).otherwise(0))

    def keys(rows_that):
        return F.array_sort(F.collect_list(F.when(rows_that, F.col(key))))

    sets = rows.groupBy(batch).agg(
        F.sum("_n").alias("n_rows"),
        total(updates).alias("n_updated"),
        total(inserts).alias("n_inserted"),
        total(F.col("_refused")).alias("n_refused"),
        keys(updates).alias("updated_keys"),
        keys(inserts).alias("inserted_keys"),
        keys(conflicts).alias("conflict_keys"),
    )
    sets = materialize(sets.withColumn("_range", F.floor(F.col(batch) / IDS_PER_RANGE)), "sets")

    earlier = (Window.unboundedPreceding, -1)
    ranges = sets.groupBy("_range").agg(F.sum("n_inserted").alias("_n"))
    grown = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(*earlier)), F.lit(0))
    ranges = ranges.select("_range", (grown + F.lit(target.count())).alias("_start"))
    in_range = Window.partitionBy("_range").orderBy(batch).rowsBetween(*earlier)
    sizes = sets.select(batch, "_range", F.coalesce(F.sum("n_inserted").over(in_range), F.lit(0)).alias("_more"))
    before = sizes.join(ranges, "_range").select(batch, (F.col("_start") + F.col("_more")).alias("rows_before"))
    return sets.drop("_range").join(before, batch).withColumn("rows_after", F.col("rows_before") + F.col("n_inserted"))
