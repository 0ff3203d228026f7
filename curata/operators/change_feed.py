"""What change sets do to a table, row by row, and how quality rules follow from it.

A key's rows are founded once, by the table itself or by the first applied set that names
the key; every later set that names it updates all of them.  Each set is therefore linked
to the one before it that touched the key, whose values are the ones it replaces, and
the table is never rebuilt between sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.operators.quality import REGULATION_SUITE, Expectation, rule_results
from curata.operators.upsert import refused_keys
from curata.schemas import VALUE_FIELDS
from curata.session import materialize


def change_feed(
    target: DataFrame,
    changes: DataFrame,
    key: str = "regulation_id",
    batch: str = "batch_id",
    values: Sequence[str] = VALUE_FIELDS,
) -> DataFrame:
    """Every row that a change set inserts or alters, with its values just before and after.

    Sets are applied in ``batch`` order as upserts; refused sets give no rows.  Returns
    ``batch``, ``key``, ``change`` (``insert`` or ``update``), ``before`` (null for inserts)
    and ``after``.  Updates that alter nothing are left out.  Several rows of a key give a row
    each.  Rows with a null key are always inserted.
    """
    refused = refused_keys(target, changes, key, batch).select(batch).distinct()
    applied = materialize(changes.join(refused, batch, "left_anti").select(batch, key, F.struct(*values).alias("after")), "applied-changes")
    keyed = applied.where(F.col(key).isNotNull())
    existing = target.join(keyed.select(key).distinct(), key, "left_semi").select(key, F.struct(*values).alias("founded"))
    existing = materialize(existing, "touched-rows")
    first = keyed.join(existing.select(key).distinct(), key, "left_anti").groupBy(key).agg(F.min(batch).alias("first"))
    inserted = keyed.join(first, key).where(F.col(batch) == F.col("first"))
    nulls = applied.where(F.col(key).isNull())
    new = inserted.select(*applied.columns).unionByName(nulls)

    # Sets that update a key name it once, so that one row stands for each of them.
    updates = keyed.join(first, key, "left").where(F.col("first").isNull() | (F.col(batch) > F.col("first")))
    previous = F.lag("after").over(Window.partitionBy(key).orderBy(batch))
    founded = existing.unionByName(inserted.select(key, F.col("after").alias("founded")))
    altered = (
        updates.withColumn("previous", previous)
        .join(founded, key)
        .select(batch, key, F.lit("update").alias("change"), F.coalesce("previous", "founded").alias("before"), "after")
        .where(~F.col("before").eqNullSafe(F.col("after")))
    )
    nothing = F.lit(None).cast(applied.schema["after"].dataType)
    return new.select(batch, key, F.lit("insert").alias("change"), nothing.alias("before"), "after").unionByName(altered)


def quality_by_change_set(
    target: DataFrame,
    changes: DataFrame,
    suite: Sequence[Expectation] = REGULATION_SUITE,
    key: str = "regulation_id",
    batch: str = "batch_id",
) -> DataFrame:
    """Each rule's unexpected rows over the whole table before and after every change set.

    The table is checked once; from there the counts move by the rows that each set inserts
    or alters.  Returns ``batch``, ``rule_no``, ``rule``, ``element_count`` (after the set),
    ``unexpected_before``, ``unexpected_after`` and ``success``.  Refused sets move nothing.
    A uniqueness rule must be on ``key``.
    """
    feed = materialize(change_feed(target, changes, key, batch), "change-feed")
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")))
    rows = feed.select(batch, key, F.inline(sides)).where("row is not null").select(batch, key, "sign", "row.*")
    moved = []
    for number, rule in enumerate(suite, 1):
        if rule.rule == "expect_unique":
            broken = F.lit(False)
        elif rule.rule == "expect_not_null":
            broken = F.col(rule.column).isNull()
        else:
            broken = F.coalesce(rule.unexpected(), F.lit(False))
        moved.append(F.sum(F.when(broken, F.col("sign")).otherwise(0)).alias(f"rule_{number}"))
    totals = rows.groupBy(batch).agg(F.sum("sign").alias("grown"), *moved)
    # Only inserts can repeat a key: those of one set that founds it several times.
    again = feed.where(F.col("change") == "insert").where(F.col(key).isNotNull()).groupBy(batch, key).agg(F.count("*").alias("n"))
    repeated = again.where("n > 1").groupBy(batch).agg(F.sum("n").alias("repeated"))
    sets = changes.select(batch).distinct().join(totals, batch, "left").join(repeated, batch, "left")

    columns = [F.col("repeated") if rule.rule == "expect_unique" else F.col(f"rule_{n}") for n, rule in enumerate(suite, 1)]
    deltas = F.array(*(F.struct(F.lit(n).alias("rule_no"), F.coalesce(c, F.lit(0)).alias("moved")) for n, c in enumerate(columns, 1)))
    per_rule = sets.select(batch, F.coalesce("grown", F.lit(0)).alias("grown"), F.inline(deltas))
    so_far = Window.partitionBy("rule_no").orderBy(batch)  # one row per set
    start = rule_results(target, suite).select("rule_no", "rule", F.col("element_count").alias("rows"), F.col("unexpected_count").alias("start"))
    after = F.col("start") + F.sum("moved").over(so_far)
    return per_rule.join(start, "rule_no").select(
        batch,
        "rule_no",
        "rule",
        (F.col("rows") + F.sum("grown").over(so_far)).alias("element_count"),
        (after - F.col("moved")).alias("unexpected_before"),
        after.alias("unexpected_after"),
        (after == 0).alias("success"),
    )
