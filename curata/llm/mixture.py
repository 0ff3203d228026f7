"""Mix sources to target weights by pivotal dependent rounding.

Every document should be taken ``target / source size`` times on average, which is rarely
whole.  Whole copies are certain; the fractions are rounded against each other.  Two
documents of one source meet, words move from one to the other until one of them has a
whole number of copies, and the other goes on to meet the next.  The source's number of
words stays the same at every step, and every document keeps its expected copies.  Small
blocks of documents do this side by side, and their leftovers meet in the next level of a
reduction tree, until one document per source is left for a last draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK = 32
MOST_COPIES = 3
COPY_STEP = 4096
ITEM = "struct<doc_id:bigint,size:bigint,copy:bigint,source_size:bigint,target:double,share:double>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources by code point, null last, get the weights in turn.  Targets share the total
    by weight, but none exceeds MOST_COPIES times its source; what that leaves over is
    shared by weight among the others.  One row per source is sorted in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    everything = Window.partitionBy()
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("source_size").over(by_limit), F.lit(0)) * MOST_COPIES
    level = (F.sum("source_size").over(everything) - capped) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))
    )
    levels = sources.withColumn("limit", F.col("source_size") * MOST_COPIES / F.col("weight")).withColumn("level", level)
    water = F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "level"))).over(everything)["level"]
    full = (F.col("source_size") * MOST_COPIES).cast("double")
    return levels.withColumn("water", water).select(
        "source", "source_size", F.least(full, F.coalesce(F.col("water"), F.lit(0.0)) * F.col("weight")).alias("target")
    )


def _draw(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _with(item: Column, share: Column) -> Column:
    return F.struct(*(item[f].alias(f) for f in ("doc_id", "size", "copy", "source_size", "target")), share.alias("share")).cast(ITEM)


def _meet(one: Column, two: Column, level: int) -> Column:
    """Move words between two documents until one share is whole; that one comes first."""
    p, q, a, b = one["share"], two["share"], one["size"], two["size"]
    up_room, down_room = F.struct((1 - p) * a, q * b), F.struct(p * a, (1 - q) * b)
    up, down = F.least(up_room["col1"], up_room["col2"]), F.least(down_room["col1"], down_room["col2"])
    rise = _draw(one["doc_id"], one["copy"], two["doc_id"], two["copy"], F.lit(level)) * (up + down) < down
    one_up, one_down = _with(one, F.lit(1.0)), _with(one, F.lit(0.0))
    two_up, two_down = _with(two, F.lit(1.0)), _with(two, F.lit(0.0))
    return F.when(
        rise,
        F.when(up_room["col1"] <= up_room["col2"], F.array(one_up, _with(two, q - up / b))).otherwise(
            F.array(two_down, _with(one, p + up / a))
        ),
    ).otherwise(
        F.when(down_room["col1"] <= down_room["col2"], F.array(one_down, _with(two, q + down / b))).otherwise(
            F.array(two_up, _with(one, p - down / a))
        )
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """The same rows with a ``copy`` that tells equal ones apart, from 0.

    Equal rows can stand for each other, so the result does not depend on their order.
    Numbers are made in steps, which keeps arrays short however often a row occurs.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    steps = counted.withColumn("start", F.explode(F.expr(f"sequence(0L, n - 1, {COPY_STEP}L)")))
    last = F.least(F.col("n"), F.col("start") + COPY_STEP) - 1
    return steps.select(*rows.columns, F.explode(F.sequence("start", last)).alias("copy"))


def _round_block(items: Column, level: int) -> Column:
    """All documents of a block, the one whose share may still be open first."""
    none = F.lit(None).cast(f"array<{ITEM}>")

    def step(done: Column, item: Column) -> Column:
        rest = F.slice(done, F.lit(2), F.size(done))
        met = F.transform(F.array(_meet(done[0], item, level)), lambda pair: F.concat(F.array(pair[1], pair[0]), rest))[0]
        settled = (done[0]["share"] <= 0) | (done[0]["share"] >= 1)
        return F.when(done.isNull(), F.array(item)).when(settled, F.concat(F.array(item), done)).otherwise(met)

    return F.aggregate(items, none, step)


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words; a null text has none), ``source_size``,
    ``target`` (of its source) and ``taken``, a whole multiple of ``size``, at most
    MOST_COPIES times it.  Draws depend on ids only, so a repeated run takes the same.

    A null source is a source of its own.  Documents without words are taken with 0
    words.  Repeated rows are taken one by one.  Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long")
    sizes = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), size.alias("size")
    )
    sizes = materialize(_numbered(sizes), "sizes")
    targets = materialize(source_targets(sizes, weights), "targets").withColumnRenamed("source", "name")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = copies - F.floor(copies)
    fields = ("doc_id", "size", "copy", "source_size", "target")
    joined = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", F.struct(*fields, F.when(F.col("size") > 0, share).otherwise(0.0).alias("share")).cast(ITEM).alias("item")
    )
    is_open = (F.col("item.share") > 0) & (F.col("item.share") < 1)
    done = [joined.where(~is_open)]
    left = joined.where(is_open)
    level = 0
    while True:
        counts = left.groupBy(F.col("source").alias("name")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        counts = materialize(counts, "blocks")
        most = counts.agg(F.max("blocks")).first()[0] or 0
        block = F.pmod(F.xxhash64("item.doc_id", "item.size", "item.copy", F.lit(level)), F.col("blocks"))
        dealt = left.join(counts, F.col("source").eqNullSafe(F.col("name"))).withColumn("block", block)
        items = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list("item")).alias("items"))
        rounded = materialize(items.select("source", _round_block(F.col("items"), level).alias("items")), "rounded")
        done.append(rounded.select("source", F.explode(F.slice("items", 2, 1 << 30)).alias("item")))
        left = rounded.select("source", F.col("items")[0].alias("item"))
        level += 1
        if most <= 1:
            break
        done.append(left.where(~is_open))
        left = left.where(is_open)
    drawn = F.when(is_open, (_draw(F.col("item.doc_id"), F.col("item.copy"), F.lit(-1)) < F.col("item.share")).cast("double"))
    done.append(left.withColumn("item", _with(F.col("item"), F.coalesce(drawn, F.col("item.share")))))
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    taken = ((whole + F.col("share").cast("long")) * F.col("size")).cast("long")
    return rows.select("item.*").select("doc_id", "size", "source_size", "target", taken.alias("taken"))
