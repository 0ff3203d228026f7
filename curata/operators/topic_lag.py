"""How long messages of a topic waited until a validation run picked them up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600


def _slot(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (SLOT_SECONDS * 1_000_000))


def topic_lag(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Messages and waits per run, topic and partition.

    ``runs`` (``run_id, started_at``) are those that finished.  A message is picked up by the
    first run that started when it was produced or later; what no run has picked up yet is
    counted under a null run.  Copies of a message count once.

    A run takes what was produced since the run before it.  These spans are cut at full
    hours, so that messages find theirs by an equal hour instead of meeting every run.
    """
    once = messages.groupBy("topic", "partition_id", "offset_id").agg(F.min("produced_at").alias("produced_at"))
    starts = runs.groupBy("started_at").agg(F.min("run_id").alias("run_id"))
    first = F.lit(messages.agg(F.min("produced_at")).first()[0]).cast("timestamp")
    since = F.lag("started_at").over(Window.orderBy("started_at"))  # one row per run
    spans = starts.withColumn("since", since).where(F.col("started_at") >= first)
    hours = F.sequence(_slot(F.greatest("since", first)), _slot(F.col("started_at")))
    spans = spans.select("run_id", "started_at", "since", F.explode(hours).alias("slot"))

    taken = (F.col("produced_at") <= F.col("started_at")) & (F.col("since").isNull() | (F.col("produced_at") > F.col("since")))
    waited = once.withColumn("slot", _slot(F.col("produced_at"))).alias("m").join(spans.alias("r"), (F.col("m.slot") == F.col("r.slot")) & taken, "left")
    wait = F.unix_micros("started_at") - F.unix_micros("produced_at")
    return waited.groupBy("run_id", "started_at", "topic", "partition_id").agg(
        F.count("*").alias("n_messages"), (F.avg(wait) / 1e6).alias("mean_wait_seconds"), (F.max(wait) / 1e6).alias("max_wait_seconds")
    )
