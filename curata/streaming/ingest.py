"""Streaming ingest: the contract applied to the raw topic as it arrives.

Sources are a Kafka topic (``fmt="kafka"``) or a folder of topic files read with the
table's schema.  A copy of a message that arrives in a later micro-batch is not processed
twice: the offsets taken so far are kept as ranges (:class:`SeenMessages`), which stay few
because offsets are dense, however long the stream runs.  Sinks are written per
micro-batch into folders named by the batch id, replaced on retry, so a replayed batch
never duplicates rows.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.operators import contract as C
from curata.operators.curate import latest_per_key
from curata.operators.upsert import merge_into_table, merge_upsert
from curata.schemas import RECORD_FIELDS, VALUE_FIELDS
from curata.session import configure, fresh_dir, table_path
from curata.sources.messages import MESSAGE_KEY, from_kafka_columns

log = logging.getLogger(__name__)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_id", T.LongType()),
        T.StructField("produced_at", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


class ShortReadError(RuntimeError):
    """A bounded replay read fewer messages than asked from some partition."""


def read_topic_stream(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The raw topic as a stream with the topic columns."""
    configure(spark)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", location)
        opts.setdefault("startingOffsets", "earliest")
        return from_kafka_columns(spark.readStream.format("kafka").options(**opts).load())
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**opts).load(_stream_path(spark, location))


def _stream_path(spark: SparkSession, location: str) -> str:
    """File sources stream from folders; a single-file table is watched through a glob
    that matches only that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return location[:-1] + "[" + location[-1] + "]"
    return location


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges (``first`` to ``last``, inclusive) joined where they touch or overlap, per ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("_new", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
        .withColumn("_range", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_range")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_range")
    )


class SeenMessages:
    """The offsets that a stream has processed, as ranges per topic and partition.

    Every micro-batch writes the ranges up to and including itself to ``<path>/v=<batch>``.
    A retried batch starts from the version before it, so it takes the same messages again.
    """

    SOURCE = ["topic", "partition_id"]
    SPAN = 1 << 20

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _before(self, batch_id: int) -> DataFrame:
        done = [v for v in _versions_in_folder(self.spark, self.path) if v < batch_id]
        if done:
            return self.spark.read.parquet(f"{self.path}/v={max(done)}")
        return self.spark.createDataFrame([], "topic STRING, partition_id INT, first BIGINT, last BIGINT")

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each message of ``batch`` that no earlier micro-batch held."""
        rows, seen = batch.dropDuplicates(MESSAGE_KEY).alias("m"), self._before(batch_id).alias("s")
        same_source = [F.col(f"m.{c}").eqNullSafe(F.col(f"s.{c}")) for c in self.SOURCE]
        return rows.join(seen, [*same_source, F.col("m.offset_id").between(F.col("s.first"), F.col("s.last"))], "left_anti")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Record the messages of ``batch``; called once its results are written.

        Offsets are first merged within spans of SPAN offsets, so that a large batch of one
        partition is not sorted by a single task.
        """
        offsets = batch.where("offset_id IS NOT NULL").select(
            *self.SOURCE, F.col("offset_id").alias("first"), F.col("offset_id").alias("last"),
            F.floor(F.col("offset_id") / self.SPAN).alias("_span"),
        )
        new = merge_ranges(offsets, [*self.SOURCE, "_span"]).drop("_span")
        merged = merge_ranges(self._before(batch_id).unionByName(new), self.SOURCE)
        merged.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def route_stream(
    spark: SparkSession,
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
) -> None:
    """Validate a message stream and write each micro-batch's valid records and dead
    letters to ``<out_dir>/valid/batch=<id>`` and ``<out_dir>/dead/batch=<id>``.

    Runs until the available input is consumed; a restart with the same checkpoint
    resumes after the last committed batch.
    """
    seen = SeenMessages(spark, f"{out_dir}/seen")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = C.check(seen.unseen(batch, batch_id)).persist()
        C.route_valid(checked, copies=False).write.mode("overwrite").parquet(f"{out_dir}/valid/batch={batch_id}")
        C.route_dead_letters(checked).write.mode("overwrite").parquet(f"{out_dir}/dead/batch={batch_id}")
        seen.add(checked, batch_id)
        checked.unpersist()

    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def _read_side(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


VALID_SCHEMA = (
    "partition_id INT, offset_id BIGINT, regulation_id STRING, title STRING, category STRING, text STRING, "
    "effective_year INT, status STRING"
)
DEAD_SCHEMA = (
    "source_topic STRING, source_partition INT, source_offset BIGINT, original_event STRING, rejection_reason STRING"
)


def stream_validate_route(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route the raw topic as a stream; return the valid records written so far.

    Dead letters are in ``<out_dir>/dead``.  Pass the same ``out_dir`` and
    ``checkpoint`` to resume a stopped run.
    """
    out = out_dir or fresh_dir(spark, "stream-route")
    stream = read_topic_stream(spark, table_path(tables_dir, "raw_messages"), max_files_per_trigger=max_files_per_trigger)
    route_stream(spark, stream, out, checkpoint or f"{out}/_checkpoint")
    return _read_side(spark, f"{out}/valid", VALID_SCHEMA)


def stream_bounded_replay(
    spark: SparkSession,
    tables_dir: str,
    n: int = 7,
    out_dir: str | None = None,
    fail_on_short_read: bool = True,
) -> DataFrame:
    """Replay each partition's first ``n`` messages from a fresh start and route them.

    Returns ``partition_id, offset_id, valid, rejection_reason`` per message read, written
    to ``<out_dir>/replay``.  A partition with fewer than ``n`` messages is reported as a
    :class:`ShortReadError` after writing, unless ``fail_on_short_read`` is off.
    """
    out = out_dir or fresh_dir(spark, "replay")
    stream = read_topic_stream(spark, table_path(tables_dir, "raw_messages")).filter(F.col("offset_id") < n)
    checked = C.check(stream.dropDuplicates(MESSAGE_KEY))
    rows = checked.select(
        "partition_id",
        "offset_id",
        F.col("_a.valid").alias("valid"),
        F.when(~F.col("_a.valid"), C.rejection_reason(F.col("_a.errors"))).alias("rejection_reason"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/replay/batch={batch_id}")

    q = (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    result = _read_side(spark, f"{out}/replay", "partition_id INT, offset_id BIGINT, valid BOOLEAN, rejection_reason STRING")
    if fail_on_short_read:
        short = result.groupBy("partition_id").count().filter(F.col("count") < n).collect()
        if short:
            raise ShortReadError(f"partitions read short of {n} messages: {sorted(r['partition_id'] for r in short)}")
    return result


def stream_route_counts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running processed, valid and dead-letter counts per partition.

    Each micro-batch adds its counts to those of the batch before and writes the totals to
    ``<out_dir>/counts/v=<batch>``; the result is the last of them after the available
    input is consumed.
    """
    out = out_dir or fresh_dir(spark, "stream-counts")
    stream = read_topic_stream(spark, table_path(tables_dir, "raw_messages"), max_files_per_trigger=max_files_per_trigger)
    seen = SeenMessages(spark, f"{out}/seen")

    def totals(before: int | None = None) -> DataFrame:
        done = [v for v in _versions_in_folder(spark, f"{out}/counts") if before is None or v < before]
        if done:
            return spark.read.parquet(f"{out}/counts/v={max(done)}")
        return spark.createDataFrame([], "partition_id INT, processed BIGINT, valid BIGINT, dlq BIGINT")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = C.check(seen.unseen(batch, batch_id)).select(*MESSAGE_KEY, F.col("_a.valid").alias("ok")).persist()
        counts = checked.groupBy("partition_id").agg(
            F.count(F.lit(1)).alias("processed"),
            F.count_if(F.col("ok")).alias("valid"),
            F.count_if(~F.col("ok")).alias("dlq"),
        )
        both = totals(batch_id).unionByName(counts).groupBy("partition_id")
        added = both.agg(*[F.sum(c).alias(c) for c in ("processed", "valid", "dlq")])
        added.write.mode("overwrite").parquet(f"{out}/counts/v={batch_id}")
        seen.add(checked, batch_id)
        checked.unpersist()

    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return totals()


def _versions_in_folder(spark: SparkSession, path: str) -> list[int]:
    """Committed table versions (``v=<n>`` folders with a success marker) under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def stream_bronze_upsert(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    load_time=None,
    table: str | None = None,
) -> DataFrame:
    """Upsert valid records from the raw topic stream into bronze, one version per micro-batch.

    With ``table`` (a catalog table in a format that supports ``MERGE INTO``, such as
    Delta or Iceberg, already holding bronze) each micro-batch is merged into it and the
    table is returned; the format rewrites only files with matched keys.  Without it,
    bronze is kept as versioned Parquet folders, each micro-batch writing a full new
    version, which suits tables that fit a few executors' worth of work.

    Each micro-batch keeps only the latest version of each key (by producer time,
    partition, offset) and applies it only if it is newer than the version already
    applied for that key, which is kept alongside the table; so bronze always holds each
    key's latest version, and an old version or a copy arriving late changes nothing.  Version
    ``v=<batch>`` is derived from the previous committed version, so a retried batch
    rewrites the same folder with the same rows.  Returns the latest version.
    """
    out = out_dir or fresh_dir(spark, "stream-bronze")
    catalog_table = table
    if catalog_table:
        spark.createDataFrame([], "x INT").write.mode("overwrite").parquet(f"{out}/bronze/v=-1")
    else:
        base = spark.read.parquet(table_path(tables_dir, "bronze_regulations"))
        base.write.mode("overwrite").parquet(f"{out}/bronze/v=-1")
    spark.createDataFrame([], "regulation_id STRING, produced_at TIMESTAMP, partition_id INT, offset_id BIGINT").write.mode(
        "overwrite"
    ).parquet(f"{out}/applied/v=-1")
    stamp_of = load_time or (lambda batch_id: datetime.now(timezone.utc))
    stream = read_topic_stream(spark, table_path(tables_dir, "raw_messages"), max_files_per_trigger=max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        done = [v for v in _versions_in_folder(spark, f"{out}/bronze") if v < batch_id]
        prev = max(done)
        current = None if catalog_table else spark.read.parquet(f"{out}/bronze/v={prev}")
        applied = spark.read.parquet(f"{out}/applied/v={prev}")
        order = ["produced_at", "partition_id", "offset_id"]
        valid = C.route_valid(C.check(batch.dropDuplicates(MESSAGE_KEY)), keep=("produced_at",), copies=False)
        latest = latest_per_key(valid, ["regulation_id"], order)
        newer = (
            latest.join(applied.withColumnRenamed("produced_at", "_p").withColumnRenamed("partition_id", "_pi").withColumnRenamed("offset_id", "_o"), "regulation_id", "left")
            .filter(
                F.col("_o").isNull()
                | (F.struct("produced_at", "partition_id", "offset_id") > F.struct("_p", "_pi", "_o"))
            )
            .select(*latest.columns)
        ).persist()
        stamp = F.lit(stamp_of(batch_id)).cast("timestamp")
        if catalog_table:
            merge_into_table(newer.select(*RECORD_FIELDS), catalog_table, stamp)
            spark.createDataFrame([], "x INT").write.mode("overwrite").parquet(f"{out}/bronze/v={batch_id}")
        else:
            merged = merge_upsert(current, newer.select(*RECORD_FIELDS), stamp, values=VALUE_FIELDS, check=False)
            merged.write.mode("overwrite").parquet(f"{out}/bronze/v={batch_id}")
        new_applied = applied.join(newer.select("regulation_id"), "regulation_id", "left_anti").unionByName(
            newer.select("regulation_id", *order)
        )
        new_applied.write.mode("overwrite").parquet(f"{out}/applied/v={batch_id}")
        newer.unpersist()

    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    if catalog_table:
        return spark.table(catalog_table)
    last = max(_versions_in_folder(spark, f"{out}/bronze"))
    return spark.read.parquet(f"{out}/bronze/v={last}")
