"""Ingest jobs: read the raw topic, check the record contract, route and count.

Validation is a narrow projection on the executors; both sinks are written by one
partitioned write of a single pass, so the topic is scanned once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curata.functions import json_values as J
from curata.operators import contract as C
from curata.operators.history import version_history
from curata.operators.redrive import FIELDS, redrive
from curata.schemas import VALUE_FIELDS
from curata.session import configure, fresh_dir, materialize, table_path
from curata.sources import drops
from curata.sources.messages import publish, read_topic


class RouteCheckError(RuntimeError):
    """The routed counts broke a check the caller asked for."""


def checked_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic with contract results per message (copies not yet removed)."""
    configure(spark)
    return C.check(read_topic(spark, table_path(tables_dir, "raw_messages")))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: readable or not, its JSON kind and its top-level regulation id."""
    return C.decode_report(checked_messages(spark, tables_dir))


def contract_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract error of every message, one row per message and failing field."""
    return C.contract_errors(checked_messages(spark, tables_dir))


def contract_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent or wrongly typed record fields of object messages."""
    return C.contract_types(checked_messages(spark, tables_dir))


def contract_min_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String fields shorter than the contract's minimum length."""
    return C.contract_min_length(checked_messages(spark, tables_dir))


def contract_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer years outside 2020..2035."""
    return C.contract_range(checked_messages(spark, tables_dir))


def contract_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String statuses other than exactly active or inactive."""
    return C.contract_allowed_values(checked_messages(spark, tables_dir))


def route_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages passing the whole contract, as typed records with their position."""
    return C.route_valid(checked_messages(spark, tables_dir))


def route_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages failing the contract, wrapped with reason and source position."""
    return C.route_dead_letters(checked_messages(spark, tables_dir))


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed, valid and dead-lettered message counts in one row."""
    return C.route_counts(checked_messages(spark, tables_dir))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-lettered messages and distinct keys per failing field and error code."""
    return C.dead_letter_summary(checked_messages(spark, tables_dir))


def dead_letter_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per day and error code, with their share of the day's messages."""
    return C.dead_letter_trend(checked_messages(spark, tables_dir))


def dead_letter_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regulations whose newest message was rejected and not yet corrected."""
    return C.dead_letter_backlog(checked_messages(spark, tables_dir))


def valid_versions(checked: DataFrame) -> DataFrame:
    """Valid records with the producer time, one row per distinct message."""
    return C.route_valid(checked, keep=("produced_at",))


def latest_valid(checked: DataFrame) -> DataFrame:
    """Per key, the valid version with the greatest (producer time, partition, offset),
    and the number of valid versions of the key."""
    versions = valid_versions(checked)
    rest = [c for c in versions.columns if c != "regulation_id"]
    picked = versions.groupBy("regulation_id").agg(
        F.max_by(F.struct(*rest), F.struct("produced_at", "partition_id", "offset_id")).alias("_row"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return picked.select("regulation_id", *[F.col(f"_row.{c}").alias(c) for c in rest], "n_versions")


def latest_valid_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each regulation, the last valid version that arrived on the raw topic."""
    out = latest_valid(checked_messages(spark, tables_dir))
    return out.select(
        "regulation_id", "title", "category", "text", "effective_year", "status",
        "produced_at", "partition_id", "offset_id", "n_versions",
    )


def regulation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every regulation on the raw topic, with the time it was valid."""
    checked = checked_messages(spark, tables_dir).withColumn("from_topic", F.col("topic"))
    records = C.route_valid(checked, keep=("produced_at", "from_topic"))
    order = ["produced_at", "partition_id", "offset_id", "from_topic"]
    return version_history(records, "regulation_id", VALUE_FIELDS, order)


def _routed(checked: DataFrame) -> DataFrame:
    """One row per distinct message: its side ('valid' or 'dead') and its JSON line."""
    valid_line = F.to_json(F.col("_a.record")[0], {"ignoreNullFields": "false"})
    dead_line = F.to_json(
        F.struct(
            F.col("topic").alias("source_topic"),
            F.col("partition_id").alias("source_partition"),
            F.col("offset_id").alias("source_offset"),
            J.lenient_text(F.col("payload")).alias("original_event"),
            C.rejection_reason(F.col("_a.errors")).alias("rejection_reason"),
        ),
        {"ignoreNullFields": "false"},
    )
    return checked.select(
        "topic",
        "partition_id",
        "offset_id",
        F.when(F.col("_a.valid"), "valid").otherwise("dead").alias("side"),
        F.when(F.col("_a.valid"), valid_line).otherwise(dead_line).alias("value"),
    ).distinct()


def validate_route_messages(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    expected_count: int | None = None,
    require_dead_letters: bool = False,
    topic_format: str = "text",
    topic_options: dict[str, str] | None = None,
    valid_topic: str = "regs.valid",
    dead_letter_topic: str = "regs.dlq",
) -> DataFrame:
    """Whole ingest job: route every message to the landing or dead-letter sink.

    Writes ``<out_dir>/side=valid`` (landing JSON lines, one typed record each) and
    ``<out_dir>/side=dead`` (dead letters), replacing both, in one pass over the topic.
    The same lines are published to the valid and the dead-letter topic: folders under
    ``<out_dir>-topics`` by default, Kafka topics with ``topic_format="kafka"``.  Returns one row of counts, gathered while writing.  Optional
    checks fail the job after writing: a processed count other than ``expected_count``,
    or no dead letters when ``require_dead_letters`` is set.
    """
    out = out_dir or fresh_dir(spark, "ingest")
    routed = _routed(checked_messages(spark, tables_dir))
    obs = Observation("route_counts")
    observed = routed.observe(
        obs,
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("side") == "valid").alias("valid"),
        F.count_if(F.col("side") == "dead").alias("dlq"),
    )
    observed.select("side", "value").write.mode("overwrite").partitionBy("side").text(out)
    lines = spark.read.schema("value STRING, side STRING").text(out)
    for side, topic in (("valid", valid_topic), ("dead", dead_letter_topic)):
        location = topic if topic_format == "kafka" else f"{out}-topics/{topic}"
        publish(lines.filter(F.col("side") == side).select("value"), location, topic_format, topic_options)
    m = obs.get
    counts = (int(m.get("processed", 0)), int(m.get("valid", 0)), int(m.get("dlq", 0)))
    if expected_count is not None and counts[0] != expected_count:
        raise RouteCheckError(f"read {counts[0]} messages, expected {expected_count}")
    if require_dead_letters and counts[2] == 0:
        raise RouteCheckError("no dead letters were produced")
    return spark.createDataFrame([counts], "processed BIGINT, valid BIGINT, dlq BIGINT")


def redrive_dead_letters(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    topic_format: str = "text",
    topic_options: dict[str, str] | None = None,
    valid_topic: str = "regs.valid",
    dead_letter_topic: str = "regs.dlq",
) -> DataFrame:
    """Whole repair job: mend dead letters with a harmless defect and send on those that then pass.

    Mended records go to the valid topic unless a newer version of their regulation was
    valid; what still fails goes back to the dead-letter topic with its reasons.  Both are
    folders under ``out_dir`` by default, Kafka topics with ``topic_format="kafka"``.
    Returns every mended record with its place and whether it is ``superseded``.
    """
    out = out_dir or fresh_dir(spark, "redrive")
    done = redrive(checked_messages(spark, tables_dir))
    mended = materialize(done.mended, "mended")
    line = lambda rows, *columns: rows.select(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("value"))
    for topic, lines in (
        (valid_topic, line(mended.where("not superseded"), *FIELDS)),
        (dead_letter_topic, line(done.rejected, *done.rejected.columns)),
    ):
        publish(lines, topic if topic_format == "kafka" else f"{out}/{topic}", topic_format, topic_options)
    return mended


def source_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dropped file: one JSON array or not, with element and object counts."""
    configure(spark)
    return drops.audit_files(spark.read.parquet(table_path(tables_dir, "source_drops")))


def publish_source_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every element of every well-formed dropped array as one message.

    Messages go to ``<out_dir>/messages`` (one JSON value per line, in file order) and
    the audit of files that are not one JSON array to ``<out_dir>/rejected_files``.
    Returns the published elements: ``file_name, position, value``.
    """
    configure(spark)
    out = out_dir or fresh_dir(spark, "publish")
    src = spark.read.parquet(table_path(tables_dir, "source_drops"))
    elements = drops.explode_elements(src)
    elements.orderBy("file_name", "position").select("value").write.mode("overwrite").text(f"{out}/messages")
    drops.audit_files(src).filter(F.col("status") != "ok").write.mode("overwrite").json(f"{out}/rejected_files")
    return elements
