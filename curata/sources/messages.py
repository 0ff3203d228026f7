"""Message topics as DataFrames.

A topic is read with the columns ``topic, partition_id, offset_id, produced_at, msg_key,
payload``.  A Parquet table with those columns (a topic dump or a file-based topic) and a
Kafka topic read through Spark's connector give the same frame, so every downstream
operator runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.session import spread

MESSAGE_KEY = ["topic", "partition_id", "offset_id"]
MESSAGE_COLUMNS = ["topic", "partition_id", "offset_id", "produced_at", "msg_key", "payload"]


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the topic columns used here."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("offset_id"),
        F.col("timestamp").alias("produced_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def read_topic(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole topic from its earliest offset.

    ``fmt="kafka"`` reads ``location`` as the topic name (pass ``kafka.bootstrap.servers``
    in ``options``); any other format reads a table of topic rows at ``location``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("subscribe", location)
        return from_kafka_columns(spark.read.format("kafka").options(**opts).load())
    return spread(spark.read.format(fmt).options(**opts).load(location).select(*MESSAGE_COLUMNS))


def publish(
    df: DataFrame,
    location: str,
    fmt: str = "text",
    options: dict[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write messages (a ``value`` column) to a Kafka topic or a message folder.

    With ``fmt="kafka"`` each row is sent to the topic named by ``location``; any other
    format writes one message per line (``text``) or row to the folder ``location``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("topic", location)
        df.write.format("kafka").options(**opts).save()
        return
    df.write.format(fmt).options(**opts).mode(mode).save(location)
