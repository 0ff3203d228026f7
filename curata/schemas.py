"""Schemas of the regulation record and the tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of a regulation record, in contract order.
RECORD_FIELDS = ["regulation_id", "title", "category", "text", "effective_year", "status"]
# Fields a change set overwrites on a matched key (everything but the key).
VALUE_FIELDS = ["title", "category", "text", "effective_year", "status"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("regulation_id", T.StringType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("text", T.StringType(), False),
        T.StructField("effective_year", T.IntegerType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)

BRONZE_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType(), False)]
)

SILVER_EXTRA = T.StructType(
    [
        T.StructField("title_clean", T.StringType(), False),
        T.StructField("text_length", T.IntegerType(), False),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("regulation_count", T.LongType(), False),
        T.StructField("average_text_length", T.DoubleType(), True),
    ]
)

DATASET = T.StructType(
    [T.StructField("namespace", T.StringType()), T.StructField("name", T.StringType())]
)

CITATION = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
