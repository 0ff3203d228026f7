"""Landing JSON-lines files under the fixed six-field record schema.

A blank line (empty or only whitespace, such as a lone carriage return) is skipped.
Every other line must be one JSON object whose string fields are strings and whose
year is a JSON integer, none null or absent; extra members are ignored.  One bad line
fails the whole read, as a strict JSON-lines reader does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions import json_values as J
from curata.functions.text import strip_whitespace
from curata.schemas import RECORD_SCHEMA
from curata.session import materialize

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


class LandingFormatError(ValueError):
    """A landing line is not a complete record."""


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse non-blank lines into the record fields, with a ``_bad`` flag per line."""
    kept = lines.filter(strip_whitespace(F.col(line)) != "")
    value = J.parse_one_value(F.col(line))
    parsed = kept.withColumn("_value", value)
    is_object = J.json_kind(F.col("_value")) == "object"
    cols = []
    checks = []
    for f in RECORD_SCHEMA.fields:
        v = J.field(F.col("_value"), f.name)
        t = F.call_function("schema_of_variant", v)
        if f.dataType.simpleString() == "int":
            big = F.call_function("try_variant_get", v, F.lit("$"), F.lit("bigint"))
            ok = t.isin(*_INTEGER_TYPES) & big.between(-(2**31), 2**31 - 1)
            cols.append(F.when(ok, big.cast("int")).alias(f.name))
        else:
            ok = t == "STRING"
            cols.append(F.when(ok, J.as_string(v)).alias(f.name))
        checks.append(F.coalesce(ok, F.lit(False)))
    good = is_object
    for c in checks:
        good = good & c
    others = [c for c in lines.columns if c != line]
    return parsed.select(*others, *cols, (~F.coalesce(good, F.lit(False))).alias("_bad"))


def scan_landing_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed records from a table of landing lines; raises on any malformed line.

    Other columns of ``lines`` (such as file name and line number) are kept in front.
    """
    parsed = materialize(parse_lines(lines, line), "landing")
    if not parsed.filter("_bad").isEmpty():
        raise LandingFormatError("a landing line is not a complete six-field record")
    return parsed.drop("_bad")
