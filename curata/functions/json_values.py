"""Decoding JSON message values with Spark's variant type.

A payload is accepted only if it is valid UTF-8 and holds exactly one JSON value.
Spark's JSON parser stops after the first value, so the text is parsed as the first
element of an array whose second element is a hash of the payload.  Trailing text, a
second value or a closing bracket of the payload's own then puts something else in second
place or breaks the parse, because a payload cannot hold its own hash.  The newline keeps
an unterminated string from swallowing the hash.

Lambda bodies are evaluated without common-subexpression elimination, so values used
more than once are bound once with :func:`let`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that are JSON numbers.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.transform(F.array(value), body)[0]


def payload_text(payload: Column) -> Column:
    """Binary payload as text, null when the bytes are not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def lenient_text(payload: Column) -> Column:
    """Binary payload as text with every invalid UTF-8 sequence replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", payload.cast("string"))


def parse_one_value(text: Column) -> Column:
    """The single JSON value in ``text`` as a variant, or null if there is not exactly one."""
    return let(wrap_value(text), lambda w: F.when(is_one_value(w, text), F.call_function("variant_get", w, F.lit("$[0]"))))


def wrap_value(text: Column) -> Column:
    """``text`` parsed as the first of two array elements, the second being its hash."""
    ending = F.concat(F.lit("\n,"), F.xxhash64(text).cast("string"), F.lit("]"))
    return F.call_function("try_parse_json", F.concat(F.lit("["), text, ending))


def is_one_value(wrapped: Column, text: Column) -> Column:
    """Whether what :func:`wrap_value` parsed from ``text`` is exactly one value and the hash."""
    second = F.call_function("try_variant_get", wrapped, F.lit("$[1]"), F.lit("bigint"))
    third = F.call_function("try_variant_get", wrapped, F.lit("$[2]"), F.lit("variant"))
    return (second == F.xxhash64(text)) & third.isNull()


def kind_of_type(t: Column) -> Column:
    """JSON kind from a variant type name (as given by ``schema_of_variant``)."""
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), "number")
        .otherwise("other")
    )


def json_kind(value: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null."""
    return let(F.call_function("schema_of_variant", value), kind_of_type)


def field(value: Column, name: str) -> Column:
    """Top-level member ``name`` of a variant object; SQL null when absent."""
    return F.call_function("try_variant_get", value, F.lit(f"$.{name}"), F.lit("variant"))


def as_string(value: Column) -> Column:
    """The string of a JSON string variant, null for any other kind."""
    return let(
        value,
        lambda v: F.when(
            F.call_function("schema_of_variant", v) == "STRING",
            F.call_function("try_variant_get", v, F.lit("$"), F.lit("string")),
        ),
    )


def integral_reading(info: Column) -> Column:
    """Integer reading of a ``struct(str, num, big)`` of a JSON value: ``struct(is_int, num, big)``.

    ``str`` is set for JSON strings, ``num`` (double) and ``big`` (64-bit, null when it
    does not fit) for JSON numbers.

    Accepted as integers: a JSON integer, a JSON number with no fraction (``2026.0``) and
    a string holding a base-10 integer (``"2026"``).
    """
    s_ok = F.coalesce(info["str"].rlike(r"^[+-]?[0-9]+$"), F.lit(False))
    num = info["num"]
    num_ok = F.coalesce(
        ~F.isnan(num) & (F.abs(num) != F.lit(float("inf"))) & ((num % F.lit(1.0)) == 0), F.lit(False)
    )
    is_int = num_ok | s_ok
    as_double = F.when(num_ok, num).when(s_ok, info["str"].cast("double"))
    as_bigint = F.when(num_ok, info["big"]).when(s_ok, info["str"].try_cast("bigint"))
    return F.struct(is_int.alias("is_int"), as_double.alias("num"), as_bigint.alias("big"))
