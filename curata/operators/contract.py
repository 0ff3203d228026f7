"""The record contract: decoding, per-field checks and routing of raw messages.

Each message gets an ``errors`` array of ``(field, code)`` structs, computed with
built-in expressions in a single projection, so validation is a narrow map stage with
no shuffle.  Codes are stable names rather than library text:

- ``invalid_json``: the payload is null, empty, not UTF-8 or not exactly one JSON value;
- ``not_object``: the value is not a JSON object;
- per field, in contract order and at most one each: ``missing``, ``type``, then the
  field's value rule ``min_length``, ``range`` or ``allowed_values``.

Copies of a message (same topic, partition and offset) give identical results, so the
operators remove them after projecting their narrow outputs rather than shuffling the
raw payloads.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.functions import json_values as J
from curata.functions.text import code_points
from curata.session import materialize


@dataclass(frozen=True)
class FieldRule:
    """One required field of a record contract.

    ``kind`` is ``"string"`` or ``"integer"``.  A string field may set ``min_length``
    (code points, untrimmed) or ``allowed`` (exact values); an integer field may set
    inclusive ``minimum`` and ``maximum`` bounds.
    """

    name: str
    kind: str
    min_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] | None = None

    @property
    def rule_code(self) -> str | None:
        if self.min_length is not None:
            return "min_length"
        if self.minimum is not None or self.maximum is not None:
            return "range"
        if self.allowed is not None:
            return "allowed_values"
        return None


# The regulation record: id, title, category and text are strings of at least 1, 3, 3
# and 20 code points; the effective year is an integer from 2020 to 2035; the status is
# exactly "active" or "inactive".
REGULATION_CONTRACT: tuple[FieldRule, ...] = (
    FieldRule("regulation_id", "string", min_length=1),
    FieldRule("title", "string", min_length=3),
    FieldRule("category", "string", min_length=3),
    FieldRule("text", "string", min_length=20),
    FieldRule("effective_year", "integer", minimum=2020, maximum=2035),
    FieldRule("status", "string", allowed=("active", "inactive")),
)

POSITION = ["topic", "partition_id", "offset_id"]


def typed_errors(contract: tuple[FieldRule, ...] = REGULATION_CONTRACT) -> Column:
    """The contract errors of a row whose columns have the fields' types, coded as for messages.

    Such a row has every field, so a null is a value of the wrong type.
    """
    found = []
    for rule in contract:
        value, broken = F.col(rule.name), F.lit(False)
        if rule.min_length is not None:
            broken = code_points(value) < rule.min_length
        if rule.allowed is not None:
            broken = ~value.isin(*rule.allowed)
        if rule.minimum is not None:
            broken = broken | (value < rule.minimum)
        if rule.maximum is not None:
            broken = broken | (value > rule.maximum)
        code = F.when(value.isNull(), "type").when(broken, F.lit(rule.rule_code))
        found.append(F.when(code.isNotNull(), F.struct(F.lit(rule.name).alias("field"), code.alias("code"))))
    return F.array_compact(F.array(*found))


def _field_columns(rule: FieldRule) -> dict[str, Column]:
    """Stage columns for one field of the parsed value.

    ``_v_<f>`` is the member (SQL null when absent or not an object), ``_t_<f>`` its
    variant type name, and ``_s_<f>`` / ``_n_<f>`` / ``_b_<f>`` its string, double and
    64-bit readings where they apply.
    """
    f = rule.name
    v = F.col(f"_v_{f}")
    t = F.col(f"_t_{f}")
    is_num = t.isin(*J._NUMBER_TYPES) | t.startswith("DECIMAL")
    return {
        f"_s_{f}": F.when(t == "STRING", F.call_function("try_variant_get", v, F.lit("$"), F.lit("string"))),
        f"_n_{f}": F.when(is_num, F.call_function("try_variant_get", v, F.lit("$"), F.lit("double"))),
        f"_b_{f}": F.when(is_num, F.call_function("try_variant_get", v, F.lit("$"), F.lit("bigint"))),
    }


def _field_analysis(rule: FieldRule) -> Column:
    """Per-field struct: the error code, the decoded string or number, and the length."""
    f = rule.name
    info = F.struct(
        F.col(f"_s_{f}").alias("str"), F.col(f"_n_{f}").alias("num"), F.col(f"_b_{f}").alias("big")
    )
    missing = F.col(f"_v_{f}").isNull()
    if rule.kind == "string":
        s = F.col(f"_s_{f}")
        n = code_points(s)
        bad_type = s.isNull()
        if rule.min_length is not None:
            bad_rule = n < rule.min_length
        elif rule.allowed is not None:
            bad_rule = ~s.isin(*rule.allowed)
        else:
            bad_rule = F.lit(False)
        num = F.lit(None).cast("double")
        big = F.lit(None).cast("bigint")
    else:
        reading = J.integral_reading(info)
        num, big = reading["num"], reading["big"]
        bad_type = ~reading["is_int"]
        bad_rule = F.lit(False)
        if rule.minimum is not None:
            bad_rule = bad_rule | (num < rule.minimum)
        if rule.maximum is not None:
            bad_rule = bad_rule | (num > rule.maximum)
        s = F.lit(None).cast("string")
        n = F.lit(None).cast("int")
    code = F.when(missing, "missing").when(bad_type, "type").when(bad_rule, F.lit(rule.rule_code))
    ok = ~missing & ~bad_type
    return F.when(
        F.col("_kind") == "object",
        F.struct(
            code.alias("code"),
            s.alias("str"),
            n.cast("int").alias("length"),
            F.when(ok, num).alias("num"),
            F.when(ok, big).alias("big"),
        ),
    )


@functools.lru_cache(maxsize=16)
def _check_stages(app_id: str, contract: tuple[FieldRule, ...], payload: str, key: str) -> tuple[dict[str, Column], ...]:
    """The projections of :func:`check`, built once per application and reused.

    Column objects are unresolved expressions, so one set serves every DataFrame;
    building the large expression tree again for each query would cost seconds of
    driver time.
    """
    text = J.payload_text(F.col(payload))
    is_object = F.col("_kind") == "object"
    members = {f"_v_{r.name}": F.when(is_object, J.field(F.col("_value"), r.name)) for r in contract}
    members["_v__key"] = F.when(is_object, J.field(F.col("_value"), key))
    types = {f"_t_{r.name}": F.call_function("schema_of_variant", F.col(f"_v_{r.name}")) for r in contract}
    types["_key"] = F.when(
        F.call_function("schema_of_variant", F.col("_v__key")) == "STRING",
        F.call_function("try_variant_get", F.col("_v__key"), F.lit("$"), F.lit("string")),
    )
    readings: dict[str, Column] = {}
    for r in contract:
        readings.update(_field_columns(r))
    fields = F.struct(
        F.col("_kind").alias("kind"),
        *[F.col(f"_f_{r.name}").alias(r.name) for r in contract],
        F.col("_key").alias("_key"),
    )
    return (
        {"_w": J.wrap_value(text)},
        {"_value": F.when(J.is_one_value(F.col("_w"), text), F.call_function("variant_get", F.col("_w"), F.lit("$[0]")))},
        {"_kind": J.kind_of_type(F.call_function("schema_of_variant", F.col("_value")))},
        members,
        types,
        readings,
        {f"_f_{r.name}": _field_analysis(r) for r in contract},
        {"_s": fields},
        {"_a": _finish(F.col("_s"), F.col("_value"), contract)},
    )


def check(df: DataFrame, contract: tuple[FieldRule, ...] = REGULATION_CONTRACT, payload: str = "payload", key: str = "regulation_id") -> DataFrame:
    """Decode and check every message; adds one struct column ``_a``.

    ``_a`` holds the JSON ``kind``, the top-level business ``key`` (when a JSON string),
    one analysis struct per contract field, ``errors`` (array of ``field, code``) and
    ``valid``, plus arrays that are empty unless they apply: ``record`` (the typed
    record of a valid message), ``short`` (``field, length`` of too-short strings),
    ``out_of_range`` (the integer of an out-of-range field) and ``not_allowed`` (a
    string outside its allowed set).

    The analysis is a chain of plain projections, each intermediate computed once by
    generated code.  Consumers read ``_a`` with ``explode_outer``/``inline_outer`` and
    filter on the generated columns: Catalyst copies a projected expression into every
    filter pushed below it (including the filters it infers for plain ``explode``),
    which would repeat the JSON parse for each use and move it ahead of the
    repartition that spreads a small scan.
    """
    staged = df
    for stage in _check_stages(df.sparkSession.sparkContext.applicationId, contract, payload, key):
        staged = staged.withColumns(stage)
    return staged.select(*df.columns, "_a")


def _finish(s: Column, v: Column, contract: tuple[FieldRule, ...]) -> Column:
    """Errors, validity and the per-view arrays from the per-field analysis ``s``."""
    field_errors = F.array_compact(
        F.array(*[F.when(s[r.name]["code"].isNotNull(), _error(F.lit(r.name), s[r.name]["code"])) for r in contract])
    )
    errors = (
        F.when(v.isNull(), F.array(_error(F.lit(None), F.lit("invalid_json"))))
        .when(s["kind"] != "object", F.array(_error(F.lit(None), F.lit("not_object"))))
        .otherwise(field_errors)
    )
    valid = F.size(errors) == 0
    typed = []
    for r in contract:
        if r.kind == "string":
            typed.append(s[r.name]["str"].alias(r.name))
        else:
            typed.append(s[r.name]["num"].cast("int").alias(r.name))
    empty_short = F.array().cast("array<struct<field:string,length:int>>")
    short = F.array_compact(
        F.array(
            *[
                F.when(s[r.name]["code"] == "min_length", F.struct(F.lit(r.name).alias("field"), s[r.name]["length"].alias("length")))
                for r in contract
                if r.min_length is not None
            ],
            F.lit(None).cast("struct<field:string,length:int>"),
        )
    )
    ranged = [r for r in contract if r.rule_code == "range"]
    allowed = [r for r in contract if r.rule_code == "allowed_values"]
    out_of_range = F.array_compact(
        F.array(
            *[
                F.when(s[r.name]["code"] == "range", F.struct(s[r.name]["big"].alias("value"), F.lit(True).alias("hit")))
                for r in ranged
            ],
            F.lit(None).cast("struct<value:bigint,hit:boolean>"),
        )
    )
    not_allowed = F.array_compact(
        F.array(
            *[F.when(s[r.name]["code"] == "allowed_values", F.struct(s[r.name]["str"].alias("value"))) for r in allowed],
            F.lit(None).cast("struct<value:string>"),
        )
    )
    return F.struct(
        s["kind"].alias("kind"),
        s["_key"].alias("key"),
        *[s[r.name].alias(r.name) for r in contract],
        errors.alias("errors"),
        valid.alias("valid"),
        F.when(valid, F.array(F.struct(*typed))).alias("record"),
        F.coalesce(short, empty_short).alias("short"),
        out_of_range.alias("out_of_range"),
        not_allowed.alias("not_allowed"),
    )


def _error(field: Column, code: Column) -> Column:
    return F.struct(field.cast("string").alias("field"), code.alias("code"))


def rejection_reason(errors: Column) -> Column:
    """Errors joined in field order with '; ', each as 'field:code' or just a message-level code."""
    return F.array_join(
        F.transform(errors, lambda e: F.coalesce(F.concat(e["field"], F.lit(":"), e["code"]), e["code"])),
        "; ",
    )


def route_valid(checked: DataFrame, keep: tuple[str, ...] = (), copies: bool = True) -> DataFrame:
    """Messages that pass the whole contract, as typed records with their position.

    ``copies=False`` tells that no message occurs twice; a stream that removed copies by
    position then keeps no records in its state.
    """
    rows = checked.select(*POSITION, *keep, F.inline_outer(F.col("_a.record")))
    rows = rows.filter(F.col("regulation_id").isNotNull())
    return (rows.distinct() if copies else rows).drop("topic")


def route_dead_letters(checked: DataFrame) -> DataFrame:
    """Every message that fails the contract, with its original text, reason and position."""
    reason = F.when(~F.col("_a.valid"), F.array(F.struct(rejection_reason(F.col("_a.errors")).alias("rejection_reason"))))
    return (
        checked.select(
            F.col("topic").alias("source_topic"),
            F.col("partition_id").alias("source_partition"),
            F.col("offset_id").alias("source_offset"),
            J.lenient_text(F.col("payload")).alias("original_event"),
            F.inline_outer(reason),
        )
        .filter(F.col("rejection_reason").isNotNull())
        .distinct()
    )


def message_flags(checked: DataFrame) -> DataFrame:
    """One narrow row per distinct message: its position and whether it is valid."""
    return checked.select(*POSITION, F.col("_a.valid").alias("valid")).distinct()


def route_counts(checked: DataFrame) -> DataFrame:
    """One row: processed, valid and dead-lettered message counts (zeros for no input)."""
    flags = message_flags(checked)
    return flags.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("dlq"),
    )


def contract_errors(checked: DataFrame) -> DataFrame:
    """One row per message and failing field (field null for message-level errors)."""
    return (
        checked.select("topic", "partition_id", "offset_id", F.inline_outer(F.col("_a.errors")))
        .filter(F.col("code").isNotNull())
        .distinct()
        .drop("topic")
    )


def contract_types(checked: DataFrame) -> DataFrame:
    """Fields that are absent ('missing') or of the wrong JSON type ('type') in object messages."""
    wrong = F.filter(F.col("_a.errors"), lambda e: e["code"].isin("missing", "type"))
    rows = checked.select("topic", "partition_id", "offset_id", F.inline_outer(wrong))
    return rows.filter(F.col("code").isNotNull()).distinct().drop("topic")


def contract_min_length(checked: DataFrame) -> DataFrame:
    """String fields shorter than their minimum length, with the length in code points."""
    rows = checked.select("topic", "partition_id", "offset_id", F.inline_outer(F.col("_a.short")))
    return rows.filter(F.col("field").isNotNull()).distinct().drop("topic")


def contract_range(checked: DataFrame, field_name: str = "effective_year") -> DataFrame:
    """Messages whose integer field lies outside its bounds, with the value (null beyond 64 bits)."""
    return (
        checked.select("topic", "partition_id", "offset_id", F.inline_outer(F.col("_a.out_of_range")))
        .filter(F.col("hit"))
        .select("topic", "partition_id", "offset_id", F.col("value").alias(field_name))
        .distinct()
        .drop("topic")
    )


def contract_allowed_values(checked: DataFrame, field_name: str = "status") -> DataFrame:
    """Messages whose string field holds a value outside the allowed set, as given."""
    return (
        checked.select("topic", "partition_id", "offset_id", F.inline_outer(F.col("_a.not_allowed")))
        .filter(F.col("value").isNotNull())
        .withColumnRenamed("value", field_name)
        .distinct()
        .drop("topic")
    )


def decode_report(checked: DataFrame, key: str = "regulation_id") -> DataFrame:
    """Per message: 'ok' or 'invalid_json', the JSON kind, and the top-level business key."""
    return checked.select(
        "topic",
        "partition_id",
        "offset_id",
        F.when(F.col("_a.kind").isNotNull(), "ok").otherwise("invalid_json").alias("status"),
        F.col("_a.kind").alias("json_kind"),
        F.col("_a.key").alias(key),
    ).distinct().drop("topic")


def dead_letter_summary(checked: DataFrame) -> DataFrame:
    """Per (field, code): messages with that error and distinct keys among them."""
    per_message = (
        checked.select("topic", "partition_id", "offset_id", F.col("_a.key").alias("k"), F.explode_outer(F.col("_a.errors")).alias("e"))
        .filter(F.col("e").isNotNull())
        .select("topic", "partition_id", "offset_id", "k", F.col("e.field").alias("field"), F.col("e.code").alias("code"))
        .distinct()
    )
    return per_message.groupBy("field", "code").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("k").alias("n_keys")
    )


def dead_letter_trend(checked: DataFrame) -> DataFrame:
    """Per day of production and error code: dead letters, all messages and their share."""
    messages = checked.select(
        *POSITION,
        F.to_date("produced_at").alias("day"),
        F.array_distinct(F.transform(F.col("_a.errors"), lambda e: e["code"])).alias("codes"),
    ).dropDuplicates(POSITION)
    # One pass: a message counts once under each of its codes and once under no code.
    counted = messages.select("day", F.explode(F.concat(F.col("codes"), F.array(F.lit(None).cast("string")))).alias("code"))
    counts = counted.groupBy("day", "code").agg(F.count(F.lit(1)).alias("n_messages"))
    total = F.max(F.when(F.col("code").isNull(), F.col("n_messages"))).over(Window.partitionBy("day"))
    return (
        counts.withColumn("n_processed", total)
        .filter(F.col("code").isNotNull())
        .select("day", "code", "n_messages", "n_processed", (F.col("n_messages") / F.col("n_processed")).alias("share"))
    )


def dead_letter_backlog(checked: DataFrame, key: str = "regulation_id") -> DataFrame:
    """Keys whose newest message was rejected: why, how often and since when.

    Two grouped aggregations, both reduced map-side, so a key with a large share of all
    messages is never sorted in one task.
    """
    order = F.struct("produced_at", "partition_id", "offset_id", "topic")
    told = F.struct(F.col("_a.key").alias(key), F.col("_a.valid").alias("valid"), rejection_reason(F.col("_a.errors")).alias("reason"))
    messages = checked.select(order.alias("at"), F.inline_outer(F.array(told))).filter(F.col(key).isNotNull())
    messages = materialize(messages.dropDuplicates([key, "at"]), "messages")
    last = messages.groupBy(key).agg(
        F.max("at").alias("last_at"), F.max(F.when(F.col("valid"), F.col("at"))).alias("last_valid")
    )
    behind = last.filter(F.col("last_valid").isNull() | (F.col("last_valid") < F.col("last_at")))
    open_ = messages.join(behind, key).filter(F.col("last_valid").isNull() | (F.col("at") > F.col("last_valid")))
    return open_.groupBy(key).agg(
        F.max_by("reason", "at").alias("rejection_reason"),
        F.count(F.lit(1)).alias("n_rejected"),
        F.min("at")["produced_at"].alias("failing_since"),
        F.max(F.col("last_valid.produced_at")).alias("last_valid_at"),
    )
