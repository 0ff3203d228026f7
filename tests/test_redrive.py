"""Repair of dead letters on invented messages, and its laws on a whole topic."""

import json
from datetime import datetime

from curata.plans import ingest


def _record(key, status="active", title="Quiet hours", **more):
    return {"regulation_id": key, "title": title, "category": "Noise", "text": "Music stops at ten sharp.", "effective_year": "2026", "status": status} | more


# Invented payloads in order of arrival, made to hit each repair and each reason to refuse one.
PAYLOADS = [
    _record("H-1"),
    _record("H-1", " Active "),  # later than the valid one
    _record("H-2", "INACTIVE"),
    _record("H-2"),  # newer and valid: the one before is superseded
    [_record("H-3"), _record("H-3", "Inactive"), 5, _record("H-4", title="x"), [_record("H-5")]],
    _record("H-6", "\tactive"),  # a tab is no space
    _record("H-7", "retired"),
    _record("H-8", " ACTIVE", title="x"),
    [],
    "text",
]


def test_harmless_defects_are_mended(spark, scratch):
    stamp = lambda i: datetime(2026, 1, 1, 0, i)
    rows = [("regs", 0, i, stamp(i), None, json.dumps(p).encode()) for i, p in enumerate(PAYLOADS)]
    rows += [("regs", 0, 20, stamp(20), None, b"{'a'"), ("regs", 0, 21, stamp(21), None, None), rows[1], rows[4]]
    schema = "topic STRING, partition_id INT, offset_id BIGINT, produced_at TIMESTAMP, msg_key BINARY, payload BINARY"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/raw_messages.parquet")
    got = ingest.redrive_dead_letters(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r.offset_id, r.position, r.regulation_id, r.status, r.superseded) for r in got) == [
        (1, 0, "H-1", "active", False),
        (2, 0, "H-2", "inactive", True),
        (4, 0, "H-3", "active", True),
        (4, 1, "H-3", "inactive", False),
    ]
    assert {r.effective_year for r in got} == {2026}
    sent = [json.loads(r.value) for r in spark.read.text(f"{scratch}/out/regs.valid").collect()]
    assert sorted((r["regulation_id"], r["status"]) for r in sent) == [("H-1", "active"), ("H-3", "inactive")]
    dead = [json.loads(r.value) for r in spark.read.text(f"{scratch}/out/regs.dlq").collect()]
    assert sorted((r["offset_id"], r["position"], r["rejection_reason"]) for r in dead) == [
        (4, 2, "not_object"),
        (4, 3, "title:min_length"),
        (4, 4, "not_object"),
        (5, 0, "status:allowed_values"),
        (6, 0, "status:allowed_values"),
        (7, 0, "title:min_length"),
        (8, 0, "not_object"),
        (9, 0, "not_object"),
        (20, 0, "invalid_json"),
        (21, 0, "invalid_json"),
    ]


def test_no_valid_message_is_mended_and_one_version_per_key_is_sent(spark, small):
    got = ingest.redrive_dead_letters(spark, small).collect()
    valid = {(r.partition_id, r.offset_id) for r in ingest.route_valid(spark, small).collect()}
    assert got and not valid & {(r.partition_id, r.offset_id) for r in got}
    current = [r.regulation_id for r in got if not r.superseded]
    assert len(current) == len(set(current)) > 0
    assert {r.status for r in got} <= {"active", "inactive"}
