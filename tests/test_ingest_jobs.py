"""Ingest jobs on small invented topics, in sessions that nothing has configured."""

import json
import os
from datetime import date, datetime

import pytest

from curata.plans import ingest

GOOD = {
    "regulation_id": "H-1",
    "title": "Quiet hours",
    "category": "Noise",
    "text": "Music stops at ten in the evening.",
    "effective_year": 2026,
    "status": "active",
}


def record(**changes):
    return json.dumps(GOOD | changes)


@pytest.fixture
def topic(spark, scratch):
    """Writes a topic table from (topic, offset, day, payload) rows and returns its folder."""

    def write(rows):
        full = [(t, 0, o, datetime(2026, 3, d), None, p.encode()) for t, o, d, p in rows]
        schema = "topic STRING, partition_id INT, offset_id BIGINT, produced_at TIMESTAMP, msg_key BINARY, payload BINARY"
        spark.createDataFrame(full, schema).write.parquet(f"{scratch}/raw_messages.parquet")
        return scratch

    return write


def test_anything_after_the_value_is_invalid(spark, topic):
    payloads = [record(), record() + ",0]", record() + ",0] more", "[1],0", record() + " x", ""]
    tables = topic([("t", i, 1, p) for i, p in enumerate(payloads)])
    got = {r.offset_id: r.status for r in ingest.decode_messages(spark, tables).collect()}
    assert got == {0: "ok"} | dict.fromkeys(range(1, 6), "invalid_json")


def test_topics_with_equal_positions_stay_apart(spark, topic):
    tables = topic([("a", 1, 1, record()), ("b", 1, 1, record()), ("b", 1, 1, record())])
    assert ingest.route_valid(spark, tables).count() == 2
    assert ingest.route_counts(spark, tables).first().valid == 2


def test_both_topics_hold_what_the_counts_say(spark, topic, scratch):
    tables = topic([("t", 1, 1, record()), ("t", 2, 1, record(title="x")), ("t", 3, 1, "{"), ("t", 3, 1, "{")])
    counts = ingest.validate_route_messages(spark, tables, out_dir=f"{scratch}/out").first()
    assert (counts.processed, counts.valid, counts.dlq) == (3, 1, 2)
    assert spark.read.text(f"{scratch}/out-topics/regs.valid").count() == 1
    assert spark.read.text(f"{scratch}/out-topics/regs.dlq").count() == 2


def test_trend_and_backlog(spark, topic):
    tables = topic(
        [
            ("t", 1, 1, record()),
            ("t", 2, 1, record(title=1, text=2)),  # two errors of one code
            ("t", 3, 2, record(title=1, effective_year=1990)),
            ("t", 3, 2, record(title=1, effective_year=1990)),
            ("t", 4, 2, record(regulation_id="H-2", status="gone")),
            ("t", 5, 3, record(regulation_id="H-2")),
            ("t", 6, 3, record(regulation_id="H-3", status="gone")),
            ("t", 7, 3, "{"),
        ]
    )
    trend = {(r.day.day, r.code): (r.n_messages, r.n_processed, r.share) for r in ingest.dead_letter_trend(spark, tables).collect()}
    assert trend == {
        (1, "type"): (1, 2, 0.5),
        (2, "type"): (1, 2, 0.5),
        (2, "range"): (1, 2, 0.5),
        (2, "allowed_values"): (1, 2, 0.5),
        (3, "allowed_values"): (1, 3, 1 / 3),
        (3, "invalid_json"): (1, 3, 1 / 3),
    }
    backlog = {r.regulation_id: r for r in ingest.dead_letter_backlog(spark, tables).collect()}
    assert backlog.keys() == {"H-1", "H-3"}
    row = backlog["H-1"]
    assert row.rejection_reason == "title:type; effective_year:range" and row.n_rejected == 2
    assert (row.failing_since.date(), row.last_valid_at.date()) == (date(2026, 3, 1), date(2026, 3, 1))
    assert backlog["H-3"].last_valid_at is None and backlog["H-3"].n_rejected == 1


def test_a_file_with_a_repeated_object_key_is_an_array(spark, scratch):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")  # as in a session of the caller's own
    spark.createDataFrame(
        [("a.json", datetime(2026, 1, 1), '[{"x": 1, "x": 2}, 3]'), ("b.json", datetime(2026, 1, 1), "[1],0]")],
        "file_name STRING, received_at TIMESTAMP, body STRING",
    ).write.parquet(f"{scratch}/source_drops.parquet")
    assert ingest.publish_source_files(spark, scratch, out_dir=f"{scratch}/out").count() == 2
    assert {r.file_name: r.status == "ok" for r in ingest.source_file_audit(spark, scratch).collect()} == {"a.json": True, "b.json": False}
