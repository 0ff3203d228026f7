"""Streaming routing equals batch routing, also across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from curata.operators import contract as C
from curata.sources.messages import read_topic
from curata.streaming import ingest as S


def _ordered(rows):
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


def test_stream_equals_batch_with_restart(spark, odd, scratch):
    raw = spark.read.parquet(odd + "/raw_messages.parquet")
    # Split the topic into several files so the stream runs several micro-batches.
    src = os.path.join(scratch, "topic")
    raw.repartition(6, "offset_id").write.parquet(src)
    out = os.path.join(scratch, "out")
    first = S.read_topic_stream(spark, src, max_files_per_trigger=2)
    S.route_stream(spark, first, out, os.path.join(scratch, "ckpt"))
    # A second run with the same checkpoint finds nothing new and writes nothing again.
    S.route_stream(spark, S.read_topic_stream(spark, src, max_files_per_trigger=2), out, os.path.join(scratch, "ckpt"))
    streamed = spark.read.parquet(os.path.join(out, "valid")).drop("batch")
    dead = spark.read.parquet(os.path.join(out, "dead")).drop("batch")
    checked = C.check(read_topic(spark, odd + "/raw_messages.parquet"))
    batch_valid = C.route_valid(checked)
    assert streamed.count() == batch_valid.count()
    assert streamed.exceptAll(batch_valid).count() == 0 and batch_valid.exceptAll(streamed).count() == 0
    batch_dead = C.route_dead_letters(checked)
    assert dead.count() == batch_dead.count() and dead.exceptAll(batch_dead).count() == 0


def test_late_copies_and_a_failed_batch(spark, scratch, monkeypatch):
    # Made-up messages: the second file repeats two of the first and leaves a gap, which the third fills.
    body = b'{"regulation_id": "H-1", "title": "Bells", "category": "Noise", "text": "Bells ring only at noon.", "effective_year": 2026, "status": "active"}'
    src = os.path.join(scratch, "topic")
    for offsets in ([0, 1, 2], [1, 2, 5, 6], [3, 4, 6]):
        rows = [("rules", 0, o, None, None, body if o % 2 else b"{}") for o in offsets]
        spark.createDataFrame(rows, S.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    dead_letters, calls = C.route_dead_letters, []

    def failing_once(checked):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("the second micro-batch fails after its valid records are written")
        return dead_letters(checked)

    monkeypatch.setattr(C, "route_dead_letters", failing_once)
    with pytest.raises(Exception, match="second micro-batch"):
        S.route_stream(spark, S.read_topic_stream(spark, src, max_files_per_trigger=1), out, checkpoint)
    S.route_stream(spark, S.read_topic_stream(spark, src, max_files_per_trigger=1), out, checkpoint)
    assert sorted(r.offset_id for r in spark.read.parquet(f"{out}/valid").collect()) == [1, 3, 5]
    assert sorted(r.source_offset for r in spark.read.parquet(f"{out}/dead").collect()) == [0, 2, 4, 6]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/seen/v=2").collect()] == [("rules", 0, 0, 6)]


def test_running_counts_match_batch(spark, small):
    counts = S.stream_route_counts(spark, small)
    total = counts.agg(F.sum("processed"), F.sum("valid"), F.sum("dlq")).first()
    batch = C.route_counts(C.check(read_topic(spark, small + "/raw_messages.parquet"))).first()
    assert tuple(total) == (batch.processed, batch.valid, batch.dlq)


def test_stream_bronze_upsert_matches_batch(spark, odd, scratch):
    from datetime import datetime, timezone

    from curata.plans.ingest import latest_valid

    tables = os.path.join(scratch, "tables")
    raw = spark.read.parquet(odd + "/raw_messages.parquet")
    # The topic as several files, so the stream applies several micro-batches.
    raw.repartition(5, "offset_id").write.parquet(os.path.join(tables, "raw_messages.parquet"))
    spark.read.parquet(odd + "/bronze_regulations.parquet").write.parquet(os.path.join(tables, "bronze_regulations.parquet"))
    stamp = datetime(2027, 1, 1, tzinfo=timezone.utc)
    result = S.stream_bronze_upsert(spark, tables, max_files_per_trigger=1, load_time=lambda batch_id: stamp)

    latest = {r.regulation_id: r for r in latest_valid(C.check(read_topic(spark, odd + "/raw_messages.parquet"))).collect()}
    bronze = spark.read.parquet(odd + "/bronze_regulations.parquet").collect()
    fields = ["title", "category", "text", "effective_year", "status"]
    expected = []
    seen = set()
    for r in bronze:
        if r.regulation_id in latest:
            seen.add(r.regulation_id)
            v = latest[r.regulation_id]
            expected.append((r.regulation_id, *[v[f] for f in fields], r.ingested_at))
        else:
            expected.append(tuple(r))
    for key, v in latest.items():
        if key not in seen:
            expected.append((key, *[v[f] for f in fields], stamp.replace(tzinfo=None)))
    got = [tuple(r) for r in result.collect()]
    assert _ordered(got) == _ordered(expected)
