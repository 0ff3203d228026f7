"""Record contract: Spark routing agrees with a plain-Python model of the contract."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import contract_model as M
from curata.operators import contract as C
from curata.sources.messages import read_topic

# Hand-made payloads, invented for the test, covering each rule and JSON edge.
VALID = {
    "regulation_id": "H-7",
    "title": "Bicycle hooks",
    "category": "Storage",
    "text": "Every bicycle hangs on its own numbered hook in the yard.",
    "effective_year": 2026,
    "status": "active",
}


def _with(**changes):
    record = dict(VALID)
    for k, v in changes.items():
        if v is KeyError:
            record.pop(k)
        else:
            record[k] = v
    return json.dumps(record).encode()


CASES = [
    (_with(), None),
    (_with(regulation_id="", title="Bad", effective_year=1990), "regulation_id:min_length; effective_year:range"),
    (_with(effective_year=2019), "effective_year:range"),
    (_with(effective_year=2020), None),
    (_with(effective_year=2035), None),
    (_with(effective_year=2036), "effective_year:range"),
    (_with(text="x" * 19), "text:min_length"),
    (_with(text="x" * 20), None),
    (_with(status="inactive"), None),
    (_with(status="Active"), "status:allowed_values"),
    (_with(title="   "), None),
    (_with(effective_year="2026"), None),
    (_with(effective_year=2026.0), None),
    (_with(effective_year=2026.5), "effective_year:type"),
    (_with(effective_year="abc"), "effective_year:type"),
    (_with(effective_year=True), "effective_year:type"),
    (_with(effective_year=9223372036854776833), "effective_year:range"),
    (_with(effective_year=1e300), "effective_year:range"),
    (_with(title=123), "title:type"),
    (_with(title=None), "title:type"),
    (_with(title={"a": 1}), "title:type"),
    (_with(category=KeyError), "category:missing"),
    (_with(extra="field"), None),
    (b"[1]", "not_object"),
    (b"null", "not_object"),
    (b"5", "not_object"),
    (b"{bad", "invalid_json"),
    (b"", "invalid_json"),
    (None, "invalid_json"),
    (_with() + b" trailing", "invalid_json"),
    (_with() + b"]", "invalid_json"),
    (b"{'regulation_id': 'x'}", "invalid_json"),
    (b'{"regulation_id": "caf\xe9"}', "invalid_json"),
    (b'{"regulation_id": "A", "regulation_id": ""}' , None),
]


def _frame(spark, payloads):
    rows = [("regs.incoming", 0, i, None, None, p) for i, p in enumerate(payloads)]
    schema = "topic STRING, partition_id INT, offset_id BIGINT, produced_at TIMESTAMP, msg_key BINARY, payload BINARY"
    return spark.createDataFrame(rows, schema)


def test_edge_cases(spark):
    payloads = [p for p, _ in CASES]
    payloads[-1] = json.dumps(VALID)[:-1].encode() + b', "regulation_id": "REG002"}'
    checked = C.check(_frame(spark, payloads))
    dead = {r.source_offset: r.rejection_reason for r in C.route_dead_letters(checked).collect()}
    valid = {r.offset_id: r for r in C.route_valid(checked).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert dead.get(i) == expected, (i, CASES[i])
        assert (i in valid) == (expected is None)
    assert valid[11].effective_year == 2026
    assert valid[10].title == "   "
    assert valid[len(CASES) - 1].regulation_id == "REG002"


@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_python_model(spark, which, odd, small):
    path = (odd if which == "odd" else small) + "/raw_messages.parquet"
    checked = C.check(read_topic(spark, path))
    dead = {(r.source_partition, r.source_offset): r.rejection_reason for r in C.route_dead_letters(checked).collect()}
    valid = {(r.partition_id, r.offset_id) for r in C.route_valid(checked).collect()}
    rows = pq.read_table(path).to_pylist()
    expected = {}
    for row in rows:
        errs = M.errors(row["payload"])
        expected[(row["partition_id"], row["offset_id"])] = M.reason(errs) if errs else None
    for key, reason in expected.items():
        assert dead.get(key) == reason, key
        assert (key in valid) == (reason is None)
    assert len(dead) + len(valid) == len(expected)
    counts = C.route_counts(checked).first()
    assert counts.processed == len(expected) == counts.valid + counts.dlq


def test_views_partition_errors(spark, odd):
    checked = C.check(read_topic(spark, odd + "/raw_messages.parquet"))
    errors = C.contract_errors(checked)
    types = C.contract_types(checked).count()
    short = C.contract_min_length(checked).count()
    ranged = C.contract_range(checked).count()
    allowed = C.contract_allowed_values(checked).count()
    by_code = {r["code"]: r["count"] for r in errors.groupBy("code").count().collect()}
    assert types == by_code.get("missing", 0) + by_code.get("type", 0)
    assert short == by_code.get("min_length", 0)
    assert ranged == by_code.get("range", 0)
    assert allowed == by_code.get("allowed_values", 0)
    summary = C.dead_letter_summary(checked)
    assert summary.agg(F.sum("n_messages")).first()[0] == errors.count()
