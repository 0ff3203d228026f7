"""Dropped files, landing lines and lineage events, on small inputs built by the tests."""

import json
import os

import pytest
from curata.sources import drops
from curata.sources.landing import LandingFormatError, scan_landing_lines

# Invented file bodies covering each outcome of the audit.
BODIES = {
    "ok.json": '[{"regulation_id": "A"}, 5, null, [1], "s"]',
    "crlf.json": '[\r\n {"a": 1},\r\n {"b": 2}\r\n]',
    "empty_array.json": "[]",
    "object.json": '{"regulation_id": "A"}',
    "bom.json": "\ufeff[1, 2]",
    "cut.json": '[{"a": 1}, {"b":',
    "trailing.json": "[1] [2]",
    "empty.json": "",
    "string.json": '"just text"',
}


def _python_status(body):
    if body.startswith("\ufeff"):
        return "invalid_json", None
    try:
        value = json.loads(body)
    except ValueError:
        return "invalid_json", None
    if isinstance(value, list):
        return "ok", value
    return "not_array", None


def test_audit_and_elements_match_python(spark):
    df = spark.createDataFrame(list(BODIES.items()), "file_name STRING, body STRING")
    audit = {r.file_name: r for r in drops.audit_files(df).collect()}
    elements = {}
    for r in drops.explode_elements(df).collect():
        elements.setdefault(r.file_name, []).append((r.position, json.loads(r.value)))
    for name, body in BODIES.items():
        status, value = _python_status(body)
        assert audit[name].status == status, name
        if status == "ok":
            assert audit[name].n_elements == len(value)
            assert audit[name].n_objects == sum(isinstance(v, dict) for v in value)
            assert [v for _, v in sorted(elements.get(name, []))] == value
        else:
            assert audit[name].n_elements is None and name not in elements


def test_landing_skips_blank_lines_and_fails_on_bad(spark):
    good = '{"regulation_id": "R1", "title": "Tit", "category": "Cat", "text": "%s", "effective_year": 2026, "status": "active", "extra": 1}' % ("x" * 20)
    lines = [("f", 0, good), ("f", 1, "   "), ("f", 2, "\r"), ("f", 3, good + "\r"), ("f", 4, "")]
    df = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, line STRING")
    rows = scan_landing_lines(df).collect()
    assert [r.line_no for r in sorted(rows, key=lambda r: r.line_no)] == [0, 3]
    assert rows[0].effective_year == 2026
    bad = spark.createDataFrame(lines + [("f", 5, '{"regulation_id": "R2"}')], "file_name STRING, line_no BIGINT, line STRING")
    with pytest.raises(LandingFormatError):
        scan_landing_lines(bad)
