"""Quality suite and gate on small curated tables built by the test."""

import os

import pytest
from curata.plans.curation import gold_category_stats, run_quality_gate
from curata.plans.search import hybrid_search

SCHEMA = "regulation_id STRING, status STRING, effective_year INT, text STRING"
# Invented silver rows: all five rules hold.
GOOD = [("R1", "active", 2026, "x" * 20), ("R2", "active", 2035, "y" * 40), ("R3", "active", 2020, "z" * 25)]


def test_passed_gate_lets_gold_run(spark, small, scratch):
    gate = run_quality_gate(spark, spark.createDataFrame(GOOD, SCHEMA), f"{scratch}/report")
    assert gold_category_stats(spark, small, gate=gate).count() > 0
