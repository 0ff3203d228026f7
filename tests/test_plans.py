"""Plan checks: no cross products and no row-at-a-time Python in the main queries."""

import pytest

from curata.plans import curation, ingest, search

QUERIES = [
    ingest.route_valid,
    ingest.dead_letter_summary,
    ingest.latest_valid_by_key,
    curation.gold_category_stats,
    curation.merge_conflicts,
    curation.quality_rule_results,
    search.bm25_scores,
    search.keyword_topk,
    search.rrf_fuse,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_cross_product_or_python_rows(spark, small, query):
    plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = curation.expect_not_null(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<regulation_id:string>" in plan
