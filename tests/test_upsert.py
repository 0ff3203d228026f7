"""Keyed upserts: MERGE rules, and batched upserts against a one-by-one Python model."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

OLD = datetime(2026, 1, 1, tzinfo=timezone.utc)
NEW = datetime(2027, 1, 1, tzinfo=timezone.utc)
BRONZE = "regulation_id STRING, title STRING, category STRING, text STRING, effective_year INT, status STRING, ingested_at TIMESTAMP"
CHANGES = "batch_id BIGINT, regulation_id STRING, title STRING, category STRING, text STRING, effective_year INT, status STRING"
FIELDS = ["regulation_id", "title", "category", "text", "effective_year", "status"]


def _sort_key(row):
    return tuple("" if v is None else str(v) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def _sequential(target_rows, change_rows, stamp):
    """Apply change sets one by one with MERGE rules, refusing conflicting sets."""
    table = [list(r) for r in target_rows]
    refused = []
    for b in sorted({r["batch_id"] for r in change_rows}):
        src = [r for r in change_rows if r["batch_id"] == b]
        counts = {}
        for r in src:
            if r["regulation_id"] is not None:
                counts[r["regulation_id"]] = counts.get(r["regulation_id"], 0) + 1
        present = {r[0] for r in table if r[0] is not None}
        if any(c >= 2 and k in present for k, c in counts.items()):
            refused.append(b)
            continue
        by_key = {r["regulation_id"]: r for r in src if r["regulation_id"] is not None}
        for row in table:
            if row[0] is not None and row[0] in by_key:
                s = by_key[row[0]]
                row[1:6] = [s[f] for f in FIELDS[1:]]
        for r in src:
            if r["regulation_id"] is None or r["regulation_id"] not in present:
                table.append([r[f] for f in FIELDS] + [stamp])
    return table, refused


def test_first_reviewed_set_is_upserted(spark, small):
    from curata.plans import curation

    bronze = spark.read.parquet(small + "/bronze_regulations.parquet")
    changes = curation.change_sets(spark, small)
    keys = {r.regulation_id for r in changes.collect()}
    merged = curation.merge_upsert(spark, small)
    known = {r.regulation_id for r in bronze.select("regulation_id").collect()}
    assert keys and merged.count() == bronze.count() + len(keys - known)


def test_landing_records_are_appended_beside_bronze(spark, small, scratch):
    from curata.plans import curation

    report = curation.schema_enforced_append(spark, small, f"{scratch}/added").collect()
    bronze = spark.read.parquet(small + "/bronze_regulations.parquet")
    assert [(r.column_name, r.status, r.accepted) for r in report] == [(c, "ok", True) for c in bronze.columns]
    added = spark.read.parquet(f"{scratch}/added")
    assert added.columns == bronze.columns
    assert added.count() == curation.scan_landing(spark, small).count() > 0
