"""Curation jobs: bronze loads and upserts, silver, gold, the quality gate and counts.

Each table version is written to its own folder and read back, so no plan overwrites a
path it is still reading; a failed step leaves earlier versions untouched.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import quality as Q
from curata.operators.change_audit import audit_change_sets
from curata.operators.curate import BRONZE_SURVIVOR_ORDER, derive_text_features, filter_active, gold, latest_per_key
from curata.operators.upsert import apply_change_batches as apply_batches
from curata.operators.upsert import batch_conflicts, merge_upsert as upsert
from curata.plans.ingest import checked_messages, latest_valid
from curata.operators import contract as C
from curata.schemas import RECORD_FIELDS
from curata.session import configure, fresh_dir, table_path
from curata.sources.landing import scan_landing_lines
from curata.sources.tables import SchemaMismatchError, append_enforced, overwrite_table, scan_table, schema_report, write_json

log = logging.getLogger(__name__)

# Default load times, fixed so that reruns produce identical tables.
DEFAULT_LOAD_TIME = datetime(2026, 12, 31, tzinfo=timezone.utc)
DEFAULT_MERGE_TIME = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _ts(value: datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def first_batch_id(changes: DataFrame) -> int | None:
    """The smallest change-set id."""
    return changes.agg(F.min("batch_id")).first()[0]


def change_set(changes: DataFrame, batch_id: int) -> DataFrame:
    """The record rows of one change set."""
    return changes.filter(F.col("batch_id") == batch_id).select(*RECORD_FIELDS)


def change_sets(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """One change set, whether an editor reviewed it or not; by default the first reviewed one."""
    reviewed = _read(spark, tables_dir, "reviewed_changes")
    changes = _read(spark, tables_dir, "change_batches").unionByName(reviewed)
    return change_set(changes, first_batch_id(reviewed) if batch_id is None else batch_id)


def _write_version(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    overwrite_table(df, path, fmt)
    return scan_table(spark, path, fmt)


def landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines as typed records; fails on a malformed or incomplete line."""
    return scan_landing_lines(_read(spark, tables_dir, "landing_lines"))


def scan_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines under the fixed schema, with file name and line number."""
    return landing_records(spark, tables_dir).select("file_name", "line_no", *RECORD_FIELDS)


def bronze_table(
    spark: SparkSession,
    tables_dir: str,
    batch_id: int | None = None,
    load_time: datetime | Column = DEFAULT_LOAD_TIME,
    merge_time: datetime | Column = DEFAULT_MERGE_TIME,
    out_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Whole bronze job: load landing records stamped with ``load_time`` as bronze
    version 0, then upsert change set ``batch_id`` (default: the first reviewed one) as version 1.

    The change set's schema is checked against bronze before the upsert; a conflict or
    a schema mismatch fails the job and leaves version 0 as the bronze table.
    """
    out = out_dir or fresh_dir(spark, "bronze")
    stamped = landing_records(spark, tables_dir).select(*RECORD_FIELDS).withColumn("ingested_at", _ts(load_time))
    bronze = _write_version(spark, stamped, f"{out}/v=0", fmt)
    source = change_sets(spark, tables_dir, batch_id)
    report = schema_report(bronze.schema, source.schema)
    if any(r["status"] not in ("ok", "filled_with_null") for r in report):
        raise SchemaMismatchError(report)
    merged = _write_version(spark, upsert(bronze, source, _ts(merge_time)), f"{out}/v=1", fmt)
    log.info("bronze holds %d rows after the upsert", merged.count())
    return merged


def merge_upsert(
    spark: SparkSession,
    tables_dir: str,
    batch_id: int | None = None,
    load_time: datetime | Column = DEFAULT_MERGE_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert change set ``batch_id`` (default: the first reviewed one) into the existing bronze table
    and write the result as a new version; a conflicting set raises and writes nothing."""
    target = _read(spark, tables_dir, "bronze_regulations")
    result = upsert(target, change_sets(spark, tables_dir, batch_id), _ts(load_time))
    return _write_version(spark, result, out_dir or fresh_dir(spark, "bronze-merged"))


def merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change set, keys it holds twice or more that exist in bronze (such a set is refused)."""
    return batch_conflicts(_read(spark, tables_dir, "bronze_regulations"), _read(spark, tables_dir, "change_batches"))


def apply_change_batches(
    spark: SparkSession,
    tables_dir: str,
    load_time: datetime | Column = DEFAULT_MERGE_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Bring bronze up to date with every change set in batch order, refusing conflicting sets.

    Writes the final table to ``<out_dir>/table`` and the refused sets with their
    conflicting keys to ``<out_dir>/refused``; returns the final table.
    """
    out = out_dir or fresh_dir(spark, "bronze-batches")
    result = apply_batches(
        _read(spark, tables_dir, "bronze_regulations"), _read(spark, tables_dir, "change_batches"), _ts(load_time)
    )
    write_json(result.refused, f"{out}/refused")
    return _write_version(spark, result.table, f"{out}/table")


def change_set_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each change set, reviewed or not, does to bronze when all are applied in order."""
    changes = [_read(spark, tables_dir, name).select("batch_id", "regulation_id") for name in ("change_batches", "reviewed_changes")]
    return audit_change_sets(_read(spark, tables_dir, "bronze_regulations"), changes[0].unionByName(changes[1]))


def schema_enforced_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the landing records, stamped, to the files of ``out_dir`` only if their columns fit bronze.

    Bronze itself is not read beyond its schema.  Without ``out_dir`` the rows go to a new
    folder, which is read along with bronze.  Returns the per-column report
    (``column_name, table_type, batch_type, status``) with ``accepted`` telling whether the
    batch was appended; a refused batch writes nothing.
    """
    out = out_dir or fresh_dir(spark, "bronze-append")
    bronze = _read(spark, tables_dir, "bronze_regulations")
    batch = landing_records(spark, tables_dir).select(*RECORD_FIELDS).withColumn("ingested_at", _ts(DEFAULT_LOAD_TIME))
    try:
        append_enforced(batch, bronze.schema, out)
        accepted = True
        report = schema_report(bronze.schema, batch.schema)
    except SchemaMismatchError as err:
        accepted = False
        report = err.report
    rows = [(r["column_name"], r["table_type"], r["batch_type"], r["status"], accepted) for r in report]
    return spark.createDataFrame(
        rows, "column_name STRING, table_type STRING, batch_type STRING, status STRING, accepted BOOLEAN"
    )


def latest_bronze(bronze: DataFrame) -> DataFrame:
    """One row per key: the latest load, with a repeatable tie order."""
    return latest_per_key(bronze, ["regulation_id"], BRONZE_SURVIVOR_ORDER)


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver of a bronze table: latest row per key, kept if active."""
    return filter_active(latest_bronze(bronze))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze row per regulation id (the latest load, with a repeatable tie order)."""
    return latest_bronze(_read(spark, tables_dir, "bronze_regulations"))


def silver_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole silver job: one row per key, active only, with ``title_clean`` and ``text_length``."""
    silver = derive_text_features(silver_rows(_read(spark, tables_dir, "bronze_regulations")))
    result = _write_version(spark, silver, out_dir or fresh_dir(spark, "silver"))
    log.info("silver holds %d rows", result.count())
    return result


def gold_category_stats(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, gate: GateResult | None = None
) -> DataFrame:
    """Whole gold job: active regulations and mean text length per category.

    With the result of a quality gate that failed, it raises and writes nothing.
    """
    if gate:
        gate.enforce()
    g = gold(silver_rows(_read(spark, tables_dir, "bronze_regulations")))
    result = _write_version(spark, g, out_dir or fresh_dir(spark, "gold"))
    log.info("gold holds %d categories", result.count())
    return result


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage: processed and valid messages, bronze, silver and gold."""
    counts = C.route_counts(checked_messages(spark, tables_dir))
    bronze = _read(spark, tables_dir, "bronze_regulations")
    silver = silver_rows(bronze)

    def one(name: str, df: DataFrame, expr: Column) -> DataFrame:
        return df.agg(expr.cast("bigint").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")

    return (
        counts.select(F.lit("processed").alias("stage"), F.col("processed").alias("row_count"))
        .unionByName(counts.select(F.lit("valid").alias("stage"), F.col("valid").alias("row_count")))
        .unionByName(one("bronze", bronze, F.count(F.lit(1))))
        .unionByName(one("silver", silver, F.count(F.lit(1))))
        .unionByName(one("gold", silver, F.count_distinct("category")))
    )


def _single_rule(df: DataFrame, rule: Q.Expectation) -> DataFrame:
    return Q.rule_results(df, [rule]).select(
        "element_count", "missing_count", "unexpected_count", "unexpected_percent", "success"
    )


def expect_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in the change sets' key column."""
    return _single_rule(_read(spark, tables_dir, "change_batches"), Q.REGULATION_SUITE[0])


def expect_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of bronze whose key occurs more than once."""
    return _single_rule(_read(spark, tables_dir, "bronze_regulations"), Q.REGULATION_SUITE[1])


def expect_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze statuses outside the gate's set."""
    return _single_rule(_read(spark, tables_dir, "bronze_regulations"), Q.REGULATION_SUITE[2])


def expect_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze years outside 2020..2035."""
    return _single_rule(_read(spark, tables_dir, "bronze_regulations"), Q.REGULATION_SUITE[3])


def expect_length_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze texts shorter than 20 code points."""
    return _single_rule(_read(spark, tables_dir, "bronze_regulations"), Q.REGULATION_SUITE[4])


def quality_rule_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's five rules over the unvalidated bronze table, one row per rule."""
    return Q.rule_results(_read(spark, tables_dir, "bronze_regulations"))


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's five rules over bronze: overall success and summary statistics."""
    return Q.quality_suite(_read(spark, tables_dir, "bronze_regulations"))


@dataclass
class GateResult:
    """The saved quality report and whether downstream work may run."""

    report: DataFrame
    passed: bool
    report_path: str

    def enforce(self) -> None:
        """Raise :class:`QualityGateError` when the gate failed."""
        if not self.passed:
            raise Q.QualityGateError(f"quality gate failed; report at {self.report_path}")


def run_quality_gate(spark: SparkSession, silver: DataFrame, report_path: str) -> GateResult:
    """Check silver with the five rules and save the report as JSON before deciding."""
    report = Q.quality_suite(silver)
    write_json(report, report_path, single_file=True)
    saved = spark.read.schema(report.schema).json(report_path)
    return GateResult(saved, bool(saved.first()["success"]), report_path)


def quality_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole gate job over silver: save the report and return it.

    Downstream jobs call :meth:`GateResult.enforce`, so gold and answers are never built
    from a silver table whose report failed.
    """
    silver = silver_rows(_read(spark, tables_dir, "bronze_regulations"))
    return run_quality_gate(spark, silver, out_dir or fresh_dir(spark, "quality-report")).report


def silver_from_versions(checked: DataFrame) -> DataFrame:
    """Latest valid version per key, kept if active, with text features."""
    latest = latest_valid(checked)
    return derive_text_features(filter_active(latest)).select(*RECORD_FIELDS, "title_clean", "text_length")


def gold_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: active regulations (latest valid version) and their mean text length."""
    return gold(silver_from_versions(checked_messages(spark, tables_dir)))


def silver_from_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver straight from the raw topic, written as a table."""
    silver = silver_from_versions(checked_messages(spark, tables_dir))
    return _write_version(spark, silver, out_dir or fresh_dir(spark, "silver-from-messages"))


# SQL statements (DuckDB dialect, tables as views under their names) of what the
# queries above return; the tests compare each query with its statement.

SILVER_ROWS_CTE = """
silver AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY regulation_id
            ORDER BY ingested_at DESC, text DESC, title DESC, category DESC, status DESC, effective_year DESC
        ) AS rn
        FROM bronze_regulations
    ) WHERE rn = 1 AND status = 'active'
)"""

DEDUP_BY_KEY_SQL = """
SELECT regulation_id, title, category, text, effective_year, status, ingested_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY regulation_id
        ORDER BY ingested_at DESC, text DESC, title DESC, category DESC, status DESC, effective_year DESC
    ) AS rn
    FROM bronze_regulations
) WHERE rn = 1
"""

SILVER_TABLE_SQL = f"""
WITH {SILVER_ROWS_CTE}
SELECT regulation_id, title, category, text, effective_year, status, ingested_at,
       trim(title, ' ') AS title_clean, CAST(length(text) AS INTEGER) AS text_length
FROM silver
"""

GOLD_CATEGORY_STATS_SQL = f"""
WITH {SILVER_ROWS_CTE}
SELECT category, CAST(count(*) AS BIGINT) AS regulation_count,
       avg(length(text))::DOUBLE AS average_text_length
FROM silver GROUP BY category
"""

MERGE_CONFLICTS_SQL = """
WITH src AS (
    SELECT batch_id, regulation_id, CAST(count(*) AS BIGINT) AS n_source_rows
    FROM change_batches WHERE regulation_id IS NOT NULL
    GROUP BY batch_id, regulation_id HAVING count(*) >= 2
), tgt AS (
    SELECT regulation_id, CAST(count(*) AS BIGINT) AS n_target_rows
    FROM bronze_regulations GROUP BY regulation_id
)
SELECT batch_id, regulation_id, n_source_rows, n_target_rows FROM src JOIN tgt USING (regulation_id)
"""


def _expect_sql(table: str, column: str, unexpected: str, not_null_rule: bool = False) -> str:
    base = "count(*)" if not_null_rule else f"count({column})"
    unexpected_count = f"count(*) - count({column})" if not_null_rule else f"count_if({column} IS NOT NULL AND ({unexpected}))"
    return f"""
SELECT CAST(count(*) AS BIGINT) AS element_count,
       CAST(count(*) - count({column}) AS BIGINT) AS missing_count,
       CAST({unexpected_count} AS BIGINT) AS unexpected_count,
       CASE WHEN {base} > 0 THEN 100.0 * ({unexpected_count}) / ({base}) END::DOUBLE AS unexpected_percent,
       ({unexpected_count}) = 0 AS success
FROM {table}
"""


EXPECT_NOT_NULL_SQL = _expect_sql("change_batches", "regulation_id", "", not_null_rule=True)
EXPECT_IN_SET_SQL = _expect_sql("bronze_regulations", "status", "status NOT IN ('active')")
EXPECT_BETWEEN_SQL = _expect_sql("bronze_regulations", "effective_year", "effective_year < 2020 OR effective_year > 2035")
EXPECT_LENGTH_BETWEEN_SQL = _expect_sql("bronze_regulations", "text", "length(text) < 20")
EXPECT_UNIQUE_SQL = """
WITH g AS (SELECT regulation_id, count(*) AS c FROM bronze_regulations GROUP BY regulation_id),
s AS (
    SELECT sum(c) AS n, coalesce(sum(c) FILTER (WHERE regulation_id IS NULL), 0) AS m,
           coalesce(sum(c) FILTER (WHERE regulation_id IS NOT NULL AND c >= 2), 0) AS u
    FROM g
)
SELECT CAST(coalesce(n, 0) AS BIGINT) AS element_count, CAST(m AS BIGINT) AS missing_count,
       CAST(u AS BIGINT) AS unexpected_count,
       CASE WHEN coalesce(n, 0) - m > 0 THEN 100.0 * u / (n - m) END::DOUBLE AS unexpected_percent,
       u = 0 AS success
FROM s
"""

QUALITY_RULE_RESULTS_SQL = f"""
SELECT 1 AS rule_no, 'expect_not_null' AS rule, 'regulation_id' AS column_name, *
FROM ({_expect_sql("bronze_regulations", "regulation_id", "", not_null_rule=True)})
UNION ALL SELECT 2, 'expect_unique', 'regulation_id', * FROM ({EXPECT_UNIQUE_SQL})
UNION ALL SELECT 3, 'expect_in_set', 'status', * FROM ({EXPECT_IN_SET_SQL})
UNION ALL SELECT 4, 'expect_between', 'effective_year', * FROM ({EXPECT_BETWEEN_SQL})
UNION ALL SELECT 5, 'expect_length_between', 'text', * FROM ({EXPECT_LENGTH_BETWEEN_SQL})
"""
