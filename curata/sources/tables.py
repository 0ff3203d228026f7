"""Tables on storage: overwrite, scan, schema-enforced append and JSON reports.

The default format is Parquet; pass ``fmt`` (for example ``delta``) on clusters that
provide a transactional table format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``."""
    w = df.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table's current contents."""
    return spark.read.format(fmt).load(path)


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows as JSON objects, one per line, replacing ``path``."""
    (df.coalesce(1) if single_file else df).write.mode("overwrite").json(path)


class SchemaMismatchError(ValueError):
    """A batch's columns do not fit the table it is appended to."""

    def __init__(self, report: list[dict]):
        self.report = report
        bad = [f"{r['column_name']}: {r['status']}" for r in report if r["status"] not in ("ok", "filled_with_null")]
        super().__init__("append refused; " + "; ".join(bad))


def schema_report(table_schema: T.StructType, batch_schema: T.StructType) -> list[dict]:
    """Compare a batch's columns with a table's, by name ignoring case.

    Status per column: ``ok`` (same type, or an all-null batch column), ``type_mismatch``,
    ``extra_column`` (in the batch only), ``filled_with_null`` (a nullable table column the
    batch lacks) or ``missing_required`` (a non-nullable one).
    """
    table = {f.name.lower(): f for f in table_schema.fields}
    batch = {f.name.lower(): f for f in batch_schema.fields}
    out = []
    for low, f in table.items():
        b = batch.get(low)
        if b is None:
            status = "filled_with_null" if f.nullable else "missing_required"
            out.append(dict(column_name=f.name, table_type=f.dataType.simpleString(), batch_type=None, status=status))
            continue
        fits = b.dataType == f.dataType or isinstance(b.dataType, T.NullType)
        out.append(
            dict(
                column_name=f.name,
                table_type=f.dataType.simpleString(),
                batch_type=b.dataType.simpleString(),
                status="ok" if fits else "type_mismatch",
            )
        )
    for low, b in batch.items():
        if low not in table:
            out.append(dict(column_name=b.name, table_type=None, batch_type=b.dataType.simpleString(), status="extra_column"))
    return out


def append_enforced(batch: DataFrame, table_schema: T.StructType, path: str, fmt: str = "parquet") -> int:
    """Append ``batch`` to the table at ``path`` only if its schema fits; else raise.

    Columns are aligned to the table by name (ignoring case) and missing nullable
    columns are written as nulls.  Nothing is written when the batch is refused.
    Returns the number of columns checked.
    """
    report = schema_report(table_schema, batch.schema)
    if any(r["status"] not in ("ok", "filled_with_null") for r in report):
        raise SchemaMismatchError(report)
    by_low = {c.lower(): c for c in batch.columns}
    aligned = batch.select(
        *[
            (F.col(by_low[f.name.lower()]) if f.name.lower() in by_low else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table_schema.fields
        ]
    )
    aligned.write.format(fmt).mode("append").save(path)
    return len(report)
