"""Session helpers: shared work folders and the few settings the operators rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators need for exact results.

    - JSON objects with a repeated key keep the last value, as most JSON readers do.
    - Timestamps are rendered and parsed in UTC.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder, so tests and single-machine runs work
    without configuration; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="curata-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def spread(df):
    """Repartition a file scan that has fewer splits than the session has cores.

    Small files are read as one split, which would run CPU-heavy decoding on a single
    core; large inputs already have enough splits and pass through unchanged.  Use it
    directly on a read: counting the splits of a plan with a shuffle would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def materialize(df, name: str = "stage", path: str | None = None):
    """Write ``df`` as a Parquet table and read it back.

    This cuts the lineage of an intermediate that several later steps read, computing
    it once; unlike ``checkpoint()`` it does not run the plan a second time to save it,
    and later reads prune columns.  Each call writes a new folder under the work root, or
    replaces the table at ``path``, for intermediates that are also results.
    """
    spark = df.sparkSession
    path = path or fresh_dir(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
