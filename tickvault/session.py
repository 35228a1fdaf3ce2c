"""Session settings and shared-folder resolution.

All time arithmetic assumes a UTC session. Scratch output (merge results,
stream sinks, per-run warehouses) goes under the shared folder the cluster
names in ``spark.checkpoint.dir``; a local folder is only chosen when the
session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tickvault",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for this library.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    runtime; skew-join splitting handles hot keys in sort-merge joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on to a given session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    In local mode with neither set, a fresh local folder is created and
    registered as the checkpoint folder; on a cluster a missing setting is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="tickvault-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def spread(df, *keys: str, min_partitions: int | None = None):
    """Spread a narrow input over the session's cores before CPU-heavy work.

    A single-file or single-row-group input scans as one task; parsing it
    would then run on one core. When the input already has at least
    ``min_partitions`` partitions (the default parallelism by default), as
    any large table has, it is returned unchanged. Rows are hashed on
    ``keys``, which avoids the sort a round-robin split needs.
    """
    spark = df.sparkSession
    try:
        want = min_partitions or spark.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return df
    if have >= want:
        return df
    return df.repartition(want, *keys) if keys else df.repartition(want)


def materialize(df, label: str):
    """Write ``df`` under a new folder of the shared folder and read it back.

    Cuts the lineage of an intermediate that a plan reads more than once, so
    it is computed once; the written copy survives the loss of executors.
    """
    path = run_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def hadoop_files(spark: SparkSession, path: str):
    """The cluster's file system for a path, and the path in its terms."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target
