"""Spark session settings and shared storage locations.

The assessment needs UTC as the session time zone (sample timestamps become
UTC calendar dates) and adaptive query execution, which coalesces small
shuffle partitions, splits skewed join partitions and turns joins with a
small measured side into broadcast joins at run time.

Written outputs (base tables, reports, exports) go under a folder the caller
passes in.  Jobs that need scratch space use the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder, so
the files survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "stressorlens", extra: dict | None = None) -> SparkSession:
    """A session with the settings above; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset (a
    local session, for instance) a folder in the user's home on Hadoop's default file
    system is used, and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        home = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration()).getHomeDirectory()
        root = f"{home.toString()}/stressorlens-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs store results: a folder inside :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/stressorlens"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job run under :func:`output_root`."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet to the shared checkpoint folder and reads it back.

    Later steps then start from files that every executor sees, so losing an
    executor never repeats the work before this point, and each step reads only
    the columns that it needs.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the checkpoint folder and returns it with its lineage cut.

    Writing a checkpoint runs the plan a second time unless the rows are kept,
    so they are persisted (spilling to disk as needed) for the two passes and
    released afterwards.  The checkpoint files, not the cache, back the result,
    so losing an executor later never recomputes the plan.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
