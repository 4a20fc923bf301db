"""Spark session construction and shared storage locations.

Jobs never pick machine-local folders on their own.  Output tables go under
``mercato.output.dir`` when set, else under ``spark.sql.warehouse.dir``; loop
checkpoints go to the folder the cluster names in ``spark.checkpoint.dir``
(read from the session) and fall back to a folder under the output root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "mercato.output.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "mercato",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    every task; on a cluster the deployment sets it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if driver_memory:
        settings["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def qualified(spark: SparkSession, path: str) -> str:
    """The full path as its file system gives it, whatever the working directory."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: the mercato setting, else the warehouse."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/mercato"
    return root.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for one job's outputs over one input folder.

    The input folder is part of the path, so runs over different inputs never
    mix their tables, checkpoints or stream progress.
    """
    tag = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{tag}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one under the output root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, for the state of loops.

    A checkpointed table keeps the size estimate of its plan, and joins multiply estimates.  In a loop
    that number doubles its digits or more each round, until planning a round takes minutes.  Files have
    their real size.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
