"""Tables that are replaced by writing a new version beside the old one.

A table is a folder of ``version-N`` folders, each a Parquet table.  A version counts once its write has
committed, so readers always see a whole table and a failed write changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _numbers(spark: SparkSession, path: str, marker: str = "") -> list[int]:
    """Numbers of the versions that hold the file ``marker``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{path}/version-*{marker}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().toString().rpartition("version-")[2].partition("/")[0]) for f in found)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None."""
    complete = _numbers(spark, path, "/_SUCCESS")
    return f"{path}/version-{complete[-1]}" if complete else None


def read_current(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version, or None before the first.

    A partitioned table needs its ``schema``, since it has no files while it is empty.
    """
    folder = current_version(spark, path)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(folder) if folder else None


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the next version; it may be computed from the current one."""
    written = _numbers(df.sparkSession, path)
    target = f"{path}/version-{written[-1] + 1 if written else 0}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(target)
