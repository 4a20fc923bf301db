"""Whole-table running sums and dense indices without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  These helpers range-partition the rows by the sort key instead, compute
the running figure inside each range, and add the total of all earlier ranges,
which is a table of at most ``partitions`` rows and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import ensure_checkpoint_dir

_BUCKET = "_range_bucket"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_buckets(df: DataFrame, partitions: int, order: list[Column]) -> DataFrame:
    """Add the range bucket of each row.

    The bounds of the ranges come from a sample that Spark draws anew for every plan, so the
    buckets are written to the checkpoint folder: the rows and their totals must agree on them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return (df.repartitionByRange(partitions, *order).withColumn(_BUCKET, F.spark_partition_id())
            .checkpoint(eager=True))


def _exclusive_offsets(per_bucket: DataFrame, value: str) -> DataFrame:
    # One row per non-empty range bucket, so at most `partitions` rows.
    w = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(_BUCKET, F.coalesce(F.sum(value).over(w), F.lit(0)).alias("_offset"))


def running_total_desc(df: DataFrame, value_col: str, out_col: str = "cumulative",
                       partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows whose value is >= this row's.

    Rows with equal values get the same total (a RANGE frame), and equal
    values always fall into the same range bucket, so ties are never split.
    """
    n = _partitions(df, partitions)
    value = F.col(value_col)
    bucketed = _range_buckets(df, n, [value.desc()])
    per_bucket = bucketed.groupBy(_BUCKET).agg(F.sum(value_col).alias("_bucket_total"))
    offsets = _exclusive_offsets(per_bucket, "_bucket_total")
    local = Window.partitionBy(_BUCKET).orderBy(value.desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (bucketed.withColumn("_local", F.sum(value_col).over(local))
            .join(F.broadcast(offsets), _BUCKET)
            .withColumn(out_col, F.col("_local") + F.col("_offset"))
            .drop(_BUCKET, "_local", "_offset"))


def dense_index(df: DataFrame, order: list[Column], out_col: str = "index",
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 0, 1, 2, ... in ``order``, which must be a total order of the rows."""
    n = _partitions(df, partitions)
    bucketed = _range_buckets(df, n, order)
    per_bucket = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = _exclusive_offsets(per_bucket, "_bucket_rows")
    local = Window.partitionBy(_BUCKET).orderBy(*order)
    return (bucketed.withColumn("_pos", F.row_number().over(local) - 1)
            .join(F.broadcast(offsets), _BUCKET)
            .withColumn(out_col, (F.col("_offset") + F.col("_pos")).cast("int"))
            .drop(_BUCKET, "_pos", "_offset"))
