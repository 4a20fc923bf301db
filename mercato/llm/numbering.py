"""Numbering the rows of each group without giving a group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 512


def number_rows(rows: DataFrame, key: str, order: list[Column], out: str, bucket: Column | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each value of ``key``, which must not be null.

    Rows are dealt to ``BUCKETS`` buckets per key by the hash of ``order``, numbered inside their
    bucket, and moved up by the rows of the key's earlier buckets.  The result is the same in
    every run, up to rows that agree in all of ``order``.  With a ``bucket`` that never falls along
    ``order``, the numbers follow ``order`` throughout.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(BUCKETS)) if bucket is None else bucket
    dealt = rows.withColumn("_bucket", bucket.cast("int"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(key, "_bucket").agg(F.count("*").alias("_rows"))
               .select(key, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(inside) - 1).join(offsets, [key, "_bucket"])
            .withColumn(out, F.col("_offset") + F.col("_place")).drop("_bucket", "_place", "_offset"))
