"""Profiling and validation of raw tables and documents.

Each check is one aggregation pass per table; results from several tables
are tagged and unioned, so the job's output stays one small table however
many inputs it profiles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _null_cells(df: DataFrame) -> Column:
    terms = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
    return reduce(lambda a, b: a + b, terms) if terms else F.lit(0)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, null cells and whole-row repeats; then a TOTAL row.

    Repeats are rows minus distinct rows, nulls comparing equal.
    """
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n"), _null_cells(df).alias("nulls"))
                     .select(F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("cols"),
                             "n", "nulls", F.lit(0).cast("bigint").alias("distinct_rows")))
        parts.append(df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("cols"),
                             F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("nulls"),
                             "distinct_rows"))
    per_table = (_union(parts).groupBy("table_name", "cols")
                 .agg(F.sum("n").alias("rows"), F.sum("nulls").alias("nulls"),
                      F.sum("distinct_rows").alias("_distinct"))
                 .select("table_name", "rows", F.col("cols").cast(T.IntegerType()).alias("cols"),
                         F.col("nulls").cast("bigint").alias("nulls"),
                         (F.col("rows") - F.col("_distinct")).alias("dupes")))
    total = per_table.agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
                          F.sum("dupes").alias("dupes")).select(
        F.lit("TOTAL").alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
        F.lit(None).cast(T.IntegerType()).alias("cols"), F.col("nulls").cast("bigint").alias("nulls"),
        F.col("dupes").cast("bigint").alias("dupes"))
    return per_table.unionByName(total)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count per (table, column), only columns with at least one null."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "nulls")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("nulls").cast("bigint").alias("nulls")))
    return _union(parts).filter(F.col("nulls") > 0)


def distinct_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and distinct non-null values for every column of every table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.countDistinct(F.col(f"`{c}`")).alias(c) for c in df.columns]
        wide = df.agg(*aggs)
        long = wide.unpivot(["_rows"], df.columns, "column_name", "distinct_values")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("_rows").alias("rows"),
                                 F.col("distinct_values").cast("bigint").alias("distinct_values")))
    return _union(parts)


def value_counts(df: DataFrame, column: str, n: int | None = None) -> DataFrame:
    """Frequencies of a column's non-null values, most frequent first."""
    out = (df.filter(F.col(column).isNotNull()).groupBy(column)
           .agg(F.count(F.lit(1)).alias("count"))
           .orderBy(F.desc("count"), F.asc(column)))
    return out.limit(n) if n else out


def check_table(name: str, df: DataFrame, required: list[str], key: list[str]) -> DataFrame:
    """Three checks with their violation counts: required columns, unique key, not empty."""
    missing = [c for c in required if c not in df.columns]
    present_key = [c for c in key if c in df.columns]
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    keys = (df.select(*present_key).distinct().agg(F.count(F.lit(1)).alias("keys"))
            if present_key and len(present_key) == len(key) else None)
    base = rows.select(F.lit(name).alias("table_name"), "rows")
    req = base.select("table_name", F.lit("required_columns").alias("check_name"),
                      F.lit(len(missing)).cast("bigint").alias("violations"))
    empty = base.select("table_name", F.lit("not_empty").alias("check_name"),
                        F.when(F.col("rows") == 0, 1).otherwise(0).cast("bigint").alias("violations"))
    if keys is not None:
        uniq = (rows.unionByName(keys.select(F.col("keys").alias("rows")).select(
                    (-F.col("rows")).alias("rows")))
                .agg(F.sum("rows").alias("violations"))
                .select(F.lit(name).alias("table_name"), F.lit("unique_key").alias("check_name"),
                        F.col("violations").cast("bigint").alias("violations")))
    else:
        uniq = base.select("table_name", F.lit("unique_key").alias("check_name"),
                           F.col("rows").cast("bigint").alias("violations"))
    return req.unionByName(uniq).unionByName(empty)


def _missing(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.lit(f"missing:{c}"))


def _negative(c: str) -> Column:
    return F.when(F.col(c) < 0, F.lit(f"range:{c}"))


def validate_documents(df: DataFrame, collection: str, id_col: str, required: list[str],
                       non_negative: list[str] = (), ranges: dict[str, tuple[int, int]] | None = None
                       ) -> DataFrame:
    """Failing documents with the sorted, distinct names of the rules they break.

    Every distinct input row is a document; rows that pass give nothing.
    """
    checks = [_missing(c) for c in required] + [_negative(c) for c in non_negative]
    for c, (lo, hi) in (ranges or {}).items():
        checks.append(F.when(~F.col(c).between(lo, hi), F.lit(f"range:{c}")))
    errors = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return (df.distinct()
            .select(F.lit(collection).alias("collection"), F.col(id_col).alias("doc_id"),
                    errors.alias("errors"))
            .filter(F.size("errors") > 0)
            .distinct())


def multiset_mismatch(a: DataFrame, b: DataFrame) -> Column:
    """Rows whose multiplicity differs between ``a`` and ``b``, as a one-row count."""
    return a.exceptAll(b).unionAll(b.exceptAll(a)).agg(F.count(F.lit(1)).alias("mismatched"))
