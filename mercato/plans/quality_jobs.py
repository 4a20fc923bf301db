"""Profiling, constraint checks, validation and the CSV round trip of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import quality, quarantine
from mercato.session import job_dir
from mercato.sources.schemas import ALL_RAW_TABLES, ORDER_SYSTEM_TABLES, RAW_SCHEMAS
from mercato.sources.tables import read_csv, read_table, write_csv, write_parquet


def raw_profile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, null cells and repeats of the seven raw tables; fails on a missing one."""
    tables = {t: read_table(spark, data_dir, t) for t in ORDER_SYSTEM_TABLES}
    return quality.profile_tables(tables)


def _profile_sql() -> str:
    parts = []
    for t in ORDER_SYSTEM_TABLES:
        cols = [f.name for f in RAW_SCHEMAS[t].fields]
        nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
        parts.append(
            f"SELECT '{t}' AS table_name, count(*) AS rows, {len(cols)} AS cols, {nulls} AS nulls, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS dupes FROM {t}")
    body = " UNION ALL ".join(parts)
    return (f"WITH p AS ({body})\nSELECT table_name, rows, CAST(cols AS INTEGER) AS cols, "
            f"CAST(nulls AS BIGINT) AS nulls, CAST(dupes AS BIGINT) AS dupes FROM p\n"
            f"UNION ALL SELECT 'TOTAL', CAST(sum(rows) AS BIGINT), CAST(NULL AS INTEGER), "
            f"CAST(sum(nulls) AS BIGINT), CAST(sum(dupes) AS BIGINT) FROM p")


RAW_PROFILE_CHECK_SQL = _profile_sql()


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of all ten raw tables, only columns holding a null."""
    return quality.null_counts({t: read_table(spark, data_dir, t) for t in ALL_RAW_TABLES})


RAW_NULL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls FROM {t}"
    for t in ALL_RAW_TABLES for f in RAW_SCHEMAS[t].fields) + ") WHERE nulls > 0"

# Declared constraints: required columns and identifying key of each table.
CONSTRAINTS = {
    "shop_orders": (["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
                    ["order_id"]),
    "shop_customers": (["customer_id"], ["customer_id"]),
    "catalog_products": (["product_id"], ["product_id"]),
    "shop_sellers": (["seller_id"], ["seller_id"]),
    "order_lines": (["order_id"], ["order_id", "order_item_id", "product_id"]),
    "order_reviews": (["review_id"], ["review_id"]),
}


def table_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns, unique keys and non-emptiness; one row per table and check."""
    parts = [quality.check_table(t, read_table(spark, data_dir, t), req, key)
             for t, (req, key) in CONSTRAINTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_CONSTRAINT_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'required_columns' AS check_name, CAST(0 AS BIGINT) AS violations "
    f"UNION ALL SELECT '{t}', 'unique_key', count(*) - (SELECT count(*) FROM "
    f"(SELECT DISTINCT {', '.join(key)} FROM {t})) FROM {t} "
    f"UNION ALL SELECT '{t}', 'not_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {t}"
    for t, (req, key) in CONSTRAINTS.items())


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw order status, most frequent first, nulls left out."""
    return quality.value_counts(read_table(spark, data_dir, "shop_orders"), "order_status")


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS count FROM shop_orders WHERE order_status IS NOT NULL
GROUP BY 1 ORDER BY count DESC, order_status"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct non-null values per column of all ten raw tables."""
    return quality.distinct_counts({t: read_table(spark, data_dir, t) for t in ALL_RAW_TABLES})


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
    f"count(DISTINCT {f.name}) AS distinct_values FROM {t}"
    for t in ALL_RAW_TABLES for f in RAW_SCHEMAS[t].fields)

PRODUCT_MEASURES = ("product_name_lenght", "product_description_lenght", "product_photos_qty",
                    "product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm")


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product and review rows that break the document validators, with their errors."""
    products = quality.validate_documents(
        read_table(spark, data_dir, "catalog_products"), "products", "product_id",
        ["product_id", "product_category_name", "product_name_lenght",
         "product_description_lenght"], non_negative=list(PRODUCT_MEASURES))
    reviews = quality.validate_documents(
        read_table(spark, data_dir, "order_reviews"), "reviews", "review_id",
        ["review_id", "order_id", "review_score"], ranges={"review_score": (1, 5)})
    return products.unionByName(reviews)


def _validation_sql() -> str:
    def arr(items):
        return "list_sort(list_distinct(list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)))"
    p_checks = [f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END" for c in
                ["product_id", "product_category_name", "product_name_lenght",
                 "product_description_lenght"]] + \
               [f"CASE WHEN {c} < 0 THEN 'range:{c}' END" for c in PRODUCT_MEASURES]
    r_checks = [f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END" for c in
                ["review_id", "order_id", "review_score"]] + \
               ["CASE WHEN NOT (review_score BETWEEN 1 AND 5) THEN 'range:review_score' END"]
    return f"""
SELECT DISTINCT * FROM (
  SELECT 'products' AS collection, product_id AS doc_id, {arr(p_checks)} AS errors
  FROM (SELECT DISTINCT * FROM catalog_products)
  UNION ALL
  SELECT 'reviews', review_id, {arr(r_checks)} FROM (SELECT DISTINCT * FROM order_reviews))
WHERE len(errors) > 0"""


DOCUMENT_VALIDATION_SQL = _validation_sql()


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Export each raw table as headed CSV, read it back by header name, compare multisets."""
    parts = []
    for t in ORDER_SYSTEM_TABLES:
        df = read_table(spark, data_dir, t)
        path = f"{out_dir}/{t}"
        write_csv(df, path)
        back = read_csv(spark, path, RAW_SCHEMAS[t]).select(*df.columns)
        written = df.agg(F.count(F.lit(1)).alias("rows_written"))
        read = back.agg(F.count(F.lit(1)).alias("rows_read"))
        mismatched = quality.multiset_mismatch(df, back)
        counts = (written.withColumn("_k", F.lit(1))
                  .join(read.withColumn("_k", F.lit(1)), "_k")
                  .join(mismatched.withColumn("_k", F.lit(1)), "_k"))
        parts.append(counts.select(F.lit(t).alias("table_name"), "rows_written", "rows_read",
                                   "mismatched"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_round_trip(spark, data_dir, job_dir(spark, data_dir, "csv_export"))


CSV_EXPORT_IMPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, "
    f"CAST(0 AS BIGINT) AS mismatched FROM {t}" for t in ORDER_SYSTEM_TABLES)


def row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why rows of the order system are rejected.

    Each table is written once, split into the partitions ``accepted`` and ``rejected``, so that a
    rerun replaces both together; the list is read from what was written.
    """
    tables = {name: read_table(spark, data_dir, name) for name in quarantine.ROW_KEYS}
    folder = job_dir(spark, data_dir, "quarantine")
    judged = {}
    for name in tables:
        rows = quarantine.judge_rows(tables, name)
        write_parquet(rows, f"{folder}/{name}", partition_by=["outcome"])
        judged[name] = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    return quarantine.rejection_list(judged)


_LINE_KEY = "order_id || '|' || order_item_id"
_REVIEW_KEY = "review_id || '|' || order_id"
_PAYMENT_KEY = "order_id || '|' || payment_sequential"

ROW_QUARANTINE_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS row_key, '{reason}' AS reason FROM {table} WHERE {rule}"
    for table, key, reason, rule in [
        ("shop_orders", "order_id", "unknown_customer", "customer_id NOT IN (SELECT customer_id FROM shop_customers)"),
        ("order_lines", _LINE_KEY, "negative_value", "price < 0"),
        ("order_lines", _LINE_KEY, "unknown_order", "order_id NOT IN (SELECT order_id FROM shop_orders)"),
        ("order_lines", _LINE_KEY, "unknown_product", "product_id NOT IN (SELECT product_id FROM catalog_products)"),
        ("order_lines", _LINE_KEY, "unknown_seller", "seller_id NOT IN (SELECT seller_id FROM shop_sellers)"),
        ("order_reviews", _REVIEW_KEY, "bad_score", "coalesce(review_score NOT BETWEEN 1 AND 5, true)"),
        ("order_reviews", _REVIEW_KEY, "unknown_order", "order_id NOT IN (SELECT order_id FROM shop_orders)"),
        ("order_payments", _PAYMENT_KEY, "negative_value", "payment_value < 0"),
        ("order_payments", _PAYMENT_KEY, "unknown_order", "order_id NOT IN (SELECT order_id FROM shop_orders)"),
    ]) + ")"
