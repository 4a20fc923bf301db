"""Daily cleaning: the seven cleaning rules as jobs that write the cleaned tables.

Each ``clean_*`` job writes its cleaned table under the job folder, replacing
the earlier one, and returns it as read back, so the returned rows are the
rows stored.  ``daily_cleaning`` runs all seven and reports row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import cleaning
from mercato.plans.inputs import Tables
from mercato.plans.sql_common import (
    CLEAN_CUSTOMERS_SQL, CLEAN_ORDER_ITEMS_SQL, CLEAN_ORDERS_SQL, CLEAN_PAYMENTS_SQL,
    CLEAN_PRODUCTS_SQL, CLEAN_REVIEWS_SQL, CLEAN_SELLERS_SQL, FIRST_PAYMENT_SQL,
)
from mercato.session import job_dir
from mercato.sources.schemas import ORDER_SYSTEM_TABLES
from mercato.sources.tables import read_table, write_parquet


def cleaned_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder where the cleaned tables of one input folder are written."""
    return job_dir(spark, data_dir, "cleaned")


def write_cleaned(spark: SparkSession, data_dir: str, table: str,
                  out_dir: str | None = None) -> DataFrame:
    """Clean one raw table, write it (replacing the old copy) and read it back."""
    out = f"{out_dir or cleaned_dir(spark, data_dir)}/{table}"
    write_parquet(cleaning.CLEANERS[table](read_table(spark, data_dir, table)), out)
    return spark.read.parquet(out)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_cleaned(spark, data_dir, "shop_orders")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_cleaned(spark, data_dir, "shop_customers")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_cleaned(spark, data_dir, "catalog_products")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_cleaned(spark, data_dir, "order_lines")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_cleaned(spark, data_dir, "order_reviews")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_cleaned(spark, data_dir, "order_payments")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_cleaned(spark, data_dir, "shop_sellers")


def _select_block(block: str, name: str) -> str:
    return f"WITH {block}\nSELECT * FROM {name}"


CLEAN_ORDERS_QUERY_SQL = _select_block(CLEAN_ORDERS_SQL, "clean_orders")
CLEAN_CUSTOMERS_QUERY_SQL = _select_block(CLEAN_CUSTOMERS_SQL, "clean_customers")
CLEAN_PRODUCTS_QUERY_SQL = _select_block(CLEAN_PRODUCTS_SQL, "clean_products")
CLEAN_ORDER_ITEMS_QUERY_SQL = _select_block(CLEAN_ORDER_ITEMS_SQL, "clean_order_items")
CLEAN_REVIEWS_QUERY_SQL = _select_block(CLEAN_REVIEWS_SQL, "clean_reviews")
CLEAN_PAYMENTS_QUERY_SQL = _select_block(CLEAN_PAYMENTS_SQL, "clean_payments")
CLEAN_SELLERS_QUERY_SQL = _select_block(CLEAN_SELLERS_SQL, "clean_sellers")


def run_daily_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean and write all seven tables into ``out_dir``; report rows before and after."""
    raw = {t: read_table(spark, data_dir, t) for t in ORDER_SYSTEM_TABLES}
    written = {}
    for t in ORDER_SYSTEM_TABLES:
        write_parquet(cleaning.CLEANERS[t](raw[t]), f"{out_dir}/{t}")
        written[t] = spark.read.parquet(f"{out_dir}/{t}")
    return cleaning.cleaning_report(raw, written)


def daily_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_daily_cleaning(spark, data_dir, cleaned_dir(spark, data_dir))


_CLEAN_COUNTS = " UNION ALL ".join(
    f"SELECT '{raw}' AS table_name, (SELECT count(*) FROM {raw}) AS rows_before, "
    f"(SELECT count(*) FROM {clean}) AS rows_after"
    for raw, clean in [("shop_orders", "clean_orders"), ("shop_customers", "clean_customers"),
                       ("catalog_products", "clean_products"), ("order_lines", "clean_order_items"),
                       ("order_reviews", "clean_reviews"), ("order_payments", "clean_payments"),
                       ("shop_sellers", "clean_sellers")])

DAILY_CLEANING_SQL = ("WITH " + ",\n".join([
    CLEAN_ORDERS_SQL, CLEAN_CUSTOMERS_SQL, CLEAN_PRODUCTS_SQL, CLEAN_ORDER_ITEMS_SQL,
    CLEAN_REVIEWS_SQL, CLEAN_PAYMENTS_SQL, CLEAN_SELLERS_SQL]) +
    f"\nSELECT table_name, rows_before, rows_after, rows_before - rows_after AS removed "
    f"FROM ({_CLEAN_COUNTS})")


def first_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).payment_types


FIRST_PAYMENT_TYPE_SQL = f"WITH {FIRST_PAYMENT_SQL}\nSELECT order_id, payment_type FROM first_payment"
