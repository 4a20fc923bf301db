"""Cleaning rules for the seven raw order-system tables.

Each rule first reduces the table to one row per identifying key (rows that
share a key are exact copies, so any of them is the row), then coerces, fills
and filters.  All rules are idempotent: cleaning a cleaned table changes
nothing.  Reductions are aggregations, so Spark dedups map-side before the
shuffle and a hot key costs one partial row per task, not one row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import (
    MONEY, as_timestamp_ntz, as_whole_int, money, strip_ws, zero_pad,
)

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)

PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)

# Fill values the cleaning rules use for missing data.
UNKNOWN_STATUS = "unknown"
NO_CATEGORY = "sem_categoria"
UNDEFINED_PAYMENT = "not_defined"


def clean_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id; null status becomes 'unknown'; invalid times become null."""
    df = orders.dropDuplicates(["order_id"])
    return df.select(
        "order_id", "customer_id",
        F.coalesce(F.col("order_status"), F.lit(UNKNOWN_STATUS)).alias("order_status"),
        *[as_timestamp_ntz(df, c).alias(c) for c in ORDER_TIME_COLUMNS],
    )


def _clean_place(df: DataFrame, prefix: str) -> list:
    return [
        zero_pad(f"{prefix}_zip_code_prefix").alias(f"{prefix}_zip_code_prefix"),
        F.lower(strip_ws(f"{prefix}_city")).alias(f"{prefix}_city"),
        F.upper(strip_ws(f"{prefix}_state")).alias(f"{prefix}_state"),
    ]


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id; city trimmed and lower-cased, state upper-cased, zip padded."""
    df = customers.dropDuplicates(["customer_id"])
    zip_, city, state = _clean_place(df, "customer")
    return df.select("customer_id", "customer_unique_id", zip_, city, state, "signup_date")


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller_id; city, state and zip cleaned as for customers."""
    df = sellers.dropDuplicates(["seller_id"])
    zip_, city, state = _clean_place(df, "seller")
    return df.select("seller_id", zip_, city, state)


def clean_products(products: DataFrame) -> DataFrame:
    """One row per product_id; missing category becomes 'sem_categoria'; measures as whole ints."""
    df = products.dropDuplicates(["product_id"])
    return df.select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit(NO_CATEGORY)).alias("product_category_name"),
        *[as_whole_int(df, c).alias(c) for c in PRODUCT_MEASURES],
    )


def dedup_products(products: DataFrame) -> DataFrame:
    """The raw catalogue with repeated rows once, category left as given."""
    return products.dropDuplicates(["product_id"])


def clean_order_items(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id, product_id); null money becomes 0; negative prices go."""
    df = items.dropDuplicates(["order_id", "order_item_id", "product_id"])
    return (df.select(
                "order_id", F.col("order_item_id").cast(T.IntegerType()).alias("order_item_id"),
                "product_id", "seller_id",
                as_timestamp_ntz(df, "shipping_limit_date").alias("shipping_limit_date"),
                F.coalesce(money("price"), F.lit(0).cast(MONEY)).alias("price"),
                F.coalesce(money("freight_value"), F.lit(0).cast(MONEY)).alias("freight_value"))
            .filter(F.col("price") >= 0))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (its smallest order_id); scores outside 1..5 dropped; null text ''."""
    rest = [c for c in reviews.columns if c not in ("review_id", "order_id")]
    first = (reviews.groupBy("review_id")
             .agg(F.min(F.struct("order_id", *rest)).alias("_r"))
             .select("review_id", "_r.*"))
    score = F.col("review_score").try_cast(T.IntegerType())
    return (first.select(
                "review_id", "order_id", score.alias("review_score"),
                F.coalesce(F.col("review_comment_title"), F.lit("")).alias("review_comment_title"),
                F.coalesce(F.col("review_comment_message"), F.lit("")).alias("review_comment_message"),
                as_timestamp_ntz(first, "review_creation_date").alias("review_creation_date"),
                as_timestamp_ntz(first, "review_answer_timestamp").alias("review_answer_timestamp"))
            .filter(F.col("review_score").between(1, 5)))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Whole-row repeats removed; value 0, installments 1 and type 'not_defined' by default.

    Rows with a negative value are dropped.  The fills can make two surviving
    rows equal; both stay, so the output is a multiset.
    """
    return (payments.distinct().select(
                "order_id", F.col("payment_sequential").cast(T.IntegerType()).alias("payment_sequential"),
                F.coalesce(F.col("payment_type"), F.lit(UNDEFINED_PAYMENT)).alias("payment_type"),
                F.coalesce(F.col("payment_installments").cast(T.IntegerType()), F.lit(1)).alias("payment_installments"),
                F.coalesce(money("payment_value"), F.lit(0).cast(MONEY)).alias("payment_value"))
            .filter(F.col("payment_value") >= 0))


CLEANERS = {
    "shop_orders": clean_orders,
    "shop_customers": clean_customers,
    "catalog_products": clean_products,
    "order_lines": clean_order_items,
    "order_reviews": clean_reviews,
    "order_payments": clean_payments,
    "shop_sellers": clean_sellers,
}


def cleaning_report(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Rows before, after and removed per table, from tagged counts in one union."""
    parts = []
    for name in raw:
        parts.append(raw[name].agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("table_name"), F.lit("before").alias("side"), "n"))
        parts.append(cleaned[name].agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("table_name"), F.lit("after").alias("side"), "n"))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return (tagged.groupBy("table_name")
            .agg(F.sum(F.when(F.col("side") == "before", F.col("n"))).alias("rows_before"),
                 F.sum(F.when(F.col("side") == "after", F.col("n"))).alias("rows_after"))
            .select("table_name", "rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("removed")))
