"""Splitting raw tables into rows that are fit to load and rejected rows with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that identify a row; rows that agree in them are copies.
ROW_KEYS = {
    "shop_orders": ["order_id"],
    "order_lines": ["order_id", "order_item_id"],
    "order_reviews": ["review_id", "order_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "shop_customers": ["customer_id"],
    "catalog_products": ["product_id"],
    "shop_sellers": ["seller_id"],
}
#: Reason for an id that its table doesn't hold: table, id column, reason, table it refers to.
REFERENCES = [
    ("shop_orders", "customer_id", "unknown_customer", "shop_customers"),
    ("order_lines", "order_id", "unknown_order", "shop_orders"),
    ("order_lines", "product_id", "unknown_product", "catalog_products"),
    ("order_lines", "seller_id", "unknown_seller", "shop_sellers"),
    ("order_reviews", "order_id", "unknown_order", "shop_orders"),
    ("order_payments", "order_id", "unknown_order", "shop_orders"),
]


def _value_reasons() -> dict[str, Column]:
    """What is wrong with a row's own values: the reason, or null."""
    return {
        "order_lines": F.when(F.col("price") < 0, "negative_value"),
        "order_payments": F.when(F.col("payment_value") < 0, "negative_value"),
        "order_reviews": F.when(~F.coalesce(F.col("review_score").between(1, 5), F.lit(False)), "bad_score"),
    }


def judge_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The distinct rows of a table with their ``outcome``, and ``reasons`` if they are rejected.

    Ids are looked up among the distinct ids of the table they refer to, so a row is never multiplied.
    """
    rows, reasons = tables[name].dropDuplicates(ROW_KEYS[name]), []
    own = _value_reasons().get(name)
    if own is not None:
        reasons.append(own)
    for table, column, reason, target in REFERENCES:
        if table == name:
            known = tables[target].select(F.col(column).alias("_id")).distinct().withColumn(f"_{reason}", F.lit(True))
            rows = rows.join(known, F.col(column) == F.col("_id"), "left").drop("_id")
            reasons.append(F.when(F.col(f"_{reason}").isNull(), reason))
    found = F.array_compact(F.array(*reasons)).cast("array<string>")
    return (rows.select(*tables[name].columns, found.alias("reasons"))
            .withColumn("outcome", F.when(F.size("reasons") > 0, "rejected").otherwise("accepted")))


def rejection_list(judged: dict[str, DataFrame]) -> DataFrame:
    """One row per rejected row and reason, over all tables."""
    parts = [rows.where("outcome = 'rejected'").select(
        F.lit(name).alias("table_name"), F.concat_ws("|", *ROW_KEYS[name]).alias("row_key"),
        F.explode("reasons").alias("reason")) for name, rows in judged.items()]
    return reduce(DataFrame.unionByName, parts)
