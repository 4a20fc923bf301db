"""Declared schemas of the raw marketplace tables.

Used wherever a table is read without Parquet metadata: CSV read-back by
header name, and streaming sources, which need an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()
_D = T.DoubleType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "shop_customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S), ("signup_date", T.DateType())),
    "catalog_products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _D),
        ("product_description_lenght", _D), ("product_photos_qty", _D),
        ("product_weight_g", _D), ("product_length_cm", _D), ("product_height_cm", _D),
        ("product_width_cm", _D)),
    "shop_sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S),
        ("seller_state", _S)),
    "order_lines": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY)),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _MONEY)),
    "customer_activity": _schema(
        ("event_id", T.LongType()), ("customer_id", _S), ("session_id", _S),
        ("event_type", _S), ("event_time", _TS), ("product_id", _S), ("device", _S),
        ("ingested_at", _TS)),
    "referrals": _schema(
        ("referrer_id", _S), ("referred_id", _S), ("referred_at", _TS), ("channel", _S)),
    "zip_geo": _schema(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D),
        ("geolocation_lng", _D), ("geolocation_city", _S), ("geolocation_state", _S)),
}

# The seven tables of the order system that the daily jobs profile and clean.
ORDER_SYSTEM_TABLES = (
    "shop_orders", "shop_customers", "catalog_products", "order_lines",
    "order_reviews", "order_payments", "shop_sellers",
)

# All raw tables, the order system plus click-stream, referrals and geolocation.
ALL_RAW_TABLES = ORDER_SYSTEM_TABLES + ("customer_activity", "referrals", "zip_geo")
