"""Cleaning rules on hand-built rows with the awkward cases the raw exports hold.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.operators import cleaning
from mercato.sources.schemas import RAW_SCHEMAS


def _df(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_customers_trim_case_and_zip(spark):
    rows = [
        ("c1", "u1", "1234", "\tSÃO Paulo  ", " sp", dt.date(2022, 1, 1)),
        ("c1", "u1", "1234", "\tSÃO Paulo  ", " sp", dt.date(2022, 1, 1)),  # exact repeat
        ("c2", "u2", "12345678", "sao paulo", "SP\n", None),
        ("c3", "u3", None, None, "rj", None),
        ("c4", "u4", " 987 ", "  Rio ", "Rj", None),
    ]
    out = {r.customer_id: r for r in cleaning.clean_customers(_df(spark, "shop_customers", rows)).collect()}
    assert len(out) == 4
    assert out["c1"].customer_city == "são paulo" and out["c1"].customer_state == "SP"
    assert out["c1"].customer_zip_code_prefix == "01234"
    assert out["c2"].customer_zip_code_prefix == "12345678"
    assert out["c2"].customer_state == "SP"
    assert out["c3"].customer_zip_code_prefix is None and out["c3"].customer_city is None
    assert out["c4"].customer_zip_code_prefix == "00987" and out["c4"].customer_city == "rio"


def test_cleaning_is_idempotent(spark):
    rows = [("c1", "u1", "12", " A b ", "x ", None), ("c2", "u2", "00012", "é", "y", None)]
    once = cleaning.clean_customers(_df(spark, "shop_customers", rows))
    twice = cleaning.clean_customers(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_products_measures_truncate_and_default(spark):
    rows = [
        ("p1", None, 3.7, float("nan"), None, -2.9, 10.0, 1.0, 2.0),
        ("p2", "cama", 1.0, 2.0, 3.0, 4.5, float("inf"), 6.0, 7.0),
    ]
    out = {r.product_id: r for r in cleaning.clean_products(_df(spark, "catalog_products", rows)).collect()}
    assert out["p1"].product_category_name == "sem_categoria"
    assert (out["p1"].product_name_lenght, out["p1"].product_description_lenght,
            out["p1"].product_photos_qty, out["p1"].product_weight_g) == (3, 0, 0, -2)
    assert out["p2"].product_length_cm == 0 and out["p2"].product_weight_g == 4


def test_order_items_fill_and_drop_negative_price(spark):
    ts = dt.datetime(2023, 1, 1, 10, 0)
    rows = [
        ("o1", 1, "p1", "s1", ts, None, Decimal("5.00")),
        ("o1", 2, "p1", "s1", ts, Decimal("-1.00"), Decimal("5.00")),
        ("o2", 1, "p2", "s1", None, Decimal("10.00"), Decimal("-3.00")),
        ("o2", 1, "p2", "s1", None, Decimal("10.00"), Decimal("-3.00")),
    ]
    out = cleaning.clean_order_items(_df(spark, "order_lines", rows)).orderBy("order_id").collect()
    assert [(r.order_id, r.order_item_id, r.price, r.freight_value) for r in out] == [
        ("o1", 1, Decimal("0.00"), Decimal("5.00")), ("o2", 1, Decimal("10.00"), Decimal("-3.00"))]


def test_reviews_smallest_order_then_score_filter(spark):
    ts = dt.datetime(2023, 2, 1)
    rows = [
        ("r1", "o2", 5, None, "ok", ts, ts),
        ("r1", "o1", 4, None, "ok", ts, ts),      # same review on another order: o1 wins
        ("r2", "o3", 0, "t", "bad", ts, ts),       # out of range, dropped
        ("r3", "o4", None, None, None, None, ts),  # null score, dropped
        ("r4", "o5", 1, None, "  ", ts, None),     # white space only stays as is
    ]
    out = {r.review_id: r for r in cleaning.clean_reviews(_df(spark, "order_reviews", rows)).collect()}
    assert set(out) == {"r1", "r4"}
    assert out["r1"].order_id == "o1" and out["r1"].review_score == 4
    assert out["r1"].review_comment_title == ""
    assert out["r4"].review_comment_message == "  "


def test_payments_fill_keeps_multiset(spark):
    rows = [
        ("o1", 1, None, None, None),
        ("o1", 1, "not_defined", 1, Decimal("0.00")),   # becomes equal to the row above after fills
        ("o1", 1, None, None, None),                     # whole-row repeat
        ("o2", 1, "voucher", 0, Decimal("-5.00")),       # negative value dropped
        ("o3", 2, "credit_card", 0, Decimal("12.50")),   # zero installments stay
    ]
    out = cleaning.clean_payments(_df(spark, "order_payments", rows)).collect()
    assert sorted((r.order_id, r.payment_type, r.payment_installments, r.payment_value) for r in out) == [
        ("o1", "not_defined", 1, Decimal("0.00")), ("o1", "not_defined", 1, Decimal("0.00")),
        ("o3", "credit_card", 0, Decimal("12.50"))]


def test_orders_status_and_text_times(spark):
    df = spark.createDataFrame(
        [("o1", "c1", None, "2023-01-02 10:00:00"), ("o2", "c2", "delivered", "not a time")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
              "order_estimated_delivery_date"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = {r.order_id: r for r in cleaning.clean_orders(df).collect()}
    assert out["o1"].order_status == "unknown"
    assert out["o1"].order_purchase_timestamp == dt.datetime(2023, 1, 2, 10, 0)
    assert out["o2"].order_purchase_timestamp is None
