"""Joins that model the cleaned tables: sales lines, the sales fact, query tables.

Joins are ordered so the widest table is shuffled as few times as possible:
dimensions are attached to the narrow side they belong to (customers to
orders, products to lines) before everything meets on ``order_id``, where the
orders, lines, reviews and payments exchanges share one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import MONEY, money

UNKNOWN = "unknown"


def sales_lines(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per cleaned line whose order and customer exist; ``amount`` = price + freight."""
    return (orders.select("order_id", "customer_id", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_state"), "customer_id")
            .join(items.select("order_id", "product_id", "price", "freight_value"), "order_id")
            .withColumn("amount", money(F.col("price") + F.col("freight_value"))))


def first_payment(payments: DataFrame) -> DataFrame:
    """The payment_type of each order's lowest payment_sequential (null stays null)."""
    return (payments.groupBy("order_id")
            .agg(F.min(F.struct("payment_sequential", "payment_type")).alias("_p"))
            .select("order_id", F.col("_p.payment_type").alias("payment_type")))


def order_totals(items: DataFrame) -> DataFrame:
    """Sum of price + freight per order over its cleaned lines."""
    return (items.groupBy("order_id")
            .agg(money(F.sum(F.col("price") + F.col("freight_value"))).alias("total_amount")))


FACT_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_purchase_timestamp", "order_status",
    "price", "freight_value", "customer_state", "product_category", "review_score",
    "payment_type", "order_date", "total_amount", "order_delivered_timestamp",
    "order_estimated_delivery_date", "delivery_time_days",
)


def build_sales_fact(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                     payment_types: DataFrame, customers: DataFrame,
                     products: DataFrame) -> DataFrame:
    """The denormalised sales fact: one row per order, line and review.

    Left joins from the cleaned orders, so an order without lines gives one
    row and an order with k reviews repeats each line k times.  Missing money
    and scores become 0, a missing product, state, category or payment type
    becomes 'unknown'.  ``order_date``, ``total_amount`` and
    ``delivery_time_days`` are derived here.
    """
    order_side = (orders.select("order_id", "customer_id", "order_status",
                                "order_purchase_timestamp", "order_delivered_customer_date",
                                "order_estimated_delivery_date")
                  .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    line_side = (items.select("order_id", "product_id", "price", "freight_value")
                 .join(products.select("product_id",
                                       F.col("product_category_name").alias("product_category")),
                       "product_id", "left"))
    joined = (order_side
              .join(line_side, "order_id", "left")
              .join(reviews.select("order_id", "review_score"), "order_id", "left")
              .join(payment_types, "order_id", "left"))
    price = F.coalesce(money("price"), F.lit(0).cast(MONEY))
    freight = F.coalesce(money("freight_value"), F.lit(0).cast(MONEY))
    order_date = F.to_date("order_purchase_timestamp")
    return joined.select(
        "order_id", "customer_id",
        F.coalesce("product_id", F.lit(UNKNOWN)).alias("product_id"),
        "order_purchase_timestamp", "order_status",
        price.alias("price"), freight.alias("freight_value"),
        F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state"),
        F.coalesce("product_category", F.lit(UNKNOWN)).alias("product_category"),
        F.coalesce(F.col("review_score").cast(T.IntegerType()), F.lit(0)).alias("review_score"),
        F.coalesce("payment_type", F.lit(UNKNOWN)).alias("payment_type"),
        order_date.alias("order_date"),
        money(price + freight).alias("total_amount"),
        F.col("order_delivered_customer_date").alias("order_delivered_timestamp"),
        "order_estimated_delivery_date",
        F.datediff(F.to_date("order_delivered_customer_date"), order_date).alias("delivery_time_days"),
    )


def orders_by_date(orders: DataFrame, items: DataFrame, payment_types: DataFrame) -> DataFrame:
    """One row per cleaned order with date, hour, status, key times, total and payment type."""
    return (orders.join(order_totals(items), "order_id", "left")
            .join(payment_types, "order_id", "left")
            .select(F.to_date("order_purchase_timestamp").alias("order_date"),
                    F.hour("order_purchase_timestamp").alias("order_hour"),
                    "order_id", "customer_id", "order_status",
                    F.col("order_purchase_timestamp").alias("purchase_timestamp"),
                    F.col("order_approved_at").alias("approved_at"),
                    F.col("order_delivered_customer_date").alias("delivered_at"),
                    F.col("order_estimated_delivery_date").alias("estimated_delivery_date"),
                    F.coalesce("total_amount", F.lit(0).cast(MONEY)).alias("total_amount"),
                    "payment_type"))


def orders_by_customer(by_date: DataFrame) -> DataFrame:
    """Projection of the orders-by-date table keyed by customer."""
    return by_date.select("customer_id", "order_id", "purchase_timestamp", "order_status",
                          "total_amount")


def product_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (product, order): month, units, summed price and lowest seller."""
    per_pair = (items.groupBy("product_id", "order_id")
                .agg(F.count(F.lit(1)).alias("quantity"),
                     money(F.sum("price")).alias("price"),
                     F.min("seller_id").alias("seller_id")))
    return (per_pair.join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
            .select("product_id",
                    F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month"),
                    "order_id", F.col("order_purchase_timestamp").alias("purchase_timestamp"),
                    "quantity", "price", "seller_id"))


def customer_lifecycle(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Signup date and first order date of every customer with an order."""
    firsts = (orders.groupBy("customer_id")
              .agg(F.to_date(F.min("order_purchase_timestamp")).alias("first_order_date")))
    return (customers.select("customer_id", "signup_date").join(firsts, "customer_id")
            .select("customer_id", "signup_date", "first_order_date"))


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def cohort_activity(orders: DataFrame) -> DataFrame:
    """One row per customer and active month, with its cohort and month number.

    The cohort is a window minimum per customer over its distinct active
    months (at most one row per calendar month), and cohort sizes are one row
    per month, so no step gathers more than a customer's months.
    """
    active = (orders.select("customer_id",
                            F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("order_month"))
              .distinct())
    with_cohort = active.withColumn("cohort_month",
                                    F.min("order_month").over(Window.partitionBy("customer_id")))
    sizes = with_cohort.groupBy("cohort_month").agg(
        F.countDistinct("customer_id").alias("first_month_size"))
    return (with_cohort.join(sizes, "cohort_month")
            .select("customer_id", "cohort_month", "order_month",
                    (_month_index("order_month") - _month_index("cohort_month")).cast("int")
                    .alias("month_number"),
                    "first_month_size"))


def zip_points(zip_geo: DataFrame) -> DataFrame:
    """Mean point per normalised zip prefix; the geolocation table is a fixed reference."""
    from mercato.functions.columns import zero_pad
    return (zip_geo.groupBy(zero_pad("geolocation_zip_code_prefix").alias("zip"))
            .agg(F.avg("geolocation_lng").alias("lon"), F.avg("geolocation_lat").alias("lat")))


def customer_locations(customers: DataFrame, zip_geo: DataFrame) -> DataFrame:
    """Each cleaned customer with the mean geolocation point of its zip prefix, or nulls.

    The per-prefix table has one row per prefix.  It carries no broadcast
    hint: adaptive execution broadcasts it when its measured size is under
    the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    points = zip_points(zip_geo)
    return (customers.select("customer_id", "customer_zip_code_prefix")
            .join(points, F.col("customer_zip_code_prefix") == F.col("zip"), "left")
            .select("customer_id", "customer_zip_code_prefix", "lon", "lat"))


def consistent_sample(orders: DataFrame, items: DataFrame, n_orders: int = 100,
                      max_customers: int = 100, max_products: int = 100,
                      max_lines: int = 200) -> DataFrame:
    """A small sample with no dangling key: first orders, their lines, capped ends.

    The first ``n_orders`` orders by purchase time are a top-k; every later
    step works on their lines only, whose number is bounded by those orders.
    """
    first = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
             .orderBy("order_purchase_timestamp", "order_id").limit(n_orders))
    lines = (first.join(items.select("order_id", "order_item_id", "product_id", "price",
                                     "freight_value"), "order_id")
             .withColumn("_pos", F.row_number().over(Window.orderBy(
                 "order_purchase_timestamp", "order_id", "order_item_id", "product_id"))))

    def first_seen(key: str, limit: int) -> DataFrame:
        seen = lines.groupBy(key).agg(F.min("_pos").alias("_first"))
        return (seen.withColumn("_rank", F.row_number().over(Window.orderBy("_first")))
                .filter(F.col("_rank") <= limit).select(key))

    kept = (lines.join(first_seen("customer_id", max_customers), "customer_id", "left_semi")
            .join(first_seen("product_id", max_products), "product_id", "left_semi"))
    return (kept.orderBy("_pos").limit(max_lines)
            .select("order_id", "order_item_id", "customer_id", "product_id", "price",
                    "freight_value"))


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``updates`` into ``current``: new keys inserted, existing keys take the update.

    Each side is tagged with its load order and one row per key is kept with
    ``max_by`` on that tag, a shuffle on the key with partial aggregation.
    """
    value_cols = [c for c in current.columns if c not in keys]
    tagged = (current.withColumn("_load", F.lit(0))
              .unionByName(updates.select(*current.columns).withColumn("_load", F.lit(1))))
    merged = (tagged.groupBy(*keys)
              .agg(F.max_by(F.struct(*value_cols), F.col("_load")).alias("_v")))
    return merged.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
