"""The full commerce graph: one typed table of vertices and one of edges.

A column that a label or relationship type doesn't declare is null in its rows.  Every label and type is
one aggregation over the cleaned tables; an edge is kept only if the graph holds both of its ends.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import money, ratio
from mercato.operators.cleaning import NO_CATEGORY
from mercato.operators.documents import loyalty_segment
from mercato.operators.model import UNKNOWN, order_totals

VERTICES = (
    "label string, id string, unique_id string, city string, state string, zip_code string, segment string, "
    "lifetime_value decimal(18,2), total_orders bigint, category string, name_length int, description_length int, "
    "weight_g int, price_avg double, rating_avg double, total_sales bigint, purchase_date date, status string, "
    "total_amount decimal(18,2), payment_type string, delivery_date date, product_count bigint")
EDGES = (
    "type string, src_label string, src string, dst string, order_date date, order_status string, quantity bigint, "
    "price decimal(18,2), freight_value decimal(18,2), first_sale_date date, total_quantity_sold bigint, "
    "review_score int, review_date date")


def column_names(schema: str) -> list[str]:
    return [field.split(" ")[0] for field in schema.split(", ")]


def _typed(rows: DataFrame, schema: str, **columns: str | Column) -> DataFrame:
    """``rows`` in the form of ``schema``: the given columns (names or expressions), null elsewhere."""
    given = {name: F.col(c) if isinstance(c, str) else c for name, c in columns.items()}
    return rows.select(*[given.get(name, F.lit(None)).cast(kind).alias(name)
                         for name, kind in (field.split(" ") for field in schema.split(", "))])


def _city(prefix: str) -> Column:
    return F.concat_ws("|", f"{prefix}_city", f"{prefix}_state")


def _with_category(products: DataFrame) -> DataFrame:
    """Products with ``category``, which is 'unknown' where the catalogue has none."""
    category = F.col("product_category_name")
    return products.withColumn("category", F.when(category != NO_CATEGORY, category).otherwise(UNKNOWN))


def commerce_vertices(customers: DataFrame, products: DataFrame, sellers: DataFrame, orders: DataFrame,
                      items: DataFrame, reviews: DataFrame, orders_by_date: DataFrame, as_of: date) -> DataFrame:
    """Customers, products, sellers, orders, categories and cities, keyed by ``label`` and ``id``."""
    history = (orders.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("_date"))
               .join(order_totals(items), "order_id", "left").groupBy("customer_id")
               .agg(F.count("*").alias("_orders"), F.sum("total_amount").alias("_value"), F.max("_date").alias("_last")))
    n = F.coalesce("_orders", F.lit(0))
    prices = items.groupBy("product_id").agg(ratio(F.sum("price"), F.count("*")).alias("_price"))
    sales = items.groupBy("seller_id").agg(F.count("*").alias("_lines"))
    ratings = (items.select("seller_id", "order_id").distinct().join(reviews.select("order_id", "review_score"), "order_id")
               .groupBy("seller_id").agg(F.avg("review_score").alias("_rating")))
    products = _with_category(products)
    cities = [table.where(f"{p}_city is not null").select(
        _city(p).alias("id"), F.col(f"{p}_city").alias("city"), F.col(f"{p}_state").alias("state"))
        for table, p in ((customers, "customer"), (sellers, "seller"))]
    parts = [
        _typed(customers.join(history, "customer_id", "left"), VERTICES, label=F.lit("Customer"), id="customer_id",
               unique_id="customer_unique_id", city="customer_city", state="customer_state",
               zip_code="customer_zip_code_prefix", total_orders=n, lifetime_value=F.coalesce("_value", F.lit(0)),
               segment=loyalty_segment(F.datediff(F.lit(as_of), "_last"), n)),
        _typed(products.join(prices, "product_id", "left"), VERTICES, label=F.lit("Product"), id="product_id",
               category="category", name_length="product_name_lenght", description_length="product_description_lenght",
               weight_g="product_weight_g", price_avg="_price"),
        _typed(sellers.join(sales, "seller_id", "left").join(ratings, "seller_id", "left"), VERTICES,
               label=F.lit("Seller"), id="seller_id", city="seller_city", state="seller_state",
               total_sales=F.coalesce("_lines", F.lit(0)), rating_avg="_rating"),
        _typed(orders_by_date, VERTICES, label=F.lit("Order"), id="order_id", purchase_date="order_date",
               status="order_status", total_amount="total_amount", payment_type="payment_type",
               delivery_date=F.to_date("delivered_at")),
        _typed(products.groupBy("category").count(), VERTICES, label=F.lit("Category"), id="category",
               product_count="count"),
        _typed(cities[0].unionByName(cities[1]).distinct(), VERTICES, label=F.lit("City"), id="id", city="city",
               state="state"),
    ]
    return reduce(DataFrame.unionByName, parts)


def commerce_edges(customers: DataFrame, products: DataFrame, sellers: DataFrame, orders: DataFrame,
                   items: DataFrame, reviews: DataFrame) -> DataFrame:
    """The six relationship types, keyed by ``type``, ``src_label``, ``src`` and ``dst``."""
    def known(rows: DataFrame, *ends: DataFrame) -> DataFrame:
        for end in ends:
            rows = rows.join(end, end.columns, "left_semi")
        return rows

    customer_ids, product_ids = customers.select("customer_id"), products.select("product_id")
    purchased = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    contained = items.groupBy("order_id", "product_id").agg(
        F.count("*").alias("_lines"), money(F.sum("price")).alias("_price"), money(F.sum("freight_value")).alias("_freight"))
    sold = (items.select("seller_id", "product_id", "order_id").join(purchased, "order_id", "left")
            .groupBy("seller_id", "product_id")
            .agg(F.count("*").alias("_lines"), F.min("order_purchase_timestamp").alias("_first")))
    # Null dates are the least in a struct's order, so a dated review is later than any of them.
    latest = F.max(F.struct("review_creation_date", "review_id", "review_score")).alias("_review")
    reviewed = (reviews.join(purchased, "order_id").join(contained.select("order_id", "product_id"), "order_id")
                .groupBy("customer_id", "product_id").agg(latest))
    parts = [
        _typed(known(orders, customer_ids), EDGES, type=F.lit("PLACED"), src_label=F.lit("Customer"), src="customer_id",
               dst="order_id", order_date=F.to_date("order_purchase_timestamp"), order_status="order_status"),
        _typed(known(contained, orders.select("order_id"), product_ids), EDGES, type=F.lit("CONTAINS"),
               src_label=F.lit("Order"), src="order_id", dst="product_id", quantity="_lines", price="_price",
               freight_value="_freight"),
        _typed(known(sold, sellers.select("seller_id"), product_ids), EDGES, type=F.lit("SELLS"),
               src_label=F.lit("Seller"), src="seller_id", dst="product_id", total_quantity_sold="_lines",
               first_sale_date=F.to_date("_first")),
        _typed(_with_category(products), EDGES, type=F.lit("BELONGS_TO"), src_label=F.lit("Product"), src="product_id",
               dst="category"),
        _typed(known(reviewed, customer_ids, product_ids), EDGES, type=F.lit("REVIEWED"), src_label=F.lit("Customer"),
               src="customer_id", dst="product_id", review_score="_review.review_score",
               review_date=F.to_date("_review.review_creation_date")),
    ]
    for table, prefix, label in ((customers, "customer", "Customer"), (sellers, "seller", "Seller")):
        parts.append(_typed(table.where(f"{prefix}_city is not null"), EDGES, type=F.lit("LOCATED_IN"),
                            src_label=F.lit(label), src=f"{prefix}_id", dst=_city(prefix)))
    return reduce(DataFrame.unionByName, parts)
