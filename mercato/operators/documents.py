"""Document collections (products, reviews, customers) and the reports read from them.

Documents are rows with nested structs and arrays.  A customer's order
history is gathered per customer with ``collect_list``; it is that
customer's own orders by definition of the document, and Spark builds it
after a partial aggregation, never on the driver.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import MONEY, exact_mean, money, round_money
from mercato.operators.model import order_totals


def product_documents(products: DataFrame, now: datetime) -> DataFrame:
    """Cleaned products with ``_id`` and load timestamps (one value for the whole load)."""
    stamp = F.lit(now).cast(T.TimestampType())
    return products.select(F.col("product_id").alias("_id"), *products.columns,
                           stamp.alias("created_at"), stamp.alias("updated_at"))


def review_documents(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews as documents; empty comment text maps back to null."""
    return reviews.select(
        F.col("review_id").alias("_id"), "order_id",
        F.col("review_score").cast(T.IntegerType()).alias("review_score"),
        F.nullif(F.col("review_comment_title"), F.lit("")).alias("review_comment_title"),
        F.nullif(F.col("review_comment_message"), F.lit("")).alias("review_comment_message"),
        "review_creation_date", "review_answer_timestamp")


def review_order_details(review_docs: DataFrame, orders: DataFrame, items: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Each review with its order's customer and the order's first cleaned line."""
    first_line = (items.groupBy("order_id")
                  .agg(F.min(F.struct("order_item_id", "product_id", "price")).alias("_l"))
                  .select("order_id", F.col("_l.product_id").alias("product_id"),
                          F.col("_l.price").alias("price"))
                  .join(products.select("product_id",
                                        F.col("product_category_name").alias("product_category")),
                        "product_id", "left"))
    details = F.when(F.col("product_id").isNotNull(), F.struct(
        "product_id", "product_category", money("price").alias("price"),
        F.col("order_status").alias("delivery_status")))
    return (review_docs.select("_id", "order_id")
            .join(orders.select("order_id", "customer_id", "order_status"), "order_id", "left")
            .join(first_line, "order_id", "left")
            .select("_id", "order_id", "customer_id", details.alias("order_details")))


def loyalty_segment(recency: Column, orders: Column) -> Column:
    """Segment by days since the last order (null without one) and number of orders."""
    return (F.when((recency <= 90) & (orders >= 5), "Champions")
            .when((recency <= 180) & (orders >= 3), "Loyal").otherwise("At Risk"))


def purchase_profile(orders: Column, value: Column, last: Column, signup: Column, as_of: date) -> Column:
    """Profile of a customer with that many ``orders`` worth ``value``, the ``last`` of them on that date."""
    return F.struct(
        loyalty_segment(F.datediff(F.lit(as_of), last), orders).alias("segment"),
        value.alias("lifetime_value"), orders.alias("total_orders"),
        F.when(orders > 0, round_money(exact_mean(value, orders))).alias("avg_order_value"),
        last.alias("last_purchase_date"), signup.alias("signup_date"))


def customer_documents(customers: DataFrame, orders: DataFrame, items: DataFrame,
                       locations: DataFrame, as_of: date) -> DataFrame:
    """One nested document per customer: location, profile with segment, order history."""
    history_rows = (orders.select("order_id", "customer_id", "order_status",
                                  F.to_date("order_purchase_timestamp").alias("purchase_date"))
                    .join(order_totals(items), "order_id", "left")
                    .withColumn("total_amount", F.coalesce("total_amount", F.lit(0).cast(MONEY))))
    per_customer = (history_rows.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("purchase_date", "order_id", "total_amount",
                                             F.col("order_status").alias("status")))).alias("_h"),
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_ltv"),
        F.max("purchase_date").alias("_last")))
    history = F.transform(F.coalesce(F.col("_h"), F.array()), lambda x: F.struct(
        x["order_id"].alias("order_id"), x["purchase_date"].alias("purchase_date"),
        x["total_amount"].alias("total_amount"), x["status"].alias("status")))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast(T.IntegerType())
    ltv = F.coalesce(money("_ltv"), F.lit(0).cast(MONEY))
    profile = purchase_profile(n, ltv, F.col("_last"), F.col("signup_date"), as_of)
    location = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct(
        F.lit("Point").alias("type"), F.array(F.col("lon"), F.col("lat")).alias("coordinates")))
    return (customers.join(locations.select("customer_id", "lon", "lat"), "customer_id", "left")
            .join(per_customer, "customer_id", "left")
            .select(F.col("customer_id").alias("_id"), "customer_unique_id",
                    "customer_zip_code_prefix", "customer_city", "customer_state",
                    location.alias("location"), profile.alias("profile"),
                    history.alias("order_history")))


def person_documents(accounts: DataFrame, as_of: date) -> DataFrame:
    """One document per person from the customer documents of all accounts that share a ``customer_unique_id``.

    Address and location are those of the account that bought last.  Profile and history cover all accounts.
    """
    by_date = F.transform("order_history", lambda x: F.struct(
        x["purchase_date"].alias("purchase_date"), x["order_id"].alias("order_id"), x["total_amount"].alias("total_amount"),
        x["status"].alias("status")))
    people = accounts.groupBy(F.col("customer_unique_id").alias("_id")).agg(
        F.sort_array(F.collect_list("_id")).alias("account_ids"),
        # Null dates come last among the greatest, so accounts without orders give way.
        F.max(F.struct("profile.last_purchase_date", F.col("_id").alias("account"), "customer_zip_code_prefix",
                       "customer_city", "customer_state", "location")).alias("_latest"),
        F.sum("profile.total_orders").cast(T.IntegerType()).alias("_orders"),
        money(F.sum("profile.lifetime_value")).alias("_value"), F.min("profile.signup_date").alias("_signup"),
        F.sort_array(F.flatten(F.collect_list(by_date))).alias("_history"))
    return people.select(
        "_id", "account_ids", "_latest.customer_zip_code_prefix", "_latest.customer_city", "_latest.customer_state",
        "_latest.location",
        purchase_profile(F.col("_orders"), F.col("_value"), F.col("_latest.last_purchase_date"), F.col("_signup"), as_of)
        .alias("profile"),
        F.transform("_history", lambda x: F.struct(
            x["order_id"].alias("order_id"), x["purchase_date"].alias("purchase_date"),
            x["total_amount"].alias("total_amount"), x["status"].alias("status"))).alias("order_history"))


def collection_stats(collections: dict[str, DataFrame]) -> DataFrame:
    """Document count, smallest ``_id`` and that document as JSON, per collection."""
    parts = []
    for name, docs in collections.items():
        doc_json = F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
        parts.append(docs.agg(F.count(F.lit(1)).alias("documents"),
                              F.min("_id").alias("sample_id"),
                              F.min_by(doc_json, F.col("_id")).alias("sample"))
                     .select(F.lit(name).alias("collection"), "documents", "sample_id", "sample"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_categories_by_count(products: DataFrame, n: int = 10) -> DataFrame:
    """Categories with the most products; a missing category is one group."""
    return (products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("product_category_name")).limit(n))


def review_distribution(review_docs: DataFrame) -> DataFrame:
    """Reviews per score, in score order."""
    return (review_docs.groupBy("review_score").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("review_score"))


def review_summary(review_docs: DataFrame, positive_min: int = 4) -> DataFrame:
    """Number of reviews, mean score and percentage scoring ``positive_min`` or more."""
    n = F.count(F.lit(1))
    return review_docs.agg(
        n.alias("total_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        (F.lit(100.0) * F.count_if(F.col("review_score") >= positive_min) / n).alias("positive_pct"))


def negative_reviews(review_docs: DataFrame, max_score: int = 2, n: int = 10) -> DataFrame:
    """Low-score reviews carrying a comment message, first ``n`` by ``_id``."""
    return (review_docs.filter(F.col("review_comment_message").isNotNull()
                               & (F.col("review_score") <= max_score))
            .orderBy("_id").limit(n))


def category_avg_weight(products: DataFrame, n: int = 15) -> DataFrame:
    """Categories with the highest mean product weight, with product counts."""
    return (products.groupBy("product_category_name")
            .agg(F.avg("product_weight_g").alias("avg_weight"), F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc_nulls_last("avg_weight"), F.asc_nulls_last("product_category_name"))
            .limit(n))


def product_sales_with_reviews(fact: DataFrame, review_docs: DataFrame, n: int = 20) -> DataFrame:
    """Fact rows left-joined to review documents on order; top products by revenue."""
    joined = fact.select("order_id", "product_id", "product_category", "total_amount").join(
        review_docs.select("order_id", F.col("review_score").alias("_score"),
                           F.lit(1).alias("_has_review")), "order_id", "left")
    per_order = (joined.groupBy("product_id", "product_category", "order_id")
                 .agg(F.sum("total_amount").alias("_s"), F.sum("_score").alias("_ss"),
                      F.count("_score").alias("_sn"), F.count("_has_review").alias("_rc")))
    return (per_order.groupBy("product_id", "product_category")
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("_s").alias("_s"),
                 F.sum("_ss").alias("_ss"), F.sum("_sn").alias("_sn"), F.sum("_rc").alias("review_count"))
            .select("product_id", "product_category", "total_orders", money("_s").alias("revenue"),
                    F.try_divide(F.col("_ss").cast("double"), F.col("_sn").cast("double")).alias("avg_rating"),
                    F.col("review_count").cast("bigint").alias("review_count"))
            .orderBy(F.desc("revenue"), "product_id", "product_category").limit(n))
