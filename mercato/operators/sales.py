"""Sales aggregations, top-k reports and window analytics.

Distinct counts next to other aggregates are computed in two steps: first
one row per (group, distinct key) with partial sums, then one row per group.
Both steps are hash aggregations with map-side combining, so a hot group
never reaches a reducer as raw rows, and Spark needs no ``Expand`` of the
input per distinct column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import MONEY, exact_mean, money, ratio, round_money
from mercato.functions.ranking import running_total_desc


def _grouped_with_distinct(df: DataFrame, group: list[str], distinct_key: str,
                           value: str) -> DataFrame:
    """Per group: rows, sum of ``value``, distinct ``distinct_key`` (nulls not counted)."""
    per_key = (df.groupBy(*group, distinct_key)
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")))
    return (per_key.groupBy(*group)
            .agg(F.sum("_n").alias("rows"), F.sum("_s").alias("total"),
                 F.count(distinct_key).alias("distinct")))


def sales_by_state(lines: DataFrame) -> DataFrame:
    """Per customer state: lines, revenue, mean line amount, distinct customers."""
    g = _grouped_with_distinct(lines, ["customer_state"], "customer_id", "amount")
    return (g.select("customer_state", F.col("rows").alias("total_orders"),
                     money("total").alias("total_revenue"),
                     ratio(F.col("total"), F.col("rows")).alias("avg_order_value"),
                     F.col("distinct").alias("unique_customers"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("customer_state")))


def sales_by_month(lines: DataFrame) -> DataFrame:
    """Per purchase month 'yyyy-MM': lines, revenue, distinct customers."""
    m = lines.withColumn("order_month", F.date_format("order_purchase_timestamp", "yyyy-MM"))
    g = _grouped_with_distinct(m, ["order_month"], "customer_id", "amount")
    return (g.select("order_month", F.col("rows").alias("total_orders"),
                     money("total").alias("total_revenue"),
                     F.col("distinct").alias("unique_customers"))
            .orderBy("order_month"))


def product_by_category(items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per raw category: lines, price revenue, mean price, mean review score.

    Lines join the catalogue (repeated rows once) and then the reviews of
    their order, so a line counts once per review of its order.
    """
    joined = (items.select("order_id", "product_id", "price")
              .join(products.select("product_id", "product_category_name")
                    .filter(F.col("product_category_name").isNotNull()), "product_id")
              .join(reviews.select("order_id", "review_score"), "order_id", "left"))
    return (joined.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("total_sales"),
                 money(F.sum("price")).alias("total_revenue"),
                 F.avg(F.col("price").cast("double")).alias("avg_price"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_rating"))
            .orderBy(F.desc("total_revenue"), "product_category_name"))


def global_kpis(fact: DataFrame) -> DataFrame:
    """Distinct orders, customers and products, total revenue and mean row amount."""
    return fact.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct("product_id").alias("total_products"),
        money(F.sum("total_amount")).alias("total_revenue"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"))


def price_kpis(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, price sum and mean, approximate distinct customers, mean score (2 decimals)."""
    n = F.count(F.lit(1))
    return fact.agg(
        n.alias("total_sales"),
        round_money(F.sum("price")).alias("total_price"),
        round_money(exact_mean(F.sum("price"), n)).alias("avg_price"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        round_money(exact_mean(F.sum("review_score"), n)).alias("avg_score"))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per purchase date: distinct orders, revenue, mean row amount; newest first."""
    per_order = (fact.groupBy("order_date", "order_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s")))
    return (per_order.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
            .select("order_date", "orders", money("_s").alias("revenue"),
                    ratio(F.col("_s"), F.col("_n")).alias("avg_amount"))
            .orderBy(F.desc("order_date")))


def recent_daily_sales(fact: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Per date from ``as_of - days`` on: rows, revenue, mean amount, distinct customers."""
    recent = fact.filter(F.col("order_date") >= F.date_sub(F.lit(as_of), days))
    g = _grouped_with_distinct(recent, ["order_date"], "customer_id", "total_amount")
    return (g.select("order_date", F.col("rows").alias("orders"), money("total").alias("revenue"),
                     ratio(F.col("total"), F.col("rows")).alias("avg_order_value"),
                     F.col("distinct").alias("unique_customers"))
            .orderBy(F.desc("order_date")))


def sales_summary(daily: DataFrame) -> DataFrame:
    """Total orders and revenue, and the unweighted mean of the daily mean amounts."""
    return daily.agg(F.sum("orders").alias("total_orders"),
                     money(F.sum("revenue")).alias("total_revenue"),
                     F.avg("avg_amount").alias("avg_daily_amount"))


def top_products(fact: DataFrame, n: int = 20) -> DataFrame:
    """Top products by revenue with category, rows and mean price."""
    return (fact.groupBy("product_id", "product_category")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 money(F.sum("total_amount")).alias("total_revenue"),
                 F.avg(F.col("price").cast("double")).alias("avg_price"))
            .orderBy(F.desc("total_revenue"), "product_id", "product_category")
            .limit(n))


def top_categories_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """Top categories by price revenue, 'unknown' left out; 2-decimal figures."""
    g = (fact.filter(F.col("product_category") != "unknown")
         .groupBy("product_category")
         .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("_rev")))
    return (g.orderBy(F.desc("_rev"), "product_category").limit(n)
            .select(F.col("product_category").alias("category"), "sales",
                    round_money(F.col("_rev")).alias("revenue"),
                    round_money(exact_mean(F.col("_rev"), F.col("sales"))).alias("avg_price")))


def yyyymm(c: Column) -> Column:
    return (F.year(c) * 100 + F.month(c)).cast(T.IntegerType())


def monthly_item_revenue(fact: DataFrame) -> DataFrame:
    """Per yyyymm month: fact rows and price revenue; ascending."""
    return (fact.groupBy(yyyymm(F.col("order_purchase_timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), round_money(F.sum("price")).alias("revenue"))
            .orderBy("month"))


def state_ratings(fact: DataFrame, n: int = 10) -> DataFrame:
    """Top states by fact rows, with mean score and price revenue; 'unknown' left out."""
    g = (fact.filter(F.col("customer_state") != "unknown")
         .groupBy(F.col("customer_state").alias("state"))
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("review_score").alias("_score"),
              F.sum("price").alias("_rev")))
    return (g.orderBy(F.desc("orders"), "state").limit(n)
            .select("state", "orders",
                    round_money(exact_mean(F.col("_score"), F.col("orders"))).alias("avg_score"),
                    round_money(F.col("_rev")).alias("revenue")))


def state_delivery_stats(fact: DataFrame) -> DataFrame:
    """Per state over delivered rows: customers, rows, revenue, mean amount, mean delivery days."""
    delivered = fact.filter(F.col("delivery_time_days").isNotNull())
    per_cust = (delivered.groupBy("customer_state", "customer_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s"),
                     F.sum("delivery_time_days").alias("_d")))
    g = (per_cust.groupBy("customer_state")
         .agg(F.count(F.lit(1)).alias("customers"), F.sum("_n").alias("orders"),
              F.sum("_s").alias("_s"), F.sum("_d").alias("_d")))
    return (g.select("customer_state", "customers", "orders", money("_s").alias("revenue"),
                     ratio(F.col("_s"), F.col("orders")).alias("avg_order"),
                     ratio(F.col("_d"), F.col("orders")).alias("avg_delivery_days"))
            .orderBy(F.desc("revenue"), "customer_state"))


def on_time_rate(fact: DataFrame) -> DataFrame:
    """Per state over delivered rows: rows, rows delivered by the estimate, percentage."""
    delivered = fact.filter(F.col("order_delivered_timestamp").isNotNull())
    on_time = F.coalesce(F.col("order_delivered_timestamp") <= F.col("order_estimated_delivery_date"),
                         F.lit(False))
    g = (delivered.groupBy("customer_state")
         .agg(F.count(F.lit(1)).alias("total_orders"),
              F.count_if(on_time).alias("on_time_deliveries")))
    return (g.withColumn("on_time_rate",
                         F.lit(100.0) * ratio(F.col("on_time_deliveries"), F.col("total_orders")))
            .orderBy(F.desc("on_time_rate"), "customer_state"))


def monthly_purchase_summary(fact: DataFrame) -> DataFrame:
    """Per purchase month: distinct customers and revenue; ascending."""
    m = fact.withColumn("cohort_month", F.trunc("order_date", "month"))
    g = _grouped_with_distinct(m, ["cohort_month"], "customer_id", "total_amount")
    return (g.select("cohort_month", F.col("distinct").alias("customers"),
                     money("total").alias("revenue"))
            .orderBy("cohort_month"))


def monthly_arpu(fact: DataFrame) -> DataFrame:
    """Per yyyymm month: revenue, paying customers and revenue per paying customer."""
    m = fact.withColumn("month", yyyymm(F.col("order_date")))
    g = _grouped_with_distinct(m, ["month"], "customer_id", "total_amount")
    return (g.select("month", money("total").alias("revenue"),
                     F.col("distinct").alias("paying_customers"),
                     ratio(F.col("total"), F.col("distinct")).alias("arpu"))
            .orderBy("month"))


def revenue_by_date(by_date: DataFrame, start: date, end: date) -> DataFrame:
    """Orders and revenue per date in an inclusive range; newest first."""
    return (by_date.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("total_orders"), money(F.sum("total_amount")).alias("revenue"))
            .orderBy(F.desc("order_date")))


def top_customers_by_orders(by_customer: DataFrame, n: int = 100) -> DataFrame:
    """Customers with the most orders, with lifetime value."""
    return (by_customer.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 money(F.sum("total_amount")).alias("lifetime_value"))
            .orderBy(F.desc("order_count"), F.desc("lifetime_value"), "customer_id")
            .limit(n))


def orders_by_status(by_date: DataFrame) -> DataFrame:
    """Orders per status."""
    return by_date.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))


def top_products_in_month(product_sales: DataFrame, month: str, n: int = 20) -> DataFrame:
    """Top products by summed price in one 'yyyy-MM' month."""
    return (product_sales.filter(F.col("year_month") == month)
            .groupBy("product_id").agg(money(F.sum("price")).alias("total_sales"))
            .orderBy(F.desc("total_sales"), "product_id").limit(n)
            .select(F.lit(month).alias("year_month"), "product_id", "total_sales"))


def revenue_moving_average(daily: DataFrame, window: int = 7) -> DataFrame:
    """Mean revenue of each date and the ``window - 1`` next later sales dates.

    Null until the frame is full.  The input has one row per calendar date,
    so this unpartitioned window sees a bounded number of rows.
    """
    w = Window.orderBy(F.desc("order_date")).rowsBetween(-(window - 1), 0)
    return (daily.select("order_date", "revenue",
                         F.when(F.count(F.lit(1)).over(w) == window,
                                F.avg(F.col("revenue").cast("double")).over(w)).alias("ma7"))
            .orderBy(F.desc("order_date")))


def abc_segmentation(fact: DataFrame, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """ABC classes of products by cumulative share of revenue.

    The running total is computed over range buckets of revenue (see
    :func:`mercato.functions.ranking.running_total_desc`), never in one task.
    """
    per_product = (fact.groupBy("product_id")
                   .agg(money(F.sum("total_amount")).alias("revenue"),
                        F.count(F.lit(1)).alias("orders")))
    total = per_product.agg(F.sum("revenue").alias("_total"), F.lit(1).alias("_k"))
    cum = running_total_desc(per_product, "revenue", "_cum")
    share = ratio(F.col("_cum"), F.col("_total"))
    return (cum.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .withColumn("_share", share)
            .select("product_id", "revenue", "orders",
                    (F.lit(100.0) * F.col("_share")).alias("cumulative_percentage"),
                    F.when(F.col("_share") <= a, "A").when(F.col("_share") <= b, "B")
                    .otherwise("C").alias("segment"))
            .orderBy(F.desc("revenue"), "product_id"))


def daily_anomalies(fact: DataFrame, k: float = 2.0) -> DataFrame:
    """Flag days whose mean amount is more than ``k`` deviations from the mean of daily means.

    The statistics are one row, joined to every day by broadcast.
    """
    days = (fact.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("total_amount").cast("double")).alias("avg_amount")))
    stats = days.agg(F.avg("avg_amount").alias("_m"), F.stddev_samp("avg_amount").alias("_s"),
                     F.lit(1).alias("_k"))
    flagged = F.when(F.abs(F.col("avg_amount") - F.col("_m")) > F.lit(k) * F.col("_s"), "ANOMALY") \
        .otherwise("NORMAL")
    return (days.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
            .select("order_date", "orders", "avg_amount", flagged.alias("status"))
            .orderBy(F.desc("order_date")))



def seller_performance(items: DataFrame, orders: DataFrame, sellers: DataFrame,
                       reviews: DataFrame) -> DataFrame:
    """Per known seller: lines, distinct orders, price and freight revenue, review score, on-time share.

    Review scores and delivery outcomes belong to orders, so they are counted
    once per (seller, order), never once per line.  Every step is a two-stage
    aggregation, so a seller with a large share of all lines is combined
    map-side before its single reducer.
    """
    lines = (items.select("order_id", "seller_id", "price", "freight_value")
             .join(sellers.select("seller_id", "seller_state"), "seller_id"))
    per_order = (lines.groupBy("seller_id", "seller_state", "order_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_p"),
                      F.sum("freight_value").alias("_f")))
    order_facts = orders.select(
        "order_id",
        F.when(F.col("order_delivered_customer_date").isNotNull(),
               F.coalesce(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"),
                          F.lit(False))).alias("_on_time"))
    order_scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("_ss"),
                                                    F.count(F.lit(1)).alias("_sn"))
    joined = per_order.join(order_facts, "order_id", "left").join(order_scores, "order_id", "left")
    return (joined.groupBy("seller_id", "seller_state")
            .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("orders"),
                 money(F.sum("_p")).alias("revenue"), money(F.sum("_f")).alias("freight"),
                 F.sum("_ss").alias("_ss"), F.sum("_sn").alias("_sn"),
                 F.count_if(F.col("_on_time")).alias("_ot"), F.count("_on_time").alias("_delivered"))
            .select("seller_id", "seller_state", "lines", "orders", "revenue", "freight",
                    ratio(F.col("_ss"), F.col("_sn")).alias("avg_review_score"),
                    ratio(F.col("_ot"), F.col("_delivered")).alias("on_time_share"))
            .orderBy(F.desc("revenue"), "seller_id"))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Per payment type and installment count: payments, distinct orders, value, mean value."""
    per_order = (payments.groupBy("payment_type", "payment_installments", "order_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("payment_value").alias("_v")))
    return (per_order.groupBy("payment_type", "payment_installments")
            .agg(F.sum("_n").alias("payments"), F.count(F.lit(1)).alias("orders"),
                 F.sum("_v").alias("_v"))
            .select("payment_type", "payment_installments", "payments", "orders",
                    money("_v").alias("total_value"),
                    ratio(F.col("_v"), F.col("payments")).alias("avg_value"))
            .orderBy(F.desc("total_value"), "payment_type", "payment_installments"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What was paid for each order against what it cost, orders known from one side included.

    The three tables are stacked and summed per order, so lines never multiply payments or the
    reverse, and a task sends one row per order instead of all its lines.
    """
    cost, paid, status = money("order_total"), money("paid_total"), F.col("order_status")
    nothing, unknown = F.lit(0).cast(MONEY), F.lit(None).cast(T.StringType())
    sides = (orders.select("order_id", status, nothing.alias("order_total"), nothing.alias("paid_total"))
             .unionByName(items.select("order_id", unknown.alias("order_status"), money(
                 F.col("price") + F.col("freight_value")).alias("order_total"), nothing.alias("paid_total")))
             .unionByName(payments.select("order_id", unknown.alias("order_status"), nothing.alias("order_total"),
                                          money("payment_value").alias("paid_total"))))
    difference = F.col("difference")
    return (sides.groupBy("order_id")
            .agg(F.max(status).alias("order_status"), F.sum("order_total").alias("order_total"),
                 F.sum("paid_total").alias("paid_total"))
            .select("order_id", "order_status", cost.alias("order_total"), paid.alias("paid_total"),
                    money(F.col("paid_total") - F.col("order_total")).alias("difference"))
            .withColumn("result", F.when(difference == 0, "matched")
                        .when((F.col("paid_total") == 0) & (F.col("order_total") > 0), "unpaid")
                        .when(difference < 0, "underpaid").otherwise("overpaid")))


def category_monthly_trend(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and price revenue per category and purchase month, with growth over the calendar month before.

    Growth is null when the category sold nothing in that month.  The window sees one row per month.
    """
    lines = (items.select("order_id", "product_id", "price")
             .join(products.select("product_id", "product_category_name")
                   .where("product_category_name is not null"), "product_id")
             .join(orders.select("order_id", F.trunc("order_purchase_timestamp", "month").alias("_month")), "order_id"))
    monthly = lines.groupBy("product_category_name", "_month").agg(
        F.count("*").alias("lines"), money(F.sum("price")).alias("revenue"))
    before = Window.partitionBy("product_category_name").orderBy("_month")
    last = F.when(F.lag("_month").over(before) == F.add_months("_month", -1), F.lag("revenue").over(before))
    return (monthly.withColumn("revenue_growth", ratio(F.col("revenue"), last) - 1)
            .select("product_category_name", F.date_format("_month", "yyyy-MM").alias("order_month"), "lines",
                    "revenue", "revenue_growth")
            .orderBy("product_category_name", "order_month"))
