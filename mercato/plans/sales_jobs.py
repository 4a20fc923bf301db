"""Sales reports over the sales lines, the sales fact and the order query tables.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants restate each report in DuckDB SQL over the raw tables;
the tests compare the two.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import model, sales
from mercato.operators.cleaning import dedup_products
from mercato.plans.inputs import Tables, purchased_between
from mercato.plans.sql_common import with_blocks

# Reference date for recency figures and the report windows built on it.
AS_OF = date(2024, 1, 1)
RANGE_START, RANGE_END = date(2023, 1, 1), date(2023, 12, 31)
REPORT_MONTH = "2023-11"


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_state(Tables(spark, data_dir).sales_lines)


SALES_BY_STATE_SQL = with_blocks("sales_lines") + """
SELECT customer_state, count(*) AS total_orders, CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue,
       avg(amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM sales_lines GROUP BY customer_state ORDER BY total_revenue DESC, customer_state"""


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_month(Tables(spark, data_dir).sales_lines)


SALES_BY_MONTH_SQL = with_blocks("sales_lines") + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, count(*) AS total_orders,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM sales_lines GROUP BY 1 ORDER BY 1"""


def product_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    from mercato.operators.cleaning import dedup_products
    return sales.product_by_category(t.items, dedup_products(t.raw("catalog_products")), t.reviews)


PRODUCT_BY_CATEGORY_SQL = with_blocks("clean_order_items", "dedup_products", "clean_reviews") + """
SELECT p.product_category_name, count(*) AS total_sales,
       CAST(sum(i.price) AS DECIMAL(18,2)) AS total_revenue, avg(i.price) AS avg_price,
       avg(r.review_score) AS avg_rating
FROM clean_order_items i JOIN dedup_products p ON p.product_id = i.product_id
LEFT JOIN clean_reviews r ON r.order_id = i.order_id
WHERE p.product_category_name IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC, 1"""


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.global_kpis(Tables(spark, data_dir).sales_fact)


GLOBAL_KPIS_SQL = with_blocks("sales_fact") + """
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT product_id) AS total_products,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue, avg(total_amount) AS avg_order_value
FROM sales_fact"""


def price_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.price_kpis(Tables(spark, data_dir).sales_fact)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(Tables(spark, data_dir).sales_fact)


DAILY_SALES_SQL = with_blocks("sales_fact") + """
SELECT order_date, count(DISTINCT order_id) AS orders,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, avg(total_amount) AS avg_amount
FROM sales_fact GROUP BY 1 ORDER BY 1 DESC"""


def recent_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    recent = purchased_between(AS_OF - timedelta(days=30), date.max - timedelta(days=1))
    return sales.recent_daily_sales(Tables(spark, data_dir, pick_orders=recent).sales_fact, AS_OF, 30)


RECENT_DAILY_SALES_SQL = with_blocks("sales_fact") + """
SELECT order_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM sales_fact WHERE order_date >= DATE '2024-01-01' - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1 DESC"""


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_summary(sales.daily_sales(Tables(spark, data_dir).sales_fact))


SALES_SUMMARY_SQL = with_blocks("sales_fact") + """,
daily AS (SELECT order_date, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue,
                 avg(total_amount) AS avg_amount FROM sales_fact GROUP BY 1)
SELECT CAST(sum(orders) AS BIGINT) AS total_orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
       avg(avg_amount) AS avg_daily_amount FROM daily"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products(Tables(spark, data_dir).sales_fact, 20)


TOP_PRODUCTS_SQL = with_blocks("sales_fact") + """
SELECT product_id, product_category, count(*) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_revenue, avg(price) AS avg_price
FROM sales_fact GROUP BY 1, 2 ORDER BY total_revenue DESC, product_id, product_category LIMIT 20"""


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_categories_by_revenue(Tables(spark, data_dir).sales_fact, 10)


TOP_CATEGORIES_BY_REVENUE_SQL = with_blocks("sales_fact") + """
SELECT product_category AS category, count(*) AS sales,
       CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS revenue,
       CAST(round(CAST(avg(price) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS avg_price
FROM sales_fact WHERE product_category <> 'unknown'
GROUP BY 1 ORDER BY sum(price) DESC, 1 LIMIT 10"""


def monthly_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_item_revenue(Tables(spark, data_dir).sales_fact)


MONTHLY_ITEM_REVENUE_SQL = with_blocks("sales_fact") + """
SELECT CAST(year(order_purchase_timestamp) * 100 + month(order_purchase_timestamp) AS INTEGER) AS month,
       count(*) AS orders, CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS revenue
FROM sales_fact GROUP BY 1 ORDER BY 1"""


def state_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.state_ratings(Tables(spark, data_dir).sales_fact, 10)


STATE_RATINGS_SQL = with_blocks("sales_fact") + """
SELECT customer_state AS state, count(*) AS orders,
       CAST(round(CAST(avg(review_score) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS avg_score,
       CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS revenue
FROM sales_fact WHERE customer_state <> 'unknown'
GROUP BY 1 ORDER BY orders DESC, state LIMIT 10"""


def state_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.state_delivery_stats(Tables(spark, data_dir).sales_fact)


STATE_DELIVERY_STATS_SQL = with_blocks("sales_fact") + """
SELECT customer_state, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, avg(total_amount) AS avg_order,
       avg(delivery_time_days) AS avg_delivery_days
FROM sales_fact WHERE delivery_time_days IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, 1"""


def on_time_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.on_time_rate(Tables(spark, data_dir).sales_fact)


ON_TIME_DELIVERY_RATE_SQL = with_blocks("sales_fact") + """
SELECT customer_state, count(*) AS total_orders,
       count(*) FILTER (WHERE order_delivered_timestamp <= order_estimated_delivery_date) AS on_time_deliveries,
       100.0 * count(*) FILTER (WHERE order_delivered_timestamp <= order_estimated_delivery_date) / count(*)
         AS on_time_rate
FROM sales_fact WHERE order_delivered_timestamp IS NOT NULL
GROUP BY 1 ORDER BY on_time_rate DESC, 1"""


def monthly_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_purchase_summary(Tables(spark, data_dir).sales_fact)


MONTHLY_PURCHASE_SUMMARY_SQL = with_blocks("sales_fact") + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS cohort_month,
       count(DISTINCT customer_id) AS customers, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM sales_fact GROUP BY 1 ORDER BY 1"""


def monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_arpu(Tables(spark, data_dir).sales_fact)


MONTHLY_ARPU_SQL = with_blocks("sales_fact") + """
SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS month,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT customer_id) AS paying_customers,
       CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT customer_id) AS arpu
FROM sales_fact GROUP BY 1 ORDER BY 1"""


def revenue_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir, pick_orders=purchased_between(RANGE_START, RANGE_END))
    return sales.revenue_by_date(t.orders_by_date, RANGE_START, RANGE_END)


REVENUE_BY_DATE_RANGE_SQL = with_blocks("orders_by_date") + """
SELECT order_date, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM orders_by_date WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY 1 ORDER BY 1 DESC"""


def top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    by_customer = model.orders_by_customer(Tables(spark, data_dir).orders_by_date)
    return sales.top_customers_by_orders(by_customer, 100)


TOP_CUSTOMERS_BY_ORDERS_SQL = with_blocks("orders_by_date") + """
SELECT customer_id, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(18,2)) AS lifetime_value
FROM orders_by_date GROUP BY 1 ORDER BY order_count DESC, lifetime_value DESC, customer_id LIMIT 100"""


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_status(Tables(spark, data_dir).orders_by_date)


ORDERS_BY_STATUS_SQL = with_blocks("orders_by_date") + """
SELECT order_status, count(*) AS count FROM orders_by_date GROUP BY 1"""


def top_products_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    first = date.fromisoformat(f"{REPORT_MONTH}-01")
    last = (first + timedelta(days=31)).replace(day=1) - timedelta(days=1)
    t = Tables(spark, data_dir, pick_orders=purchased_between(first, last))
    return sales.top_products_in_month(model.product_sales(t.orders, t.items), REPORT_MONTH, 20)


TOP_PRODUCTS_IN_MONTH_SQL = with_blocks("clean_orders", "clean_order_items") + """
SELECT '2023-11' AS year_month, i.product_id, CAST(sum(i.price) AS DECIMAL(18,2)) AS total_sales
FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
WHERE strftime(o.order_purchase_timestamp, '%Y-%m') = '2023-11'
GROUP BY 2 ORDER BY total_sales DESC, product_id LIMIT 20"""


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_moving_average(sales.daily_sales(Tables(spark, data_dir).sales_fact))


REVENUE_MOVING_AVERAGE_SQL = with_blocks("sales_fact") + """,
daily AS (SELECT order_date, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue FROM sales_fact GROUP BY 1)
SELECT order_date, revenue,
       CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS ma7
FROM daily
WINDOW w AS (ORDER BY order_date DESC ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY order_date DESC"""


def abc_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.abc_segmentation(Tables(spark, data_dir).sales_fact)


ABC_PRODUCT_CLASSES_SQL = with_blocks("sales_fact") + """,
per_product AS (SELECT product_id, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
                FROM sales_fact GROUP BY 1),
cum AS (SELECT *, CAST(sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING
                                           AND CURRENT ROW) AS DOUBLE)
                  / CAST(sum(revenue) OVER () AS DOUBLE) AS share
        FROM per_product)
SELECT product_id, revenue, orders, 100.0 * share AS cumulative_percentage,
       CASE WHEN share <= 0.8 THEN 'A' WHEN share <= 0.95 THEN 'B' ELSE 'C' END AS segment
FROM cum ORDER BY revenue DESC, product_id"""


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_anomalies(Tables(spark, data_dir).sales_fact, 2.0)


DAILY_ANOMALIES_SQL = with_blocks("sales_fact") + """,
days AS (SELECT order_date, count(*) AS orders, avg(total_amount) AS avg_amount FROM sales_fact GROUP BY 1),
stats AS (SELECT avg(avg_amount) AS m, stddev_samp(avg_amount) AS s FROM days)
SELECT order_date, orders, avg_amount,
       CASE WHEN abs(avg_amount - m) > 2 * s THEN 'ANOMALY' ELSE 'NORMAL' END AS status
FROM days, stats ORDER BY order_date DESC"""


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller-side report: volume, revenue, review score and on-time share per seller."""
    t = Tables(spark, data_dir)
    return sales.seller_performance(t.items, t.orders, t.sellers, t.reviews)


SELLER_PERFORMANCE_SQL = with_blocks("clean_order_items", "clean_orders", "clean_sellers",
                                     "clean_reviews") + """,
per_order AS (
  SELECT i.seller_id, s.seller_state, i.order_id, count(*) AS n, sum(i.price) AS p,
         sum(i.freight_value) AS f
  FROM clean_order_items i JOIN clean_sellers s ON s.seller_id = i.seller_id
  GROUP BY 1, 2, 3),
scores AS (SELECT order_id, sum(review_score) AS ss, count(*) AS sn FROM clean_reviews GROUP BY 1)
SELECT po.seller_id, po.seller_state, CAST(sum(po.n) AS BIGINT) AS lines, count(*) AS orders,
       CAST(sum(po.p) AS DECIMAL(18,2)) AS revenue, CAST(sum(po.f) AS DECIMAL(18,2)) AS freight,
       CAST(sum(sc.ss) AS DOUBLE) / sum(sc.sn) AS avg_review_score,
       CAST(count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL
                             AND o.order_delivered_customer_date <= o.order_estimated_delivery_date) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL), 0) AS on_time_share
FROM per_order po LEFT JOIN clean_orders o ON o.order_id = po.order_id
LEFT JOIN scores sc ON sc.order_id = po.order_id
GROUP BY 1, 2 ORDER BY revenue DESC, seller_id"""


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, orders and value per payment type and installment count."""
    return sales.payment_mix(Tables(spark, data_dir).payments)


PAYMENT_MIX_SQL = with_blocks("clean_payments") + """
SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_value, avg(payment_value) AS avg_value
FROM clean_payments GROUP BY 1, 2 ORDER BY total_value DESC, 1, 2"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that are paid in full, unpaid, underpaid or overpaid."""
    t = Tables(spark, data_dir)
    return sales.payment_reconciliation(t.orders, t.items, t.payments)


PAYMENT_RECONCILIATION_SQL = with_blocks("clean_orders", "clean_order_items", "clean_payments") + """,
cost AS (SELECT order_id, sum(price + freight_value) AS s FROM clean_order_items GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS s FROM clean_payments GROUP BY 1),
ids AS (SELECT order_id FROM clean_orders UNION SELECT order_id FROM cost UNION SELECT order_id FROM paid),
totals AS (SELECT i.order_id, o.order_status, CAST(coalesce(c.s, 0) AS DECIMAL(18,2)) AS order_total,
                  CAST(coalesce(p.s, 0) AS DECIMAL(18,2)) AS paid_total
           FROM ids i LEFT JOIN clean_orders o USING (order_id) LEFT JOIN cost c USING (order_id)
           LEFT JOIN paid p USING (order_id))
SELECT *, CAST(paid_total - order_total AS DECIMAL(18,2)) AS difference,
       CASE WHEN paid_total = order_total THEN 'matched' WHEN paid_total = 0 AND order_total > 0 THEN 'unpaid'
            WHEN paid_total < order_total THEN 'underpaid' ELSE 'overpaid' END AS result
FROM totals"""


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each category's revenue grows from month to month."""
    t = Tables(spark, data_dir)
    return sales.category_monthly_trend(t.orders, t.items, dedup_products(t.raw("catalog_products")))


CATEGORY_MONTHLY_TREND_SQL = with_blocks("clean_orders", "clean_order_items", "dedup_products") + """,
monthly AS (SELECT p.product_category_name, date_trunc('month', o.order_purchase_timestamp) AS m, count(*) AS lines,
                   sum(i.price) AS revenue
            FROM clean_order_items i JOIN clean_orders o USING (order_id) JOIN dedup_products p USING (product_id)
            WHERE p.product_category_name IS NOT NULL GROUP BY 1, 2)
SELECT a.product_category_name, strftime(a.m, '%Y-%m') AS order_month, a.lines,
       CAST(a.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(a.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) - 1 AS revenue_growth
FROM monthly a LEFT JOIN monthly b ON b.product_category_name = a.product_category_name
                                  AND b.m = a.m - INTERVAL 1 MONTH
ORDER BY 1, 2"""
