"""Customer analytics jobs: RFM and segments, churn, proximity, acquisition, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import customers as cu
from mercato.operators import model, shipping
from mercato.plans.inputs import Tables
from mercato.plans.model_jobs import CUSTOMER_LOCATIONS_SQL
from mercato.plans.sales_jobs import AS_OF
from mercato.plans.sql_common import with_blocks

# The fixed point of the proximity report (longitude, latitude) and its radius.
NEAR_POINT = (-46.6333, -23.5505)
NEAR_RADIUS_M = 50_000


def rfm_segments(t: Tables) -> DataFrame:
    return cu.customer_segments(cu.customer_rfm(t.sales_lines, AS_OF))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segments(Tables(spark, data_dir))


_RFM_SQL = """,
rfm AS (SELECT customer_id, customer_state, max(order_purchase_timestamp) AS last_purchase_date,
               count(*) AS frequency, CAST(sum(amount) AS DECIMAL(18,2)) AS monetary_value,
               CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), DATE '2024-01-01')
                    AS INTEGER) AS recency_days
        FROM sales_lines GROUP BY 1, 2),
seg AS (SELECT *, CASE WHEN frequency >= 3 AND monetary_value >= 300 THEN 'VIP'
                       WHEN frequency >= 2 AND monetary_value >= 150 THEN 'Regular'
                       WHEN frequency = 1 THEN 'One-time' ELSE 'Low-value' END AS customer_segment
        FROM rfm)
"""

CUSTOMER_RFM_SEGMENTS_SQL = with_blocks("sales_lines") + _RFM_SQL + "SELECT * FROM seg"


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.segment_distribution(rfm_segments(Tables(spark, data_dir)))


SEGMENT_DISTRIBUTION_SQL = with_blocks("sales_lines") + _RFM_SQL + """
SELECT customer_segment, count(*) AS count, avg(monetary_value) AS avg_spend
FROM seg GROUP BY 1 ORDER BY count DESC, 1"""


def churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.churn_status(cu.customer_rfm(Tables(spark, data_dir).sales_lines, AS_OF), AS_OF)


CHURN_STATUS_SQL = with_blocks("sales_lines") + _RFM_SQL + """
SELECT customer_id, customer_state, last_purchase_date, recency_days AS days_since_last_purchase,
       CASE WHEN recency_days > 180 THEN 'Churned' WHEN recency_days > 90 THEN 'At Risk'
            WHEN recency_days > 30 THEN 'Active' ELSE 'Very Active' END AS status
FROM rfm ORDER BY days_since_last_purchase DESC, customer_id"""


def customers_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    locations = model.customer_locations(t.customers, t.raw("zip_geo"))
    return cu.customers_near(locations, NEAR_POINT[0], NEAR_POINT[1], NEAR_RADIUS_M, 10)


CUSTOMERS_NEAR_POINT_SQL = CUSTOMER_LOCATIONS_SQL.replace(
    "SELECT c.customer_id, c.customer_zip_code_prefix, p.lon, p.lat",
    ", loc AS (SELECT c.customer_id, c.customer_zip_code_prefix, p.lon, p.lat") + """
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL),
dist AS (SELECT customer_id, lon, lat,
                2 * 6378100.0 * asin(least(1.0, sqrt(
                  pow(sin((radians(lat) - radians(-23.5505)) / 2), 2) +
                  cos(radians(-23.5505)) * cos(radians(lat)) *
                  pow(sin((radians(lon) - radians(-46.6333)) / 2), 2)))) AS distance_m
         FROM loc)
SELECT * FROM dist WHERE distance_m <= 50000 ORDER BY distance_m, customer_id LIMIT 10"""
CUSTOMERS_NEAR_POINT_SQL = CUSTOMERS_NEAR_POINT_SQL.replace(
    "FROM clean_customers c LEFT JOIN points p ON p.zip = c.customer_zip_code_prefix\n  WHERE",
    "FROM clean_customers c LEFT JOIN points p ON p.zip = c.customer_zip_code_prefix WHERE")


def monthly_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.acquisition(Tables(spark, data_dir).customers)


MONTHLY_ACQUISITION_SQL = with_blocks("clean_customers") + """
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS new_customers
FROM clean_customers GROUP BY 1"""


def activation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cu.activation(model.customer_lifecycle(t.customers, t.orders))


ACTIVATION_STATS_SQL = with_blocks("clean_customers", "clean_orders") + """,
life AS (SELECT c.customer_id, c.signup_date,
                CAST(min(o.order_purchase_timestamp) AS DATE) AS first_order_date
         FROM clean_customers c JOIN clean_orders o ON o.customer_id = c.customer_id
         GROUP BY 1, 2)
SELECT count(DISTINCT customer_id) AS customers_with_first_order,
       avg(date_diff('day', signup_date, first_order_date)) AS avg_days_to_first_order FROM life"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.retention(model.cohort_activity(Tables(spark, data_dir).orders))


def _cohort_retention_sql() -> str:
    from mercato.plans.model_jobs import COHORT_ACTIVITY_SQL
    body = COHORT_ACTIVITY_SQL.replace("SELECT a.customer_id, c.cohort_month",
                                       ", ca AS (SELECT a.customer_id, c.cohort_month")
    return body + """)
SELECT cohort_month, month_number, count(DISTINCT customer_id) AS active_customers,
       100.0 * count(DISTINCT customer_id) / max(first_month_size) AS retention_rate
FROM ca GROUP BY 1, 2"""


COHORT_RETENTION_SQL = _cohort_retention_sql()


def referral_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cu.referral_count(t.raw("referrals"), t.customers)


REFERRAL_COUNT_SQL = with_blocks("clean_customers") + """
SELECT count(*) AS total_referrals FROM (SELECT DISTINCT referrer_id, referred_id FROM referrals)
WHERE referrer_id IN (SELECT customer_id FROM clean_customers)
  AND referred_id IN (SELECT customer_id FROM clean_customers)"""


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where shipping is far, dear or slow."""
    t = Tables(spark, data_dir)
    return shipping.shipping_lanes(t.items, t.orders, t.customers, t.sellers, model.zip_points(t.raw("zip_geo")))


SHIPPING_LANES_SQL = CUSTOMER_LOCATIONS_SQL.partition("SELECT c.customer_id, c.customer_zip")[0].replace(
    "WITH ", with_blocks("clean_orders", "clean_order_items", "clean_sellers").rstrip() + ",\n", 1) + """,
placed AS (SELECT s.seller_state, c.customer_state, i.freight_value, o.order_delivered_customer_date AS d,
                  o.order_purchase_timestamp AS t, o.order_estimated_delivery_date AS e,
                  CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN 2 * 6378100.0 * asin(least(1.0, sqrt(
                    pow(sin(radians(b.lat - a.lat) / 2), 2) +
                    cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) END AS m
           FROM clean_order_items i JOIN clean_orders o USING (order_id) JOIN clean_customers c USING (customer_id)
           JOIN clean_sellers s ON s.seller_id = i.seller_id
           LEFT JOIN points a ON a.zip = s.seller_zip_code_prefix LEFT JOIN points b ON b.zip = c.customer_zip_code_prefix)
SELECT seller_state, customer_state, count(*) AS lines, avg(m) AS avg_distance_m,
       CAST(sum(freight_value) AS DOUBLE) / count(*) AS avg_freight,
       avg(date_diff('day', CAST(t AS DATE), CAST(d AS DATE))) AS avg_delivery_days,
       100.0 * count(*) FILTER (WHERE d <= e) / nullif(count(d), 0) AS on_time_rate
FROM placed GROUP BY 1, 2"""
