"""Click-stream and refresh jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import sessions
from mercato.plans.inputs import Tables
from mercato.session import job_dir
from mercato.streaming import activity, carts
from mercato.streaming.daily_refresh import read_daily_sales, start_daily_sales_refresh


def activity_minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.minute_buckets(Tables(spark, data_dir).raw("customer_activity"))


ACTIVITY_MINUTE_BUCKETS_SQL = """
SELECT customer_id, date_trunc('minute', event_time) AS bucket_start, count(*) AS events,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT DISTINCT * FROM customer_activity WHERE customer_id IS NOT NULL)
GROUP BY 1, 2"""


def latest_events_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.latest_events(Tables(spark, data_dir).raw("customer_activity"), 10)


LATEST_EVENTS_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(rank AS INTEGER) AS rank, event_id, event_type, event_time, product_id, session_id
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, event_id DESC) AS rank
      FROM (SELECT DISTINCT * FROM customer_activity WHERE customer_id IS NOT NULL))
WHERE rank <= 10"""


def activity_minute_buckets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute buckets kept by a stream with a one-hour watermark; resumes from its checkpoint."""
    base = job_dir(spark, data_dir, "activity_buckets_stream")
    query = activity.start_minute_buckets(
        activity.table_stream(spark, data_dir, "customer_activity"),
        f"{base}/data", f"{base}/checkpoint")
    query.awaitTermination()
    return activity.read_minute_buckets(spark, f"{base}/data")


def activity_timeseries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the click-stream into a per-date time-series table, each event once."""
    base = job_dir(spark, data_dir, "activity_timeseries")
    query = activity.start_timeseries_load(
        activity.table_stream(spark, data_dir, "customer_activity"),
        f"{base}/data", f"{base}/checkpoint")
    query.awaitTermination()
    return activity.read_timeseries(spark, f"{base}/data")


ACTIVITY_TIMESERIES_LOAD_SQL = "SELECT DISTINCT * FROM customer_activity"


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the daily sales table up to date with all files that arrived since the last run."""
    base = job_dir(spark, data_dir, "daily_sales_refresh")
    query = start_daily_sales_refresh(
        spark, data_dir,
        build_fact=lambda pick: Tables(spark, data_dir, pick_orders=pick).sales_fact,
        clean_orders=lambda: Tables(spark, data_dir).orders,
        table_dir=f"{base}/daily_sales", checkpoint_dir=f"{base}/checkpoint")
    query.awaitTermination()
    return read_daily_sales(spark, f"{base}/daily_sales")


def _daily_sales_sql() -> str:
    from mercato.plans.sales_jobs import DAILY_SALES_SQL
    return DAILY_SALES_SQL


DAILY_SALES_REFRESH_SQL = _daily_sales_sql()
ACTIVITY_MINUTE_BUCKETS_STREAM_SQL = ACTIVITY_MINUTE_BUCKETS_SQL


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in carts, from the click-stream read as a stream; resumes from its checkpoint."""
    base = job_dir(spark, data_dir, "abandoned_carts")
    carts.start_cart_changes(activity.table_stream(spark, data_dir, "customer_activity"),
                             f"{base}/changes", f"{base}/checkpoint").awaitTermination()
    return carts.publish_carts(spark, f"{base}/changes", f"{base}/carts")


ABANDONED_CARTS_SQL = """
SELECT session_id, product_id, customer_id, event_time AS added_at
FROM (SELECT *, row_number() OVER (PARTITION BY session_id, product_id ORDER BY event_time DESC, event_id DESC) AS rn
      FROM customer_activity
      WHERE product_id IS NOT NULL AND event_type IN ('add_to_cart', 'remove_from_cart', 'purchase'))
WHERE rn = 1 AND event_type = 'add_to_cart'"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions of each day view, fill a cart, check out and buy, in that order."""
    return sessions.session_funnel(Tables(spark, data_dir).raw("customer_activity"))


SESSION_FUNNEL_SQL = """
WITH s0 AS (SELECT session_id, CAST(min(event_time) AS DATE) AS session_date,
                   min(event_time) FILTER (WHERE event_type = 'product_view') AS t FROM customer_activity GROUP BY 1),
s1 AS (SELECT session_id, min(a.event_time) AS t FROM customer_activity a JOIN s0 USING (session_id)
       WHERE event_type = 'add_to_cart' AND event_time >= t GROUP BY 1),
s2 AS (SELECT session_id, min(a.event_time) AS t FROM customer_activity a JOIN s1 USING (session_id)
       WHERE event_type = 'checkout' AND event_time >= t GROUP BY 1),
s3 AS (SELECT session_id, min(a.event_time) AS t FROM customer_activity a JOIN s2 USING (session_id)
       WHERE event_type = 'purchase' AND event_time >= t GROUP BY 1)
SELECT session_date, count(*) AS sessions, count(s0.t) AS viewed, count(s1.t) AS carted, count(s2.t) AS checked_out,
       count(s3.t) AS purchased
FROM s0 LEFT JOIN s1 USING (session_id) LEFT JOIN s2 USING (session_id) LEFT JOIN s3 USING (session_id) GROUP BY 1"""
