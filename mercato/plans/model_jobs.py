"""Modelled tables: the sales fact load, order query tables, lifecycle and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import model
from mercato.operators.model import FACT_COLUMNS
from mercato.plans.inputs import Tables
from mercato.plans.sql_common import with_blocks
from mercato.session import job_dir

MONTH_COLUMN = "order_month"


def write_sales_fact(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by purchase month, sorted by time and order id within.

    Rows are range-partitioned on (purchase time, order id), so each task
    writes a contiguous slice of time and a big month is spread over many
    tasks.  Dynamic partition overwrite replaces exactly the months present
    in ``fact``: a rerun rewrites them instead of appending the rows again.
    """
    (fact.withColumn(MONTH_COLUMN, F.date_format("order_date", "yyyy-MM"))
     .repartitionByRange("order_purchase_timestamp", "order_id")
     .sortWithinPartitions("order_purchase_timestamp", "order_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH_COLUMN).parquet(path))


def read_sales_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    path = job_dir(spark, data_dir, "sales_fact")
    write_sales_fact(Tables(spark, data_dir).sales_fact, path)
    return read_sales_fact(spark, path)


SALES_FACT_LOAD_SQL = with_blocks("sales_fact") + "SELECT * FROM sales_fact"


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).orders_by_date


ORDERS_BY_DATE_SQL = with_blocks("orders_by_date") + "SELECT * FROM orders_by_date"


def orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders-by-customer table clustered by customer, newest order first."""
    path = job_dir(spark, data_dir, "orders_by_customer")
    table = model.orders_by_customer(Tables(spark, data_dir).orders_by_date)
    (table.repartition("customer_id")
     .sortWithinPartitions("customer_id", F.desc("purchase_timestamp"), "order_id")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


ORDERS_BY_CUSTOMER_SQL = with_blocks("orders_by_date") + """
SELECT customer_id, order_id, purchase_timestamp, order_status, total_amount FROM orders_by_date"""


def product_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return model.product_sales(t.orders, t.items)


PRODUCT_SALES_TABLE_SQL = with_blocks("clean_orders", "clean_order_items") + """
SELECT i.product_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, i.order_id,
       o.order_purchase_timestamp AS purchase_timestamp, count(*) AS quantity,
       CAST(sum(i.price) AS DECIMAL(18,2)) AS price, min(i.seller_id) AS seller_id
FROM clean_order_items i JOIN clean_orders o ON o.order_id = i.order_id
GROUP BY i.product_id, i.order_id, o.order_purchase_timestamp"""


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return model.customer_lifecycle(t.customers, t.orders)


CUSTOMER_LIFECYCLE_SQL = with_blocks("clean_customers", "clean_orders") + """
SELECT c.customer_id, c.signup_date, CAST(min(o.order_purchase_timestamp) AS DATE) AS first_order_date
FROM clean_customers c JOIN clean_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.signup_date"""


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.cohort_activity(Tables(spark, data_dir).orders)


COHORT_ACTIVITY_SQL = with_blocks("clean_orders") + """,
active AS (SELECT DISTINCT customer_id,
                  CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month
           FROM clean_orders),
cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS first_month_size FROM cohorts GROUP BY 1)
SELECT a.customer_id, c.cohort_month, a.order_month,
       CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS month_number,
       s.first_month_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)"""


def consistent_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return model.consistent_sample(t.orders, t.items, 100, 100, 100, 200)


CONSISTENT_ORDER_SAMPLE_SQL = with_blocks("clean_orders", "clean_order_items") + """,
first_orders AS (SELECT order_id, customer_id, order_purchase_timestamp FROM clean_orders
                 ORDER BY order_purchase_timestamp, order_id LIMIT 100),
lines AS (SELECT f.order_id, i.order_item_id, f.customer_id, i.product_id, i.price, i.freight_value,
                 row_number() OVER (ORDER BY f.order_purchase_timestamp, f.order_id, i.order_item_id,
                                             i.product_id) AS pos
          FROM first_orders f JOIN clean_order_items i ON i.order_id = f.order_id),
cust AS (SELECT customer_id FROM lines GROUP BY 1 ORDER BY min(pos) LIMIT 100),
prod AS (SELECT product_id FROM lines GROUP BY 1 ORDER BY min(pos) LIMIT 100)
SELECT order_id, order_item_id, customer_id, product_id, price, freight_value
FROM lines WHERE customer_id IN (SELECT * FROM cust) AND product_id IN (SELECT * FROM prod)
ORDER BY pos LIMIT 200"""


def customer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return model.customer_locations(t.customers, t.raw("zip_geo"))


_ZIP = "regexp_replace(geolocation_zip_code_prefix, '{ws}', '', 'g')"

CUSTOMER_LOCATIONS_SQL = with_blocks("clean_customers") + """,
points AS (SELECT CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zip,
                  avg(geolocation_lng) AS lon, avg(geolocation_lat) AS lat
           FROM (SELECT *, {zip} AS z FROM zip_geo) GROUP BY 1)
SELECT c.customer_id, c.customer_zip_code_prefix, p.lon, p.lat
FROM clean_customers c LEFT JOIN points p ON p.zip = c.customer_zip_code_prefix""".replace(
    "{zip}", _ZIP)


def _fill_ws(sql: str) -> str:
    from mercato.functions.columns import EDGE_WHITESPACE
    return sql.replace("{ws}", EDGE_WHITESPACE)


CUSTOMER_LOCATIONS_SQL = _fill_ws(CUSTOMER_LOCATIONS_SQL)
