"""Composed jobs: the batch marts, the full commerce graph and the nightly end-to-end run."""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import commerce, quality
from mercato.operators import customers as cu
from mercato.operators import sales
from mercato.operators.model import UNKNOWN
from mercato.plans import document_jobs, graph_jobs, model_jobs, recommender_jobs
from mercato.plans.cleaning_jobs import run_daily_cleaning
from mercato.plans.inputs import Tables
from mercato.plans.sales_jobs import AS_OF
from mercato.plans.sql_common import with_blocks
from mercato.session import job_dir
from mercato.sources.schemas import ORDER_SYSTEM_TABLES
from mercato.sources.tables import path_exists, read_table, register_sources, stored_bytes, write_parquet
from mercato.sources.versions import current_version

log = logging.getLogger(__name__)


def build_marts(t: Tables) -> dict[str, DataFrame]:
    """The four batch marts plus the segment distribution."""
    segments = cu.customer_segments(cu.customer_rfm(t.sales_lines, AS_OF))
    return {
        "sales_by_state": sales.sales_by_state(t.sales_lines),
        "sales_by_month": sales.sales_by_month(t.sales_lines),
        "product_by_category": sales.product_by_category(
            t.items, t.catalog, t.reviews),
        "customer_segments": segments,
        "segment_distribution": cu.segment_distribution(segments),
    }


def run_batch_marts(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Write each mart as Parquet (monthly sales partitioned by month); count what reads back.

    Three of the marts read the sales lines, which are therefore kept until all are written.
    """
    parts = []
    t.sales_lines.persist()
    for name, mart in build_marts(t).items():
        path = f"{out_dir}/{name}"
        write_parquet(mart, path, partition_by=["order_month"] if name == "sales_by_month" else None)
        if name == "segment_distribution":
            continue
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("mart"), "rows"))
    t.sales_lines.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_batch_marts(spark, Tables(spark, data_dir), job_dir(spark, data_dir, "marts"))


def _batch_marts_sql() -> str:
    from mercato.plans.customer_jobs import CUSTOMER_RFM_SEGMENTS_SQL
    from mercato.plans.sales_jobs import (
        PRODUCT_BY_CATEGORY_SQL, SALES_BY_MONTH_SQL, SALES_BY_STATE_SQL,
    )
    parts = [("sales_by_state", SALES_BY_STATE_SQL), ("sales_by_month", SALES_BY_MONTH_SQL),
             ("product_by_category", PRODUCT_BY_CATEGORY_SQL),
             ("customer_segments", CUSTOMER_RFM_SEGMENTS_SQL)]
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS mart, (SELECT count(*) FROM ({q})) AS rows"
                                for n, q in parts)


BATCH_MARTS_SQL = _batch_marts_sql()


def _commerce_vertices(t: Tables) -> DataFrame:
    return commerce.commerce_vertices(t.customers, t.products, t.sellers, t.orders, t.items, t.reviews,
                                      t.orders_by_date, AS_OF)


def _commerce_edges(t: Tables) -> DataFrame:
    return commerce.commerce_edges(t.customers, t.products, t.sellers, t.orders, t.items, t.reviews)


def commerce_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vertices of the commerce graph in a folder per label, replacing earlier ones."""
    path = job_dir(spark, data_dir, "commerce_graph/vertices")
    write_parquet(_commerce_vertices(Tables(spark, data_dir)), path, partition_by=["label"])
    return spark.read.schema(commerce.VERTICES).parquet(path).select(*commerce.column_names(commerce.VERTICES))


COMMERCE_GRAPH_VERTICES_SQL = with_blocks(
    "clean_customers", "clean_products", "clean_sellers", "clean_reviews", "orders_by_date") + """,
history AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS v, max(order_date) AS last
            FROM orders_by_date GROUP BY 1),
named AS (SELECT *, CASE WHEN product_category_name = 'sem_categoria' THEN 'unknown' ELSE product_category_name END AS c
          FROM clean_products),
prices AS (SELECT product_id, CAST(sum(price) AS DOUBLE) / count(*) AS p FROM clean_order_items GROUP BY 1),
sold AS (SELECT seller_id, count(*) AS n FROM clean_order_items GROUP BY 1),
rated AS (SELECT seller_id, avg(review_score) AS r
          FROM (SELECT DISTINCT seller_id, order_id FROM clean_order_items) JOIN clean_reviews USING (order_id) GROUP BY 1),
cities AS (SELECT customer_city AS city, customer_state AS state FROM clean_customers WHERE customer_city IS NOT NULL
           UNION SELECT seller_city, seller_state FROM clean_sellers WHERE seller_city IS NOT NULL)
SELECT 'Customer' AS label, customer_id AS id, customer_unique_id AS unique_id, customer_city AS city,
       customer_state AS state, customer_zip_code_prefix AS zip_code,
       CASE WHEN date_diff('day', last, DATE '2024-01-01') <= 90 AND n >= 5 THEN 'Champions'
            WHEN date_diff('day', last, DATE '2024-01-01') <= 180 AND n >= 3 THEN 'Loyal' ELSE 'At Risk' END AS segment,
       CAST(coalesce(v, 0) AS DECIMAL(18,2)) AS lifetime_value, coalesce(n, 0) AS total_orders, NULL AS category,
       NULL AS name_length, NULL AS description_length, NULL AS weight_g, NULL AS price_avg, NULL AS rating_avg,
       NULL AS total_sales, NULL AS purchase_date, NULL AS status, NULL AS total_amount, NULL AS payment_type,
       NULL AS delivery_date, NULL AS product_count
FROM clean_customers LEFT JOIN history USING (customer_id)
UNION ALL BY NAME
SELECT 'Product' AS label, product_id AS id, c AS category, product_name_lenght AS name_length,
       product_description_lenght AS description_length, product_weight_g AS weight_g, p AS price_avg
FROM named LEFT JOIN prices USING (product_id)
UNION ALL BY NAME
SELECT 'Seller' AS label, seller_id AS id, seller_city AS city, seller_state AS state, coalesce(n, 0) AS total_sales,
       r AS rating_avg
FROM clean_sellers LEFT JOIN sold USING (seller_id) LEFT JOIN rated USING (seller_id)
UNION ALL BY NAME
SELECT 'Order' AS label, order_id AS id, order_date AS purchase_date, order_status AS status, total_amount,
       payment_type, CAST(delivered_at AS DATE) AS delivery_date FROM orders_by_date
UNION ALL BY NAME
SELECT 'Category' AS label, c AS id, count(*) AS product_count FROM named GROUP BY c
UNION ALL BY NAME
SELECT 'City' AS label, city || '|' || state AS id, city, state FROM cities"""


def commerce_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edges of the commerce graph in a folder per relationship type, replacing earlier ones."""
    path = job_dir(spark, data_dir, "commerce_graph/edges")
    write_parquet(_commerce_edges(Tables(spark, data_dir)), path, partition_by=["type"])
    return spark.read.schema(commerce.EDGES).parquet(path).select(*commerce.column_names(commerce.EDGES))


COMMERCE_GRAPH_EDGES_SQL = with_blocks(
    "clean_customers", "clean_products", "clean_sellers", "clean_orders", "clean_order_items", "clean_reviews") + """,
latest AS (SELECT o.customer_id, i.product_id, r.review_score, r.review_creation_date,
                  row_number() OVER (PARTITION BY o.customer_id, i.product_id
                                     ORDER BY r.review_creation_date DESC NULLS LAST, r.review_id DESC) AS rn
           FROM clean_reviews r JOIN clean_orders o USING (order_id)
           JOIN (SELECT DISTINCT order_id, product_id FROM clean_order_items) i USING (order_id))
SELECT 'PLACED' AS type, 'Customer' AS src_label, customer_id AS src, order_id AS dst,
       CAST(order_purchase_timestamp AS DATE) AS order_date, order_status, NULL AS quantity, NULL AS price,
       NULL AS freight_value, NULL AS first_sale_date, NULL AS total_quantity_sold, NULL AS review_score,
       NULL AS review_date
FROM clean_orders SEMI JOIN clean_customers USING (customer_id)
UNION ALL BY NAME
SELECT 'CONTAINS' AS type, 'Order' AS src_label, order_id AS src, product_id AS dst, count(*) AS quantity,
       CAST(sum(price) AS DECIMAL(18,2)) AS price, CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight_value
FROM clean_order_items SEMI JOIN clean_orders USING (order_id) SEMI JOIN clean_products USING (product_id)
GROUP BY order_id, product_id
UNION ALL BY NAME
SELECT 'SELLS' AS type, 'Seller' AS src_label, i.seller_id AS src, i.product_id AS dst,
       count(*) AS total_quantity_sold, CAST(min(o.order_purchase_timestamp) AS DATE) AS first_sale_date
FROM clean_order_items i LEFT JOIN clean_orders o ON o.order_id = i.order_id
WHERE i.seller_id IN (SELECT seller_id FROM clean_sellers) AND i.product_id IN (SELECT product_id FROM clean_products)
GROUP BY i.seller_id, i.product_id
UNION ALL BY NAME
SELECT 'BELONGS_TO' AS type, 'Product' AS src_label, product_id AS src,
       CASE WHEN product_category_name = 'sem_categoria' THEN 'unknown' ELSE product_category_name END AS dst
FROM clean_products
UNION ALL BY NAME
SELECT 'REVIEWED' AS type, 'Customer' AS src_label, customer_id AS src, product_id AS dst, review_score,
       CAST(review_creation_date AS DATE) AS review_date
FROM latest SEMI JOIN clean_customers USING (customer_id) SEMI JOIN clean_products USING (product_id) WHERE rn = 1
UNION ALL BY NAME
SELECT 'LOCATED_IN' AS type, 'Customer' AS src_label, customer_id AS src, customer_city || '|' || customer_state AS dst
FROM clean_customers WHERE customer_city IS NOT NULL
UNION ALL BY NAME
SELECT 'LOCATED_IN' AS type, 'Seller' AS src_label, seller_id AS src, seller_city || '|' || seller_state AS dst
FROM clean_sellers WHERE seller_city IS NOT NULL"""


def commerce_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables of the commerce graph; returns how many vertices and edges of each kind they hold."""
    vertices, edges = commerce_graph_vertices(spark, data_dir), commerce_graph_edges(spark, data_dir)
    return (vertices.groupBy(F.lit("vertex").alias("kind"), F.col("label").alias("name")).count()
            .unionByName(edges.groupBy(F.lit("edge").alias("kind"), F.col("type").alias("name")).count()))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on which the sales fact, the documents and the purchase graph agree or differ.

    Each store is read in the form that its load wrote, and loaded first if it never was.  The keys of
    all stores meet in one grouping, so a key's repeats are merged before they are shuffled.
    """
    fact, documents, graph = (job_dir(spark, data_dir, name) for name in ("sales_fact", "documents", "graph"))
    if not path_exists(spark, f"{fact}/_SUCCESS"):
        model_jobs.sales_fact_load(spark, data_dir)
    if not all(path_exists(spark, f"{documents}/{name}/_SUCCESS") for name in document_jobs.COLLECTIONS):
        document_jobs.document_load(spark, data_dir)
    if not all(current_version(spark, f"{graph}/{name}") for name in graph_jobs.GRAPH_TABLES):
        graph_jobs.graph_load(spark, data_dir)
    sources = {"store_fact": ("parquet", fact, {})}
    sources |= {f"store_document_{name}": ("json", f"{documents}/{name}", {}) for name in document_jobs.COLLECTIONS}
    sources |= {f"store_graph_{name}": ("parquet", current_version(spark, f"{graph}/{name}"), {})
                for name in graph_jobs.GRAPH_TABLES}
    register_sources(spark, sources, {f"store_document_{name}": "_id string, order_id string"
                                      for name in document_jobs.COLLECTIONS})
    return spark.sql(f"""
WITH stored AS (
  SELECT stack(3, 'customer', customer_id, 'product', product_id, 'order', order_id) AS (entity, id), 1 AS store
  FROM store_fact
  UNION ALL SELECT 'customer', _id, 2 FROM store_document_customers
  UNION ALL SELECT 'product', _id, 2 FROM store_document_products
  UNION ALL SELECT 'order', order_id, 2 FROM store_document_reviews
  UNION ALL SELECT 'customer', customer_id, 4 FROM store_graph_customers
  UNION ALL SELECT 'product', product_id, 4 FROM store_graph_products
  UNION ALL SELECT 'order', order_id, 4 FROM store_graph_purchased),
held AS (SELECT entity, bit_or(store) AS stores FROM stored
         WHERE id IS NOT NULL AND NOT (store = 1 AND id = '{UNKNOWN}') GROUP BY entity, id),
pairs AS (SELECT * FROM VALUES ('fact', 1, 'documents', 2), ('fact', 1, 'graph', 4), ('documents', 2, 'graph', 4)
          AS p(left_store, l, right_store, r)),
counts AS (SELECT entity, stores, count(*) AS n FROM held GROUP BY entity, stores)
SELECT e.entity, left_store, right_store,
       coalesce(sum(n) FILTER (WHERE stores & l > 0 AND stores & r > 0), 0) AS common,
       coalesce(sum(n) FILTER (WHERE stores & l > 0 AND stores & r = 0), 0) AS left_only,
       coalesce(sum(n) FILTER (WHERE stores & l = 0 AND stores & r > 0), 0) AS right_only
FROM (VALUES ('customer'), ('product'), ('order') AS e(entity)) e CROSS JOIN pairs
LEFT JOIN counts ON counts.entity = e.entity
GROUP BY e.entity, left_store, right_store""")


STORE_RECONCILIATION_SQL = with_blocks("sales_fact", "clean_customers", "clean_products", "clean_reviews", "graph") + """,
stored AS (
  SELECT 'customer' AS entity, 'fact' AS store, customer_id AS id FROM sales_fact
  UNION SELECT 'product', 'fact', product_id FROM sales_fact WHERE product_id <> 'unknown'
  UNION SELECT 'order', 'fact', order_id FROM sales_fact
  UNION SELECT 'customer', 'documents', customer_id FROM clean_customers
  UNION SELECT 'product', 'documents', product_id FROM clean_products
  UNION SELECT 'order', 'documents', order_id FROM clean_reviews
  UNION SELECT 'customer', 'graph', customer_id FROM graph_customers
  UNION SELECT 'product', 'graph', product_id FROM graph_products
  UNION SELECT 'order', 'graph', order_id FROM graph_edges),
pairs AS (SELECT * FROM (VALUES ('fact', 'documents'), ('fact', 'graph'), ('documents', 'graph')) p(l, r)),
sides AS (SELECT p.l, p.r, s.entity, s.id, bool_or(s.store = p.l) AS a, bool_or(s.store = p.r) AS b
          FROM pairs p JOIN stored s ON s.store IN (p.l, p.r) GROUP BY ALL)
SELECT entity, l AS left_store, r AS right_store, count(*) FILTER (WHERE a AND b) AS common,
       count(*) FILTER (WHERE a AND NOT b) AS left_only, count(*) FILTER (WHERE b AND NOT a) AS right_only
FROM sides GROUP BY 1, 2, 3"""


def nightly_outputs(spark: SparkSession, out_dir: str) -> dict[str, tuple[str | None, str]]:
    """Where each output of the nightly run lies, and its format; None for a table without a version."""
    marts = ("sales_by_state", "sales_by_month", "product_by_category", "customer_segments")
    outputs = {m: (f"{out_dir}/marts/{m}", "parquet") for m in marts}
    outputs["recommendations"] = f"{out_dir}/recommender/recommendations", "parquet"
    outputs |= {t: (f"{out_dir}/cleaned/{t}", "parquet") for t in ORDER_SYSTEM_TABLES}
    outputs["sales_fact"] = f"{out_dir}/sales_fact", "parquet"
    outputs |= {c: (f"{out_dir}/documents/{c}", "json") for c in document_jobs.COLLECTIONS}
    return outputs | {f"graph_{g}": (current_version(spark, f"{out_dir}/graph/{g}"), "parquet")
                      for g in graph_jobs.GRAPH_TABLES}


def verify_outputs(spark: SparkSession, outputs: dict[str, tuple[str | None, str]]) -> DataFrame:
    """Found or missing, rows and bytes of every output; one that can't be read counts as missing."""
    rows = []
    for name, (path, fmt) in outputs.items():
        facts = False, 0, 0
        if path and path_exists(spark, path):
            try:
                facts = True, spark.read.format(fmt).load(path).count(), stored_bytes(spark, path)
            except (AnalysisException, Py4JJavaError, SparkRuntimeException) as error:
                log.warning("output %s at %s can't be read: %s", name, path, error)
        rows.append((name, *facts))
    return spark.createDataFrame(rows, "output string, found boolean, rows bigint, bytes bigint")


def output_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look at the outputs of the last nightly run over this input; without one, run it first."""
    out_dir = job_dir(spark, data_dir, "nightly")
    if not path_exists(spark, f"{out_dir}/run_summary/_SUCCESS"):
        run_nightly(spark, data_dir, out_dir)
    return verify_outputs(spark, nightly_outputs(spark, out_dir))


def _stage(name: str, fn: Callable[[], object], attempts: int = 2):
    """Run a stage, retrying once; a second failure fails the run."""
    for attempt in range(1, attempts + 1):
        try:
            return fn()
        except Exception:
            if attempt == attempts:
                log.exception("stage %s failed after %d attempts", name, attempts)
                raise
            log.warning("stage %s failed, retrying", name)
    return None


def run_nightly(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Profile, clean, load fact, documents and graph, build marts and recommendations, verify.

    Every stage after cleaning reads the cleaned tables that cleaning wrote.
    All writes replace their outputs (the graph merges idempotently), so
    rerunning a day gives the same outputs.  A run summary with the real
    figures is written next to the outputs.
    """
    cleaned = f"{out_dir}/cleaned"

    def profile():
        tables = {n: read_table(spark, data_dir, n) for n in ORDER_SYSTEM_TABLES}
        return quality.profile_tables(tables).collect()

    _stage("profile", profile)
    _stage("clean", lambda: run_daily_cleaning(spark, data_dir, cleaned).collect())
    t = Tables(spark, data_dir, cleaned_dir=cleaned)
    _stage("sales_fact", lambda: model_jobs.write_sales_fact(t.sales_fact, f"{out_dir}/sales_fact"))
    _stage("documents", lambda: document_jobs.write_collections(
        spark, document_jobs.build_collections(t), f"{out_dir}/documents").collect())
    _stage("graph", lambda: graph_jobs.load_graph(spark, t, f"{out_dir}/graph"))
    _stage("marts", lambda: run_batch_marts(spark, t, f"{out_dir}/marts").collect())
    _stage("recommender", lambda: recommender_jobs.run_recommender(spark, t, f"{out_dir}/recommender"))
    summary = _stage("verify", lambda: verify_outputs(spark, nightly_outputs(spark, out_dir)))
    write_parquet(summary, f"{out_dir}/run_summary", files=1)
    return spark.read.parquet(f"{out_dir}/run_summary")


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_nightly(spark, data_dir, job_dir(spark, data_dir, "nightly"))
