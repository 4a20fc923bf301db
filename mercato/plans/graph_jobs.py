"""Purchase graph jobs: load with merge, inspection, pair analytics and iterative algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import customers as cu
from mercato.operators import documents as doc
from mercato.operators import graph as gr
from mercato.operators.graph_algorithms import louvain, pagerank, shortest_paths
from mercato.operators.model import upsert
from mercato.plans.inputs import Tables
from mercato.plans.sales_jobs import AS_OF
from mercato.plans.sql_common import with_blocks
from mercato.session import job_dir, stored
from mercato.sources.versions import read_current, write_version

GRAPH_TABLES = ("customers", "products", "purchased")
EDGE_KEYS = ["customer_id", "product_id", "order_id"]


def purchase_graph(t: Tables) -> gr.PurchaseGraph:
    return gr.build_purchase_graph(t.orders, t.items, t.customers, t.products)


def merge_table(spark: SparkSession, path: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``updates`` into the table at ``path``: insert new keys, newest values win."""
    current = read_current(spark, path)
    write_version(updates if current is None else upsert(current, updates, keys), path)
    return read_current(spark, path)


def load_graph(spark: SparkSession, t: Tables, out_dir: str) -> gr.PurchaseGraph:
    """Write (merging) Customer and Product vertex tables and the PURCHASED edge table."""
    g = purchase_graph(t)
    customers = merge_table(spark, f"{out_dir}/customers", g.customers, ["customer_id"])
    products = merge_table(spark, f"{out_dir}/products", g.products, ["product_id"])
    edges = merge_table(spark, f"{out_dir}/purchased", g.edges, EDGE_KEYS)
    return gr.PurchaseGraph(customers, products, edges)


def graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_graph(spark, Tables(spark, data_dir), job_dir(spark, data_dir, "graph")).edges


GRAPH_LOAD_SQL = with_blocks("graph") + "SELECT customer_id, product_id, order_id, price, freight_value FROM graph_edges"


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.graph_stats(purchase_graph(Tables(spark, data_dir)))


GRAPH_STATS_SQL = with_blocks("graph") + """
SELECT 'Customer' AS name, 'vertex' AS kind, count(*) AS count FROM graph_customers
UNION ALL SELECT 'Product', 'vertex', count(*) FROM graph_products
UNION ALL SELECT 'PURCHASED', 'edge', count(*) FROM graph_edges"""


def purchase_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.purchase_triplets(purchase_graph(Tables(spark, data_dir)), 50)


PURCHASE_TRIPLETS_SQL = with_blocks("graph") + """
SELECT e.customer_id, c.city AS customer_city, c.state AS customer_state, e.order_id, e.price,
       e.freight_value, e.product_id, p.category
FROM graph_edges e JOIN graph_customers c USING (customer_id) JOIN graph_products p USING (product_id)
ORDER BY e.customer_id, e.product_id, e.order_id LIMIT 50"""


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.top_buyers(purchase_graph(Tables(spark, data_dir)), 20)


TOP_BUYERS_SQL = with_blocks("graph") + """
SELECT e.customer_id, c.city, c.state, count(*) AS purchases,
       CAST(sum(e.price) AS DECIMAL(18,2)) AS total_spent
FROM graph_edges e JOIN graph_customers c USING (customer_id)
GROUP BY 1, 2, 3 ORDER BY purchases DESC, customer_id LIMIT 20"""


def customer_purchase_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ids = t.raw("customer_activity").filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return gr.customer_purchase_status(purchase_graph(t), ids)


CUSTOMER_PURCHASE_STATUS_SQL = with_blocks("graph") + """,
ids AS (SELECT DISTINCT customer_id FROM customer_activity WHERE customer_id IS NOT NULL),
cnt AS (SELECT customer_id, count(*) AS n FROM graph_edges GROUP BY 1)
SELECT i.customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'unknown' WHEN cnt.n IS NULL THEN 'no_purchase'
            ELSE 'purchased' END AS status,
       coalesce(cnt.n, 0) AS purchases
FROM ids i LEFT JOIN graph_customers c ON c.customer_id = i.customer_id
LEFT JOIN cnt ON cnt.customer_id = i.customer_id"""


def co_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.co_buyers(purchase_graph(Tables(spark, data_dir)), 20)


CO_BUYERS_SQL = with_blocks("graph") + """
SELECT a.customer_id AS customer_1, b.customer_id AS customer_2, a.product_id
FROM graph_edges a JOIN graph_edges b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
ORDER BY 1, 2, 3 LIMIT 20"""


def copurchase_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.copurchase_recommendations(purchase_graph(Tables(spark, data_dir)), 10)


COPURCHASE_RECOMMENDATIONS_SQL = with_blocks("graph") + """,
scores AS (
  SELECT a.customer_id, r.product_id, sum(a.w * b.w * r.w) AS score
  FROM graph_weights a JOIN graph_weights b ON b.product_id = a.product_id AND b.customer_id <> a.customer_id
  JOIN graph_weights r ON r.customer_id = b.customer_id
  WHERE NOT EXISTS (SELECT 1 FROM graph_weights x WHERE x.customer_id = a.customer_id
                                                    AND x.product_id = r.product_id)
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rn
           FROM scores WHERE score > 0)
SELECT r.customer_id, r.product_id, p.category, CAST(r.score AS BIGINT) AS score
FROM ranked r JOIN graph_products p USING (product_id) WHERE rn <= 10"""


def basket_pairs_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.basket_by_customer(purchase_graph(Tables(spark, data_dir)), 20)


BASKET_PAIRS_BY_CUSTOMER_SQL = with_blocks("graph") + """
SELECT a.product_id AS product_1, b.product_id AS product_2, p1.category AS category_1,
       p2.category AS category_2, CAST(sum(a.w * b.w) AS BIGINT) AS frequency
FROM graph_weights a JOIN graph_weights b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN graph_products p1 ON p1.product_id = a.product_id JOIN graph_products p2 ON p2.product_id = b.product_id
GROUP BY 1, 2, 3, 4 ORDER BY frequency DESC, product_1, product_2 LIMIT 20"""


def basket_pairs_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.basket_by_order(Tables(spark, data_dir).items, 20)


_ORDER_PAIRS_SQL = """,
basket AS (SELECT DISTINCT order_id, product_id FROM clean_order_items),
pairs AS (SELECT a.product_id AS product_1, b.product_id AS product_2, count(*) AS co
          FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          GROUP BY 1, 2)"""

BASKET_PAIRS_BY_ORDER_SQL = with_blocks("clean_order_items") + _ORDER_PAIRS_SQL + """
SELECT product_1, product_2, co AS frequency FROM pairs ORDER BY frequency DESC, 1, 2 LIMIT 20"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.bought_together(Tables(spark, data_dir).items, 1)


BOUGHT_TOGETHER_SQL = with_blocks("clean_order_items") + _ORDER_PAIRS_SQL + """,
support AS (SELECT product_id, count(*) AS s FROM basket GROUP BY 1)
SELECT product_1, product_2, co AS co_purchase_count, co / s AS confidence
FROM pairs JOIN support ON support.product_id = pairs.product_1"""


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.product_similarity(purchase_graph(Tables(spark, data_dir)), 5, 20)


PRODUCT_SIMILARITY_SQL = with_blocks("graph") + """
SELECT a.product_id AS product_1, b.product_id AS product_2, p1.category AS category_1,
       p2.category AS category_2, count(*) AS common_customers
FROM graph_weights a JOIN graph_weights b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN graph_products p1 ON p1.product_id = a.product_id JOIN graph_products p2 ON p2.product_id = b.product_id
GROUP BY 1, 2, 3, 4 HAVING count(*) > 5 ORDER BY common_customers DESC, product_1, product_2 LIMIT 20"""


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gr.similar_customers(t.orders, t.items, 10)


SIMILAR_CUSTOMERS_SQL = with_blocks("clean_orders", "clean_order_items") + """,
cp AS (SELECT DISTINCT o.customer_id, i.product_id FROM clean_orders o
       JOIN clean_order_items i ON i.order_id = o.order_id)
SELECT a.customer_id AS customer_1, b.customer_id AS customer_2, count(*) AS common_products
FROM cp a JOIN cp b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
GROUP BY 1, 2 ORDER BY common_products DESC, 1, 2 LIMIT 10"""


def seller_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gr.seller_paths(purchase_graph(t), gr.seller_links(t.items, t.sellers), 10)


SELLER_PATHS_SQL = with_blocks("graph", "clean_sellers") + """,
sells AS (SELECT DISTINCT seller_id, product_id FROM clean_order_items
          WHERE seller_id IN (SELECT seller_id FROM clean_sellers)),
paths AS (SELECT e.customer_id, e.order_id, e.product_id, s.seller_id,
                 row_number() OVER (PARTITION BY e.customer_id ORDER BY e.product_id, s.seller_id, e.order_id) AS rn
          FROM graph_edges e JOIN sells s ON s.product_id = e.product_id)
SELECT customer_id, order_id, product_id, seller_id, [customer_id, product_id, seller_id] AS path
FROM paths WHERE rn <= 10"""


def graph_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.project_graph(purchase_graph(Tables(spark, data_dir)))[1]


GRAPH_PROJECTION_SQL = with_blocks("graph") + """
SELECT 'Customer:' || customer_id AS src, 'Product:' || product_id AS dst, order_id FROM graph_edges
UNION ALL SELECT 'Product:' || product_id, 'Customer:' || customer_id, order_id FROM graph_edges"""


def product_pagerank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    t = Tables(spark, data_dir)
    pairs = gr.order_product_pairs(t.items).select(F.col("product_1").alias("src"),
                                                   F.col("product_2").alias("dst"))
    ranks = pagerank(t.products.select(F.col("product_id").alias("id")), pairs, iterations)
    return (ranks.orderBy(F.desc(F.round("rank", 9)), "id").limit(20)
            .join(t.products.select(F.col("product_id").alias("id"),
                                    F.col("product_category_name").alias("category")), "id")
            .select(F.col("id").alias("product_id"), "category", F.col("rank").alias("score"))
            .orderBy(F.desc(F.round("score", 9)), "product_id"))


def _pagerank_sql(vertices: str, edges: str, iterations: int = 20) -> str:
    steps = [f"r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM {vertices})",
             f"e AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS share FROM {edges})"]
    for i in range(1, iterations + 1):
        steps.append(
            f"r{i} AS (SELECT v.id, 0.15 + 0.85 * coalesce(c.s, 0) AS rank FROM {vertices} v LEFT JOIN "
            f"(SELECT e.dst, sum(p.rank * e.share) AS s FROM e JOIN r{i - 1} p ON p.id = e.src "
            f"GROUP BY e.dst) c ON c.dst = v.id)")
    return ",\n".join(steps) + f"\nSELECT id, rank FROM r{iterations}"


PRODUCT_PAGERANK_SQL = with_blocks("clean_products", "clean_order_items") + """,
pv AS (SELECT product_id AS id FROM clean_products),
basket AS (SELECT DISTINCT order_id, product_id FROM clean_order_items),
pe AS (SELECT DISTINCT a.product_id AS src, b.product_id AS dst FROM basket a
       JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id),
ranks AS (WITH """ + _pagerank_sql("pv", "pe") + """)
SELECT r.id AS product_id, p.product_category_name AS category, r.rank AS score
FROM ranks r JOIN clean_products p ON p.product_id = r.id
ORDER BY round(score, 9) DESC, product_id LIMIT 20"""


def seller_pagerank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    t = Tables(spark, data_dir)
    sells = stored(gr.seller_links(t.items, t.sellers))  # vertices and edges both read it
    edges = (sells.select(F.concat(F.lit("S:"), "seller_id").alias("src"),
                          F.concat(F.lit("P:"), "product_id").alias("dst"))
             .unionByName(sells.select(F.concat(F.lit("P:"), "product_id").alias("src"),
                                       F.concat(F.lit("S:"), "seller_id").alias("dst"))))
    vertices = edges.select(F.col("src").alias("id")).distinct()
    ranks = pagerank(vertices, edges, iterations)
    return (ranks.filter(F.col("id").startswith("S:"))
            .select(F.expr("substring(id, 3)").alias("seller_id"), F.col("rank").alias("score"))
            .orderBy(F.desc(F.round("score", 9)), "seller_id").limit(10))


SELLER_PAGERANK_SQL = with_blocks("clean_order_items", "clean_sellers") + """,
sells AS (SELECT DISTINCT seller_id, product_id FROM clean_order_items
          WHERE seller_id IN (SELECT seller_id FROM clean_sellers)),
se AS (SELECT 'S:' || seller_id AS src, 'P:' || product_id AS dst FROM sells
       UNION ALL SELECT 'P:' || product_id, 'S:' || seller_id FROM sells),
sv AS (SELECT DISTINCT src AS id FROM se),
ranks AS (WITH """ + _pagerank_sql("sv", "se") + """)
SELECT substring(id, 3) AS seller_id, rank AS score FROM ranks WHERE id LIKE 'S:%'
ORDER BY round(score, 9) DESC, seller_id LIMIT 10"""


def referral_graph_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest undirected path length in the purchase graph between referrer and referred."""
    t = Tables(spark, data_dir)
    g = purchase_graph(t)
    adjacency = g.edges.select(F.col("customer_id").alias("u"), F.col("product_id").alias("v")).distinct()
    adjacency = adjacency.unionByName(adjacency.select(F.col("v").alias("u"), F.col("u").alias("v")))
    ids = g.customers.select("customer_id")
    pairs = (t.raw("referrals").select(F.col("referrer_id").alias("source"),
                                       F.col("referred_id").alias("target")).distinct()
             .filter(F.col("source") != F.col("target"))
             .join(ids.withColumnRenamed("customer_id", "source"), "source", "left_semi")
             .join(ids.withColumnRenamed("customer_id", "target"), "target", "left_semi"))
    return (shortest_paths(adjacency, pairs)
            .select(F.col("source").alias("referrer_id"), F.col("target").alias("referred_id"),
                    F.col("hops").cast("int").alias("hops"), "path"))


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of the undirected customer-product graph, one row per vertex."""
    vertices, edges = gr.project_graph(purchase_graph(Tables(spark, data_dir)))
    weighted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    communities = louvain(vertices.select("id"), weighted, max_levels=10, max_rounds=10)
    return (vertices.join(communities, "id")
            .select(F.col("id").alias("node_id"), "label", F.col("community").alias("community_id")))


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer communities by size with five sample customers each."""
    comms = louvain_communities(spark, data_dir).filter(F.col("label") == "Customer")
    from pyspark.sql import Window
    w = Window.partitionBy("community_id").orderBy("customer_id")
    members = comms.select("community_id", F.expr("substring(node_id, 10)").alias("customer_id"))
    samples = (members.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 5)
               .groupBy("community_id").agg(F.sort_array(F.collect_list("customer_id")).alias("sample_customers")))
    sizes = members.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return (sizes.join(samples, "community_id")
            .select("community_id", "community_size", "sample_customers")
            .orderBy(F.desc("community_size"), "community_id"))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM figures, graph purchase counts and review figures for the 100 biggest spenders."""
    t = Tables(spark, data_dir)
    rfm = cu.customer_rfm(t.sales_lines, AS_OF)
    purchases = purchase_graph(t).edges.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_count"))
    details = doc.review_order_details(doc.review_documents(t.reviews), t.orders, t.items, t.products)
    scored = details.join(doc.review_documents(t.reviews).select("_id", "review_score"), "_id")
    reviews = (scored.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("review_count"),
                    F.avg(F.col("review_score").cast("double")).alias("avg_review_score")))
    return (rfm.join(purchases, "customer_id").join(reviews, "customer_id", "left")
            .select("customer_id", "customer_state", "purchase_count",
                    F.col("monetary_value").alias("total_spent"),
                    (F.col("monetary_value").cast("double") / F.col("frequency")).alias("avg_order_value"),
                    F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
                    "avg_review_score")
            .orderBy(F.desc("total_spent"), "customer_id", "customer_state").limit(100))


CUSTOMER_360_SQL = with_blocks("graph", "sales_lines", "review_documents") + """,
rfm AS (SELECT customer_id, customer_state, count(*) AS frequency,
               CAST(sum(amount) AS DECIMAL(18,2)) AS monetary_value FROM sales_lines GROUP BY 1, 2),
pc AS (SELECT customer_id, count(*) AS purchase_count FROM graph_edges GROUP BY 1),
rv AS (SELECT o.customer_id, count(*) AS review_count, avg(r.review_score) AS avg_review_score
       FROM review_documents r JOIN clean_orders o ON o.order_id = r.order_id GROUP BY 1)
SELECT rfm.customer_id, rfm.customer_state, pc.purchase_count, rfm.monetary_value AS total_spent,
       CAST(rfm.monetary_value AS DOUBLE) / rfm.frequency AS avg_order_value,
       coalesce(rv.review_count, 0) AS review_count, rv.avg_review_score
FROM rfm JOIN pc USING (customer_id) LEFT JOIN rv USING (customer_id)
ORDER BY total_spent DESC, customer_id, customer_state LIMIT 100"""
