"""Document collections, their load job and the catalogue and review reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import documents as doc
from mercato.operators import model, sentiment
from mercato.operators.cleaning import dedup_products
from mercato.plans.inputs import Tables
from mercato.plans.sales_jobs import AS_OF
from mercato.plans.sql_common import with_blocks
from mercato.session import job_dir
from mercato.sources.tables import read_documents, write_documents, write_parquet

COLLECTIONS = ("products", "reviews", "customers")


def _load_time() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def build_collections(t: Tables, now: datetime | None = None) -> dict[str, DataFrame]:
    """The three collections: products, reviews and customers."""
    locations = model.customer_locations(t.customers, t.raw("zip_geo"))
    return {
        "products": doc.product_documents(t.products, now or _load_time()),
        "reviews": doc.review_documents(t.reviews),
        "customers": doc.customer_documents(t.customers, t.orders, t.items, locations, AS_OF),
    }


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc.product_documents(Tables(spark, data_dir).products, _load_time())


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc.review_documents(Tables(spark, data_dir).reviews)


REVIEW_DOCUMENTS_SQL = with_blocks("review_documents") + "SELECT * FROM review_documents"


def review_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return doc.review_order_details(doc.review_documents(t.reviews), t.orders, t.items, t.products)


REVIEW_ORDER_DETAILS_SQL = with_blocks(
    "review_documents", "clean_orders", "clean_order_items", "clean_products") + """,
first_line AS (SELECT order_id, product_id, price FROM (
                 SELECT order_id, product_id, price,
                        row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, product_id) AS rn
                 FROM clean_order_items) WHERE rn = 1)
SELECT r._id, r.order_id, o.customer_id,
       CASE WHEN f.product_id IS NOT NULL THEN
         struct_pack(product_id := f.product_id, product_category := p.product_category_name,
                     price := f.price, delivery_status := o.order_status) END AS order_details
FROM review_documents r LEFT JOIN clean_orders o ON o.order_id = r.order_id
LEFT JOIN first_line f ON f.order_id = r.order_id
LEFT JOIN clean_products p ON p.product_id = f.product_id"""


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_collections(Tables(spark, data_dir))["customers"]


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc.collection_stats(build_collections(Tables(spark, data_dir)))


def write_collections(spark: SparkSession, collections: dict[str, DataFrame],
                      out_dir: str) -> DataFrame:
    """Write each collection as JSON documents (replacing it) and count what reads back."""
    parts = []
    for name, docs in collections.items():
        path = f"{out_dir}/{name}"
        write_documents(docs, path)
        back = read_documents(spark, path, docs.schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("documents"))
                     .select(F.lit(name).alias("collection"), "documents"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return write_collections(spark, build_collections(t), job_dir(spark, data_dir, "documents"))


DOCUMENT_LOAD_SQL = with_blocks("clean_products", "clean_reviews", "clean_customers") + """
SELECT 'products' AS collection, count(*) AS documents FROM clean_products
UNION ALL SELECT 'reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'customers', count(*) FROM clean_customers"""


def top_categories_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc.top_categories_by_count(dedup_products(Tables(spark, data_dir).raw("catalog_products")))


TOP_CATEGORIES_BY_COUNT_SQL = """
SELECT product_category_name, count(*) AS count FROM (SELECT DISTINCT * FROM catalog_products)
GROUP BY 1 ORDER BY count DESC, product_category_name NULLS LAST LIMIT 10"""


def category_avg_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc.category_avg_weight(dedup_products(Tables(spark, data_dir).raw("catalog_products")))


CATEGORY_AVG_WEIGHT_SQL = """
SELECT product_category_name, avg(product_weight_g) AS avg_weight, count(*) AS count
FROM (SELECT DISTINCT * FROM catalog_products)
GROUP BY 1 ORDER BY avg_weight DESC NULLS LAST, product_category_name NULLS LAST LIMIT 15"""


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc.review_distribution(doc.review_documents(Tables(spark, data_dir).reviews))


REVIEW_SCORE_DISTRIBUTION_SQL = with_blocks("review_documents") + """
SELECT review_score, count(*) AS count FROM review_documents GROUP BY 1 ORDER BY 1"""


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc.review_summary(doc.review_documents(Tables(spark, data_dir).reviews))


REVIEW_SUMMARY_SQL = with_blocks("review_documents") + """
SELECT count(*) AS total_reviews, avg(review_score) AS avg_score,
       100.0 * count(*) FILTER (WHERE review_score >= 4) / count(*) AS positive_pct
FROM review_documents"""


def negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc.negative_reviews(doc.review_documents(Tables(spark, data_dir).reviews))


NEGATIVE_REVIEWS_SQL = with_blocks("review_documents") + """
SELECT * FROM review_documents WHERE review_comment_message IS NOT NULL AND review_score <= 2
ORDER BY _id LIMIT 10"""


def product_sales_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return doc.product_sales_with_reviews(t.sales_fact, doc.review_documents(t.reviews), 20)


PRODUCT_SALES_WITH_REVIEWS_SQL = with_blocks("sales_fact", "review_documents") + """
SELECT f.product_id, f.product_category, count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(18,2)) AS revenue, avg(r.review_score) AS avg_rating,
       count(r._id) AS review_count
FROM sales_fact f LEFT JOIN review_documents r ON r.order_id = f.order_id
GROUP BY 1, 2 ORDER BY revenue DESC, product_id, product_category LIMIT 20"""


def rfm_loyalty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty segment from the customer documents' profile, top 100 by lifetime value."""
    from mercato.operators.customers import rfm_loyalty_segments as loyalty
    return loyalty(build_collections(Tables(spark, data_dir))["customers"], AS_OF, 100)


RFM_LOYALTY_SEGMENTS_SQL = with_blocks("clean_customers", "clean_orders", "order_totals") + """,
hist AS (SELECT o.customer_id, count(*) AS n, sum(coalesce(t.total_amount, 0)) AS ltv,
                max(CAST(o.order_purchase_timestamp AS DATE)) AS last_date
         FROM clean_orders o LEFT JOIN order_totals t ON t.order_id = o.order_id GROUP BY 1),
docs AS (SELECT c.customer_id, c.customer_city AS city, c.customer_state AS state,
                CAST(date_diff('day', h.last_date, DATE '2024-01-01') AS INTEGER) AS recency,
                CAST(coalesce(h.n, 0) AS INTEGER) AS frequency,
                CAST(coalesce(h.ltv, 0) AS DECIMAL(18,2)) AS monetary
         FROM clean_customers c LEFT JOIN hist h ON h.customer_id = c.customer_id)
SELECT *, CASE WHEN recency <= 90 AND frequency >= 5 THEN 'Champions'
               WHEN recency <= 180 AND frequency >= 3 THEN 'Loyal' ELSE 'At Risk' END AS rfm_segment
FROM docs ORDER BY monetary DESC, customer_id LIMIT 100"""


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per person, all of their accounts merged, replacing the old collection."""
    people = doc.person_documents(build_collections(Tables(spark, data_dir))["customers"], AS_OF)
    path = job_dir(spark, data_dir, "persons")
    write_documents(people, path)
    return read_documents(spark, path, people.schema)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentiment of every review, replacing earlier ones."""
    path = job_dir(spark, data_dir, "review_sentiment")
    write_parquet(sentiment.review_sentiment(doc.review_documents(Tables(spark, data_dir).reviews)), path)
    return spark.read.parquet(path)
