"""SQL building blocks for checking the jobs against DuckDB.

Each constant is one common table expression over the raw tables registered
as views under their own names.  They restate the cleaning and modelling
rules in plain SQL, so a query's checking SQL is ``WITH`` the blocks it needs
followed by its own ``SELECT``.
"""

from mercato.functions.columns import EDGE_WHITESPACE

_WS = EDGE_WHITESPACE

CLEAN_ORDERS_SQL = """clean_orders AS (
  SELECT DISTINCT order_id, customer_id, coalesce(order_status, 'unknown') AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders)"""

CLEAN_CUSTOMERS_SQL = f"""clean_customers AS (
  SELECT DISTINCT customer_id, customer_unique_id,
         CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS customer_zip_code_prefix,
         lower(regexp_replace(customer_city, '{_WS}', '', 'g')) AS customer_city,
         upper(regexp_replace(customer_state, '{_WS}', '', 'g')) AS customer_state,
         signup_date
  FROM (SELECT *, regexp_replace(customer_zip_code_prefix, '{_WS}', '', 'g') AS z
        FROM shop_customers))"""

CLEAN_SELLERS_SQL = f"""clean_sellers AS (
  SELECT DISTINCT seller_id,
         CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS seller_zip_code_prefix,
         lower(regexp_replace(seller_city, '{_WS}', '', 'g')) AS seller_city,
         upper(regexp_replace(seller_state, '{_WS}', '', 'g')) AS seller_state
  FROM (SELECT *, regexp_replace(seller_zip_code_prefix, '{_WS}', '', 'g') AS z
        FROM shop_sellers))"""


def _measure(c: str) -> str:
    return (f"coalesce(TRY_CAST(trunc(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS INTEGER), 0)"
            f" AS {c}")


CLEAN_PRODUCTS_SQL = f"""clean_products AS (
  SELECT DISTINCT product_id, coalesce(product_category_name, 'sem_categoria') AS product_category_name,
         {_measure('product_name_lenght')}, {_measure('product_description_lenght')},
         {_measure('product_photos_qty')}, {_measure('product_weight_g')},
         {_measure('product_length_cm')}, {_measure('product_height_cm')},
         {_measure('product_width_cm')}
  FROM catalog_products)"""

DEDUP_PRODUCTS_SQL = """dedup_products AS (SELECT DISTINCT * FROM catalog_products)"""

CLEAN_ORDER_ITEMS_SQL = """clean_order_items AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         CAST(coalesce(price, 0) AS DECIMAL(18,2)) AS price,
         CAST(coalesce(freight_value, 0) AS DECIMAL(18,2)) AS freight_value
  FROM order_lines WHERE coalesce(price, 0) >= 0)"""

CLEAN_REVIEWS_SQL = """clean_reviews AS (
  SELECT review_id, order_id, review_score,
         coalesce(review_comment_title, '') AS review_comment_title,
         coalesce(review_comment_message, '') AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY order_id) AS rn
        FROM order_reviews)
  WHERE rn = 1 AND review_score BETWEEN 1 AND 5)"""

CLEAN_PAYMENTS_SQL = """clean_payments AS (
  SELECT order_id, payment_sequential, coalesce(payment_type, 'not_defined') AS payment_type,
         coalesce(payment_installments, 1) AS payment_installments,
         CAST(coalesce(payment_value, 0) AS DECIMAL(18,2)) AS payment_value
  FROM (SELECT DISTINCT * FROM order_payments)
  WHERE coalesce(payment_value, 0) >= 0)"""

FIRST_PAYMENT_SQL = """first_payment AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY payment_sequential, payment_type NULLS FIRST) AS rn
    FROM order_payments) WHERE rn = 1)"""

SALES_LINES_SQL = """sales_lines AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, c.customer_state,
         i.product_id, i.price, i.freight_value,
         CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS amount
  FROM clean_orders o JOIN clean_order_items i ON i.order_id = o.order_id
       JOIN clean_customers c ON c.customer_id = o.customer_id)"""

SALES_FACT_SQL = """sales_fact AS (
  SELECT o.order_id, o.customer_id, coalesce(i.product_id, 'unknown') AS product_id,
         o.order_purchase_timestamp, o.order_status,
         CAST(coalesce(i.price, 0) AS DECIMAL(18,2)) AS price,
         CAST(coalesce(i.freight_value, 0) AS DECIMAL(18,2)) AS freight_value,
         coalesce(c.customer_state, 'unknown') AS customer_state,
         coalesce(p.product_category_name, 'unknown') AS product_category,
         CAST(coalesce(r.review_score, 0) AS INTEGER) AS review_score,
         coalesce(fp.payment_type, 'unknown') AS payment_type,
         CAST(o.order_purchase_timestamp AS DATE) AS order_date,
         CAST(coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS DECIMAL(18,2)) AS total_amount,
         o.order_delivered_customer_date AS order_delivered_timestamp,
         o.order_estimated_delivery_date,
         CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                        CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_time_days
  FROM clean_orders o
  LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
  LEFT JOIN clean_order_items i ON i.order_id = o.order_id
  LEFT JOIN clean_products p ON p.product_id = i.product_id
  LEFT JOIN clean_reviews r ON r.order_id = o.order_id
  LEFT JOIN first_payment fp ON fp.order_id = o.order_id)"""

ORDER_TOTALS_SQL = """order_totals AS (
  SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS total_amount
  FROM clean_order_items GROUP BY order_id)"""

ORDERS_BY_DATE_SQL = """orders_by_date AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date,
         CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS order_hour,
         o.order_id, o.customer_id, o.order_status,
         o.order_purchase_timestamp AS purchase_timestamp, o.order_approved_at AS approved_at,
         o.order_delivered_customer_date AS delivered_at,
         o.order_estimated_delivery_date AS estimated_delivery_date,
         coalesce(t.total_amount, CAST(0 AS DECIMAL(18,2))) AS total_amount, fp.payment_type
  FROM clean_orders o LEFT JOIN order_totals t ON t.order_id = o.order_id
       LEFT JOIN first_payment fp ON fp.order_id = o.order_id)"""

REVIEW_DOCUMENTS_SQL = """review_documents AS (
  SELECT review_id AS _id, order_id, review_score,
         nullif(review_comment_title, '') AS review_comment_title,
         nullif(review_comment_message, '') AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM clean_reviews)"""

GRAPH_SQL = """graph_customers AS (
  SELECT customer_id, customer_city AS city, customer_state AS state FROM clean_customers),
graph_products AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS category FROM clean_products),
graph_edges AS (
  SELECT customer_id, product_id, order_id,
         CAST(coalesce(price, 0) AS DECIMAL(18,2)) AS price,
         CAST(coalesce(freight_value, 0) AS DECIMAL(18,2)) AS freight_value
  FROM (SELECT o.customer_id, i.product_id, i.order_id, i.price, i.freight_value,
               row_number() OVER (PARTITION BY o.customer_id, i.product_id, i.order_id
                                  ORDER BY i.order_item_id DESC) AS rn
        FROM clean_orders o JOIN clean_order_items i ON i.order_id = o.order_id)
  WHERE rn = 1 AND customer_id IN (SELECT customer_id FROM clean_customers)
    AND product_id IN (SELECT product_id FROM clean_products)),
graph_weights AS (
  SELECT customer_id, product_id, count(*) AS w FROM graph_edges GROUP BY 1, 2)"""

# Dependencies between the blocks, so a query names only what it reads.
_REQUIRES = {
    "sales_lines": ("clean_orders", "clean_order_items", "clean_customers"),
    "sales_fact": ("clean_orders", "clean_customers", "clean_order_items", "clean_products",
                   "clean_reviews", "first_payment"),
    "order_totals": ("clean_order_items",),
    "orders_by_date": ("clean_orders", "order_totals", "first_payment"),
    "review_documents": ("clean_reviews",),
    "graph": ("clean_customers", "clean_products", "clean_orders", "clean_order_items"),
}

_BLOCKS = {
    "clean_orders": CLEAN_ORDERS_SQL, "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_sellers": CLEAN_SELLERS_SQL, "clean_products": CLEAN_PRODUCTS_SQL,
    "dedup_products": DEDUP_PRODUCTS_SQL, "clean_order_items": CLEAN_ORDER_ITEMS_SQL,
    "clean_reviews": CLEAN_REVIEWS_SQL, "clean_payments": CLEAN_PAYMENTS_SQL,
    "first_payment": FIRST_PAYMENT_SQL, "sales_lines": SALES_LINES_SQL,
    "sales_fact": SALES_FACT_SQL, "order_totals": ORDER_TOTALS_SQL,
    "orders_by_date": ORDERS_BY_DATE_SQL, "review_documents": REVIEW_DOCUMENTS_SQL,
    "graph": GRAPH_SQL,
}


def with_blocks(*names: str) -> str:
    """``WITH`` clause holding the named blocks and everything they depend on, in order."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in _REQUIRES.get(n, ()):
            visit(dep)
        if n not in ordered:
            ordered.append(n)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(_BLOCKS[n] for n in ordered) + "\n"
