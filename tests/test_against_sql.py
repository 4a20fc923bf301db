"""Jobs against their DuckDB SQL over the same tables (sf0.01 and the odd-rows copy)."""

import os

import pytest

from helpers import assert_same_rows, data_dir, duckdb_over
from mercato.plans import (
    cleaning_jobs, customer_jobs, document_jobs, graph_jobs, model_jobs, pipeline_jobs, quality_jobs,
    recommender_jobs, sales_jobs, stream_jobs,
)

CASES = [
    (cleaning_jobs, "clean_orders"), (cleaning_jobs, "clean_customers"),
    (cleaning_jobs, "clean_products"), (cleaning_jobs, "clean_order_items"),
    (cleaning_jobs, "clean_reviews"), (cleaning_jobs, "clean_payments"),
    (cleaning_jobs, "clean_sellers"), (cleaning_jobs, "first_payment_type"),
    (quality_jobs, "raw_profile_check"), (quality_jobs, "raw_null_counts"),
    (quality_jobs, "table_constraint_checks"), (quality_jobs, "document_validation"),
    (sales_jobs, "sales_by_state"), (sales_jobs, "product_by_category"),
    (sales_jobs, "global_kpis"), (sales_jobs, "daily_sales"), (sales_jobs, "state_ratings"),
    (sales_jobs, "top_categories_by_revenue"), (sales_jobs, "on_time_delivery_rate"),
    (sales_jobs, "abc_product_classes"), (sales_jobs, "daily_anomalies"),
    (sales_jobs, "revenue_moving_average"), (model_jobs, "sales_fact_load"),
    (model_jobs, "cohort_activity"), (model_jobs, "consistent_order_sample"),
    (model_jobs, "customer_locations"), (customer_jobs, "customer_rfm_segments"),
    (customer_jobs, "churn_status"), (customer_jobs, "customers_near_point"),
    (customer_jobs, "cohort_retention"), (customer_jobs, "referral_count"),
    (document_jobs, "review_order_details"), (document_jobs, "product_sales_with_reviews"),
    (document_jobs, "category_avg_weight"), (document_jobs, "rfm_loyalty_segments"),
    (graph_jobs, "graph_load"), (graph_jobs, "co_buyers"),
    (graph_jobs, "copurchase_recommendations"), (graph_jobs, "basket_pairs_by_customer"),
    (graph_jobs, "bought_together"), (graph_jobs, "product_similarity"),
    (graph_jobs, "similar_customers"), (graph_jobs, "seller_paths"),
    (graph_jobs, "product_pagerank"), (graph_jobs, "customer_360"),
    (recommender_jobs, "id_indexing"), (recommender_jobs, "interaction_ratings"),
    (stream_jobs, "latest_events_per_customer"), (stream_jobs, "activity_minute_buckets"),
    (sales_jobs, "seller_performance"), (sales_jobs, "payment_mix"),
    (customer_jobs, "activation_stats"), (customer_jobs, "monthly_acquisition"),
    (customer_jobs, "segment_distribution"), (customer_jobs, "shipping_lanes"),
    (graph_jobs, "basket_pairs_by_order"), (graph_jobs, "customer_purchase_status"),
    (graph_jobs, "graph_projection"), (graph_jobs, "purchase_triplets"), (graph_jobs, "top_buyers"),
    (cleaning_jobs, "daily_cleaning"), (quality_jobs, "distinct_counts"),
    (quality_jobs, "order_status_counts"), (quality_jobs, "row_quarantine"),
    (document_jobs, "document_load"), (document_jobs, "negative_reviews"),
    (document_jobs, "review_documents"), (document_jobs, "review_score_distribution"),
    (document_jobs, "review_summary"), (document_jobs, "top_categories_by_count"),
    (model_jobs, "customer_lifecycle"), (model_jobs, "orders_by_customer"),
    (model_jobs, "orders_by_date"), (model_jobs, "product_sales_table"),
    (pipeline_jobs, "batch_marts"), (pipeline_jobs, "commerce_graph_vertices"),
    (pipeline_jobs, "commerce_graph_edges"), (pipeline_jobs, "store_reconciliation"),
    (sales_jobs, "monthly_arpu"), (sales_jobs, "monthly_item_revenue"),
    (sales_jobs, "monthly_purchase_summary"), (sales_jobs, "orders_by_status"),
    (sales_jobs, "recent_daily_sales"), (sales_jobs, "revenue_by_date_range"),
    (sales_jobs, "sales_by_month"), (sales_jobs, "sales_summary"),
    (sales_jobs, "state_delivery_stats"), (sales_jobs, "top_customers_by_orders"),
    (sales_jobs, "top_products"), (sales_jobs, "top_products_in_month"),
    (sales_jobs, "payment_reconciliation"), (sales_jobs, "category_monthly_trend"),
    (stream_jobs, "session_funnel"),
]

ODD_CASES = [
    (cleaning_jobs, "clean_customers"), (cleaning_jobs, "clean_reviews"),
    (cleaning_jobs, "clean_payments"), (sales_jobs, "sales_by_state"),
    (model_jobs, "sales_fact_load"), (graph_jobs, "copurchase_recommendations"),
    (quality_jobs, "row_quarantine"), (pipeline_jobs, "commerce_graph_vertices"),
    (pipeline_jobs, "commerce_graph_edges"), (pipeline_jobs, "store_reconciliation"),
    (stream_jobs, "session_funnel"), (customer_jobs, "shipping_lanes"),
]


def _sql(module, name):
    for attr in (f"{name.upper()}_QUERY_SQL", f"{name.upper()}_SQL"):
        if hasattr(module, attr):
            return getattr(module, attr)
    raise AssertionError(f"no SQL for {name}")


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, module, name):
    folder = data_dir("sf0.01")
    got = getattr(module, name)(spark, folder)
    expected = duckdb_over(folder).sql(_sql(module, name)).df()
    assert list(got.columns) == list(expected.columns)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[c[1] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, module, name):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    got = getattr(module, name)(spark, folder)
    assert_same_rows(got, duckdb_over(folder).sql(_sql(module, name)).df())
