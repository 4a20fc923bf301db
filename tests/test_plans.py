"""Physical plan shapes that matter at scale."""

import re

from helpers import data_dir
from mercato.plans import sales_jobs, stream_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(sales_jobs.sales_by_state(spark, data_dir("sf0.01")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "shop_orders" in line]
    assert scans
    for line in scans:
        cols = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        names = {c.split("#")[0] for c in cols.split(",")}
        assert names <= {"order_id", "customer_id"}, names


def test_date_range_reaches_the_scan_of_orders(spark, sf0001):
    from mercato.plans.sales_jobs import revenue_by_date_range
    plan = revenue_by_date_range(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan


def test_per_customer_top_k_limits_before_shuffle(spark):
    plan = _plan(stream_jobs.latest_events_per_customer(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_abc_running_share_uses_range_buckets(spark):
    plan = _plan(sales_jobs.abc_product_classes(spark, data_dir("sf0.01")))
    assert "rangepartitioning" in plan.lower()
