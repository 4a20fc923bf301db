"""CSV round trip, document collections, and streams against batch on small built input.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import assert_same_rows
from mercato.operators import model, sales
from mercato.plans.inputs import Tables
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.tables import read_csv, write_csv
from mercato.streaming import activity
from mercato.streaming.daily_refresh import read_daily_sales, start_daily_sales_refresh


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up review text for the test: line breaks, quotes, commas, tabs, emoji, blanks.
    texts = ['line one\nline two', 'say "hi", ok', '\ttabbed\t', 'emoji 😀 ação', '', None, '  ']
    rows = [(f"r{i}", f"o{i}", 5, t, t, dt.datetime(2023, 1, 1, 1, 2, 3, 123456), None)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    path = tempfile.mkdtemp(prefix="csv-") + "/reviews"
    write_csv(df, path)
    back = read_csv(spark, path, RAW_SCHEMAS["order_reviews"])
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_csv_binds_columns_by_header(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    (spark.createDataFrame([("00123", "x")], "customer_zip_code_prefix string, customer_id string")
     .write.option("header", True).csv(path))
    back = read_csv(spark, path, RAW_SCHEMAS["shop_customers"].__class__(
        [RAW_SCHEMAS["shop_customers"]["customer_id"], RAW_SCHEMAS["shop_customers"]["customer_zip_code_prefix"]]))
    assert back.collect()[0].asDict() == {"customer_id": "x", "customer_zip_code_prefix": "00123"}


def _events(rows):
    return [(eid, cust, "s" * 20, "page_view", t, None, "web", t) for eid, cust, t in rows]


def test_timeseries_load_restarts_without_loss_or_repeat(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/in/customer_activity.parquet"
    t0 = dt.datetime(2023, 5, 1, 12, 0)
    first = _events([(1, "c1", t0), (2, "c1", t0), (2, "c1", t0), (3, None, t0)])
    spark.createDataFrame(first, RAW_SCHEMAS["customer_activity"]).write.mode("append").parquet(landing)
    q = activity.start_timeseries_load(activity.table_stream(spark, f"{base}/in", "customer_activity"),
                                       f"{base}/out", f"{base}/ck")
    q.awaitTermination()
    # A redelivered event and a row 30 hours late arrive after a stop.
    second = _events([(2, "c1", t0), (4, "c2", t0 - dt.timedelta(hours=30))])
    spark.createDataFrame(second, RAW_SCHEMAS["customer_activity"]).write.mode("append").parquet(landing)
    q = activity.start_timeseries_load(activity.table_stream(spark, f"{base}/in", "customer_activity"),
                                       f"{base}/out", f"{base}/ck")
    q.awaitTermination()
    got = activity.read_timeseries(spark, f"{base}/out")
    assert sorted(r.event_id for r in got.collect()) == [1, 2, 3, 4]


def test_minute_buckets_stream_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/in/customer_activity.parquet"
    t0 = dt.datetime(2023, 5, 1, 12, 0, 5)
    rows = _events([(1, "c1", t0), (2, "c1", t0 + dt.timedelta(seconds=20)), (2, "c1", t0 + dt.timedelta(seconds=20)),
                    (3, "c2", t0 + dt.timedelta(minutes=3)), (4, None, t0)])
    df = spark.createDataFrame(rows, RAW_SCHEMAS["customer_activity"])
    df.write.parquet(landing)
    for _ in range(2):  # the second start resumes from the checkpoint and changes nothing
        q = activity.start_minute_buckets(activity.table_stream(spark, f"{base}/in", "customer_activity"),
                                          f"{base}/out", f"{base}/ck")
        q.awaitTermination()
    assert_same_rows(activity.read_minute_buckets(spark, f"{base}/out"), activity.minute_buckets(df))


def _write_tables(spark, folder, tables, mode="append"):
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_daily_sales_refresh_equals_batch_after_late_rows(spark):
    base = tempfile.mkdtemp(prefix="refresh-")
    folder = f"{base}/in"
    d1, d2 = dt.datetime(2023, 3, 1, 9), dt.datetime(2023, 3, 2, 9)
    _write_tables(spark, folder, {
        "shop_customers": [("c1", "u1", "01000", "x", "SP", None)],
        "catalog_products": [("p1", "cat", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "shop_orders": [("o1", "c1", "delivered", d1, None, None, None, None),
                        ("o2", "c1", "delivered", d2, None, None, None, None)],
        "order_lines": [("o1", 1, "p1", "s1", None, Decimal("10.00"), Decimal("1.00"))],
        "order_reviews": [("r1", "o1", 5, None, None, None, None)],
        "order_payments": [("o1", 1, "voucher", 1, Decimal("11.00"))],
    })

    def run():
        q = start_daily_sales_refresh(
            spark, folder, build_fact=lambda pick: Tables(spark, folder, pick_orders=pick).sales_fact,
            clean_orders=lambda: Tables(spark, folder).orders,
            table_dir=f"{base}/daily", checkpoint_dir=f"{base}/ck")
        q.awaitTermination()

    run()
    # A late line for the old order o1 and a new order arrive; only their dates change.
    _write_tables(spark, folder, {
        "order_lines": [("o1", 2, "p1", "s1", None, Decimal("5.00"), Decimal("0.50"))],
        "shop_orders": [("o3", "c1", "shipped", d2, None, None, None, None)],
        "order_reviews": [], "order_payments": [],
    })
    run()
    run()
    expected = sales.daily_sales(Tables(spark, folder).sales_fact)
    assert_same_rows(read_daily_sales(spark, f"{base}/daily"), expected)


def test_upsert_newest_wins(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    upd = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    got = sorted(tuple(r) for r in model.upsert(cur, upd, ["k"]).collect())
    assert got == [("a", 1), ("b", 20), ("c", 30)]
    again = sorted(tuple(r) for r in model.upsert(model.upsert(cur, upd, ["k"]), upd, ["k"]).collect())
    assert again == got


def test_output_root_is_configurable(spark):
    from mercato.session import job_dir
    path = job_dir(spark, "/some/input", "x")
    assert path.startswith(spark.conf.get("mercato.output.dir")) and path.endswith("/x")
    assert os.path.basename(os.path.dirname(path)) != "input"
    assert F is not None
