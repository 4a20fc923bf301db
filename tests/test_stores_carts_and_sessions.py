"""Carts, sessions, rejected rows, payments, the commerce graph and stored outputs on made-up shops.

All rows are made up for the tests.
"""

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import documents, quarantine, sales, sessions, shipping
from mercato.plans import document_jobs, pipeline_jobs, quality_jobs, stream_jobs
from mercato.session import job_dir
from mercato.sources.schemas import ORDER_SYSTEM_TABLES, RAW_SCHEMAS

NOON = dt.datetime(2023, 12, 31, 12)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def event(number, session, kind, minutes, product=None, customer=None):
    return number, customer, session, kind, at(minutes), product, "web", at(minutes)


def table(spark, name, rows):
    """Rows given as dictionaries; columns left out are null."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f) for f in schema.names) for row in rows], schema)


def test_late_removal_takes_a_product_off_the_carts(spark, tmp_path):
    folder = str(tmp_path)

    def arrive(*events):
        (spark.createDataFrame(list(events), RAW_SCHEMAS["customer_activity"]).coalesce(1)
         .write.mode("append").parquet(f"{folder}/customer_activity.parquet"))
        return sorted(tuple(row) for row in stream_jobs.abandoned_carts_stream(spark, folder).collect())

    added = event(1, "s1", "add_to_cart", 0, "p1", "c1")
    first = arrive(added, added, event(2, "s1", "add_to_cart", 1, "p2"), event(3, "s2", "add_to_cart", 2, "p1"),
                   event(4, "s2", "purchase", 2, "p1"), event(5, "s1", "product_view", 9, "p1"),
                   event(6, "s3", "add_to_cart", 3), event(8, "s4", "add_to_cart", 5, "p1"), event(7, "s4", "remove_from_cart", 5, "p1"))
    assert first == [("s1", "p1", "c1", at(0)), ("s1", "p2", None, at(1)), ("s4", "p1", None, at(5))]
    # Three days of newer events pass before the removal arrives; an older one changes nothing.
    assert arrive(event(90, "s9", "add_to_cart", 5000, "p1")) == [*first, ("s9", "p1", None, at(5000))]
    second = arrive(event(9, "s1", "remove_from_cart", 680, "p1"), event(10, "s1", "purchase", 0, "p2"), added)
    assert second == [*first[1:], ("s9", "p1", None, at(5000))]
    restarted = stream_jobs.abandoned_carts_stream(spark, folder)
    assert sorted(tuple(row) for row in restarted.collect()) == second


def test_funnel_counts_steps_in_order_only(spark):
    rows = [
        event(1, "all", "product_view", 0), event(2, "all", "add_to_cart", 0), event(3, "all", "checkout", 5),
        event(4, "all", "purchase", 9), event(4, "all", "purchase", 9),
        event(5, "no checkout", "product_view", 0), event(6, "no checkout", "add_to_cart", 1), event(7, "no checkout", "purchase", 2),
        event(8, "cart first", "add_to_cart", 0), event(9, "cart first", "product_view", 1), event(10, "cart first", "checkout", 2),
        event(11, "past midnight", "login", 700), event(12, "past midnight", "product_view", 730),
        event(13, "past midnight", "add_to_cart", 800), event(14, "new year", "search", 725)]
    # One long session, whose only cart before the last checkout comes late.
    rows += [event(100 + i, "long", ["product_view", "checkout"][i % 2], i % 600) for i in range(3000)]
    rows += [event(5000, "long", "add_to_cart", 598)]
    found = sessions.session_funnel(spark.createDataFrame(rows, RAW_SCHEMAS["customer_activity"])).collect()
    assert sorted(tuple(row) for row in found) == [
        (dt.date(2023, 12, 31), 5, 5, 4, 2, 1), (dt.date(2024, 1, 1), 1, 0, 0, 0, 0)]


def shop(spark):
    """A few orders with one of every fault."""
    line = lambda order, item, product, seller, price, freight=1: dict(
        order_id=order, order_item_id=item, product_id=product, seller_id=seller, price=Decimal(price), freight_value=Decimal(freight))
    review = lambda review, order, score, day=None: dict(
        review_id=review, order_id=order, review_score=score, review_creation_date=day and dt.datetime(2023, 5, day))
    pay = lambda order, n, value: dict(
        order_id=order, payment_sequential=n, payment_type="voucher", payment_installments=1,
        payment_value=None if value is None else Decimal(value))
    rows = {
        "shop_orders": [dict(order_id=f"o{i}", customer_id=c, order_status="shipped", order_purchase_timestamp=at(i))
                        for i, c in enumerate(["c1", "c1", "c2", "ghost", "c1"])],
        "shop_customers": [dict(customer_id=f"c{i}", customer_unique_id=f"u{i}", customer_city=city, customer_state="SP")
                           for i, city in enumerate([None, " Santos", "santos", "Itu"])],
        "catalog_products": [dict(product_id="p1", product_category_name="toys", product_weight_g=2.0), dict(product_id="p2")],
        "shop_sellers": [dict(seller_id=s, seller_city="santos", seller_state="sp") for s in ("s1", "s2")],
        "order_lines": [line("o0", 1, "p1", "s1", "5"), line("o0", 2, "p1", "s1", "7"), line("o1", 1, "p1", "s1", "-5", -1),
                        line("o2", 1, "lost", "s9", "10"), line("o4", 1, "p1", "s1", "4"), line("o9", 1, "p2", "s1", "3")],
        "order_reviews": [review("r1", "o0", 2, 9), review("r2", "o4", 5), review("r3", "o9", None, 9), review("r4", "o1", 6, 1)],
        "order_payments": [pay("o0", 1, "10"), pay("o0", 2, "4"), pay("o1", 1, "-1"), pay("o4", 1, "9"), pay("o8", 1, None)],
    }
    return {name: table(spark, name, rows[name] + rows[name][:1]) for name in ORDER_SYSTEM_TABLES}


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows in shop(spark).items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    table(spark, "zip_geo", []).write.parquet(f"{folder}/zip_geo.parquet")
    return folder


def test_rejected_and_accepted_rows_are_the_distinct_input(spark, shop_dir):
    wanted = [
        ("order_lines", "o1|1", "negative_value"), ("order_lines", "o2|1", "unknown_product"),
        ("order_lines", "o2|1", "unknown_seller"), ("order_lines", "o9|1", "unknown_order"),
        ("order_payments", "o1|1", "negative_value"), ("order_payments", "o8|1", "unknown_order"),
        ("order_reviews", "r3|o9", "bad_score"), ("order_reviews", "r3|o9", "unknown_order"),
        ("order_reviews", "r4|o1", "bad_score"), ("shop_orders", "o3", "unknown_customer")]
    for _ in range(2):
        assert sorted(tuple(row) for row in quality_jobs.row_quarantine(spark, shop_dir).collect()) == wanted
    for name in quarantine.ROW_KEYS:
        raw = spark.read.parquet(f"{shop_dir}/{name}.parquet").distinct()
        stored = spark.read.parquet(job_dir(spark, shop_dir, f"quarantine/{name}")).select(*raw.columns)
        assert raw.exceptAll(stored).count() == stored.exceptAll(raw).count() == 0


def test_payments_of_unknown_orders_show_and_totals_add_up(spark, shop_dir):
    from mercato.plans.sales_jobs import payment_reconciliation
    found = {row.order_id: (row.order_status, int(row.order_total), int(row.paid_total), row.result)
             for row in payment_reconciliation(spark, shop_dir).collect()}
    assert found == {
        "o0": ("shipped", 14, 14, "matched"), "o1": ("shipped", 0, 0, "matched"), "o2": ("shipped", 11, 0, "unpaid"),
        "o3": ("shipped", 0, 0, "matched"), "o4": ("shipped", 5, 9, "overpaid"), "o8": (None, 0, 0, "matched"),
        "o9": (None, 4, 0, "unpaid")}


def test_growth_is_null_across_gaps_and_runs_over_the_turn_of_the_year(spark):
    months = [(2022, 11, 0), (2022, 12, 8), (2023, 1, 10), (2023, 3, 10)]
    orders = table(spark, "shop_orders", [dict(order_id=str(i), order_purchase_timestamp=dt.datetime(y, m, 31 if m != 11 else 30))
                                          for i, (y, m, _) in enumerate(months)])
    items = table(spark, "order_lines", [dict(order_id=str(i), product_id="p", price=Decimal(price)) for i, (_, _, price) in enumerate(months)])
    products = table(spark, "catalog_products", [dict(product_id="p", product_category_name="toys")])
    found = [(row.order_month, row.revenue_growth) for row in sales.category_monthly_trend(orders, items, products).collect()]
    assert found == [("2022-11", None), ("2022-12", None), ("2023-01", 0.25), ("2023-03", None)]


def test_commerce_graph_fills_declared_properties(spark, shop_dir):
    vertices = {(row.label, row.id): row for row in pipeline_jobs.commerce_graph_vertices(spark, shop_dir).collect()}
    held = lambda row: {k: v for k, v in row.asDict().items() if v is not None and k not in ("label", "id", "type", "src_label", "src", "dst")}
    assert held(vertices["Customer", "c1"]) == dict(
        unique_id="u1", city="santos", state="SP", segment="Loyal", lifetime_value=Decimal(19), total_orders=3)
    assert held(vertices["Product", "p1"]) == dict(
        category="toys", name_length=0, description_length=0, weight_g=2, price_avg=pytest.approx(16 / 3))
    assert held(vertices["Product", "p2"])["category"] == "unknown"
    assert held(vertices["Seller", "s1"]) == dict(city="santos", state="SP", total_sales=4, rating_avg=3.5)
    assert held(vertices["Seller", "s2"]) == dict(city="santos", state="SP", total_sales=0)
    assert held(vertices["Order", "o0"]) == dict(
        purchase_date=NOON.date(), status="shipped", total_amount=Decimal(14), payment_type="voucher")
    assert held(vertices["Category", "toys"]) == dict(product_count=1)
    assert {i for label, i in vertices if label == "City"} == {"santos|SP", "itu|SP"}

    edges = {(row.type, row.src, row.dst): held(row) for row in pipeline_jobs.commerce_graph_edges(spark, shop_dir).collect()}
    assert edges["PLACED", "c2", "o2"] == dict(order_date=NOON.date(), order_status="shipped")
    assert ("PLACED", "ghost", "o3") not in edges
    assert edges["CONTAINS", "o0", "p1"] == dict(quantity=2, price=Decimal(12), freight_value=Decimal(2))
    assert edges["SELLS", "s1", "p1"] == dict(total_quantity_sold=3, first_sale_date=NOON.date())
    assert edges["SELLS", "s1", "p2"] == dict(total_quantity_sold=1)
    assert edges["BELONGS_TO", "p2", "unknown"] == {}
    # The customer's other review has no date, which counts as earlier.
    assert edges["REVIEWED", "c1", "p1"] == dict(review_score=2, review_date=dt.date(2023, 5, 9))
    assert edges["LOCATED_IN", "s2", "santos|SP"] == edges["LOCATED_IN", "c3", "itu|SP"] == {}
    assert not [key for key in edges if "lost" in key or "o9" in key]


def test_accounts_of_a_person_become_one_document(spark, shop_dir):
    accounts = document_jobs.customer_documents(spark, shop_dir)
    # c0 never ordered; c1 and c2 bought on the same day.
    merged = accounts.withColumn("customer_unique_id", F.when(F.col("_id") != "c3", "u").otherwise("v"))
    people = {row._id: row for row in documents.person_documents(merged, dt.date(2024, 1, 1)).collect()}
    person = people["u"]
    assert person.account_ids == ["c0", "c1", "c2"]
    assert (person.customer_city, person.location) == ("santos", None)
    assert [entry.order_id for entry in person.order_history] == ["o0", "o1", "o2", "o4"]
    assert person.profile.asDict() == dict(
        segment="Loyal", lifetime_value=Decimal(30), total_orders=4, avg_order_value=Decimal("7.5"),
        last_purchase_date=NOON.date(), signup_date=None)
    assert people["v"].order_history == [] and people["v"].profile.avg_order_value is None
    written = {row._id: row for row in document_jobs.person_documents(spark, shop_dir).collect()}
    assert sorted(written) == ["u0", "u1", "u2", "u3"] and written["u1"].profile.total_orders == 3


def test_lanes_cover_all_lines_and_measure_what_is_known(spark):
    points = spark.createDataFrame([("00001", 0.0, 0.0), ("00002", 0.0, 1.0)], "zip string, lon double, lat double")
    orders = table(spark, "shop_orders", [dict(
        order_id=str(i), customer_id="c", order_purchase_timestamp=at(0), order_delivered_customer_date=done and at(done),
        order_estimated_delivery_date=due and at(due)) for i, (done, due) in enumerate([(None, 9), (800, 800), (900, None), (5000, 9)])])
    items = table(spark, "order_lines", [dict(order_id=str(i), seller_id=s, freight_value=Decimal(i)) for i in range(4) for s in "ab"])
    customers = table(spark, "shop_customers", [dict(customer_id="c", customer_state="SP", customer_zip_code_prefix="00001")])
    sellers = table(spark, "shop_sellers", [dict(seller_id="a", seller_state="RJ", seller_zip_code_prefix="00002"),
                                            dict(seller_id="b", seller_state="AM")])
    lanes = {row.seller_state: tuple(row)[2:] for row in shipping.shipping_lanes(items, orders, customers, sellers, points).collect()}
    degree = 6_378_100 * 3.141592653589793 / 180
    assert lanes == {"RJ": (4, pytest.approx(degree), 1.5, pytest.approx(5 / 3), pytest.approx(100 / 3)),
                     "AM": (4, None, 1.5, pytest.approx(5 / 3), pytest.approx(100 / 3))}


def test_stores_agree_with_counted_keys(spark, shop_dir):
    for _ in range(2):
        found = sorted(tuple(row) for row in pipeline_jobs.store_reconciliation(spark, shop_dir).collect())
        assert found == [
            ("customer", "documents", "graph", 4, 0, 0), ("customer", "fact", "documents", 2, 1, 2),
            ("customer", "fact", "graph", 2, 1, 2), ("order", "documents", "graph", 2, 0, 0),
            ("order", "fact", "documents", 2, 3, 0), ("order", "fact", "graph", 2, 3, 0),
            ("product", "documents", "graph", 2, 0, 0), ("product", "fact", "documents", 1, 1, 1),
            ("product", "fact", "graph", 1, 1, 1)]


def test_nightly_run_repeats_and_one_lost_output_changes_its_row_only(spark, sf0001):
    first = {row.output: row for row in pipeline_jobs.nightly_run(spark, sf0001).collect()}
    again = {row.output: row for row in pipeline_jobs.nightly_run(spark, sf0001).collect()}
    assert len(first) == 19 and all(row.found and row.bytes > 0 for row in first.values())
    assert {k: row.rows for k, row in first.items()} == {k: row.rows for k, row in again.items()}
    assert first["graph_customers"].rows == first["customers"].rows == first["shop_customers"].rows
    shutil.rmtree(job_dir(spark, sf0001, "nightly/marts/sales_by_month"))
    left = {row.output: row for row in pipeline_jobs.output_verification(spark, sf0001).collect()}
    assert tuple(left.pop("sales_by_month")) == ("sales_by_month", False, 0, 0)
    assert left == {k: row for k, row in again.items() if k != "sales_by_month"}
