"""Access to raw and cleaned tables for the named jobs.

``Tables(spark, data_dir)`` reads raw tables from ``data_dir`` and cleans them
on the fly with the rules of :mod:`mercato.operators.cleaning`.  Given
``cleaned_dir``, cleaned tables are read from what the daily cleaning job
wrote there instead, which is how the nightly run chains its stages.  A job that
needs some purchase dates only passes ``pick_orders``, which sees the orders before
repeated rows are removed: copies agree in all columns, and the filter reaches the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import cleaning, model
from mercato.sources.tables import read_table


def purchased_between(start: date, end: date) -> Callable[[DataFrame], DataFrame]:
    """Orders bought from ``start`` to ``end``, both included."""
    return lambda orders: orders.where(f"order_purchase_timestamp >= timestamp_ntz'{start}' "
                                       f"and order_purchase_timestamp < timestamp_ntz'{end + timedelta(days=1)}'")


class Tables:
    def __init__(self, spark: SparkSession, data_dir: str, cleaned_dir: str | None = None,
                 pick_orders: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cleaned_dir = cleaned_dir
        self.pick_orders = pick_orders
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name)
        return self._raw[name]

    def clean(self, name: str) -> DataFrame:
        if name not in self._clean:
            pick = self.pick_orders if name == "shop_orders" and self.pick_orders else lambda rows: rows
            if self.cleaned_dir:
                self._clean[name] = pick(self.spark.read.parquet(f"{self.cleaned_dir}/{name}"))
            else:
                self._clean[name] = cleaning.CLEANERS[name](pick(self.raw(name)))
        return self._clean[name]

    @property
    def orders(self) -> DataFrame:
        return self.clean("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.clean("order_lines")

    @property
    def customers(self) -> DataFrame:
        return self.clean("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.clean("catalog_products")

    @property
    def reviews(self) -> DataFrame:
        return self.clean("order_reviews")

    @property
    def payments(self) -> DataFrame:
        return self.clean("order_payments")

    @property
    def sellers(self) -> DataFrame:
        return self.clean("shop_sellers")

    @cached_property
    def payment_types(self) -> DataFrame:
        """First payment type per order, over the payments as given, or as cleaned if the job reads cleaned tables."""
        return model.first_payment(self.payments if self.cleaned_dir else self.raw("order_payments"))

    @cached_property
    def catalog(self) -> DataFrame:
        """Products with their category as given, null where there is none."""
        if not self.cleaned_dir:
            return cleaning.dedup_products(self.raw("catalog_products"))
        category = F.nullif(F.col("product_category_name"), F.lit(cleaning.NO_CATEGORY))
        return self.products.withColumn("product_category_name", category)

    @cached_property
    def sales_lines(self) -> DataFrame:
        return model.sales_lines(self.orders, self.items, self.customers)

    @cached_property
    def sales_fact(self) -> DataFrame:
        return model.build_sales_fact(self.orders, self.items, self.reviews,
                                      self.payment_types, self.customers, self.products)

    @cached_property
    def orders_by_date(self) -> DataFrame:
        return model.orders_by_date(self.orders, self.items, self.payment_types)
