"""Keep the daily sales table current from newly arriving order-system files.

New files of orders, lines, reviews and payments are read as streams; each
micro-batch finds the purchase dates its rows touch (a line, review or
payment touches its order's date), recomputes daily sales for exactly those
dates from all data present, and replaces just those date partitions.  The
recomputation is a pure function of the input, so replaying a batch after a
restart rewrites the same rows and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.operators import sales
from mercato.sources.tables import read_table
from mercato.streaming.activity import table_stream

FACT_STREAMS = ("shop_orders", "order_lines", "order_reviews", "order_payments")


def touched_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream of the order ids that new rows of the fact's inputs carry."""
    parts = [table_stream(spark, data_dir, name).select("order_id") for name in FACT_STREAMS]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def start_daily_sales_refresh(spark: SparkSession, data_dir: str,
                              build_fact: Callable[[Callable[[DataFrame], DataFrame]], DataFrame],
                              clean_orders: Callable[[], DataFrame],
                              table_dir: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Start the refresh; ``build_fact`` and ``clean_orders`` read the current input.

    ``build_fact`` is given a function that picks the orders of the touched dates, so that only these
    are joined with their lines, reviews and payments.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("order_id").distinct()
        # A review belongs to one of its orders; a new row can move it away from another.
        reviews = read_table(spark, data_dir, "order_reviews").select("review_id", "order_id")
        moved = reviews.join(ids, "order_id", "left_semi").select("review_id").distinct()
        ids = ids.union(reviews.join(moved, "review_id", "left_semi").select("order_id")).distinct()
        dates = (clean_orders().join(ids, "order_id", "left_semi")
                 .select(F.to_date("order_purchase_timestamp").alias("order_date")).distinct())
        bought = F.to_date("order_purchase_timestamp")
        fact = build_fact(lambda orders: orders.join(dates, bought == F.col("order_date"), "left_semi"))
        (sales.daily_sales(fact)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_date").parquet(table_dir))

    writer = (touched_order_ids(spark, data_dir).writeStream.foreachBatch(refresh)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    return (spark.read.parquet(table_dir)
            .select("order_date", "orders", "revenue", "avg_amount")
            .orderBy(F.desc("order_date")))
