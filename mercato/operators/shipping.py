"""Distance, cost and punctuality of shipments between states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import ratio
from mercato.operators.customers import great_circle_m


def shipping_lanes(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                   points: DataFrame) -> DataFrame:
    """One row per seller state and customer state over all lines whose order, customer and seller are known.

    ``points`` holds the mean point (``lon``, ``lat``) of each ``zip``.  Places are attached to customers and
    sellers before they meet the lines.  A lane's distance leaves out lines without a point on either
    side; days and punctuality cover delivered lines only, and a delivery without an estimate is late.
    """
    def placed(table: DataFrame, side: str) -> DataFrame:
        own = points.select(F.col("zip").alias(f"{side}_zip_code_prefix"), F.col("lon").alias(f"{side}_lon"),
                            F.col("lat").alias(f"{side}_lat"))
        return table.join(own, f"{side}_zip_code_prefix", "left").select(
            f"{side}_id", f"{side}_state", f"{side}_lon", f"{side}_lat")

    delivered = F.col("order_delivered_customer_date")
    shipped = (orders.join(placed(customers, "customer"), "customer_id")
               .select("order_id", "customer_state", "customer_lon", "customer_lat",
                       F.datediff(F.to_date(delivered), F.to_date("order_purchase_timestamp")).alias("days"),
                       F.when(delivered.isNotNull(), F.coalesce(
                           delivered <= F.col("order_estimated_delivery_date"), F.lit(False))).alias("on_time")))
    lines = (items.select("order_id", "seller_id", "freight_value").join(shipped, "order_id")
             .join(placed(sellers, "seller"), "seller_id"))
    ends = [F.col(c) for c in ("seller_lon", "seller_lat", "customer_lon", "customer_lat")]
    distance = F.when(ends[0].isNotNull() & ends[2].isNotNull(), great_circle_m(*ends))
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("lines"), F.avg(distance).alias("avg_distance_m"),
        ratio(F.sum("freight_value"), F.count("*")).alias("avg_freight"), F.avg("days").alias("avg_delivery_days"),
        (100 * ratio(F.count_if("on_time"), F.count("on_time"))).alias("on_time_rate"))
