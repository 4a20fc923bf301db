"""Customer analytics: RFM, segments, churn, proximity, lifecycle and cohorts."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import money, ratio

EARTH_RADIUS_M = 6_378_100.0


def customer_rfm(lines: DataFrame, as_of: date) -> DataFrame:
    """Per (customer, state): last purchase, lines bought, money spent, days since."""
    return (lines.groupBy("customer_id", "customer_state")
            .agg(F.max("order_purchase_timestamp").alias("last_purchase_date"),
                 F.count(F.lit(1)).alias("frequency"),
                 money(F.sum("amount")).alias("monetary_value"))
            .withColumn("recency_days",
                        F.datediff(F.lit(as_of), F.to_date("last_purchase_date")).cast(T.IntegerType())))


def customer_segments(rfm: DataFrame, vip: tuple[int, int] = (3, 300),
                      regular: tuple[int, int] = (2, 150)) -> DataFrame:
    """Four-way segment, first match wins: VIP, Regular, One-time, else Low-value."""
    f, m = F.col("frequency"), F.col("monetary_value")
    seg = (F.when((f >= vip[0]) & (m >= vip[1]), "VIP")
           .when((f >= regular[0]) & (m >= regular[1]), "Regular")
           .when(f == 1, "One-time")
           .otherwise("Low-value"))
    return rfm.withColumn("customer_segment", seg)


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers and mean spend per segment, largest first."""
    return (segments.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg(F.col("monetary_value").cast("double")).alias("avg_spend"))
            .orderBy(F.desc("count"), "customer_segment"))


def churn_status(rfm: DataFrame, as_of: date) -> DataFrame:
    """Churn label from days since the last purchase, longest-silent first."""
    days = F.datediff(F.lit(as_of), F.to_date("last_purchase_date")).cast(T.IntegerType())
    status = (F.when(F.col("days_since_last_purchase") > 180, "Churned")
              .when(F.col("days_since_last_purchase") > 90, "At Risk")
              .when(F.col("days_since_last_purchase") > 30, "Active")
              .otherwise("Very Active"))
    return (rfm.select("customer_id", "customer_state", "last_purchase_date",
                       days.alias("days_since_last_purchase"))
            .withColumn("status", status)
            .orderBy(F.desc("days_since_last_purchase"), "customer_id"))


def great_circle_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M):
    """Haversine distance in metres between two (lon, lat) points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def customers_near(locations: DataFrame, lon: float, lat: float, max_m: float = 50_000,
                   n: int = 10) -> DataFrame:
    """The ``n`` customers nearest to a point within ``max_m`` metres.

    A latitude band that contains the circle is filtered first; it is a plain
    range predicate, cheap to evaluate and pushable to a scan.
    """
    band = math.degrees(max_m / EARTH_RADIUS_M) + 1e-6
    d = great_circle_m(F.lit(lon), F.lit(lat), F.col("lon"), F.col("lat"))
    return (locations.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .filter(F.col("lat").between(lat - band, lat + band))
            .select("customer_id", "lon", "lat", d.alias("distance_m"))
            .filter(F.col("distance_m") <= max_m)
            .orderBy("distance_m", "customer_id").limit(n))


def acquisition(customers: DataFrame) -> DataFrame:
    """New accounts per signup month; a null signup date forms its own group."""
    return (customers.groupBy(F.trunc("signup_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def activation(lifecycle: DataFrame) -> DataFrame:
    """Customers with a first order and the mean days from signup to it."""
    return lifecycle.agg(
        F.countDistinct("customer_id").alias("customers_with_first_order"),
        F.avg(F.datediff("first_order_date", "signup_date").cast("double"))
        .alias("avg_days_to_first_order"))


def retention(cohorts: DataFrame) -> DataFrame:
    """Active customers per cohort and month number, and their share of the cohort."""
    return (cohorts.groupBy("cohort_month", "month_number")
            .agg(F.countDistinct("customer_id").alias("active_customers"),
                 F.max("first_month_size").alias("_size"))
            .select("cohort_month", "month_number", "active_customers",
                    (F.lit(100.0) * ratio(F.col("active_customers"), F.col("_size")))
                    .alias("retention_rate")))


def referral_count(referrals: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customer-to-customer referral edges whose ends are both known customers."""
    ids = customers.select("customer_id")
    edges = (referrals.select("referrer_id", "referred_id").distinct()
             .join(ids.withColumnRenamed("customer_id", "referrer_id"), "referrer_id", "left_semi")
             .join(ids.withColumnRenamed("customer_id", "referred_id"), "referred_id", "left_semi"))
    return edges.agg(F.count(F.lit(1)).alias("total_referrals"))


def rfm_loyalty_segments(customer_docs: DataFrame, as_of: date, n: int = 100) -> DataFrame:
    """Loyalty segment from the documents' nested profile, top ``n`` by lifetime value."""
    recency = F.datediff(F.lit(as_of), F.col("profile.last_purchase_date")).cast(T.IntegerType())
    freq = F.col("profile.total_orders")
    seg = (F.when((F.col("recency") <= 90) & (F.col("frequency") >= 5), "Champions")
           .when((F.col("recency") <= 180) & (F.col("frequency") >= 3), "Loyal")
           .otherwise("At Risk"))
    return (customer_docs.select(F.col("_id").alias("customer_id"),
                                 F.col("customer_city").alias("city"),
                                 F.col("customer_state").alias("state"),
                                 recency.alias("recency"), freq.alias("frequency"),
                                 F.col("profile.lifetime_value").alias("monetary"))
            .withColumn("rfm_segment", seg)
            .orderBy(F.desc("monetary"), "customer_id").limit(n))
