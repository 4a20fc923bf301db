"""mercato: marketplace analytics on Spark.

Profiles, validates and cleans the raw order-system tables of an online
marketplace, models them as a sales fact table, nested documents and a
purchase graph, and computes sales, delivery, customer, graph and
recommendation analytics.  Every job is a lazy DataFrame plan; the named
jobs in :mod:`mercato.plans` take ``(spark, data_dir)`` and return a
DataFrame.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
