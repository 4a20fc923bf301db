"""Recommender jobs: purchase ratings, id indices, the split, ALS training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import recommend as rec
from mercato.plans.inputs import Tables
from mercato.plans.sql_common import with_blocks
from mercato.session import ensure_checkpoint_dir, job_dir, stored
from mercato.sources.tables import write_parquet

SEED = 42
TOP_N = 5
MAX_FILES = 4


def ratings_with_keys(t: Tables) -> DataFrame:
    return rec.interaction_ratings(t.orders, t.items, t.reviews, keep_keys=True)


def interaction_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rec.interaction_ratings(t.orders, t.items, t.reviews)


INTERACTION_RATINGS_SQL = with_blocks("clean_orders", "clean_order_items", "clean_reviews") + """
SELECT o.order_id, o.customer_id, i.product_id, i.price,
       CAST(coalesce(r.review_score, 3) AS DOUBLE) AS review_score,
       coalesce(r.review_score, 3) * (1 + ln(1 + CAST(i.price AS DOUBLE)) / 10) AS rating
FROM clean_orders o JOIN clean_order_items i ON i.order_id = o.order_id
LEFT JOIN clean_reviews r ON r.order_id = o.order_id"""


def id_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.index_ids(interaction_ratings(spark, data_dir))


ID_INDEXING_SQL = INTERACTION_RATINGS_SQL.replace("SELECT o.order_id, o.customer_id", ", ratings AS (SELECT o.order_id, o.customer_id") + """)
SELECT kind, id, frequency,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY frequency DESC, id) - 1 AS INTEGER) AS index
FROM (SELECT 'customer' AS kind, customer_id AS id, count(*) AS frequency FROM ratings GROUP BY 2
      UNION ALL SELECT 'product', product_id, count(*) FROM ratings GROUP BY 2)"""


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = rec.split_ratings(ratings_with_keys(Tables(spark, data_dir)), 0.8, SEED)
    return split.select("order_id", "customer_id", "product_id", "rating", "split")


def prepare(t: Tables):
    """Dense indices and the checkpointed train and test rows (with indices).

    The ratings are stored first: both indices and the split read them, some more than once.
    """
    ratings = stored(ratings_with_keys(t))
    indices = rec.index_ids(ratings)
    split = rec.with_indices(rec.split_ratings(ratings, 0.8, SEED), indices)
    ensure_checkpoint_dir(t.spark)
    split = split.checkpoint(eager=True)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    return indices, train, test


def train_model(t: Tables):
    indices, train, test = prepare(t)
    model = rec.train_als(train, rank=10, iterations=10, reg=0.1, seed=SEED)
    return model, indices, train, test


def run_recommender(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Train, write top-5 recommendations (at most four files), metrics and per-customer stats."""
    model, indices, train, test = train_model(t)
    recs_path = f"{out_dir}/recommendations"
    write_parquet(rec.recommend_top_n(model, indices, TOP_N).repartition(MAX_FILES), recs_path)
    write_parquet(rec.evaluate(model, train, test), f"{out_dir}/recommender_metrics", files=1)
    write_parquet(rec.recommendation_stats(spark.read.parquet(recs_path)),
                  f"{out_dir}/recommendation_stats")
    return spark.read.parquet(recs_path)


def recommender_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS, write the top five products per trained customer in at most four files."""
    return run_recommender(spark, Tables(spark, data_dir), job_dir(spark, data_dir, "recommender"))


def recommender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, train, test = train_model(Tables(spark, data_dir))
    return rec.evaluate(model, train, test).drop("baseline_rmse")


def recommendation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    model, indices, _, _ = train_model(Tables(spark, data_dir))
    return rec.recommendation_stats(rec.recommend_top_n(model, indices, TOP_N))
