"""Products left in carts, kept as a table that follows the click-stream.

What became of a product in a session follows from the last event that concerns its cart entry.  Taking
the last one is indifferent to order and repeats, so every micro-batch only writes the last event of each
(session, product) among its own rows, and the table is the last one over all batches.  Rows that arrive
late, twice or again after a restart therefore need no state and no watermark, and none is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.sources.versions import read_current, write_version

CART_EVENTS = ("add_to_cart", "remove_from_cart", "purchase")
#: The table's partitions: carts whose last event added the product, and all others.
LEFT, SETTLED = "left_behind", "settled"
COLUMNS = ("session_id string, product_id string, event_time timestamp_ntz, event_id long, event_type string, "
           "customer_id string")
TABLE = f"{COLUMNS}, through_batch long, state string"


def last_cart_events(events: DataFrame) -> DataFrame:
    """The last cart event of each (session, product), ties going to the greatest event id."""
    last = F.max(F.struct("event_time", "event_id", "event_type", "customer_id")).alias("last")
    return events.groupBy("session_id", "product_id").agg(last).select("session_id", "product_id", "last.*")


def start_cart_changes(stream: DataFrame, changes_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's last cart events to a folder of its own, replaced when a batch is replayed."""
    events = stream.where(F.col("event_type").isin(*CART_EVENTS) & F.col("product_id").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        last_cart_events(batch).write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def publish_carts(spark: SparkSession, changes_dir: str, table_dir: str) -> DataFrame:
    """Bring the table up to date with all changes since its last version.

    A version keeps the last event of every cart entry, split by whether it is still left behind, so
    later changes are merged into it without reading older ones again, and readers of the products
    left behind don't see the others.
    """
    changes = spark.read.schema(f"{COLUMNS}, batch_id long").parquet(changes_dir)
    current = read_current(spark, table_dir, TABLE)
    if current is not None:
        merged = current.agg(F.max("through_batch")).first()[0]
        # The last merged batch counts again: it may have been replayed since.
        changes = changes.where(F.col("batch_id") >= F.lit(-1 if merged is None else merged))
    through = changes.agg(F.max("batch_id")).first()[0]
    if through is None:
        return read_carts(spark, table_dir)
    events = changes.drop("batch_id")
    if current is not None:
        events = events.unionByName(current.drop("through_batch", "state"))
    state = F.when(F.col("event_type") == "add_to_cart", LEFT).otherwise(SETTLED)
    write_version(last_cart_events(events).withColumn("through_batch", F.lit(through)).withColumn("state", state),
                  table_dir, ["state"])
    return read_carts(spark, table_dir)


def read_carts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Products left behind: session, product, customer (null if anonymous) and when it was added."""
    return (read_current(spark, table_dir, TABLE).where(F.col("state") == LEFT)
            .select("session_id", "product_id", "customer_id", F.col("event_time").alias("added_at")))
