"""Click-stream jobs: minute buckets (batch and streaming), latest events, time-series load.

Streaming jobs read a table as a stream of new files with an explicit schema,
keep a reliable checkpoint and write idempotently, so a restart resumes where
it stopped without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.sources.schemas import RAW_SCHEMAS


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream of new files with the declared schema.

    The table may be one file or a folder that receives new files; a single
    file is read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def minute_buckets(activity: DataFrame) -> DataFrame:
    """Per customer and minute over a table: distinct events, first and last event time."""
    events = activity.filter(F.col("customer_id").isNotNull()).dropDuplicates(["event_id"])
    return (events.groupBy("customer_id", F.date_trunc("minute", "event_time").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"))
            .select("customer_id", F.col("bucket_start").cast("timestamp_ntz").alias("bucket_start"),
                    "events", "first_event", "last_event"))


def latest_events(activity: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's ``n`` newest events (ties by event id, newest first).

    The per-customer ``row_number`` filter is planned as a window group
    limit, so each task keeps at most ``n`` rows per customer before the
    shuffle and a very active customer never moves all its events.
    """
    events = activity.filter(F.col("customer_id").isNotNull()).dropDuplicates(["event_id"])
    w = Window.partitionBy("customer_id").orderBy(F.desc("event_time"), F.desc("event_id"))
    return (events.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "event_id", "event_type",
                    "event_time", "product_id", "session_id"))


def start_minute_buckets(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                         watermark: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Maintain minute buckets on a click-stream with an event-time watermark.

    Repeats are dropped by (event_id, event time) inside the watermark.  The
    aggregate runs in update mode and each micro-batch writes its changed
    buckets to its own ``batch_id`` folder (overwritten on replay), so output
    is idempotent; :func:`read_minute_buckets` keeps each bucket's newest
    version.  Rows behind the watermark may be dropped.
    """
    events = (stream.filter(F.col("customer_id").isNotNull())
              .withColumn("_ts", F.col("event_time").cast("timestamp"))
              .withWatermark("_ts", watermark)
              .dropDuplicates(["event_id", "_ts"]))
    buckets = (events.groupBy("customer_id", F.window("_ts", "1 minute").alias("_w"))
               .agg(F.count(F.lit(1)).alias("events"), F.min("_ts").alias("_first"),
                    F.max("_ts").alias("_last")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("customer_id", F.col("_w.start").cast("timestamp_ntz").alias("bucket_start"),
                      "events", F.col("_first").cast("timestamp_ntz").alias("first_event"),
                      F.col("_last").cast("timestamp_ntz").alias("last_event"))
         .write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}"))

    writer = (buckets.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_minute_buckets(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest version of every bucket written by :func:`start_minute_buckets`."""
    rows = spark.read.parquet(sink_dir)
    return (rows.groupBy("customer_id", "bucket_start")
            .agg(F.max_by(F.struct("events", "first_event", "last_event"), F.col("batch_id")).alias("_v"))
            .select("customer_id", "bucket_start", "_v.events", "_v.first_event", "_v.last_event"))


def start_timeseries_load(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                          lateness: str = "96 hours", available_now: bool = True) -> StreamingQuery:
    """Append the click-stream to a table partitioned by event date, each event once.

    Redelivered events are dropped by event id while their event time is
    within ``lateness`` of the newest time seen, which keeps the state
    bounded and still admits rows arriving up to 72 hours late.  The file
    sink's commit log makes a restart neither lose nor repeat rows.
    """
    events = (stream.withColumn("_ts", F.col("event_time").cast("timestamp"))
              .withWatermark("_ts", lateness)
              .dropDuplicatesWithinWatermark(["event_id"])
              .drop("_ts")
              .withColumn("event_date", F.to_date("event_time"))
              .repartition("event_date"))
    writer = (events.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .partitionBy("event_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_timeseries(spark: SparkSession, sink_dir: str) -> DataFrame:
    cols = [f.name for f in RAW_SCHEMAS["customer_activity"].fields]
    return spark.read.parquet(sink_dir).select(*cols)
