"""Streaming jobs over the order status log and the order headers.

* Current status per order: the log is de-duplicated on ``change_id`` (Spark
  keeps the ids seen in its state store) and aggregated per order with the
  latest change, so late, out-of-order and repeated events give the same
  result as the batch computation.
* Status changes per hour: the same de-duplication, then a count per
  (hour, status, order); the hourly report sums it up.  No event is dropped
  for lateness.
* Hourly orders with a watermark: orders counted per hour of ``order_ts``; an
  hour is emitted once the watermark (latest order time seen minus the allowed
  lateness) passes its end, and orders arriving later than that are dropped.

The current status is upserted into a table by order.  Other aggregates are
written per batch id (update output mode).  Either way, a restarted query continues
from its checkpoint without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.normalize import status_code
from tillwise.sources import merge, ranged
from tillwise.streaming.logs import latest_per_key, read_log, write_batch

STATUS_LOG_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

ORDER_HEADERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()), T.StructField("order_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CURRENT_STATUS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("status_at", T.TimestampNTZType()),
    T.StructField("changes", T.LongType()),
])

HOURLY_CHANGES_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("order_id", T.LongType()), T.StructField("changes", T.LongType()),
])

HOURLY_ORDERS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("orders", T.LongType()),
])


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, log_dir: str, checkpoint_dir: str, mode: str, available_now: bool,
           processing_time: str | None, write=write_batch) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode)
              .foreachBatch(lambda batch, batch_id: write(batch, log_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def hour_start(ts: str) -> F.Column:
    """The wall-clock hour a time falls in, as a time without zone."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def deduplicated_changes(log_stream: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Each change once.

    Without a horizon every change id ever seen stays in the state store, which
    is exact whatever the lateness.  With ``dedupe_horizon`` (e.g. ``"7 days"``)
    ids are forgotten once the event time passes the watermark, which bounds
    the state; changes arriving later than the horizon are then dropped.
    """
    if dedupe_horizon is None:
        return log_stream.dropDuplicates(["change_id"])
    return (log_stream.withColumn("event_time", F.col("changed_at").cast("timestamp"))
            .withWatermark("event_time", dedupe_horizon)
            .dropDuplicatesWithinWatermark(["change_id"]).drop("event_time"))


def upsert_status(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Put a batch's orders in place of their older rows; only the id ranges that it touches are rewritten."""
    columns = tuple(CURRENT_STATUS_SCHEMA.names)
    ranged.upsert_ranges(batch.sparkSession, table_dir, batch, "order_id", columns,
                         lambda current, new: merge.upsert(current, new, "order_id", columns))


def start_current_status(log_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                         processing_time: str | None = None, dedupe_horizon: str | None = None) -> StreamingQuery:
    """Maintain a table with one row per order, its latest status, from the streamed status log.

    A batch emits the whole state of each order that it changes, so repeating a
    batch after a stop writes the same rows again.
    """
    latest = F.max(F.struct("changed_at", "change_id", "status", "reason"))
    per_order = (deduplicated_changes(log_stream, dedupe_horizon).groupBy("order_id")
                 .agg(latest.alias("last"), F.count(F.lit(1)).alias("changes"))
                 .select("order_id", status_code("last.status").alias("status"),
                         F.col("last.reason").alias("reason"), F.col("last.changed_at").alias("status_at"),
                         "changes"))
    return _start(per_order, out_dir, checkpoint_dir, "update", available_now, processing_time, upsert_status)


def current_status_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current status table, empty before the first batch."""
    if not ranged.table_exists(spark, out_dir):
        return spark.createDataFrame([], CURRENT_STATUS_SCHEMA)
    return ranged.read_ranged(spark, out_dir, CURRENT_STATUS_SCHEMA.names)


def start_status_changes_per_hour(log_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                  available_now: bool = True, processing_time: str | None = None,
                                  dedupe_horizon: str | None = None) -> StreamingQuery:
    """Count distinct status changes per (hour, status, order) as the log streams in."""
    counts = (deduplicated_changes(log_stream, dedupe_horizon)
              .groupBy(hour_start("changed_at").alias("window_start"), status_code("status").alias("status"),
                       "order_id")
              .agg(F.count(F.lit(1)).alias("changes")))
    return _start(counts, out_dir, checkpoint_dir, "update", available_now, processing_time)


def status_changes_per_hour_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Changes and distinct orders per (hour, status)."""
    log = read_log(spark, out_dir, HOURLY_CHANGES_SCHEMA)
    latest = latest_per_key(log, ["window_start", "status", "order_id"], ["batch_id"], ["changes"])
    return (latest.groupBy("window_start", "status")
            .agg(F.sum("changes").alias("changes"), F.count(F.lit(1)).alias("orders")))


def start_hourly_orders_watermarked(orders_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                    lateness: str = "2 hours", available_now: bool = True,
                                    processing_time: str | None = None) -> StreamingQuery:
    """Hourly order counts by order time, each hour final once the watermark passes it.

    Repeated deliveries of an order within the lateness limit count once.  The
    event time is the order time read in the session time zone.
    """
    events = (orders_stream.where(F.col("order_ts").isNotNull())
              .withColumn("event_time", F.col("order_ts").cast("timestamp")))
    counts = (events.withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["order_id"])
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("orders"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "orders"))
    return _start(counts, out_dir, checkpoint_dir, "append", available_now, processing_time)


def hourly_orders_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed hours emitted so far (each hour is emitted once, in append mode)."""
    log = read_log(spark, out_dir, HOURLY_ORDERS_SCHEMA)
    return latest_per_key(log, ["window_start"], ["batch_id"], ["window_start", "window_end", "orders"])
