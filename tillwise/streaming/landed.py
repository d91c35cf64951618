"""Continuous ingestion of landed CSV lines with Structured Streaming.

Landed lines are read as a stream (any file source whose rows are
``file_name, line_no, line, arrived_at``).  Each micro-batch is parsed with the
same rules as the batch landing jobs; valid records are upserted into a
range-partitioned table of the feed (only the touched ranges are rewritten)
and bad lines go to a quarantine log written per batch id.  Progress lives in
the checkpoint folder, so a stopped query restarts where it left off.

When one key has several records, the line that arrived last wins.  That rule
depends on the lines' own arrival stamps, not on the order or grouping in
which batches are processed, and applying a batch twice changes nothing, so
the final table equals the batch landing job over all lines.

The revenue-per-day stream keeps its own range-partitioned tables of resolved
orders, lines and per-order totals, so each batch touches only the orders it
brings and adds the difference to the per-day result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.money import as_money, money_sum
from tillwise.operators.keys import rows_with_keys
from tillwise.session import cut_lineage
from tillwise.sources import landing, ranged
from tillwise.sources.snapshots import has_snapshot, is_complete, read_latest, write_snapshot
from tillwise.streaming.logs import latest_per_key, read_log, write_batch

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("arrived_at", T.TimestampNTZType()),
])

ARRIVAL = ["arrived_at", "file_name", "line_no"]


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream from Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _record_schema(layout: landing.FeedLayout, parsed_schema: T.StructType) -> T.StructType:
    names = list(layout.columns) + ARRIVAL
    return T.StructType([parsed_schema[n] for n in names])


def _parsed_schema(spark: SparkSession, layout: landing.FeedLayout) -> T.StructType:
    return layout.parsed(spark.createDataFrame([], LANDED_LINES_SCHEMA)).schema


def _write_feed_batch(batch: DataFrame, layout: landing.FeedLayout, sink_dir: str, batch_id: int) -> None:
    """Upsert the batch's valid records into the feed's range table (the last
    arrival wins, so a replayed batch changes nothing) and log its bad lines."""
    parsed = layout.parsed(batch)
    cols = tuple(layout.columns) + tuple(ARRIVAL)
    ranged.upsert_ranges(batch.sparkSession, f"{sink_dir}/table", parsed.where(F.col("reason").isNull()),
                         layout.key, cols, _arrival_merge(layout.key, cols))
    write_batch(landing.quarantined(parsed), f"{sink_dir}/quarantine", batch_id)


def start_feed_ingest(lines: DataFrame, layout: landing.FeedLayout, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting one feed of the landed-line stream into ``sink_dir``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_feed_batch(batch, layout, sink_dir, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def ingested_table(spark: SparkSession, layout: landing.FeedLayout, sink_dir: str) -> DataFrame:
    """The typed table: one row per key, the last-arriving valid record."""
    if not ranged.table_exists(spark, f"{sink_dir}/table"):
        return spark.createDataFrame([], _record_schema(layout, _parsed_schema(spark, layout))).select(*layout.columns)
    return ranged.read_ranged(spark, f"{sink_dir}/table", layout.columns)


def ingested_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Each invalid line once, identified by (file_name, line_no)."""
    schema = T.StructType([*LANDED_LINES_SCHEMA.fields, T.StructField("reason", T.StringType())])
    log = read_log(spark, f"{sink_dir}/quarantine", schema)
    return log.dropDuplicates(["file_name", "line_no"]).select(*landing.QUARANTINE_COLUMNS)


def daily_revenue_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, lines and orders per order date over landed orders and their landed lines."""
    kept = items.join(orders.select("order_id", F.to_date("order_ts").alias("order_date")), "order_id")
    return (kept.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(money_sum("subtotal").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders")))


ORDER_TOTAL_COLUMNS = ("order_id", "order_date", "rev", "rev_n", "lines")
DAILY_COLUMNS = ("order_date", "rev", "rev_n", "lines", "orders")


def _arrival_merge(key: str, columns: tuple[str, ...]):
    """Merge for ranged tables of landed records: the last-arriving record per key wins."""
    def merge(current: DataFrame, source: DataFrame) -> DataFrame:
        both = current.unionByName(source)
        return latest_per_key(both, [key], ARRIVAL, list(columns)).select(*columns)
    return merge


def _order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order with kept lines: its date, exact revenue with non-NULL count, and line count."""
    kept = items.join(orders.select("order_id", F.to_date("order_ts").alias("order_date")), "order_id")
    return (kept.where(F.col("order_date").isNotNull()).groupBy("order_id", "order_date")
            .agg(F.coalesce(F.sum(as_money("subtotal")), F.lit(0).cast("decimal(28,2)")).cast("decimal(38,2)")
                 .alias("rev"), F.count("subtotal").alias("rev_n"), F.count(F.lit(1)).alias("lines")))


def _apply_daily_batch(batch: DataFrame, sink_dir: str, batch_id: int) -> None:
    spark = batch.sparkSession
    order_cols = tuple(landing.ORDERS.columns) + tuple(ARRIVAL)
    item_cols = tuple(landing.ORDER_ITEMS.columns) + tuple(ARRIVAL)
    orders_dir, items_dir = f"{sink_dir}/orders", f"{sink_dir}/order_items"
    totals_dir, daily_dir = f"{sink_dir}/order_totals", f"{sink_dir}/daily"
    parsed_orders = landing.ORDERS.parsed(batch)
    parsed_items = landing.ORDER_ITEMS.parsed(batch)
    write_batch(landing.quarantined(parsed_orders).unionByName(landing.quarantined(parsed_items)),
                f"{sink_dir}/quarantine", batch_id)
    src_orders = parsed_orders.where(F.col("reason").isNull()).select(*order_cols)
    src_items = parsed_items.where(F.col("reason").isNull()).select(*item_cols)
    # Orders this batch can change: its orders, its lines' orders, and the
    # orders its lines belonged to before.  Saved per batch id, so a replayed
    # batch uses the same list even after the tables were updated.
    touched_dir = f"{sink_dir}/touched/batch_id={batch_id}"
    if not is_complete(spark, touched_dir):
        previous = (ranged.read_ranged(spark, items_dir, item_cols).join(src_items.select("order_item_id"),
                                                                         "order_item_id", "left_semi")
                    if ranged.table_exists(spark, items_dir) else src_items.limit(0)).select("order_id")
        (src_orders.select("order_id").unionByName(src_items.select("order_id")).unionByName(previous)
         .distinct().write.mode("overwrite").parquet(touched_dir))
    touched = spark.read.parquet(touched_dir)
    ranged.upsert_ranges(spark, orders_dir, src_orders, "order_id", order_cols, _arrival_merge("order_id", order_cols))
    ranged.upsert_ranges(spark, items_dir, src_items, "order_item_id", item_cols,
                         _arrival_merge("order_item_id", item_cols))
    orders = rows_with_keys(ranged.read_ranged(spark, orders_dir, order_cols), touched, "order_id")
    items = rows_with_keys(ranged.read_ranged(spark, items_dir, item_cols), touched, "order_id")
    after = cut_lineage(_order_totals(orders, items))
    daily_schema = "order_date date, rev decimal(38,2), rev_n bigint, lines bigint, orders bigint, batch_id bigint"
    daily = read_latest(spark, daily_dir) if has_snapshot(spark, daily_dir) else spark.createDataFrame([], daily_schema)
    # A replayed batch whose result was already written only finishes the totals table.
    if daily.where(F.col("batch_id") == batch_id).limit(1).count() == 0:
        before = (rows_with_keys(ranged.read_ranged(spark, totals_dir, ORDER_TOTAL_COLUMNS), touched, "order_id")
                  .where(F.col("order_date").isNotNull())
                  if ranged.table_exists(spark, totals_dir) else after.limit(0))
        signed = (after.withColumn("n", F.lit(1))
                  .unionByName(before.select("order_id", "order_date", (-F.col("rev")).alias("rev"),
                                             (-F.col("rev_n")).alias("rev_n"), (-F.col("lines")).alias("lines"),
                                             F.lit(-1).alias("n"))))
        delta = (signed.groupBy("order_date")
                 .agg(F.sum("rev").alias("rev"), F.sum("rev_n").alias("rev_n"), F.sum("lines").alias("lines"),
                      F.sum("n").alias("orders")))
        merged = (daily.select(*DAILY_COLUMNS).unionByName(delta).groupBy("order_date")
                  .agg(*[F.sum(c).alias(c) for c in DAILY_COLUMNS[1:]])
                  .where(F.col("lines") > 0).withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        write_snapshot(merged, daily_dir)
    # Orders that lost all their lines keep a row of zeros: a range without rows would not be rewritten.
    stored = touched.where(F.col("order_id").isNotNull()).join(after, "order_id", "left").na.fill(
        0, ["rev", "rev_n", "lines"]).withColumn("rev", F.col("rev").cast("decimal(38,2)"))
    ranged.upsert_ranges(spark, totals_dir, stored, "order_id", ORDER_TOTAL_COLUMNS,
                         lambda cur, src: cur.join(touched, "order_id", "left_anti").unionByName(src),
                         extra_ranges=touched)


def start_daily_revenue(lines: DataFrame, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep revenue per order date current as order and order-line files land.

    Lines may land before or after their order.  Each batch updates range
    tables of the resolved orders and lines (last arrival wins), recomputes the
    totals of only the orders the batch touches, and adds the difference to
    the per-day result.  Work per batch follows the batch, not the history.
    A replayed batch is recognised by its id in the per-day result.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _apply_daily_batch(batch, sink_dir, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def streamed_daily_revenue(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Revenue, lines and orders per order date as of the last processed batch."""
    if not has_snapshot(spark, f"{sink_dir}/daily"):
        return spark.createDataFrame([], "order_date date, revenue double, lines bigint, orders bigint")
    return read_latest(spark, f"{sink_dir}/daily").select(
        "order_date", F.when(F.col("rev_n") > 0, F.col("rev").cast("double")).alias("revenue"), "lines", "orders")
