"""Exactly-once micro-batch output: one folder per batch id.

``foreachBatch`` may run a batch again after a failure.  Each batch therefore
writes its rows to ``<log>/batch_id=<n>``, replacing that folder, so a replayed
batch overwrites its own earlier attempt and nothing is counted twice.  Readers
resolve the log by key (the latest batch, or the latest arrival, wins); a
compaction can fold the log into a snapshot at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.snapshots import filesystem


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/batch_id={batch_id}")


def log_exists(spark: SparkSession, log_dir: str) -> bool:
    fs, root = filesystem(spark, log_dir)
    return fs.exists(root) and any(s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(root))


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """All batches of a log (with their ``batch_id``), or an empty frame when none was written."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not log_exists(spark, log_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(log_dir)


def latest_per_key(log: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values."""
    w = F.max(F.struct(*order, *[c for c in columns if c not in order])).alias("w")
    return log.groupBy(*keys).agg(w).select(*keys, *[F.col(f"w.{c}").alias(c) for c in columns if c not in keys])
