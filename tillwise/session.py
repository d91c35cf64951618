"""Spark session settings and shared storage locations.

Every job in this package is a plain DataFrame transformation; the caller owns
the session, and jobs change only how its shuffles are cut up, to fit their tables
(:func:`fit_shuffles`).  :func:`build_session` gives the settings the jobs are tuned for
(adaptive execution with skew-join splitting, a UTC session clock, no UI), and
:func:`shared_dir` hands out folders under the cluster's checkpoint directory
for tables the jobs write and for cutting long lineages.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins at run time
# (broadcast only when the measured side is small, split skewed partitions such
# as the best-selling product's), and a fixed UTC clock keeps date parts stable.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints cut lineage in iterative jobs; remove their files once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tillwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`SESSION_DEFAULTS` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Rows of a job's largest table for each partition that its shuffles begin with.
SHUFFLE_ROWS = 250_000
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Order lines take so few bytes in a shuffle that Spark's own sizes, four times these, let millions of them into one task.
SHUFFLE_SIZES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
                 "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m"}


def fit_shuffles(table: DataFrame) -> None:
    """Let shuffles begin with partitions in proportion to the rows of ``table``, a stored one.

    A set number of partitions would give each task more to sort and aggregate as the tables
    grow.  Adaptive execution joins small partitions again.  Sizes that the caller set stay.
    """
    conf = table.sparkSession.conf
    least = int(conf.get("spark.sql.shuffle.partitions"))
    conf.set(INITIAL_PARTITIONS, str(max(least, -(-table.count() // SHUFFLE_ROWS))))
    for key, size in SHUFFLE_SIZES.items():
        if conf.get(key, None) is None:
            conf.set(key, size)


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that the session's shuffles begin with."""
    return int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session has none, a folder in the warehouse serves instead: every
    executor can reach the warehouse, which a temporary folder can't promise.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of a table that a job keeps for the data at ``source`` (a path).

    It is the same in every application, so a later run goes on where the last one
    ended.  If other data takes the place of ``source``, so that its oldest file is
    another one, a new folder begins.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    oldest = min(((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files if f.getLen()), default="")
    return f"{root.rstrip('/')}/tillwise/{sha256(f'{source} {oldest}'.encode()).hexdigest()[:16]}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used by iterative jobs (label propagation, level-wise itemset mining) and
    wherever a partition assignment must stay fixed between two reads.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
