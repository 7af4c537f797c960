"""Session-level helpers: the shared scratch folder and size-checked broadcasts.

The caller owns the `SparkSession`; nothing here starts or stops one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a join side only when rows x estimated row bytes stays below this.
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BROADCAST_LIMIT_CONF = "tickerlake.broadcastLimitBytes"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs that need to cut lineage or stage output write under it, so every
    executor and a restarted driver see the same files. When the setting is
    absent on a local master (tests, a laptop) a fresh temporary folder is
    made and registered; on a cluster the setting is required.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) can only name the folder by setting.
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        return root.rstrip("/")
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tickerlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write an intermediate result to the shared scratch folder and read it back.

    One job computes and writes it; later jobs read the written table
    instead of recomputing the plan, and a lost executor does not force a
    recomputation from the raw input.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared scratch root (not yet created)."""
    return f"{scratch_root(spark)}/tickerlake/{label}-{uuid.uuid4().hex}"


def broadcast_limit_bytes(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_LIMIT_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_LIMIT_BYTES


def broadcast_if_bounded(df: DataFrame, max_rows: int, row_bytes: int, limit_bytes: int) -> DataFrame:
    """Hint a broadcast when a proven row bound keeps the side under the limit.

    `max_rows` must be an upper bound on the rows of `df` that the caller
    has counted (for example the row count of a dimension table it comes
    from). Beyond the limit the side is left to a shuffle join, where
    adaptive execution can still split skewed partitions.
    """
    if max_rows * row_bytes <= limit_bytes:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer splits than the cluster has cores.

    A large input is read in many more splits than there are cores, and is
    returned unchanged (no shuffle). A small input stored as one or a few
    row groups would otherwise be parsed by a single task; spreading it
    lets every core share the per-row work.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Without a local SparkContext (Spark Connect) the split count is unknown: leave the scan as is.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df
