"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int | None = None,
                  app_name: str = "wardflow") -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    UTC session time zone, adaptive execution with skew-join splitting, no web UI, and
    a private checkpoint folder when Spark's own defaults name none.
    On a cluster, configure the session through the cluster's own launcher instead.
    """
    if shuffle_partitions is None:
        shuffle_partitions = (os.cpu_count() or 8) if cores == "*" else int(cores)
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get(CHECKPOINT_CONF, None) and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints, job outputs and stream progress.

    This is ``spark.checkpoint.dir``, or the folder given to
    ``SparkContext.setCheckpointDir`` where that setting is unset (``local_session``
    does so).  With neither, the job fails: a machine-local folder chosen here would
    not survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext handle (Spark Connect)
        context = None
    if not path and context is not None:
        path = context.getCheckpointDir()
    if not path:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/wardflow/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage at a reliable checkpoint.

    For intermediates that several later steps read: without it each step would
    recompute the whole chain.  The rows are cached while the checkpoint is
    written (so they are computed once, not twice) and the checkpoint lives in the
    shared folder, so a lost executor re-reads it instead of replaying the chain.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The compact form of ``materialize`` for tables that several later steps read.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
