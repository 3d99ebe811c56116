"""Session construction and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written against.  AQE re-plans joins at run
# time (broadcasting a side only once its measured size is below the threshold) and
# splits skewed shuffle partitions, which the rating data needs: one business can hold
# a large share of all rows.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A feed line that repeats a key is still JSON; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (one entry per user-business pair for the current ratings) lives
    # in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "sparkrec", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configured_shared_dir(spark: SparkSession) -> str | None:
    """``spark.checkpoint.dir`` of the session (or the context's checkpoint folder), if any."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return path.rstrip("/") if path else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and staged tables go below it, so that every
    executor (and a restarted driver) sees them.  A session in a single local process has
    only one machine to share with, so there an unset folder becomes a new temporary one;
    on a cluster an unset folder is an error.
    """
    path = configured_shared_dir(spark)
    if path:
        return path
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkrec-"))
    return configured_shared_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpointing points at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to this run and purpose."""
    return f"{shared_dir(spark)}/sparkrec/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used for an intermediate that several branches of one job consume (the current
    ratings, say): every branch then scans the written table - with column pruning and
    filter pushdown - instead of recomputing its aggregation and shuffle, and the
    lineage is cut, so a lost executor never replays the upstream stages.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df):
    """Reliable ``checkpoint()`` into the shared folder (not a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
