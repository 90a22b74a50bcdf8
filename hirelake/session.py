"""Session settings and shared-storage locations.

The library never builds its own SparkSession; callers pass theirs in.
`recommended_conf` lists the runtime settings the jobs are designed for, and
`work_root` finds the shared folder the cluster names in
``spark.checkpoint.dir`` so that written tables and checkpoints survive the
loss of an executor.
"""

from __future__ import annotations

import datetime as dt
import uuid
import weakref

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Runtime SQL settings the plans assume. AQE re-plans joins and coalesces
# shuffle partitions at run time; skew-join splitting keeps a hot key (one
# posting, candidate or application can hold a large share of all rows) from
# landing in a single task. All timestamps are zone-less and UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Ids given out one after another take a few bytes each in Parquet, but over a hundred in a broadcast table. Without
    # this, Spark takes tables of millions of ids for small ones and broadcasts them to every task.
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Event tables hold one folder per date and load; list a few thousand
    # folders on the driver instead of launching a listing job per read.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Whether Spark deletes a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings in RECOMMENDED_CONF on `spark`."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises when none is set: jobs that write tables or checkpoints need a
    folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or NFS) reachable from every executor"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/hirelake/{name}-{uuid.uuid4().hex[:12]}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` to the shared folder and return it as read back.

    The rows are computed once and their lineage is cut. The copy outlives any
    executor and holds no memory; like Spark's own checkpoints it stays until
    the owner of the folder clears it, or until `drop_staged`.
    """
    spark = frame.sparkSession
    path = work_root(spark, name)
    # Nothing reads the shuffles of a finished write again, so they need not wait for garbage collection.
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    copy = spark.read.schema(frame.schema).parquet(path)
    _STAGED_IN[copy] = path
    return copy


# Folders of the copies that `staged` made in this run.
_STAGED_IN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def drop_staged(*copies: DataFrame) -> None:
    """Delete copies that `staged` returned, once nothing reads them or frames built on them any more."""
    for copy in copies:
        path = _STAGED_IN.pop(copy)
        context = copy.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def ts_literal(value: object) -> Column:
    """A TimestampNTZ literal for a run time, independent of any time zone setting."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")
