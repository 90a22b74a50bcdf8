"""Previous-event lookups per key without one task per key.

"What did this application's status chain look like just before this
event?" is naturally a window ordered by time within each application. An
application caught in a sync loop can hold a large share of all events, and
a window partitioned by application alone would put them all in one task.
`previous_times` splits each key's timeline into hourly buckets instead:
the previous time inside a bucket comes from a window over (key, bucket),
and the first time of a bucket takes the last time of the key's previous
non-empty bucket, found by a window over the per-bucket maxima. The first
window holds one key-hour, the second one row per non-empty hour of a key,
both bounded however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root

_EPOCH = "1970-01-01 00:00:00"


def previous_times(df: DataFrame, key: str, ts: str, out_col: str = "previous_ts") -> DataFrame:
    """Distinct (key, ts) pairs of `df` with the key's latest strictly earlier ts.

    Rows with a NULL key or ts are ignored; the first time of a key gets NULL.
    """
    times = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts).distinct()
    bucket = F.timestamp_diff("HOUR", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))
    times = times.withColumn("_bucket", bucket)
    inside = times.withColumn(
        "_prev_in_bucket", F.lag(ts).over(Window.partitionBy(key, "_bucket").orderBy(ts)))
    buckets = times.groupBy(key, "_bucket").agg(F.max(ts).alias("_bucket_max"))
    before = buckets.withColumn(
        "_prev_bucket_max", F.lag("_bucket_max").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_prev_bucket_max")
    return (inside.join(before, [key, "_bucket"])
            .select(key, ts, F.coalesce("_prev_in_bucket", "_prev_bucket_max").alias(out_col)))


def previous_values(df: DataFrame, key: str, ts: str, value: str, out_col: str) -> DataFrame:
    """`df` with the value before each row's in its key's order by `ts`, then `value`; NULL for a key's first row.

    Works in hours like `previous_times`: the first row of an hour takes the
    last value of the key's previous non-empty hour. Rows need a `ts`.
    """
    hour = F.timestamp_diff("HOUR", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))
    rows = df.withColumn("_hour", hour)
    inside = F.lag(value).over(Window.partitionBy(key, "_hour").orderBy(ts, value))
    last = rows.groupBy(key, "_hour").agg(F.max(F.struct(ts, value))[value].alias("_last"))
    before = last.select(key, "_hour", F.lag("_last").over(Window.partitionBy(key).orderBy("_hour")).alias("_earlier"))
    return rows.withColumn("_inside", inside).join(before, [key, "_hour"]).withColumn(
        out_col, F.coalesce("_inside", "_earlier")).drop("_hour", "_inside", "_earlier")


def global_rank(df: DataFrame, order: list, out_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in `order` without a single-partition window.

    Rows are range-partitioned on the sort order, numbered inside each
    range, and shifted by the row counts of the earlier ranges (a table of
    one row per partition). `order` should be a total order for a unique
    numbering.
    """
    checkpoint_root(df.sparkSession)
    # Written once: ranges are sampled anew each time a frame is computed.
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
