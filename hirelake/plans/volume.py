"""Row volumes over time: days that differ from their weekday's usual volume, and active applications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.sources.tables import TableStore

WEEKS = 12
MOST_SPREADS = 5
DAILY_ACTIVE = "daily_active_applications"
# 2^14 registers estimate within 0.8% (one standard deviation).
SKETCH_BITS = 14


def median(values: Column, count: int) -> Column:
    """The median of an array of `count` numbers."""
    in_order = F.sort_array(values)
    return (F.get(in_order, F.lit((count - 1) // 2)) + F.get(in_order, F.lit(count // 2))) / 2


def volume_anomalies(days: dict[str, Column], tables: dict[str, DataFrame]) -> DataFrame:
    """Days on which a table got far fewer or more rows than on the same weekday of the twelve weeks before.

    `days` names the date column of each table. The usual volume is the median
    of those weeks, the spread the median of their distances from it (at least
    1); a day is an anomaly beyond MOST_SPREADS spreads. Both ignore a few odd
    weeks, so one outage doesn't hide the next. Days without rows count 0.
    Only dates with all twelve earlier ones within the table's range are
    judged. Rows are counted per day first; what follows has a row per day.
    """
    counted = None
    for name, day in days.items():
        counts = tables[name].groupBy(day.alias("day")).agg(F.count("*").alias("n")).where("day IS NOT NULL").select(
            F.lit(name).alias("table_name"), "day", "n")
        counted = counts if counted is None else counted.unionAll(counts)
    calendar = counted.groupBy("table_name").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "table_name", F.explode(F.sequence("first", "last")).alias("day"))
    weekday = Window.partitionBy("table_name", F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    rows = (calendar.join(counted, ["table_name", "day"], "left")
            .withColumn("row_count", F.coalesce("n", F.lit(0)))
            .withColumn("weeks", F.collect_list("row_count").over(weekday)).where(F.size("weeks") == WEEKS)
            .withColumn("expected_rows", median(F.col("weeks"), WEEKS)))
    apart = F.transform("weeks", lambda n: F.abs(n - F.col("expected_rows")))
    spread = F.greatest(median(apart, WEEKS), F.lit(1.0))
    return rows.select("table_name", "day", "row_count", "expected_rows", (
        F.abs(F.col("row_count") - F.col("expected_rows")) > MOST_SPREADS * spread).alias("is_anomaly"))


def store_daily_active(store: TableStore, raw_events: DataFrame) -> None:
    """Store a sketch of each date's applications, from which their number over any range of dates can be told."""
    store.overwrite(DAILY_ACTIVE, raw_events.where(
        F.col("event_timestamp").isNotNull() & F.col("application_id").isNotNull()).groupBy(
            F.to_date("event_timestamp").alias("event_date")).agg(
                F.hll_sketch_agg("application_id", F.lit(SKETCH_BITS)).alias("applications")))


def active_applications(daily: DataFrame, days: int = 28) -> DataFrame:
    """Per date with events: about how many applications had one on it or in the `days` - 1 days before.

    Reads the stored daily sketches, not the events. An application that is
    active on several days counts once.
    """
    covers = F.explode(F.sequence("event_date", F.date_add("event_date", days - 1)))
    return (daily.select(covers.alias("event_date"), "applications").join(daily.select("event_date"), "event_date", "left_semi")
            .groupBy("event_date").agg(F.hll_sketch_estimate(F.hll_union_agg("applications")).alias("active_applications")))
