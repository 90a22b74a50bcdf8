"""Forecasts for applications without a decision, learnt from how earlier ones went on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.plans.outcomes import DECIDED
from hirelake.plans.summaries import HIRED
from hirelake.session import staged, ts_literal

HORIZON_DAYS = 90
#: Earlier days to learn from, and how far apart they lie.
LOOKS_BACK = 8
DAYS_BETWEEN = 30
#: A group's rate counts as much as that of the wider group once it has this many applications.
SMOOTHING = 50


def states(events: DataFrame, days: list[dt.datetime]) -> DataFrame:
    """(application_id, day, status, idle, hired): applications undecided on each of `days`.

    status is that of the latest event before the day, and idle the time since
    then in steps that grow with it. hired says whether the application gets
    hired from the day on within HORIZON_DAYS. One aggregation with a fixed
    number of values per application covers all days.
    """
    ts, status = F.col("event_timestamp"), F.col("new_status")

    def seen(day: dt.datetime) -> Column:
        end = day + dt.timedelta(days=HORIZON_DAYS)
        past = ts < ts_literal(day)
        return F.struct(
            ts_literal(day).alias("day"),
            F.max(F.when(past, F.struct(ts.alias("ts"), status.alias("status")))).alias("last"),
            F.coalesce(F.bool_or(past & status.isin(DECIDED)), F.lit(False)).alias("decided"),
            F.coalesce(F.bool_or(~past & (ts < ts_literal(end)) & (status == HIRED)), F.lit(False)).alias("hired"))

    rows = events.groupBy("application_id").agg(F.array(*map(seen, days)).alias("days"))
    idle = F.floor(2 * F.log2(1 + F.datediff("day", "last.ts"))).cast("int")
    return rows.select("application_id", F.inline("days")).where("last IS NOT NULL AND NOT decided").select(
        "application_id", "day", F.col("last.status").alias("status"), idle.alias("idle"), "hired")


def smoothed(hired: Column, all_of: Column, wider: Column) -> Column:
    """The share hired in a group, drawn towards that of a wider group when it is small."""
    return (F.coalesce(hired, F.lit(0)) + SMOOTHING * wider) / (F.coalesce(all_of, F.lit(0)) + SMOOTHING)


def forecast_hires(fct_workflow_events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """(application_id, hire_chance): the chance of a hire within HORIZON_DAYS of `cutoff`, per undecided application.

    Uses only events before the cutoff. The chance is the share that was hired
    among applications with the same status and time since the last event on
    LOOKS_BACK earlier days, whose horizons end by the cutoff. Small groups
    lean on all statuses with that idle time, and those on all applications.
    Without any earlier applications every chance is 0.
    """
    past = fct_workflow_events.where(F.col("event_timestamp") < ts_literal(cutoff))
    days = [cutoff - dt.timedelta(days=HORIZON_DAYS + DAYS_BETWEEN * i) for i in range(LOOKS_BACK)]
    counts = staged(states(past, days).groupBy(F.col("status").alias("past_status"), "idle").agg(
        F.count_if("hired").alias("past_hired"), F.count("*").alias("applications")), "past-outcomes")
    overall = counts.agg(F.sum("past_hired") / F.sum("applications")).first()[0] or 0.0
    by_idle = counts.groupBy("idle").agg(F.sum("past_hired").alias("hired"), F.sum("applications").alias("applications"))
    of_idle = by_idle.select("idle", smoothed(F.col("hired"), F.col("applications"), F.lit(overall)).alias("idle_chance"))
    alike = counts.withColumnRenamed("idle", "past_idle")
    now = states(past, [cutoff]).select("application_id", "status", "idle").join(of_idle, "idle", "left").join(
        alike, F.col("status").eqNullSafe(F.col("past_status")) & (F.col("idle") == F.col("past_idle")), "left")
    return now.select("application_id", smoothed(
        F.col("past_hired"), F.col("applications"), F.coalesce("idle_chance", F.lit(overall))).alias("hire_chance"))
