"""How applications end: outcome curves that allow for open applications, and unusual status histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.ordering import previous_values
from hirelake.plans.summaries import HIRED

DECIDED = [HIRED, "Rejected", "Withdrawn"]


def application_days(fct_applications: DataFrame, fct_workflow_events: DataFrame) -> DataFrame:
    """(job_id, days, outcome, applications): how long applications took until they were decided or, if open, were watched.

    outcome is 'hired', 'closed' or 'open'. The earliest deciding event counts,
    and at equal times a hire. Open applications were watched until the latest
    event of all. Those without an apply date or decided before it are left out.
    """
    ts = F.col("event_timestamp")
    decision = F.min(F.struct(ts.alias("ts"), (F.col("new_status") != HIRED).alias("closed")))
    decided = fct_workflow_events.where(F.col("new_status").isin(DECIDED)).groupBy("application_id").agg(decision.alias("end"))
    last = fct_workflow_events.agg(F.to_date(F.max("event_timestamp"))).first()[0]
    outcome = F.when(F.col("end").isNull(), "open").when(F.col("end.closed"), "closed").otherwise("hired")
    days = F.datediff(F.coalesce(F.to_date("end.ts"), F.lit(last).cast("date")), "apply_date")
    return (fct_applications.select("application_id", "job_id", "apply_date").join(decided, "application_id", "left")
            .select("job_id", days.alias("days"), outcome.alias("outcome")).where("days >= 0")
            .groupBy("job_id", "days", "outcome").agg(F.count("*").alias("applications")))


def hiring_outcome_curve(fct_applications: DataFrame, fct_workflow_events: DataFrame, dim_job: DataFrame) -> DataFrame:
    """Per department and day with a decision: the shares of applicants still undecided and hired by then.

    Applications that are still open leave the estimate when their time so far
    ends (product-limit estimate, with hires and closures as competing ends).
    at_risk are applications undecided for at least that many days. The
    windows run over one row per department and number of days.
    """
    ends = (application_days(fct_applications, fct_workflow_events).join(dim_job.select("job_id", "department"), "job_id")
            .groupBy("department", F.col("days").alias("day")).agg(*[
                F.sum(F.when(F.col("outcome") == kind, F.col("applications")).otherwise(0)).alias(kind)
                for kind in ("hired", "closed", "open")]))
    by_day = Window.partitionBy("department").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = ends.withColumn("at_risk", F.sum(F.col("hired") + F.col("closed") + F.col("open")).over(later)).where(
        "hired + closed > 0")
    left = F.product(1 - (F.col("hired") + F.col("closed")) / F.col("at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("undecided_share", left)
    before = F.coalesce(F.lag("undecided_share").over(by_day), F.lit(1.0))
    rows = rows.withColumn("part", F.col("hired") / F.col("at_risk") * before)
    return rows.select("department", "day", "at_risk", "hired", "closed", "undecided_share", F.sum("part").over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("hired_share"))


def unlikely_status_paths(fct_workflow_events: DataFrame) -> DataFrame:
    """Score how unusual each application's path through the statuses is.

    A path leads from a common start over the statuses in order of time. A
    step's chance is the share of applications that take it, among all that
    take any step from the same status; each application counts once per step.
    surprise adds up minus the logarithms of the chances, mean_surprise divides
    it by the number of steps. Steps are counted per application before they
    meet the chances, and no task orders a whole history.
    """
    events = previous_values(fct_workflow_events.select("application_id", "event_timestamp", "new_status"),
                             "application_id", "event_timestamp", "new_status", "before")
    steps = events.groupBy("application_id", F.struct("before", "new_status").alias("step")).agg(F.count("*").alias("times"))
    weights = steps.groupBy("step").agg(F.count("*").alias("weight"))
    all_from = F.sum("weight").over(Window.partitionBy("step.before"))
    chances = weights.select("step", (-F.log(F.col("weight") / all_from)).alias("surprise"))
    return steps.join(chances, "step").groupBy("application_id").agg(
        F.sum("times").alias("steps"), F.sum(F.col("times") * F.col("surprise")).alias("surprise")).withColumn(
            "mean_surprise", F.col("surprise") / F.col("steps"))
