"""The job dimension with every version of a posting, and what depends on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import with_parsed_timestamp
from hirelake.plans.models import clean_department
from hirelake.sources.extracts import ORD

ATTRIBUTES = ["title", "department", "status"]


def build_dim_job_history(job_lines: DataFrame) -> DataFrame:
    """One row per version of a posting: job_id, title, department, status, valid_from and valid_to.

    A line describes its job from its posted date on; of several lines of one
    date the last in file order counts. Versions that change nothing are
    joined with the one before. valid_to is the next version's first day, NULL
    for the latest. A job without any dated line has one version, its last
    line, without dates. The lines decide by their dates, not by when they
    arrive, so a late one takes its place among the others. The windows hold
    one row per job and date, however often a posting is listed.
    """
    dated = with_parsed_timestamp(job_lines.where(F.col("job_id").isNotNull()), "posted_date", "valid_from", as_date=True)
    version = F.struct("title", clean_department(F.col("department")).alias("department"), "status")
    days = dated.groupBy("job_id", "valid_from").agg(F.max_by(version, F.col(ORD)).alias("version"))
    in_order = Window.partitionBy("job_id").orderBy("valid_from")
    has_date = F.max("valid_from").over(Window.partitionBy("job_id")).isNotNull()
    known = days.withColumn("has_date", has_date).where(F.col("valid_from").isNotNull() | ~F.col("has_date"))
    # Structs with equal or equally missing fields are equal; no version comes before the first.
    changes = known.withColumn("before", F.lag("version").over(in_order)).where(~F.col("version").eqNullSafe(F.col("before")))
    return changes.select("job_id", *[F.col(f"version.{name}").alias(name) for name in ATTRIBUTES], "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"))


def hires_by_department_at_hire(fct_applications: DataFrame, dim_job: DataFrame, dim_job_history: DataFrame) -> DataFrame:
    """Hires per department that the job belonged to on the day of the hire; moved_hires are now another department's.

    A hire before the first version counts for the first, one without a date
    for the latest. Hires are counted per job and day before they meet the
    versions, so a posting with very many hires is one row per day there.
    """
    hires = fct_applications.where("is_hired").groupBy("job_id", F.to_date("hired_date").alias("day")).agg(
        F.count("*").alias("hires"))
    first = F.row_number().over(Window.partitionBy("job_id").orderBy("valid_from")) == 1
    versions = dim_job_history.select("job_id", F.col("department").alias("then"), "valid_from", "valid_to", first.alias("first"))
    latest = F.col("valid_to").isNull()
    valid = (F.col("first") | (F.col("day") >= F.col("valid_from"))) & (latest | (F.col("day") < F.col("valid_to")))
    counted = hires.join(versions, "job_id").where(F.when(F.col("day").isNull(), latest).otherwise(valid))
    return (counted.groupBy("job_id", "then").agg(F.sum("hires").alias("hires"))
            .join(dim_job.select("job_id", "department"), "job_id", "left")
            .groupBy(F.col("then").alias("department")).agg(
                F.sum("hires").alias("hires"),
                F.sum(F.when(~F.col("department").eqNullSafe(F.col("then")), F.col("hires")).otherwise(0)).alias("moved_hires")))
