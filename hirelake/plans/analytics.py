"""Analyses and hiring metrics over the raw tables and the star schema.

Joins to a dimension come after aggregating the fact side by the join key:
a posting that draws a large share of all applications then contributes one
pre-aggregated row to the join instead of all of its applications, which
keeps the join free of skew. The results are exact, because each fact row
matches at most one dimension row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hirelake.functions.text import normalize_email, skill_names
from hirelake.operators.components import connected_components
from hirelake.operators.merge import grouped
from hirelake.operators.ordering import previous_times


def open_jobs(raw_jobs: DataFrame) -> DataFrame:
    """(open_jobs): raw jobs whose status upper-cases to 'OPEN' (no trimming)."""
    return raw_jobs.agg(F.count_if(F.upper(F.col("status")) == "OPEN").alias("open_jobs"))


def applications_per_job(raw_applications: DataFrame) -> DataFrame:
    return raw_applications.groupBy("job_id").agg(F.count(F.lit(1)).alias("_apps"))


def top_departments(raw_jobs: DataFrame, raw_applications: DataFrame, k: int = 5) -> DataFrame:
    """Top `k` raw department texts by applications to their jobs.

    Departments are compared as raw text (NULL, '', padded and differently
    cased names are separate groups). Ties go to the smaller department
    text, NULL last.
    """
    per_job = applications_per_job(raw_applications)
    joined = per_job.join(raw_jobs.select("job_id", "department"), "job_id")
    totals = joined.groupBy("department").agg(F.sum("_apps").cast("bigint").alias("total_applications"))
    return totals.orderBy(F.col("total_applications").desc(), F.col("department").asc_nulls_last()).limit(k)


def frequent_candidates(raw_applications: DataFrame, more_than: int = 3) -> DataFrame:
    """Candidates with more than `more_than` applications, busiest first."""
    counts = raw_applications.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("total_applications"))
    return (counts.where(F.col("total_applications") > more_than)
            .orderBy(F.col("total_applications").desc(), F.col("candidate_id").asc()))


def rounded_mean(total: str, count: str, scale: int = 2) -> Column:
    """Exact mean `total`/`count` (column names) rounded half away from zero.

    Computed with integer division, so no intermediate rounding can move a
    value across a half-way point. decimal(20, scale); NULL when count is 0.
    """
    factor = 10 ** scale
    units = (f"((abs({total}) * {2 * factor} + {count}) div (2 * {count}))")
    signed = f"CASE WHEN {count} > 0 THEN CASE WHEN {total} < 0 THEN -{units} ELSE {units} END END"
    return F.expr(f"CAST(CAST({signed} AS DECIMAL(20,0)) / {factor} AS DECIMAL(20,{scale}))")


def _hire_days(fct_applications: DataFrame) -> DataFrame:
    """Included applications with their whole days from apply date to hire."""
    included = fct_applications.where(
        F.col("is_hired") & ~F.coalesce(F.col("is_hired_before_applied_anomaly"), F.lit(False)))
    days = F.timestamp_diff("DAY", F.col("apply_date").cast("timestamp_ntz"), F.col("hired_date"))
    return included.select("job_id", days.alias("_days"))


def _days_per_job(fct_applications: DataFrame) -> DataFrame:
    return _hire_days(fct_applications).groupBy("job_id").agg(
        F.sum("_days").alias("_sum"), F.count("_days").alias("_n"), F.count(F.lit(1)).alias("_rows"))


def time_to_hire(fct_applications: DataFrame, dim_job: DataFrame) -> DataFrame:
    """Mean whole days from apply date to hire per (department, job_id).

    Over hired applications whose anomaly flag is false or NULL and whose
    job is in dim_job. Days are truncated toward zero per application; the
    mean is exact and rounded half away from zero to two decimals, NULL when
    no included application has both dates. Ascending, NULLs last, then
    job_id.
    """
    per_job = _days_per_job(fct_applications)
    joined = per_job.join(dim_job.select("job_id", "department"), "job_id")
    out = joined.select(
        "department", "job_id",
        rounded_mean("_sum", "_n").alias("avg_time_to_hire_days"))
    return out.orderBy(F.col("avg_time_to_hire_days").asc_nulls_last(), F.col("job_id").asc())


def restated_time_to_hire(published: DataFrame, restated: DataFrame, dim_job: DataFrame) -> DataFrame:
    """Time to hire per (department, job_id) under two states of fct_applications, side by side."""
    def averages(fact: DataFrame, name: str) -> DataFrame:
        return time_to_hire(fact, dim_job).withColumnRenamed("avg_time_to_hire_days", name)
    return averages(published, "published_avg_days").join(
        averages(restated, "restated_avg_days"), ["department", "job_id"])


def time_in_status_by_department(fct_workflow_events: DataFrame, fct_applications: DataFrame,
                                 dim_job: DataFrame) -> DataFrame:
    """Per department and status: stays that ended, stays still open and the mean whole days of the ended ones.

    Every event starts a stay in its new status, which ends at the
    application's next strictly later event of any status. Part days of a
    stay are dropped. Stays are summed per application before the joins, so
    an application with very many events is one row per status there.
    """
    key = ["application_id", "event_timestamp"]
    ends = (previous_times(fct_workflow_events, *key).where(F.col("previous_ts").isNotNull())
            .select("application_id", F.col("event_timestamp").alias("_end"),
                    F.col("previous_ts").alias("event_timestamp")))
    days = F.timestamp_diff("DAY", F.col("event_timestamp"), F.col("_end"))
    stays = (fct_workflow_events.select(*key, F.col("new_status").alias("status")).join(ends, key, "left")
             .groupBy("application_id", "status")
             .agg(F.sum(days).alias("_sum"), F.count("_end").alias("_ended"), F.count(F.lit(1)).alias("_all")))
    per_job = (stays.join(fct_applications.select("application_id", "job_id"), "application_id")
               .groupBy("job_id", "status")
               .agg(F.sum("_sum").alias("_sum"), F.sum("_ended").alias("_ended"), F.sum("_all").alias("_all")))
    return (per_job.join(dim_job.select("job_id", "department"), "job_id").groupBy("department", "status")
            .agg(F.sum("_sum").alias("_sum"), F.sum("_ended").alias("ended_stays"), F.sum("_all").alias("_all"))
            .select("department", "status", "ended_stays", (F.col("_all") - F.col("ended_stays")).alias("open_stays"),
                    rounded_mean("_sum", "ended_stays").alias("avg_days")))


def month_end_application_status(fct_workflow_events: DataFrame) -> DataFrame:
    """How many applications stood in each status at the end of every month that has events.

    An application stands in the status of its latest event so far, of
    several at one time in the greatest text, and stays there until an event
    of a later month moves it. Each move counts -1 for the status left and +1
    for the one entered; running totals of these per status and month give
    the snapshots, so no application is repeated for the months it rests.
    """
    month = F.last_day(F.col("event_timestamp").cast("date"))
    events = fct_workflow_events.withColumn("month_end", month)
    latest = (grouped(events, ["application_id", "month_end"])
              .agg(F.max(F.struct("event_timestamp", "new_status"))["new_status"].alias("status")))
    left = F.lag("status").over(Window.partitionBy("application_id").orderBy("month_end"))
    moves = latest.withColumn("left", left).select("month_end", F.inline(F.array(
        F.struct(F.col("status"), F.lit(1).alias("change")),
        F.struct(F.col("left").alias("status"), F.lit(-1).alias("change"))))).where(F.col("status").isNotNull())
    changes = moves.groupBy("status", "month_end").agg(F.sum("change").alias("change"))
    by_status = Window.partitionBy("status").orderBy("month_end")
    # From here on there is one row per status and month.
    months = events.select("month_end").distinct()
    last = months.agg(F.max("month_end")).first()[0]
    until = F.coalesce(F.add_months(F.lead("month_end").over(by_status), -1), F.lit(last).cast("date"))
    totals = (changes.withColumn("applications", F.sum("change").over(by_status)).withColumn("until", F.last_day(until))
              .where(F.col("applications") > 0))
    first_days = F.sequence(F.trunc("month_end", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    return (totals.select("status", "applications", F.explode(first_days).alias("_first"))
            .select(F.last_day("_first").alias("month_end"), "status", "applications")
            .join(months, "month_end", "left_semi"))


PAGE_ENTRIES = 1000


def application_event_history(raw_applications: DataFrame, raw_events: DataFrame,
                              page_entries: int = PAGE_ENTRIES) -> DataFrame:
    """Each application's whole event history in order, in pages of `page_entries` entries.

    Entries are ordered by time, then status, NULLs last; an application
    without events has one empty page. Equal entries are counted, and each
    count is placed by the number of entries before it: those in earlier
    hours, from one row per hour, and those before it in its own hour. So
    no task orders the whole history of an application, and no list grows
    beyond a page.
    """
    entry = ["event_timestamp", "new_status"]
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_timestamp"))
    counts = (raw_events.groupBy("application_id", *entry).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_hour", hour))

    def before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    hours = (counts.groupBy("application_id", "_hour").agg(F.sum("_n").alias("_n"))
             .select("application_id", F.col("_hour").alias("_at"), before(
                 Window.partitionBy("application_id").orderBy(F.col("_hour").asc_nulls_last())).alias("_earlier")))
    inside = Window.partitionBy("application_id", "_hour").orderBy(*[F.col(c).asc_nulls_last() for c in entry])
    same_hour = ((F.col("application_id") == F.col("_app")) & F.col("_hour").eqNullSafe(F.col("_at")))
    placed = (counts.withColumn("_inside", before(inside))
              .join(hours.withColumnRenamed("application_id", "_app"), same_hour)
              .withColumn("_from", F.col("_earlier") + F.col("_inside")).withColumn("_to", F.col("_from") + F.col("_n")))
    size = F.lit(page_entries)
    first, last = F.floor(F.col("_from") / size), F.floor((F.col("_to") - 1) / size)
    on_page = F.least("_to", (F.col("_page") + 1) * size) - F.greatest("_from", F.col("_page") * size)
    pages = (placed.withColumn("_page", F.explode(F.sequence(first, last)))
             .groupBy("application_id", "_page")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "_from", F.struct(*entry).alias("entry"), on_page.cast("int").alias("copies")))).alias("_runs")))
    events = F.flatten(F.transform("_runs", lambda run: F.array_repeat(run["entry"], run["copies"])))
    none = F.array().cast("array<struct<event_timestamp:timestamp_ntz,new_status:string>>")
    return (raw_applications.select("application_id").join(pages, "application_id", "left")
            .select("application_id", (F.coalesce("_page", F.lit(0)) + 1).cast("int").alias("page"),
                    F.coalesce(events, none).alias("events")))


def time_to_first_screen(fct_applications: DataFrame, fct_workflow_events: DataFrame) -> DataFrame:
    """Per job: applications that reached screening and the mean whole days until they first did.

    Days run from midnight of the apply date and are truncated toward zero;
    the mean leaves out applications without an apply date.
    """
    screened = (fct_workflow_events.where(F.col("new_status") == "Screening")
                .groupBy("application_id").agg(F.min("event_timestamp").alias("_screened")))
    days = F.timestamp_diff("DAY", F.col("apply_date").cast("timestamp_ntz"), F.col("_screened"))
    return (fct_applications.join(screened, "application_id").withColumn("_days", days)
            .groupBy("job_id").agg(F.count(F.lit(1)).alias("screened_applications"),
                                   F.sum("_days").alias("_sum"), F.count("_days").alias("_n"))
            .select("job_id", "screened_applications", rounded_mean("_sum", "_n").alias("avg_days_to_first_screen")))


def weekly_hires_by_department(fct_applications: DataFrame, dim_job: DataFrame) -> DataFrame:
    """Hired applications per department and ISO week of the hire; hires without a date have NULL year and week."""
    week = ["iso_year", "iso_week"]
    per_job = (fct_applications.where("is_hired")
               .select("job_id", F.extract(F.lit("YEAROFWEEK"), "hired_date").cast("int").alias("iso_year"),
                       F.weekofyear("hired_date").alias("iso_week"))
               .groupBy("job_id", *week).agg(F.count(F.lit(1)).alias("_hires")))
    return (per_job.join(dim_job.select("job_id", "department"), "job_id")
            .groupBy("department", *week).agg(F.sum("_hires").alias("hires")))


def time_to_hire_by_department(fct_applications: DataFrame, dim_job: DataFrame) -> DataFrame:
    """Per department: included applications and the exact mean of their days."""
    per_job = _days_per_job(fct_applications)
    joined = per_job.join(dim_job.select("job_id", "department"), "job_id")
    per_dept = joined.groupBy("department").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"))
    return per_dept.select(
        "department", F.col("_rows").cast("bigint").alias("hired_applications"),
        rounded_mean("_sum", "_n").alias("avg_time_to_hire_days"))


def hire_rate_by_department(fct_applications: DataFrame, dim_job: DataFrame) -> DataFrame:
    """Per dim_job department: applications, hires and hires / applications."""
    per_job = fct_applications.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_apps"), F.count_if(F.col("is_hired")).alias("_hired"))
    joined = per_job.join(dim_job.select("job_id", "department"), "job_id")
    per_dept = joined.groupBy("department").agg(
        F.sum("_apps").cast("bigint").alias("applications"), F.sum("_hired").cast("bigint").alias("hired"))
    return per_dept.withColumn("hire_rate", F.col("hired").cast("double") / F.col("applications"))


def current_status_distribution(fct_applications: DataFrame) -> DataFrame:
    """Applications per exact current_status text, NULL as its own group."""
    return fct_applications.groupBy("current_status").agg(F.count(F.lit(1)).alias("applications"))


FUNNEL_STAGES = [("screened", "Screening"), ("interviewed", "Interview"), ("offered", "Offer"), ("hired", "Hired")]


def job_application_funnel(dim_job: DataFrame, raw_applications: DataFrame,
                           raw_events: DataFrame) -> DataFrame:
    """Per dim_job job: applications and how many reached each stage.

    A stage counts an application with at least one raw event whose status
    is exactly that stage's name, timed or not.
    """
    reached = raw_events.groupBy("application_id").agg(
        *[F.bool_or(F.col("new_status") == status).alias(name) for name, status in FUNNEL_STAGES])
    per_app = raw_applications.select("application_id", "job_id").join(reached, "application_id", "left")
    per_job = per_app.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("applications"),
        *[F.count_if(F.coalesce(F.col(name), F.lit(False))).alias(name) for name, _ in FUNNEL_STAGES])
    out = dim_job.select("job_id").join(per_job, "job_id", "left")
    return out.select("job_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ["applications"] + [n for n, _ in FUNNEL_STAGES]])


def status_transition_counts(fct_events: DataFrame) -> DataFrame:
    """Event-fact rows per exact (old_status, new_status) pair."""
    return fct_events.groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("transitions"))


def daily_event_volume(raw_events: DataFrame) -> DataFrame:
    """Raw events per calendar date of event_timestamp; untimed rows under NULL.

    A stored event table carries the date, so the count reads that column
    alone, in which equal values lie together.
    """
    date = F.col("event_date") if "event_date" in raw_events.columns else F.to_date("event_timestamp")
    return raw_events.groupBy(date.alias("event_date")).agg(F.count(F.lit(1)).alias("events"))


def skills_frequency(raw_candidates: DataFrame) -> DataFrame:
    """Candidates per cleaned skill name (JSON-array skills only); `raw_candidates` holds each candidate once."""
    skills = raw_candidates.select(
        "candidate_id", F.explode(F.array_distinct(skill_names(F.col("skills")))).alias("skill"))
    return skills.groupBy("skill").agg(F.count("candidate_id").alias("candidates"))


def candidate_email_duplicates(raw_candidates: DataFrame) -> DataFrame:
    """Normalized emails held by two or more candidate ids, with the sorted ids."""
    pairs = (raw_candidates.select(normalize_email(F.col("email")).alias("email"), "candidate_id")
             .where(F.col("email").isNotNull() & F.col("candidate_id").isNotNull()).distinct())
    grouped = pairs.groupBy("email").agg(
        F.count(F.lit(1)).alias("candidates"), F.sort_array(F.collect_list("candidate_id")).alias("candidate_ids"))
    return grouped.where(F.col("candidates") >= 2)


def candidate_identity_clusters(candidate_lines: DataFrame) -> DataFrame:
    """Candidate ids grouped transitively by shared normalized emails.

    cluster_id is the least candidate id of the connected component and
    cluster_size its number of ids; ids with no shared email are singletons.
    """
    lines = candidate_lines.where(F.col("candidate_id").isNotNull())
    nodes = lines.select(F.col("candidate_id").alias("node")).distinct()
    links = (lines.select(F.col("candidate_id").alias("node"),
                          normalize_email(F.col("email")).alias("link"))
             .where(F.col("link").isNotNull()).distinct())
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("candidate_id"), F.col("component").alias("cluster_id"), "cluster_size")


def distinct_candidates_per_job(raw_applications: DataFrame) -> DataFrame:
    """Distinct non-null candidates per job, counted exactly in two phases.

    Jobs are many and mostly small, so a per-job cardinality sketch (whose
    registers are allocated whole per group) would move more data than the
    distinct (job, candidate) pairs themselves. Deduplicating the pairs with
    a partial aggregation and counting them gives the exact number, which
    meets any estimation tolerance, at a lower shuffle cost.
    """
    jobs = raw_applications.select("job_id").distinct()
    pairs = raw_applications.where(F.col("candidate_id").isNotNull()).select("job_id", "candidate_id").distinct()
    counts = pairs.groupBy("job_id").agg(F.count(F.lit(1)).alias("approx_candidates"))
    return jobs.join(counts, "job_id", "left").select(
        "job_id", F.coalesce(F.col("approx_candidates"), F.lit(0)).cast("bigint").alias("approx_candidates"))


def approx_active_applications_per_day(raw_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct applications with a raw event per calendar date.

    Dates are few and their application sets large, so a HyperLogLog++
    sketch per date (relative standard deviation `rsd`) replaces shuffling
    every (date, application) pair. Untimed rows are left out.
    """
    timed = raw_events.where(F.col("event_timestamp").isNotNull())
    return (timed.groupBy(F.to_date("event_timestamp").alias("event_date"))
            .agg(F.approx_count_distinct("application_id", rsd).alias("approx_applications")))
