"""Warehouse models: two dimensions and two facts built from raw tables.

Every builder reads raw tables only, so the four are independent. Each
returns the model's new contents given the stored version (or None on a
first build); callers write the result as one table version.

Both facts aggregate events *before* joining them to applications. An
application's events collapse to one row with constant-size aggregate state
(max, max of a struct, bool_or), combined partially on the map side, so the
application holding a large share of all events costs one partial row per
map task and the join that follows is one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.text import trim_spaces
from hirelake.operators.merge import add_missing_columns, delete_where, upsert
from hirelake.plans.summaries import statuses, summarize
from hirelake.session import ts_literal

ANOMALY = "is_hired_before_applied_anomaly"


def clean_department(col: F.Column) -> F.Column:
    """Department with spaces (U+0020) trimmed; blank or NULL becomes 'Unknown'."""
    return F.coalesce(F.nullif(trim_spaces(col), F.lit("")), F.lit("Unknown"))


def _single_row_order() -> F.Column:
    return F.struct(F.lit("").alias("file"), F.lit(0).cast("long").alias("block"),
                    F.lit(0).cast("long").alias("row"))


def build_dim_job(raw_jobs: DataFrame, stored: DataFrame | None, run_ts: object) -> DataFrame:
    """dim_job: raw jobs with a cleaned department, upserted by job_id."""
    src = raw_jobs.where(F.col("job_id").isNotNull()).select(
        "job_id", "title", clean_department(F.col("department")).alias("department"),
        "posted_date", "status", _single_row_order().alias("_ord"),
    )
    out = upsert(stored, src, ["job_id"], ["title", "department", "posted_date", "status"], [],
                 "_ord", run_ts)
    return out.select(*schemas.columns(schemas.DIM_JOB))


def education_lists(raw_education: DataFrame) -> DataFrame:
    """(candidate_id, education): sorted entries of rows whose degree is not NULL."""
    entry = F.struct("degree", "institution", F.col("graduation_year").alias("year"))
    return (raw_education.where(F.col("degree").isNotNull() & F.col("candidate_id").isNotNull())
            .groupBy("candidate_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("education")))


def build_dim_candidate(raw_candidates: DataFrame, raw_education: DataFrame,
                        stored: DataFrame | None, run_ts: object) -> DataFrame:
    """dim_candidate: raw candidates plus their nested education (NULL when none)."""
    src = (raw_candidates.where(F.col("candidate_id").isNotNull())
           .select("candidate_id", "first_name", "last_name", "email", "phone", "skills")
           .join(education_lists(raw_education), "candidate_id", "left")
           .withColumn("_ord", _single_row_order()))
    out = upsert(stored, src, ["candidate_id"], ["email", "phone", "skills", "education"],
                 ["first_name", "last_name"], "_ord", run_ts)
    return out.select(*schemas.columns(schemas.DIM_CANDIDATE))


EVENT_KEY = ["application_id", "new_status", "event_timestamp"]


def incomplete_event() -> F.Column:
    """True for events lacking an application, a status or a time."""
    return (F.col("application_id").isNull() | F.col("new_status").isNull()
            | F.col("event_timestamp").isNull())


def fct_event_rows(raw_events: DataFrame, stored: DataFrame | None, run_ts: object) -> DataFrame:
    """Event-fact rows to insert: complete raw triples not yet stored, under their raw event ids.

    Raw events hold each complete triple once (see ``ingest.merge_events``),
    so the new ones are found by one anti join without regrouping them.
    """
    new = delete_where(raw_events, incomplete_event())
    if stored is not None:
        keys = EVENT_KEY + ["event_date"]
        new = new.join(delete_where(stored, incomplete_event()).select(*keys), keys, "left_anti")
    return new.select("event_id", "application_id", "old_status", "new_status", "event_timestamp",
                      ts_literal(run_ts).alias("created_at"), "event_date")


def application_event_summary(raw_events: DataFrame) -> DataFrame:
    """Per application: hired_date, current_status and whether any event is a hire (see `summaries.summarize`)."""
    return statuses(summarize(raw_events))


def fct_application_rows(raw_applications: DataFrame, summary: DataFrame) -> DataFrame:
    """One fact row per raw application, derived columns from its `application_event_summary`."""
    apps = raw_applications.select("application_id", "job_id", "candidate_id", "apply_date")
    joined = apps.join(summary, "application_id", "left")
    anomaly = F.coalesce(F.col("hired_date") < F.col("apply_date").cast("timestamp_ntz"), F.lit(False))
    return joined.select(
        "application_id", "job_id", "candidate_id", "apply_date", "hired_date", "current_status",
        F.coalesce(F.col("is_hired"), F.lit(False)).alias("is_hired"),
        anomaly.alias(ANOMALY),
    )


FACT_UPDATE = ["job_id", "candidate_id", "hired_date", "current_status", "is_hired", ANOMALY]


def evolve_fct_applications(stored: DataFrame) -> DataFrame:
    """The stored fact with the anomaly flag added (false) when it lacks it."""
    return add_missing_columns(stored, {ANOMALY: (False, "boolean")})


def merge_fct_applications(stored: DataFrame | None, rows: DataFrame, run_ts: object,
                           update: Sequence[str] = FACT_UPDATE) -> DataFrame:
    """The stored fact with `rows` merged in by application_id.

    Applications that the fact holds change in the columns in `update` only:
    by default not in apply_date, so that published figures stand until
    someone restates them. A stored fact without the anomaly column gets it
    first. `rows` hold each application once, so a first build takes them as
    they are.
    """
    if stored is None:
        now = ts_literal(run_ts)
        return rows.withColumns({"created_at": now, "updated_at": now}).select(*schemas.columns(schemas.FCT_APPLICATIONS))
    stored = evolve_fct_applications(stored)
    rows = rows.withColumn("_ord", _single_row_order())
    kept = [c for c in FACT_UPDATE + ["apply_date"] if c not in update]
    out = upsert(stored, rows, ["application_id"], update, kept, "_ord", run_ts)
    return out.select(*schemas.columns(schemas.FCT_APPLICATIONS))
