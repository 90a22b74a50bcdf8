"""Declared schemas of the five extracts and the nine stored tables.

Extracts are read with these schemas (fields bound by name, never inferred);
every extract column is text. Stored tables carry typed columns plus audit
stamps. Timestamps are TimestampNTZ holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


S = StringType()
D = DateType()
TS = TimestampNTZType()

# Extracts, exactly as delivered.
JOB_POSTINGS = _strings("job_id", "title", "department", "posted_date", "status")
CANDIDATE_PROFILES = _strings("candidate_id", "first_name", "last_name", "email", "phone", "skills")
EDUCATION_RECORDS = _strings("candidate_id", "degree", "institution", "year")
JOB_APPLICATIONS = _strings("application_id", "job_id", "candidate_id", "apply_date")
WORKFLOW_EVENTS = _strings("application_id", "old_status", "new_status", "event_timestamp")

EXTRACTS = {
    "job_postings": JOB_POSTINGS,
    "candidate_profiles": CANDIDATE_PROFILES,
    "education_records": EDUCATION_RECORDS,
    "job_applications": JOB_APPLICATIONS,
    "workflow_events": WORKFLOW_EVENTS,
}


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_JOBS = _struct(
    ("job_id", S), ("title", S), ("department", S), ("posted_date", D), ("status", S),
    ("created_at", TS), ("updated_at", TS),
)
RAW_CANDIDATES = _struct(
    ("candidate_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("skills", S), ("created_at", TS), ("updated_at", TS),
)
RAW_EDUCATION = _struct(
    ("education_id", S), ("candidate_id", S), ("degree", S), ("institution", S),
    ("graduation_year", IntegerType()), ("created_at", TS),
)
RAW_APPLICATIONS = _struct(
    ("application_id", S), ("job_id", S), ("candidate_id", S), ("apply_date", D),
    ("created_at", TS), ("updated_at", TS),
)
# Stored partitioned by event_date; untimed rows sit in the NULL partition.
EVENT_PARTITIONS = ["event_date"]
RAW_WORKFLOW_EVENTS = _struct(
    ("event_id", S), ("application_id", S), ("old_status", S), ("new_status", S),
    ("event_timestamp", TS), ("created_at", TS), ("event_date", D),
)

EDUCATION_ENTRY = _struct(("degree", S), ("institution", S), ("year", IntegerType()))

DIM_JOB = RAW_JOBS
DIM_CANDIDATE = _struct(
    ("candidate_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("skills", S), ("education", ArrayType(EDUCATION_ENTRY, True)),
    ("created_at", TS), ("updated_at", TS),
)
FCT_WORKFLOW_EVENTS = _struct(
    ("event_id", S), ("application_id", S), ("old_status", S), ("new_status", S),
    ("event_timestamp", TS), ("created_at", TS), ("event_date", D),
)
FCT_APPLICATIONS = _struct(
    ("application_id", S), ("job_id", S), ("candidate_id", S), ("apply_date", D),
    ("hired_date", TS), ("current_status", S), ("is_hired", BooleanType()),
    ("is_hired_before_applied_anomaly", BooleanType()),
    ("created_at", TS), ("updated_at", TS),
)

QUARANTINE = _struct(
    ("table_name", S), ("reason", S), ("record", S),
    ("position", _struct(("file", S), ("block", LongType()), ("row", LongType()))), ("run_ts", TS),
)

QUALITY_REPORT = StructType([
    StructField("check", S), StructField("table_name", S), StructField("metric", S),
    StructField("value", LongType()),
    StructField("last_update", TS), StructField("status", S),
])

TABLES = {
    "raw_jobs": RAW_JOBS,
    "raw_candidates": RAW_CANDIDATES,
    "raw_education": RAW_EDUCATION,
    "raw_applications": RAW_APPLICATIONS,
    "raw_workflow_events": RAW_WORKFLOW_EVENTS,
    "dim_job": DIM_JOB,
    "dim_candidate": DIM_CANDIDATE,
    "fct_workflow_events": FCT_WORKFLOW_EVENTS,
    "fct_applications": FCT_APPLICATIONS,
    "quarantine": QUARANTINE,
    "quality_report": QUALITY_REPORT,
}


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
