"""Runnable jobs: one function per report or table, taking (spark, source_dir).

`source_dir` holds the five extracts as ``<name>.parquet``. Jobs that write
tables work in a fresh folder under the session's ``spark.checkpoint.dir``
(see `hirelake.session.work_root`) and return a DataFrame over what they
wrote, so the result stays readable after the job returns. Runs use the
fixed stamp RUN_TS, which makes repeated runs comparable; production callers
use the functions in `hirelake.plans` with their own run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.dates import with_parsed_timestamp
from hirelake.operators.merge import occurrence_numbers, stable_key
from hirelake.plans import analytics, forecast, history, ingest, matching, models, outcomes, quality, runs, volume
from hirelake.plans.ingest import EVENT_COLUMNS, load_raw_layer
from hirelake.session import apply_recommended_conf, work_root
from hirelake.sources.extracts import ORD, read_extracts
from hirelake.sources.tables import TableStore

RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)
SECOND_RUN_TS = dt.datetime(2026, 1, 2, 0, 0, 0)
FORECAST_FROM = dt.datetime(2025, 7, 1)


class Workspace:
    """Extracts of one source folder plus a fresh table store for one job.

    Tables are loaded and built when a job first asks for them, with those
    they depend on and no others.
    """

    def __init__(self, spark: SparkSession, source_dir: str, name: str):
        self.spark = spark
        self.extracts = _extracts(spark, source_dir)
        self.store = TableStore(spark, work_root(spark, name))
        self._ready: set[str] = set()

    def load(self, *tables: str, quarantine: str | None = None) -> None:
        """Load raw tables; `quarantine` names the table for the lines rejected on the way."""
        wanted = [t for t in ingest.with_parents(tables) if t not in self._ready]
        ingest.load_raw_tables(self.extracts, self.store, RUN_TS, wanted, quarantine)
        self._ready.update(wanted)

    def raw(self, name: str, quarantine: str | None = None) -> DataFrame:
        self.load(name, quarantine=quarantine)
        return self.store.read(name, schemas.TABLES[name])

    def warehouse(self, name: str) -> DataFrame:
        if name not in self._ready:
            self.load(*runs.MODEL_INPUTS[name])
            runs.build_model(self.store, name, RUN_TS)
            self._ready.add(name)
        return self.store.read(name, schemas.TABLES[name])


def _extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five extracts, after applying the runtime settings the jobs assume."""
    apply_recommended_conf(spark)
    return read_extracts(spark, source_dir)


# -- analyses ----------------------------------------------------------------
def open_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "open_jobs")
    ws.load("raw_jobs")
    return analytics.open_jobs(ws.store.read("raw_jobs"))


def top_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "top_departments")
    ws.load("raw_applications")
    return analytics.top_departments(ws.store.read("raw_jobs"), ws.store.read("raw_applications"))


def frequent_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "frequent_candidates")
    ws.load("raw_applications")
    return analytics.frequent_candidates(ws.store.read("raw_applications"))


def current_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "current_status_distribution")
    return analytics.current_status_distribution(ws.warehouse("fct_applications"))


def time_to_first_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "time_to_first_screen")
    return analytics.time_to_first_screen(ws.warehouse("fct_applications"), ws.warehouse("fct_workflow_events"))


def weekly_hires_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "weekly_hires_by_department")
    return analytics.weekly_hires_by_department(ws.warehouse("fct_applications"), ws.warehouse("dim_job"))


def hire_rate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "hire_rate_by_department")
    return analytics.hire_rate_by_department(ws.warehouse("fct_applications"), ws.warehouse("dim_job"))


def time_to_hire_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "time_to_hire_by_department")
    return analytics.time_to_hire_by_department(ws.warehouse("fct_applications"), ws.warehouse("dim_job"))


def time_in_status_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "time_in_status_by_department")
    return analytics.time_in_status_by_department(
        ws.warehouse("fct_workflow_events"), ws.warehouse("fct_applications"), ws.warehouse("dim_job"))


def month_end_application_status(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "month_end_application_status")
    return analytics.month_end_application_status(ws.warehouse("fct_workflow_events"))


def application_event_history(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "application_event_history")
    return analytics.application_event_history(ws.raw("raw_applications"), ws.raw("raw_workflow_events"))


def time_to_hire(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "time_to_hire")
    return analytics.time_to_hire(ws.warehouse("fct_applications"), ws.warehouse("dim_job"))


def job_application_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "job_application_funnel")
    return analytics.job_application_funnel(ws.warehouse("dim_job"), ws.raw("raw_applications"),
                                            ws.raw("raw_workflow_events"))


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "status_transition_counts")
    return analytics.status_transition_counts(ws.warehouse("fct_workflow_events"))


def daily_event_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "daily_event_volume")
    return analytics.daily_event_volume(ws.raw("raw_workflow_events"))


def skills_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "skills_frequency")
    ws.load("raw_candidates")
    return analytics.skills_frequency(ws.store.read("raw_candidates"))


def candidate_email_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "candidate_email_duplicates")
    ws.load("raw_candidates")
    return analytics.candidate_email_duplicates(ws.store.read("raw_candidates"))


def candidate_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    extracts = _extracts(spark, source_dir)
    return analytics.candidate_identity_clusters(extracts["candidate_profiles"])


def approx_distinct_candidates_per_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "approx_distinct_candidates_per_job")
    ws.load("raw_applications")
    return analytics.distinct_candidates_per_job(ws.store.read("raw_applications"))


def approx_active_applications_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "approx_active_applications_per_day")
    return analytics.approx_active_applications_per_day(ws.raw("raw_workflow_events"))


def approx_active_applications_28_days(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "approx_active_applications_28_days")
    volume.store_daily_active(ws.store, ws.raw("raw_workflow_events"))
    return volume.active_applications(ws.store.read(volume.DAILY_ACTIVE))


def hiring_outcome_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "hiring_outcome_curve")
    return outcomes.hiring_outcome_curve(ws.warehouse("fct_applications"), ws.warehouse("fct_workflow_events"),
                                         ws.warehouse("dim_job"))


def forecast_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "forecast_hires")
    return forecast.forecast_hires(ws.warehouse("fct_workflow_events"), FORECAST_FROM)


def suggest_candidates_for_open_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "suggest_candidates_for_open_jobs")
    return matching.suggest_candidates(ws.raw("raw_jobs"), ws.raw("raw_candidates"), ws.warehouse("fct_applications"))


def hires_by_department_at_hire(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "hires_by_department_at_hire")
    versions = _job_history(ws)
    return history.hires_by_department_at_hire(ws.warehouse("fct_applications"), ws.warehouse("dim_job"), versions)


# -- ingestion -----------------------------------------------------------------
def ingest_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "ingest_jobs")
    ws.load("raw_jobs", quarantine="quarantine")
    return ws.store.read("raw_jobs")


def ingest_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "ingest_candidates")
    ws.load("raw_candidates", quarantine="quarantine")
    return ws.store.read("raw_candidates")


def ingest_education(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "ingest_education")
    return ws.raw("raw_education", quarantine="quarantine")


def ingest_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "ingest_applications")
    ws.load("raw_applications", quarantine="quarantine")
    return ws.store.read("raw_applications")


def ingest_workflow_events(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "ingest_workflow_events")
    return ws.raw("raw_workflow_events", quarantine="quarantine").drop("event_date")


def load_raw_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "load_raw_layer")
    return load_raw_layer(spark, ws.extracts, ws.store, RUN_TS)


def rerun_raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "rerun_raw_load")
    return runs.rerun_audit(spark, ws.extracts, ws.store, RUN_TS, SECOND_RUN_TS)


def ingest_and_analyse(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "ingest_and_analyse")
    return runs.ingest_and_analyse(spark, ws.extracts, ws.store, RUN_TS)


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "quarantine_invalid_rows")
    ws.load(*runs.RAW_TABLES, quarantine="quarantine")
    return ws.store.read("quarantine").select("table_name", "reason", "record")


def purge_incomplete_events(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _extracts(spark, source_dir)["workflow_events"]
    parsed = with_parsed_timestamp(events, "event_timestamp", "event_timestamp")
    kept = parsed.where(~models.incomplete_event())
    return kept.select(*EVENT_COLUMNS)


def surrogate_event_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _extracts(spark, source_dir)["workflow_events"]
    parsed = with_parsed_timestamp(events, "event_timestamp", "event_timestamp")
    numbered = occurrence_numbers(parsed, EVENT_COLUMNS, ORD)
    return numbered.select(*EVENT_COLUMNS, "occurrence", stable_key(EVENT_COLUMNS).alias("event_key"))


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    apps = _extracts(spark, source_dir)["job_applications"]
    staged = apps.withColumn("apply_date_text", F.col("apply_date"))
    return with_parsed_timestamp(staged, "apply_date_text", "apply_date", as_date=True).select(
        "application_id", "job_id", "candidate_id", "apply_date_text", "apply_date")


def normalize_event_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _extracts(spark, source_dir)["workflow_events"]
    staged = events.withColumn("event_timestamp_text", F.col("event_timestamp"))
    return with_parsed_timestamp(staged, "event_timestamp_text", "event_timestamp").select(
        "application_id", "old_status", "new_status", "event_timestamp_text", "event_timestamp")


# -- models ------------------------------------------------------------------
def build_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workspace(spark, source_dir, "build_dim_job").warehouse("dim_job")


def _job_history(ws: Workspace) -> DataFrame:
    ws.store.overwrite("dim_job_history", history.build_dim_job_history(ws.extracts["job_postings"]))
    return ws.store.read("dim_job_history")


def build_dim_job_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _job_history(Workspace(spark, source_dir, "build_dim_job_history"))


def build_dim_candidate(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workspace(spark, source_dir, "build_dim_candidate").warehouse("dim_candidate")


def build_fct_workflow_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workspace(spark, source_dir, "build_fct_workflow_events").warehouse("fct_workflow_events") \
        .drop("event_date")


def build_fct_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workspace(spark, source_dir, "build_fct_applications").warehouse("fct_applications")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "build_warehouse")
    ws.load(*runs.RAW_TABLES)
    return runs.build_warehouse(spark, ws.store, RUN_TS)


def end_to_end_run(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "end_to_end_run")
    return runs.end_to_end_run(spark, ws.extracts, ws.store, RUN_TS)


# -- quality -------------------------------------------------------------------
def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "quality_report")
    ws.load(*runs.RAW_TABLES)
    return runs.run_quality_checks(spark, ws.store, ws.extracts, RUN_TS)


def duplicate_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_applications(_extracts(spark, source_dir)["job_applications"])


def null_candidate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_candidate_ids(_extracts(spark, source_dir)["candidate_profiles"])


def hired_before_applied(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "hired_before_applied")
    return quality.hired_before_applied(ws.raw("raw_workflow_events"), ws.raw("raw_applications"))


def hired_before_applied_event(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "hired_before_applied_event")
    return quality.hired_before_applied_event(ws.raw("raw_workflow_events"))


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "data_freshness")
    return quality.data_freshness(spark, {n: ws.raw(n) for n in ["raw_applications", "raw_candidates", "raw_jobs"]})


def volume_check(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "volume_check")
    return quality.volume_check({n: ws.raw(n) for n in
                                 ["raw_applications", "raw_candidates", "raw_jobs", "raw_workflow_events"]})


def empty_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "empty_departments")
    ws.load("raw_jobs")
    return quality.empty_departments(ws.store.read("raw_jobs"))


def date_format_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_format_histogram(_extracts(spark, source_dir)["job_postings"], "posted_date")


def job_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_format_histogram(_extracts(spark, source_dir)["job_postings"], "posted_date")


def application_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_format_histogram(_extracts(spark, source_dir)["job_applications"], "apply_date")


def date_format_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _extracts(spark, source_dir)
    return quality.date_format_consistency(x["job_postings"], x["job_applications"])


def date_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "date_load_audit")
    return quality.date_load_audit(ws.raw("raw_jobs"), ws.raw("raw_applications"), ws.raw("raw_workflow_events"))


def duplicate_event_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_event_keys(_extracts(spark, source_dir)["workflow_events"])


def duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _extracts(spark, source_dir)
    return quality.duplicate_source_keys(x["job_postings"], x["candidate_profiles"], x["job_applications"])


def missing_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.missing_required_fields(_extracts(spark, source_dir))


def orphan_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _extracts(spark, source_dir)
    return quality.orphan_applications(x["job_applications"], x["job_postings"], x["candidate_profiles"])


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "orphan_events")
    ws.load("raw_applications")
    return quality.orphan_events(ws.extracts["workflow_events"], ws.store.read("raw_applications"))


def orphan_education(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "orphan_education")
    ws.load("raw_candidates")
    return quality.orphan_education(ws.extracts["education_records"], ws.store.read("raw_candidates"))


def bad_graduation_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.bad_graduation_years(_extracts(spark, source_dir)["education_records"])


def unparsed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _extracts(spark, source_dir)
    return quality.unparsed_dates([
        ("job_postings", "posted_date", x["job_postings"]),
        ("job_applications", "apply_date", x["job_applications"]),
        ("workflow_events", "event_timestamp", x["workflow_events"]),
    ])


def date_order_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _extracts(spark, source_dir)
    return quality.date_order_evidence([
        ("job_postings", "posted_date", x["job_postings"]),
        ("job_applications", "apply_date", x["job_applications"]),
        ("workflow_events", "event_timestamp", x["workflow_events"]),
    ])


def volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "volume_anomalies")
    days = {"raw_jobs": F.col("posted_date"), "raw_applications": F.col("apply_date"),
            "raw_workflow_events": F.col("event_date")}
    return volume.volume_anomalies(days, {name: ws.raw(name) for name in days})


def unlikely_status_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "unlikely_status_paths")
    return outcomes.unlikely_status_paths(ws.warehouse("fct_workflow_events"))


def status_chain_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = Workspace(spark, source_dir, "status_chain_breaks")
    return quality.status_chain_breaks(ws.warehouse("fct_workflow_events"))


# -- streaming -----------------------------------------------------------------
def _stream_workspace(spark: SparkSession, source_dir: str, name: str) -> Workspace:
    ws = Workspace(spark, source_dir, name)
    ws.load("raw_applications")
    return ws


def _events_stream(spark: SparkSession, source_dir: str):
    from hirelake.streaming.events import event_stream
    # As a pattern, the path may name one file as well as a folder of part files.
    return event_stream(spark, f"{source_dir}/workflow_events.parque[t]")


def stream_ingest_workflow_events(spark: SparkSession, source_dir: str) -> DataFrame:
    from hirelake.streaming.events import run_event_loader
    ws = _stream_workspace(spark, source_dir, "stream_ingest_workflow_events")
    run_event_loader(spark, _events_stream(spark, source_dir), ws.store, RUN_TS,
                     f"{ws.store.root}/_checkpoints/events")
    return ws.store.read("raw_workflow_events").select(*EVENT_COLUMNS)


def stream_daily_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from hirelake.streaming.events import DAILY_COUNTS, run_event_loader
    ws = _stream_workspace(spark, source_dir, "stream_daily_event_counts")
    run_event_loader(spark, _events_stream(spark, source_dir), ws.store, RUN_TS,
                     f"{ws.store.root}/_checkpoints/events", views=["daily_counts"])
    return ws.store.read(DAILY_COUNTS)


def stream_hired_before_applied_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    from hirelake.streaming.events import ALERTS, run_event_loader
    ws = _stream_workspace(spark, source_dir, "stream_hired_before_applied_alerts")
    run_event_loader(spark, _events_stream(spark, source_dir), ws.store, RUN_TS,
                     f"{ws.store.root}/_checkpoints/events", views=["alerts"])
    schema = "application_id string, apply_date date, event_timestamp timestamp_ntz"
    if not ws.store.exists(ALERTS):
        return spark.createDataFrame([], schema)
    return ws.store.read(ALERTS)


def stream_application_status(spark: SparkSession, source_dir: str) -> DataFrame:
    from hirelake.streaming.events import run_application_status, update_fct_applications
    ws = _stream_workspace(spark, source_dir, "stream_application_status")
    run_application_status(spark, _events_stream(spark, source_dir), ws.store,
                           f"{ws.store.root}/_checkpoints/status")
    return update_fct_applications(ws.store, RUN_TS).select(
        "application_id", "hired_date", "current_status", "is_hired")
