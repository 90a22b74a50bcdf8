"""Plan shape: no Python UDFs, no cartesian products, no single-partition windows."""

from __future__ import annotations

import re

import pytest

from hirelake import jobs
from hirelake.operators.merge import insert_missing
from hirelake.plans.ingest import EVENT_KEY

JOBS = ["time_to_hire", "status_chain_breaks", "surrogate_event_keys", "duplicate_event_keys",
        "candidate_email_duplicates", "skills_frequency", "unparsed_dates", "orphan_applications"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_extract_scan_prunes_columns(spark, data_dir):
    df = jobs.duplicate_applications(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "application_id" in read_schema
    for unused in ("job_id", "candidate_id", "apply_date"):
        assert unused not in read_schema
    assert "PushedFilters: [IsNotNull(application_id)]" in plan


def test_hot_application_join_is_split(spark):
    from pyspark.sql import functions as F

    from hirelake.plans import quality

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # One application holds two thirds of 300k events.
        events = spark.range(300000).select(
            F.when(F.col("id") % 3 != 0, F.lit("APP0"))
            .otherwise(F.concat(F.lit("APP"), (F.col("id") % 5000).cast("string"))).alias("application_id"),
            F.lit("Hired").alias("new_status"),
            F.timestamp_add("SECOND", F.col("id"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
            .alias("event_timestamp"))
        apps = spark.range(5000).select(F.concat(F.lit("APP"), F.col("id").cast("string")).alias("application_id"),
                                        F.lit("2025-01-01").cast("date").alias("apply_date"))
        df = quality.hired_before_applied(events, apps)
        assert len(df.collect()) == 300000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_event_merge_sorts_by_time_first(spark):
    lines = spark.createDataFrame([], "application_id string, old_status string, new_status string, "
                                      "event_timestamp timestamp_ntz, _ord struct<file:string, block:bigint, row:bigint>")
    firsts = insert_missing(None, lines, EVENT_KEY, "_ord", ["old_status"])
    plan = firsts._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortAggregate\(key=\[event_timestamp", plan)


def test_many_ids_in_a_small_file_are_not_broadcast(spark, scratch):
    from hirelake.operators.constraints import unknown_keys

    ids = spark.range(600_000).selectExpr("format_string('APP%010d', id) AS id")
    ids.coalesce(1).write.parquet(f"{scratch}/ids")
    stored = spark.read.parquet(f"{scratch}/ids")
    plan = _plan(unknown_keys(ids, "id", stored, "id"))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_first_event_fact_takes_over_the_layout_of_raw_events(spark, data_dir, monkeypatch):
    from hirelake.plans import runs

    ws = jobs.Workspace(spark, f"{data_dir}/sf0.001", "event-layout")
    events = ws.raw("raw_workflow_events")
    shuffled = []
    monkeypatch.setattr(runs, "write_events", lambda *args: shuffled.append(args))
    runs.build_fct_workflow_events(ws.store, jobs.RUN_TS)
    assert not shuffled
    fact = ws.store.read("fct_workflow_events")
    assert fact.count() == events.where("new_status IS NOT NULL AND event_timestamp IS NOT NULL").count()
    assert fact.where("NOT event_date <=> CAST(event_timestamp AS DATE)").isEmpty()


def test_rerun_compares_only_what_a_second_load_wrote(spark, data_dir, monkeypatch):
    from hirelake.plans import runs

    ws = jobs.Workspace(spark, f"{data_dir}/sf0.001", "rerun")
    frame = type(spark.range(0))
    compared, except_all = [], frame.exceptAll
    monkeypatch.setattr(frame, "exceptAll", lambda one, two: compared.append(one.columns) or except_all(one, two))
    audit = runs.rerun_audit(spark, ws.extracts, ws.store, jobs.RUN_TS, jobs.SECOND_RUN_TS).collect()
    assert all(row.changed_rows == 0 and row.rows_after_first == row.rows_after_second > 0 for row in audit)
    assert len(audit) == 5 and not any("new_status" in columns for columns in compared)


EVENTS = "application_id string, new_status string, event_timestamp timestamp_ntz, old_status string"


def _first_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_chain_breaks_find_previous_times_once(spark):
    from hirelake.plans import quality

    breaks = quality.status_chain_breaks(spark.createDataFrame([], EVENTS))
    # One window within hours and one over hours.
    assert len(re.findall(r"Window \[", _first_plan(breaks))) == 2


def test_month_end_status_sorts_applications_by_hash(spark, monkeypatch):
    from hirelake.plans import analytics

    frames, grouped = [], analytics.grouped
    monkeypatch.setattr(analytics, "grouped", lambda df, key: frames.append(grouped(df, key)) or frames[-1])
    events = spark.sql("SELECT 'A1' AS application_id, 'Applied' AS new_status, TIMESTAMP_NTZ'2024-01-05 10:00:00' AS event_timestamp")
    assert [tuple(r)[1:] for r in analytics.month_end_application_status(events).collect()] == [("Applied", 1)]
    assert "_hash" in frames[0].count().columns


def test_first_application_fact_needs_no_regrouping(spark):
    from hirelake import schemas
    from hirelake.plans import models

    columns = [f for f in schemas.FCT_APPLICATIONS.fields if f.name not in ("created_at", "updated_at")]
    rows = spark.createDataFrame([("A1", "J1", "C1", None, None, "Applied", False, False)], type(schemas.FCT_APPLICATIONS)(columns))
    fact = models.merge_fct_applications(None, rows, jobs.RUN_TS)
    assert fact.columns == schemas.columns(schemas.FCT_APPLICATIONS)
    assert "Aggregate" not in _first_plan(fact)
    stored = fact.collect()[0]
    assert (stored.application_id, stored.created_at, stored.updated_at) == ("A1", jobs.RUN_TS, jobs.RUN_TS)
