"""Keyed tables rewrite only the buckets a load touches, and facts are updated from stored summaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.plans import ingest, runs
from hirelake.sources import keyed
from hirelake.sources.tables import TableStore

from helpers import bag, write_extract

T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
EXTRACTS = ["job_postings", "candidate_profiles", "education_records", "job_applications", "workflow_events"]


def postings(first, last, title):
    """Made-up postings with ids given out one after another."""
    return [(f"REQ{i:08d}", f"{title} {i}", "Sales", "2025-01-01", "Open") for i in range(first, last)]


def load(spark, folder, store, lines, run_ts):
    extract = write_extract(spark, folder, "job_postings", lines)
    ingest.load_raw_tables({"job_postings": extract}, store, run_ts, ["raw_jobs"])


def test_small_load_rewrites_only_its_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 5000)
    monkeypatch.setattr(keyed, "SHARED_CHARACTERS", 2)
    store, whole = TableStore(spark, f"{scratch}/parts"), TableStore(spark, f"{scratch}/whole")
    old, more, late = postings(0, 20_000, "old"), postings(20_000, 20_100, "more"), postings(19_900, 20_200, "late")
    for number, (lines, run_ts) in enumerate([(old, T1), (more, T1), (late, T2)]):
        load(spark, f"{scratch}/{number}", store, lines, run_ts)
    with monkeypatch.context() as patch:
        patch.setattr(keyed, "BUCKET_ROWS", 10 ** 9)
        for number, (lines, run_ts) in enumerate([(old, T1), (more, T1), (late, T2)]):
            load(spark, f"{scratch}/again-{number}", whole, lines, run_ts)
    assert bag(store.read("raw_jobs")) == bag(whole.read("raw_jobs"))
    assert store.read("raw_jobs").columns == whole.read("raw_jobs").columns
    record = store.current("raw_jobs")
    assert record["meta"]["buckets"] == 4 and len(record["segments"]) == 2
    written = store.read("raw_jobs", segments=record["segments"][-1:])
    assert 300 <= written.count() < 20_000 and len(record["replaced"][0]["values"]) < 4

    def stopped(rows):
        return rows.withColumn("title", F.expr("raise_error('stop')"))

    part = keyed.part_for(store, "raw_jobs", "job_id", written)
    with pytest.raises(Exception, match="stop"):
        keyed.write_part(store, "raw_jobs", "job_id", stopped(part.rows), part)
    assert store.current("raw_jobs") == record
    store.compact("raw_jobs")
    assert bag(store.read("raw_jobs")) == bag(whole.read("raw_jobs"))


def test_fact_update_reads_only_new_events(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 50)
    monkeypatch.setattr(keyed, "SHARED_CHARACTERS", 1)
    jobs = [("J1", "t", "d", "2025-01-01", "Open")]
    people = [("C1", "Ann", "Lee", None, None, None)]
    apps = [(f"A{i:04d}", "J1", "C1", "2025-01-05") for i in range(200)]
    events = [(a[0], None, status, f"2025-0{1 + k}-10") for a in apps for k, status in enumerate(["Applied", "Screening"])]
    new = [("A0003", None, "Hired", "2025-01-02"), ("A0003", None, "Offer", "2025-05-01"), ("A0007", None, None, "2025-06-01"),
           ("A0300", None, "Hired", "junk"), ("A0003", None, "Screening", "2025-02-10")]
    store = TableStore(spark, f"{scratch}/tables")
    batches = [(apps, events), (apps[:2] + [("A0300", "J1", "C1", None)], new)]
    for number, (applications, lines) in enumerate(batches):
        rows = dict(zip(EXTRACTS, [jobs, people, [], applications, lines]))
        extracts = {name: write_extract(spark, f"{scratch}/{number}", name, rows[name]) for name in EXTRACTS}
        ingest.load_raw_layer(spark, extracts, store, [T1, T2][number])
        if number == 0:
            runs.build_model(store, "fct_applications", T1)
            before = store.read("fct_applications")
    runs.update_fct_applications(store, T2, T2)
    summaries = store.current("application_summaries")
    assert len(summaries["segments"]) == 2
    added = store.read("application_summaries", segments=summaries["segments"][1:])
    assert {r.application_id for r in added.collect()} == {"A0003", "A0007", "A0300"}
    fact = store.read("fct_applications")
    changed = {r.application_id for r in fact.where(F.col("updated_at") == F.lit(T2).cast("timestamp_ntz")).collect()}
    assert changed == {"A0000", "A0001", "A0003", "A0007", "A0300"}
    assert before.count() == 200

    columns = [c for c in fact.columns if c not in ("created_at", "updated_at")]
    updated = bag(fact, columns)
    store.overwrite("application_summaries", spark.createDataFrame([], added.schema))
    runs.build_model(store, "fct_applications", T2)
    assert bag(store.read("fct_applications"), columns) == updated


def test_backfilled_days_replace_events_and_reach_both_facts(spark, scratch):
    rows = {"job_postings": [("J1", "t", "d", "2025-01-01", "Open")], "candidate_profiles": [("C1", "Ann", "Lee", None, None, None)],
            "education_records": [], "job_applications": [(f"A{i}", "J1", "C1", "2025-01-05") for i in range(9)],
            "workflow_events": [(f"A{i}", None, status, f"2025-02-{10 + i:02d}") for i in range(9)
                                for status in ("Applied", "hired", "Hired")] + [("A1", None, "Offer", None)]}
    store = TableStore(spark, f"{scratch}/tables")
    ingest.load_raw_layer(spark, {name: write_extract(spark, scratch, name, rows[name]) for name in EXTRACTS}, store, T1)
    runs.build_warehouse(spark, store, T1)
    days = [dt.date(2025, 2, day) for day in range(12, 15)]
    events = store.read("raw_workflow_events")
    corrected = events.where("new_status <> 'Applied' AND application_id <> 'A3'").withColumn("new_status", F.lit("Hired"))
    kept = events.where(~F.col("event_date").isin(days) | F.col("event_date").isNull())
    expected = bag(kept) + bag(spark.createDataFrame(
        [(f"A{i}", "Hired") for i in (2, 4)], "application_id string, new_status string"))
    columns = [c for c in store.read("fct_applications").columns if c not in ("created_at", "updated_at")]
    for _ in range(2):
        runs.backfill_event_days(store, corrected, days, T2)
        now = store.read("raw_workflow_events")
        replaced = now.where(F.col("event_date").isin(days))
        assert bag(now.exceptAll(replaced)) + bag(replaced, ["application_id", "new_status"]) == expected
        assert bag(store.read("fct_workflow_events")) == bag(now.where("event_timestamp IS NOT NULL"))
        fact = bag(store.read("fct_applications"), columns)
        hired = {row[0]: row[columns.index("hired_date")] for row in fact}
        assert hired["A3"] is None and hired["A4"] == dt.datetime(2025, 2, 14) and hired["A1"] == dt.datetime(2025, 2, 11)
