"""Merge operators against brute-force versions on small, odd inputs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hirelake.operators.merge import append_new, insert_missing, upsert
from hirelake.plans.ingest import events_by_date, merge_events
from hirelake.plans.summaries import summarize
from hirelake.sources.extracts import ORD

from helpers import write_extract

T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    keys = ["A1", "A2", "A3", "a1", "", None]
    vals = ["x", "y", None, "", "x "]
    return [(rnd.choice(keys), rnd.choice(vals), rnd.choice(vals), rnd.choice(["2025-01-01", None, ""]))
            for _ in range(n)]


def test_upsert_matches_row_by_row_application(spark, scratch):
    rows = [r for r in _rows(1, 60) if r[0] is not None]
    first, second = rows[:30], rows[30:]
    a = write_extract(spark, scratch + "/a", "job_applications", first, files=3)
    b = write_extract(spark, scratch + "/b", "job_applications", second, files=2)
    args = dict(key=["application_id"], update_cols=["apply_date"], keep_cols=["job_id", "candidate_id"],
                order_col=ORD)
    stored = upsert(None, a, run_ts=T1, **args)
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    out = {r.application_id: r for r in upsert(stored, b, run_ts=T2, **args).collect()}

    expect = {}
    for batch, ts in ((first, T1), (second, T2)):
        for app, job, cand, date in batch:
            if app in expect:
                expect[app].update(apply_date=date, updated_at=ts)
            else:
                expect[app] = dict(job_id=job, candidate_id=cand, apply_date=date, created_at=ts, updated_at=ts)
    assert set(out) == set(expect)
    for app, want in expect.items():
        got = out[app]
        assert (got.job_id, got.candidate_id, got.apply_date, got.created_at, got.updated_at) == (
            want["job_id"], want["candidate_id"], want["apply_date"], want["created_at"], want["updated_at"])


def test_insert_missing_and_append_new(spark, scratch):
    rows = _rows(2, 80)
    first, second = rows[:40], rows[40:]
    a = write_extract(spark, scratch + "/a", "workflow_events", first, files=2)
    b = write_extract(spark, scratch + "/b", "workflow_events", second, files=3)
    key = ["application_id", "new_status"]
    cols = ["application_id", "old_status", "new_status", "event_timestamp"]

    def load(stored, batch):
        complete = F.col("application_id").isNotNull() & F.col("new_status").isNotNull()
        firsts = insert_missing(stored.where(complete) if stored is not None else None, batch.where(complete),
                                key, ORD, ["old_status", "event_timestamp"])
        extra = append_new(stored.where(~complete) if stored is not None else None, batch.where(~complete), cols,
                           ORD)
        return firsts.select(*cols).unionByName(extra)

    stored = load(None, a)
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    final = stored.unionByName(load(stored, b))
    got = Counter(tuple(r) for r in final.collect())

    table: list[tuple] = []
    seen = set()
    for batch in (first, second):
        incomplete = Counter(r for r in batch if r[0] is None or r[2] is None)
        for r in batch:
            if r[0] is not None and r[2] is not None and (r[0], r[2]) not in seen:
                seen.add((r[0], r[2]))
                table.append(r)
        stored_incomplete = Counter(r for r in table if r[0] is None or r[2] is None)
        for r, n in incomplete.items():
            table.extend([r] * max(0, n - stored_incomplete[r]))
    assert got == Counter(table)


def test_occurrence_numbers_match_file_order(spark, scratch, monkeypatch):
    import hirelake.operators.merge as merge

    monkeypatch.setattr(merge, "CHUNK_ROWS", 4)
    rows = _rows(3, 50)
    df = write_extract(spark, scratch, "workflow_events", rows, files=3)
    cols = ["application_id", "old_status", "new_status", "event_timestamp"]
    got = {(r[ORD].row, r[ORD].file): r.occurrence for r in merge.occurrence_numbers(df, cols, ORD).collect()}
    files = sorted({f for _, f in got})
    size = -(-len(rows) // 3)
    seen = Counter()
    for i, r in enumerate(rows):
        seen[r] += 1
        assert got[(i % size, files[i // size])] == seen[r]


def test_ids_are_sorted_by_their_hash_first(spark, scratch):
    lines = write_extract(spark, scratch, "job_applications", [("APP1", "J1", "C1", "2025-01-01")])
    merged = upsert(None, lines, ["application_id"], ["apply_date"], ["job_id"], ORD, T1)
    events = lines.selectExpr("application_id", "'Hired' AS new_status", "TIMESTAMP_NTZ'2025-01-02' AS event_timestamp")
    for frame in (merged, summarize(events)):
        assert re.search(r"SortAggregate\(key=\[_hash", frame._jdf.queryExecution().sparkPlan().toString())
        assert "_hash" not in frame.columns


def test_first_load_of_events_writes_them_once_before_the_table(spark, scratch):
    # Made-up lines: two copies of a complete event, two of an untimed one, two of one without a status.
    lines = [("A1", "x", "Hired", "2025-01-02"), ("A1", "y", "Hired", "2025-01-02"), ("A1", "x", "Hired", None),
             ("A1", "x", "Hired", None), ("A1", "x", None, "2025-01-02"), ("A1", "x", None, "2025-01-02")]
    events = write_extract(spark, scratch, "workflow_events", lines, files=2)
    applications, written = spark.sql("SELECT 'A1' AS application_id"), []
    merge = merge_events(events, applications, None, T1, "run", stage=lambda rows, name: written.append(name) or rows)
    found = Counter((r.old_status, r.new_status, r.event_timestamp) for r in merge.rows.collect())
    assert found == {("x", "Hired", dt.datetime(2025, 1, 2)): 1, ("x", "Hired", None): 2, ("x", None, dt.datetime(2025, 1, 2)): 2}
    assert written == ["keys", "new-events"]


def test_events_are_sorted_by_date_alone_for_the_write(spark):
    rows = spark.createDataFrame([], "event_id string, application_id string, event_timestamp timestamp_ntz, event_date date")
    plan = events_by_date(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"^Sort \[event_date#\d+ ASC NULLS FIRST\], false", plan)
