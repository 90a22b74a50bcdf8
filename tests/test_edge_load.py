"""The hand-made edge set: one raw load, the warehouse build and the analyses."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import tempfile
from decimal import Decimal

import pytest

from hirelake import jobs
from hirelake.plans import analytics, quality, runs
from hirelake.plans.erasure import erase_candidates
from hirelake.plans.ingest import load_raw_layer, reload_quarantine
from hirelake.schemas import EXTRACTS
from hirelake.sources.tables import TableStore

from helpers import bag, write_extract

RUN = dt.datetime(2026, 1, 1)

JOBS = [
    ("J1", "Data Engineer", "Engineering", "2024-11-28", "Closed"),
    ("J2", "Analyst", "", "2025/07/25", "open"),
    ("J3", "Diseñador", "  ", "December 22, 2024", "Closed"),
    ("J4", "Recruiter", " Sales ", "not a date", "Open "),
    ("J1", "Senior Data Engineer", "Engineering", "15-Jun-2025", "OPEN"),
]
# Invented people for the test.
CANDIDATES = [
    ("C1", "Zoë", "Núñez", "old@example.com", "555-0100", '["SQL"]'),
    ("C2", "明", "李", None, None, None),
    ("C1", "Changed", "Changed", "new@example.com", None, '["SQL","Spark"]'),
]
EDUCATION = [("C1", "BSc", "North College", "2018"), ("C1", "", "South College", "2020")]
APPLICATIONS = [
    ("A1", "J1", "C1", "2025-01-01"),
    ("A2", "J1", "C1", "2025.01.10"),
    ("A3", "J2", "C1", "03-02-2025"),
    ("A4", "J3", "C1", ""),
    ("A5", "J4", "C2", "Mar 1, 2025"),
    ("A6", "J1", "C2", "2025-04-01T09:30:00"),
    ("A1", "J2", "C2", "2025/01/02"),
]
EVENTS = [
    ("A1", None, "Applied", "2025-01-02T00:00:00"),
    ("A1", "Applied", "Hired", "2025-01-12T23:00:00"),
    ("A1", "Offer", "Hired", "2025-01-12 23:00:00"),
    ("A2", "Applied", "Hired", "2025-01-05T00:00:00"),
    ("A2", "Offer", "Hired", "2025/01/15"),
    ("A2", "Hired", "Withdrawn", "2025-01-20T00:00:00"),
    ("A3", "Applied", "Hired", "2025-02-02T12:00:00"),
    ("A4", "Applied", "Hired", "2025-03-01T00:00:00"),
    ("A5", "Applied", "Hired", "garbage"),
    ("A5", "Applied", "Hired", "garbage"),
]


def load_edge_set(spark, folder):
    """The edge set's extracts, the store they are loaded into, and the load's summary."""
    extracts = {
        "job_postings": write_extract(spark, folder, "job_postings", JOBS),
        "candidate_profiles": write_extract(spark, folder, "candidate_profiles", CANDIDATES),
        "education_records": write_extract(spark, folder, "education_records", EDUCATION),
        "job_applications": write_extract(spark, folder, "job_applications", APPLICATIONS, files=2),
        "workflow_events": write_extract(spark, folder, "workflow_events", EVENTS, files=3),
    }
    store = TableStore(spark, f"{folder}/warehouse")
    return extracts, store, load_raw_layer(spark, extracts, store, RUN)


@pytest.fixture(scope="module")
def loaded(spark):
    """One load for all tests that leave the raw tables as they are."""
    return load_edge_set(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture()
def own_load(spark, scratch):
    return load_edge_set(spark, scratch)


def test_raw_counts(loaded):
    _, _, summary = loaded
    counts = {r.table_name: r.row_count for r in summary.collect()}
    assert counts == {"raw_jobs": 4, "raw_candidates": 2, "raw_education": 2,
                      "raw_applications": 6, "raw_workflow_events": 9}


def test_last_job_line_wins(loaded):
    _, store, _ = loaded
    j1 = store.read("raw_jobs").where("job_id = 'J1'").collect()[0]
    assert (j1.title, j1.posted_date, j1.status) == ("Senior Data Engineer", dt.date(2025, 6, 15), "OPEN")
    assert j1.created_at == RUN and j1.updated_at == RUN


def test_warehouse_and_metrics(spark, loaded):
    extracts, store, _ = loaded
    result = {(r.department, r.job_id): r.avg_time_to_hire_days
              for r in runs.build_warehouse(spark, store, RUN).collect()}
    assert result == {("Engineering", "J1"): Decimal("7.50"), ("Unknown", "J3"): None, ("Sales", "J4"): None}

    fact = {r.application_id: r for r in store.read("fct_applications").collect()}
    expected = {
        "A1": ("J1", "C1", dt.date(2025, 1, 2), dt.datetime(2025, 1, 12, 23), "Hired", True, False),
        "A2": ("J1", "C1", dt.date(2025, 1, 10), dt.datetime(2025, 1, 15), "Withdrawn", True, False),
        "A3": ("J2", "C1", dt.date(2025, 2, 3), dt.datetime(2025, 2, 2, 12), "Hired", True, True),
        "A4": ("J3", "C1", None, dt.datetime(2025, 3, 1), "Hired", True, False),
        "A5": ("J4", "C2", dt.date(2025, 3, 1), None, "Hired", True, False),
        "A6": ("J1", "C2", dt.date(2025, 4, 1), None, None, False, False),
    }
    for app, values in expected.items():
        r = fact[app]
        assert (r.job_id, r.candidate_id, r.apply_date, r.hired_date, r.current_status, r.is_hired,
                r.is_hired_before_applied_anomaly) == values, app

    depts = {r.job_id: r.department for r in store.read("dim_job").collect()}
    assert depts == {"J1": "Engineering", "J2": "Unknown", "J3": "Unknown", "J4": "Sales"}

    cands = {r.candidate_id: r for r in store.read("dim_candidate").collect()}
    c1, c2 = cands["C1"], cands["C2"]
    assert (c1.first_name, c1.last_name, c1.email, c1.phone) == ("Zoë", "Núñez", "new@example.com", None)
    assert json.loads(c1.skills) == ["SQL", "Spark"]
    assert [(e.degree, e.institution, e.year) for e in c1.education] == [
        ("", "South College", 2020), ("BSc", "North College", 2018)]
    assert json.loads(c2.skills) is None and c2.education is None

    events = store.read("fct_workflow_events").collect()
    assert len(events) == 7
    a1_hire = [e for e in events if e.application_id == "A1" and e.new_status == "Hired"]
    assert len(a1_hire) == 1 and a1_hire[0].old_status == "Applied"


def test_analyses(loaded):
    _, store, _ = loaded
    jobs, apps = store.read("raw_jobs"), store.read("raw_applications")
    assert analytics.open_jobs(jobs).collect()[0].open_jobs == 2
    top = [(r.department, r.total_applications) for r in analytics.top_departments(jobs, apps).collect()]
    assert top == [("Engineering", 3), ("", 1), ("  ", 1), (" Sales ", 1)]
    freq = [(r.candidate_id, r.total_applications) for r in analytics.frequent_candidates(apps).collect()]
    assert freq == [("C1", 4)]


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_hiring_reports(spark, loaded):
    _, store, _ = loaded
    runs.build_warehouse(spark, store, RUN)
    raw, fact, dim = runs.raw_tables(store), store.read("fct_applications"), store.read("dim_job")
    events = store.read("fct_workflow_events")
    assert rows(analytics.job_application_funnel(dim, raw["raw_applications"], raw["raw_workflow_events"])) == {
        ("J1", 3, 0, 0, 0, 2), ("J2", 1, 0, 0, 0, 1), ("J3", 1, 0, 0, 0, 1), ("J4", 1, 0, 0, 0, 1)}
    assert rows(analytics.status_transition_counts(events)) == {
        (None, "Applied", 1), ("Applied", "Hired", 4), ("Offer", "Hired", 1), ("Hired", "Withdrawn", 1)}
    assert rows(analytics.hire_rate_by_department(fact, dim)) == {
        ("Engineering", 3, 2, 2 / 3), ("Unknown", 2, 2, 1.0), ("Sales", 1, 1, 1.0)}
    assert rows(analytics.time_to_hire_by_department(fact, dim)) == {
        ("Engineering", 2, Decimal("7.50")), ("Unknown", 1, None), ("Sales", 1, None)}
    assert rows(analytics.current_status_distribution(fact)) == {("Hired", 4), ("Withdrawn", 1), (None, 1)}
    assert rows(analytics.distinct_candidates_per_job(raw["raw_applications"])) == {
        ("J1", 2), ("J2", 1), ("J3", 1), ("J4", 1)}
    assert rows(analytics.time_in_status_by_department(events, fact, dim)) == {
        ("Engineering", "Applied", 1, 0, Decimal("10.00")), ("Engineering", "Hired", 2, 1, Decimal("7.50")),
        ("Engineering", "Withdrawn", 0, 1, None), ("Unknown", "Hired", 0, 2, None)}
    jan, feb, mar = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)
    assert rows(analytics.month_end_application_status(events)) == {
        (jan, "Hired", 1), (jan, "Withdrawn", 1), (feb, "Hired", 2), (feb, "Withdrawn", 1),
        (mar, "Hired", 3), (mar, "Withdrawn", 1)}
    history = analytics.application_event_history(raw["raw_applications"], raw["raw_workflow_events"], page_entries=2)
    pages = {(r.application_id, r.page): [tuple(e) for e in r.events] for r in history.collect()}
    assert pages.pop(("A2", 1)) == [(dt.datetime(2025, 1, 5), "Hired"), (dt.datetime(2025, 1, 15), "Hired")]
    assert pages.pop(("A2", 2)) == [(dt.datetime(2025, 1, 20), "Withdrawn")]
    assert pages.pop(("A5", 1)) == [(None, "Hired")] * 2 and pages.pop(("A6", 1)) == []
    assert {page: len(entries) for page, entries in pages.items()} == {("A1", 1): 2, ("A3", 1): 1, ("A4", 1): 1}


def test_quality_reports(spark, loaded):
    extracts, store, _ = loaded
    raw = runs.raw_tables(store)
    assert rows(quality.hired_before_applied(raw["raw_workflow_events"], raw["raw_applications"])) == {
        ("A2", dt.date(2025, 1, 10), dt.datetime(2025, 1, 5)), ("A3", dt.date(2025, 2, 3), dt.datetime(2025, 2, 2, 12))}
    assert rows(quality.duplicate_event_keys(extracts["workflow_events"])) == {
        ("A1", "Hired", dt.datetime(2025, 1, 12, 23), 2, 2)}
    assert rows(quality.date_load_audit(raw["raw_jobs"], raw["raw_applications"], raw["raw_workflow_events"])) == {
        ("raw_jobs", 4, 3, 1, dt.date(2024, 12, 22), dt.date(2025, 7, 25)),
        ("raw_applications", 6, 5, 1, dt.date(2025, 1, 2), dt.date(2025, 4, 1)),
        ("raw_workflow_events", 9, 7, 2, dt.date(2025, 1, 2), dt.date(2025, 3, 1))}
    assert rows(quality.unparsed_dates([("job_postings", "posted_date", extracts["job_postings"]),
                                        ("workflow_events", "event_timestamp", extracts["workflow_events"])])) == {
        ("job_postings", "posted_date", "not a date", 1), ("workflow_events", "event_timestamp", "garbage", 2)}
    report = {(r.check, r.table_name): (r.value, r.last_update, r.status)
              for r in runs.run_quality_checks(spark, store, extracts, RUN).where("check <> 'date_formats'").collect()}
    assert report == {
        ("duplicate_applications", "raw_applications"): (0, None, "ok"),
        ("null_candidate_ids", "raw_candidates"): (0, None, "ok"),
        ("hired_before_applied", "raw_workflow_events"): (2, None, "warn"),
        ("empty_departments", "raw_jobs"): (2, None, "warn"),
        **{("freshness", t): (None, RUN, "ok") for t in ("raw_applications", "raw_candidates", "raw_jobs")},
        **{("volume", t): (n, None, "ok") for t, n in (("raw_applications", 6), ("raw_candidates", 2), ("raw_jobs", 4),
                                                        ("raw_workflow_events", 9))}}


def test_people_and_orphan_reports(spark, scratch):
    # Invented people for the test.
    people = spark.createDataFrame([
        ("C1", " Ann@Example.com", '["SQL", " sql ", "Spark"]'), ("C2", "ann@example.com ", '["SQL"]'),
        ("C3", None, "null"), ("C4", "bo@example.com", '"SQL"')], "candidate_id string, email string, skills string")
    assert rows(analytics.skills_frequency(people)) == {("sql", 2), ("spark", 1)}
    assert [(r.email, r.candidates, r.candidate_ids) for r in analytics.candidate_email_duplicates(people).collect()] == [
        ("ann@example.com", 2, ["C1", "C2"])]
    postings = write_extract(spark, scratch, "job_postings", JOBS)
    candidates = write_extract(spark, scratch, "candidate_profiles", CANDIDATES)
    applications = write_extract(spark, scratch, "job_applications", APPLICATIONS + [
        ("A7", "J9", "C1", None), ("A7", "J1", "C1", None), ("A8", "J1", "C9", None), ("A1", "J9", "C9", None)])
    orphans = quality.orphan_applications(applications, postings, candidates).collect()
    assert {r.application_id for r in orphans} == {"A7", "A8"} and len(orphans) == 2
    events = write_extract(spark, scratch, "workflow_events", EVENTS + [("A9", None, "Applied", None)] * 2)
    assert rows(quality.orphan_events(events, applications)) == {("A9", 2)}


def test_event_keys_tell_copies_and_microseconds_apart(spark, scratch):
    times = ["2025-01-01T10:00:00.123456", "2025-01-01T10:00:00.123789", "2025-01-01 10:00:00.123456"]
    for name in EXTRACTS:
        rows_of = [("A1", None, "Applied", t) for t in times] if name == "workflow_events" else []
        write_extract(spark, scratch, name, rows_of)
    keys = {(r.event_timestamp.microsecond, r.occurrence): r.event_key
            for r in jobs.surrogate_event_keys(spark, scratch).collect()}
    assert set(keys) == {(123456, 1), (123456, 2), (123789, 1)} and len(set(keys.values())) == 3
    line = '{"application_id":"A1","old_status":null,"new_status":"Applied","event_timestamp":"2025-01-01T10:00:00.123456","occurrence":1}'
    assert keys[123456, 1] == hashlib.sha256(line.encode()).hexdigest()


def test_erased_candidates_leave_every_table(spark, own_load):
    _, store, _ = own_load
    runs.build_warehouse(spark, store, RUN)
    requests = spark.createDataFrame([("C2",), (None,), ("C9",)], "candidate_id string")
    # The second line is cut off on purpose.
    lines = [('{"application_id":"A5"}',), ('{"old_status":null, "application_id" : "A5", "new_st',), ('{"application_id":"A1"}',)]
    store.overwrite("rejected", spark.createDataFrame(lines, "record string"))
    erased, left_over = erase_candidates(spark, store, requests, "rejected")
    assert [r.record for r in store.read("rejected").collect()] == ['{"application_id":"A1"}']
    assert "A5" not in {r.application_id for r in store.read("application_summaries").collect()}
    assert os.listdir(f"{store.root}/_staging") == []
    assert rows(erased) == {
        ("raw_candidates", 1, 1), ("raw_education", 0, 2), ("dim_candidate", 1, 1), ("raw_applications", 2, 4),
        ("fct_applications", 2, 4), ("raw_workflow_events", 2, 7), ("fct_workflow_events", 0, 7)}
    assert left_over == []
    assert {r.erased_rows for r in erase_candidates(spark, store, requests)[0].collect()} == {0}


def test_second_load_changes_no_business_rows(spark, own_load):
    extracts, store, _ = own_load
    before = {name: store.read(name) for name in runs.RAW_TABLES}
    summary = load_raw_layer(spark, extracts, store, dt.datetime(2026, 1, 2))
    counts = {r.table_name: r.row_count for r in summary.collect()}
    assert counts["raw_education"] == 2 and counts["raw_workflow_events"] == 9
    for name in runs.RAW_TABLES:
        after = store.read(name)
        cols = runs.business_columns(after)
        assert after.select(*cols).exceptAll(before[name].select(*cols)).count() == 0, name
    j1 = store.read("raw_jobs").where("job_id = 'J1'").collect()[0]
    assert j1.created_at == RUN and j1.updated_at == dt.datetime(2026, 1, 2)


def test_quarantine_reasons(spark, scratch):
    jobs = write_extract(spark, scratch, "job_postings", JOBS + [(None, "x", "y", "2025-01-01", "Open")])
    cands = write_extract(spark, scratch, "candidate_profiles", CANDIDATES)
    edu = write_extract(spark, scratch, "education_records", EDUCATION + [
        ("C1", "MSc", "X", "n/a"), ("C9", "MSc", "X", "2019"), (None, "PhD", "Y", "2010")])
    apps = write_extract(spark, scratch, "job_applications", APPLICATIONS + [
        ("A7", "J9", "C1", "2025-01-01"), ("A7", "J1", "C1", "2025-01-05"), ("A1", "J9", "C1", "2025-01-03")])
    events = write_extract(spark, scratch, "workflow_events", EVENTS + [("A7", None, "Applied", "2025-01-01"),
                                                                      (None, None, "Applied", "2025-01-01")])
    store = TableStore(spark, f"{scratch}/warehouse")
    extracts = {"job_postings": jobs, "candidate_profiles": cands, "education_records": edu,
                "job_applications": apps, "workflow_events": events}
    summary = {r.table_name: r for r in load_raw_layer(spark, extracts, store, RUN).collect()}
    assert summary["raw_jobs"].rejected_lines == 1
    assert summary["raw_education"].rejected_lines == 3
    # A7's first line names an unknown job: both of its lines are rejected; A1's later
    # line with an unknown job is never checked and loads.
    assert summary["raw_applications"].rejected_lines == 2
    assert summary["raw_applications"].row_count == 6
    assert summary["raw_workflow_events"].rejected_lines == 2


def test_rejected_lines_keep_raw_text(spark, scratch):
    jobs = write_extract(spark, scratch, "job_postings", JOBS)
    cands = write_extract(spark, scratch, "candidate_profiles", CANDIDATES)
    edu = write_extract(spark, scratch, "education_records", EDUCATION)
    apps = write_extract(spark, scratch, "job_applications", APPLICATIONS + [("A8", "J9", "C1", " 2025/1/5 ")])
    events = write_extract(spark, scratch, "workflow_events", EVENTS)
    store = TableStore(spark, f"{scratch}/warehouse")
    extracts = {"job_postings": jobs, "candidate_profiles": cands, "education_records": edu,
                "job_applications": apps, "workflow_events": events}
    load_raw_layer(spark, extracts, store, RUN, quarantine="quarantine")
    lines = store.read("quarantine").collect()
    assert [(r.table_name, r.reason, json.loads(r.record)) for r in lines] == [
        ("job_applications", "orphan",
         {"application_id": "A8", "job_id": "J9", "candidate_id": "C1", "apply_date": " 2025/1/5 "})]


def _write_source_files(folder: str, extra_event_line: str | None = None) -> None:
    import csv

    def write_csv(name, header, rows):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow(header)
            w.writerows(["" if v is None else v for v in r] for r in rows)

    write_csv("jobs.csv", ["job_id", "title", "department", "posted_date", "status"], JOBS)
    write_csv("education.csv", ["candidate_id", "degree", "institution", "year"], EDUCATION)
    write_csv("applications.csv", ["application_id", "job_id", "candidate_id", "apply_date"], APPLICATIONS)
    records = []
    for cid, fn, ln, email, phone, skills in CANDIDATES:
        rec = {"candidate_id": cid, "first_name": fn, "last_name": ln}
        if email is not None:
            rec["email"] = email
        if phone is not None:
            rec["phone"] = phone
        if skills is not None:
            rec["skills"] = json.loads(skills)
        records.append(rec)
    with open(f"{folder}/candidates.json", "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False)
    with open(f"{folder}/workflow_events.jsonl", "w", encoding="utf-8") as f:
        for app, old, new, ts in EVENTS:
            f.write(json.dumps({"application_id": app, "old_status": old, "new_status": new,
                                "event_timestamp": ts}) + "\n")
        if extra_event_line is not None:
            f.write(extra_event_line + "\n")


def test_load_from_original_files(spark, scratch):
    from hirelake.sources.extracts import read_source_files

    _write_source_files(scratch)
    store = TableStore(spark, f"{scratch}/warehouse")
    summary = load_raw_layer(spark, read_source_files(spark, scratch), store, RUN)
    counts = {r.table_name: r.row_count for r in summary.collect()}
    assert counts == {"raw_jobs": 4, "raw_candidates": 2, "raw_education": 2,
                      "raw_applications": 6, "raw_workflow_events": 9}
    depts = {r.job_id: r.department for r in store.read("raw_jobs").collect()}
    assert depts["J2"] == "" and depts["J3"] == "  "


def test_strict_load_stops_on_a_bad_line(spark, scratch):
    from hirelake.plans.ingest import LoadRejected
    from hirelake.sources.extracts import read_source_files

    # A malformed JSON line, made up for the test.
    _write_source_files(scratch, extra_event_line='{"application_id": "A1", "new_status": ')
    store = TableStore(spark, f"{scratch}/warehouse")
    with pytest.raises(LoadRejected):
        load_raw_layer(spark, read_source_files(spark, scratch), store, RUN, on_violation="fail")
    assert store.read("raw_applications").count() == 6
    assert not store.exists("raw_workflow_events")


def test_quarantined_lines_load_once_mended(spark, scratch):
    from hirelake.sources.extracts import read_source_files

    # A malformed JSON line, made up for the test: its closing brace is missing.
    broken = '{"application_id": "A6", "old_status": null, "new_status": "Applied", "event_timestamp": "2025-04-02"'
    _write_source_files(scratch, extra_event_line=broken)
    extracts = read_source_files(spark, scratch)
    clean = TableStore(spark, f"{scratch}/clean")
    load_raw_layer(spark, extracts, clean, RUN)
    store = TableStore(spark, f"{scratch}/warehouse")
    people = extracts["candidate_profiles"]
    load_raw_layer(spark, {**extracts, "candidate_profiles": people.where("candidate_id <> 'C1'")}, store, RUN,
                   quarantine="quarantine")
    assert store.read("raw_applications").count() == 2
    assert [r.record for r in store.read("quarantine").where("reason = 'malformed'").collect()] == [broken]

    def mended(lines):
        return lines.selectExpr("table_name", "reason", "position",
                                "if(reason = 'malformed', concat(record, '}'), record) AS record")

    reload_quarantine(spark, store, "quarantine", RUN, mended, {"candidate_profiles": people.where("candidate_id = 'C1'")})
    assert store.read("quarantine").count() == 0
    for table in runs.RAW_TABLES:
        columns = runs.business_columns(store.read(table))
        expected = bag(clean.read(table), columns)
        if table == "raw_workflow_events":
            expected[("A6", None, "Applied", dt.datetime(2025, 4, 2))] += 1
        assert bag(store.read(table), columns) == expected, table
