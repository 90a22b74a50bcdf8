"""Text-format extract readers: CSV, one JSON array, JSON Lines."""

from __future__ import annotations

import json

from hirelake import schemas
from hirelake.sources.extracts import (
    ORD,
    read_csv_extract,
    read_json_array_extract,
    read_json_lines_extract,
)


def test_csv_binds_by_name_and_keeps_blank_fields(spark, scratch):
    path = f"{scratch}/jobs.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('status,job_id,extra,title,department,posted_date\n')
        f.write('Open,J1,x,"Data, Engineer",,2024-11-28\n')
        f.write('Closed,J2,y,"Multi\nline",Sales,\n')
    df = read_csv_extract(spark, path, schemas.JOB_POSTINGS)
    rows = sorted(df.collect(), key=lambda r: r[ORD])
    assert [(r.job_id, r.title, r.department, r.posted_date, r.status) for r in rows] == [
        ("J1", "Data, Engineer", "", "2024-11-28", "Open"), ("J2", "Multi\nline", "Sales", "", "Closed")]


def test_json_array_keeps_any_skills_value(spark, scratch):
    path = f"{scratch}/candidates.json"
    # Invented profiles for the test.
    records = [
        {"candidate_id": "C1", "first_name": "Zoë", "last_name": "Núñez", "skills": ["SQL", 1, {"a": True}]},
        {"candidate_id": "C2", "first_name": "明", "last_name": "李", "skills": "Go"},
        {"candidate_id": "C3", "first_name": "A", "last_name": "B"},
    ]
    with open(path, "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False)
    df = read_json_array_extract(spark, path, schemas.CANDIDATE_PROFILES, variant_fields=("skills",))
    got = {r.candidate_id: (r.first_name, r.email, json.loads(r.skills)) for r in df.collect()}
    assert got == {"C1": ("Zoë", None, ["SQL", 1, {"a": True}]), "C2": ("明", None, "Go"), "C3": ("A", None, None)}


def test_json_array_with_a_record_per_line_is_read_in_splits(spark, scratch):
    path = f"{scratch}/candidates.json"
    # Invented profiles for the test; brackets and commas inside texts must not count.
    records = [{"candidate_id": f"C{i}", "last_name": "],[{ ", "skills": ["a", {"b": [i]}]} for i in range(300)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("[\n" + ",\n".join(map(json.dumps, records)) + "\n]\n")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2000")
    try:
        df = read_json_array_extract(spark, path, schemas.CANDIDATE_PROFILES, variant_fields=("skills",))
        assert df.rdd.getNumPartitions() > 5
        rows = sorted(df.collect(), key=lambda r: r[ORD])
    finally:
        spark.conf.set(setting, before)
    assert [(r.candidate_id, r.last_name, json.loads(r.skills)) for r in rows] == [
        (r["candidate_id"], r["last_name"], r["skills"]) for r in records]


def test_json_array_laid_out_over_several_lines(spark, scratch):
    path = f"{scratch}/candidates.json"
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"candidate_id": "C1", "skills": [{"x": 1}]}, {"candidate_id": "C2"}], f, indent=1)
    df = read_json_array_extract(spark, path, schemas.CANDIDATE_PROFILES, variant_fields=("skills",))
    assert {r.candidate_id: r.skills for r in df.collect()} == {"C1": '[{"x":1}]', "C2": "null"}


def test_json_lines_flags_bad_lines(spark, scratch):
    path = f"{scratch}/events.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"application_id":"A1","old_status":null,"new_status":"Applied","event_timestamp":"2025-01-02"}\n')
        f.write('{"application_id": "A2", "new_status": \n')
        f.write('\n')
        f.write('{"application_id":"A3","new_status":"Hired"}\n')
    df = read_json_lines_extract(spark, path, schemas.WORKFLOW_EVENTS, corrupt_column="_corrupt")
    rows = sorted(df.collect(), key=lambda r: r[ORD])
    assert [r.application_id for r in rows] == ["A1", None, "A3"]
    assert rows[1]._corrupt is not None and rows[0]._corrupt is None
    assert rows[2].event_timestamp is None
