"""Rules that decide single values: calendar limits, whole-text shapes, key precision, ranks and new metrics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hirelake.functions.dates import UNMATCHED, date_shape, parse_timestamp
from hirelake.operators.merge import stable_key
from hirelake.operators.ordering import global_rank
from hirelake.plans import analytics


def test_impossible_seconds_and_years_are_null(spark):
    texts = {
        "2025-01-01T10:00:60": None, "2025-01-01T10:00:59": dt.datetime(2025, 1, 1, 10, 0, 59),
        "0001-01-01T00:00:00+02:00": None, "0001-01-01T00:00:00-02:00": dt.datetime(1, 1, 1, 2),
        "9999-12-31T23:00:00-02:00": None, "9999-12-31T23:00:00+02:00": dt.datetime(9999, 12, 31, 21)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_timestamp(F.col("t")).alias("v"))
    assert {r["t"]: r["v"] for r in rows.collect()} == texts


def test_shapes_match_the_whole_text(spark):
    rows = spark.createDataFrame([("2025-01-01",), ('"2025-01-01\n"',)], "t string").select(date_shape(F.col("t")))
    assert [r[0] for r in rows.collect()] == ["YYYY-MM-DD (ISO standard)", UNMATCHED]


def test_times_within_a_millisecond_get_their_own_keys(spark):
    times = [dt.datetime(2025, 1, 1, 10, 0, 0, micro) for micro in (123456, 123789, 123456)]
    rows = spark.createDataFrame([("a", t, 1) for t in times], "id string, at timestamp_ntz, occurrence int")
    keys = [r[0] for r in rows.select(stable_key(["id", "at"])).collect()]
    assert len(set(keys)) == 2 and keys[0] == keys[2]


def test_ranks_are_unique_with_columns_outside_the_order(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("extra"))
    ranked = global_rank(rows, ["key"])
    assert ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (200_000, 1, 200_000)


def test_first_screening_and_weekly_hires(spark):
    day, at = dt.date, dt.datetime
    applications = spark.createDataFrame([
        ("a1", "j1", day(2024, 12, 1), True, at(2024, 12, 30, 9)), ("a2", "j1", day(2024, 12, 3), True, None),
        ("a3", "j2", None, True, at(2025, 1, 2)), ("a4", "j2", day(2024, 12, 1), False, None),
        ("a5", "j9", None, True, at(2025, 1, 2))],
        "application_id string, job_id string, apply_date date, is_hired boolean, hired_date timestamp_ntz")
    events = spark.createDataFrame([
        ("a1", "Screening", at(2024, 12, 4, 12)), ("a1", "Screening", at(2024, 12, 9)), ("a2", "Screening", at(2024, 12, 1, 12)),
        ("a3", "Screening", at(2024, 12, 1)), ("a4", "Hired", at(2024, 12, 1))],
        "application_id string, new_status string, event_timestamp timestamp_ntz")
    jobs = spark.createDataFrame([("j1", "Sales"), ("j2", "Sales")], "job_id string, department string")
    screens = analytics.time_to_first_screen(applications, events).collect()
    # a1 waits 3.5 days, a2 is screened 1.5 days early: 3 and -1.
    assert {tuple(r) for r in screens} == {("j1", 2, Decimal("1.00")), ("j2", 1, None)}
    hires = analytics.weekly_hires_by_department(applications, jobs).collect()
    assert {tuple(r) for r in hires} == {("Sales", 2025, 1, 2), ("Sales", None, None, 1)}
