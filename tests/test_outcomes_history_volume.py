"""Job versions, outcome curves, status paths, volumes and date order against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from hirelake.plans import history, outcomes, quality, volume
from hirelake.sources.tables import TableStore

from helpers import bag, write_extract

DAY = dt.date(2025, 1, 1)
EVENTS = "application_id string, old_status string, new_status string, event_timestamp timestamp_ntz"
FACT = "application_id string, job_id string, apply_date date, hired_date timestamp_ntz, is_hired boolean"


def job_lines(seed=2):
    """Made-up listings of a few postings, with repeated dates, missing fields and late lines."""
    rng = random.Random(seed)
    return [(rng.choice(["J1", "J2", "J3", "", None]), rng.choice(["a", "b", None]), rng.choice([" Sales ", "Ops", "", None]),
             rng.choice([None, "junk", *[f"2025-01-{d:02d}" for d in range(1, 9)]]), rng.choice(["Open", None]))
            for _ in range(60)] + [("J9", "x", "Ops", "junk", "Open"), ("J9", "y", "Ops", None, "Open")]


def versions_of(lines):
    jobs = defaultdict(dict)
    for job, title, department, date, status in lines:
        if job is not None:
            day = dt.date.fromisoformat(date) if date and date != "junk" else None
            jobs[job][day] = (title, (department or "").strip(" ") or "Unknown", status)
    found = []
    for job, days in jobs.items():
        dated = sorted((day, version) for day, version in days.items() if day)
        kept = [row for i, row in enumerate(dated) if not i or dated[i - 1][1] != row[1]] or [(None, days.get(None))]
        found += [(job, *version, day, kept[i + 1][0] if i + 1 < len(kept) else None) for i, (day, version) in enumerate(kept)]
    return found


def test_job_versions_and_hires_at_their_time(spark, scratch):
    lines = job_lines()
    found = history.build_dim_job_history(write_extract(spark, scratch, "job_postings", lines, files=3))
    expected = versions_of(lines)
    assert bag(found) == Counter(expected)
    assert len(expected) > 12
    hires = [(f"A{i}", job, DAY, day and dt.datetime.combine(day, dt.time(23)), hired)
             for i, (job, day, hired) in enumerate((job, day, hired) for job in ["J1", "J2", "J3", "J9", ""]
                                                   for day in [None, *(DAY + dt.timedelta(d - 3) for d in range(14))]
                                                   for hired in (True, False))]
    now = {job: f"now {job}" if job == "J2" else next(v[2] for v in expected if v[0] == job and v[5] is None)
           for job in ["J1", "J2", "J3", "J9", ""]}
    counts, moved = Counter(), Counter()
    for _, job, _, time, hired in hires:
        own = sorted((v for v in expected if v[0] == job), key=lambda v: v[4] or DAY)
        then = own[-1][2]
        if time:
            then = next((v[2] for v in reversed(own) if v[4] and v[4] <= time.date()), own[0][2])
        counts[then] += hired
        moved[then] += hired and then != now[job]
    result = history.hires_by_department_at_hire(
        spark.createDataFrame(hires, FACT), spark.createDataFrame(list(now.items()), "job_id string, department string"), found)
    assert bag(result) == Counter((name, n, moved[name]) for name, n in counts.items())


def random_events(seed=7, applications=80):
    """Made-up histories; one application has far more events than the others."""
    rng = random.Random(seed)
    names = ["Applied", "Screening", "Hired", "Rejected", "Withdrawn", "hired"]
    rows = set()
    for i in range(applications):
        for _ in range(400 if i == 0 else rng.randint(0, 6)):
            time = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.choice([0, 30, 61, 1440]) * rng.randint(0, 40))
            rows.add((f"A{i}", None, rng.choice(names), time))
    return sorted(rows, key=str)


def test_outcome_curve_matches_product_limit_estimate(spark):
    events, rng = random_events(), random.Random(1)
    fact = [(f"A{i}", f"J{i % 5}", rng.choice([None, dt.date(2024, 12, 20), DAY, DAY + dt.timedelta(3)]), None, False)
            for i in range(85)]
    jobs = [("J0", "x"), ("J1", "x"), ("J2", "y"), ("J3", "y")]
    last = max(e[3] for e in events).date()
    ends = defaultdict(list)
    for application, job, applied, _, _ in fact:
        decided = sorted((e[3], e[2] != "Hired") for e in events if e[0] == application and e[2] in outcomes.DECIDED)
        if applied and job in dict(jobs):
            days = ((decided[0][0].date() if decided else last) - applied).days
            if days >= 0:
                ends[dict(jobs)[job]].append((days, "open" if not decided else "closed" if decided[0][1] else "hired"))
    expected = {}
    for department, rows in ends.items():
        undecided, share = 1.0, 0.0
        for day in sorted({d for d, kind in rows if kind != "open"}):
            at_risk = sum(d >= day for d, _ in rows)
            hired, closed = rows.count((day, "hired")), rows.count((day, "closed"))
            share += hired / at_risk * undecided
            undecided *= 1 - (hired + closed) / at_risk
            expected[department, day] = (at_risk, hired, closed, pytest.approx(undecided), pytest.approx(share))
    found = outcomes.hiring_outcome_curve(spark.createDataFrame(fact, FACT), spark.createDataFrame(events, EVENTS),
                                          spark.createDataFrame(jobs, "job_id string, department string"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected


def test_status_paths_match_step_by_step_scores(spark):
    events = random_events()
    paths = defaultdict(list)
    for application, _, status, time in sorted(events, key=lambda e: (e[0], e[3], e[2])):
        paths[application].append(status)
    steps = {application: list(zip([None, *path], path)) for application, path in paths.items()}
    weights = Counter(step for path in steps.values() for step in set(path))
    totals = Counter()
    for (start, _), n in weights.items():
        totals[start] += n
    expected = {}
    for application, path in steps.items():
        surprise = sum(-math.log(weights[step] / totals[step[0]]) for step in path)
        expected[application] = (len(path), pytest.approx(surprise), pytest.approx(surprise / len(path)))
    found = outcomes.unlikely_status_paths(spark.createDataFrame(events, EVENTS)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_half_loads_stand_out_and_weekends_do_not(spark):
    rng, counts = random.Random(3), {}
    for i in range(140):
        day = DAY + dt.timedelta(i)
        counts[day] = (20 if day.weekday() >= 5 else 100) + rng.randint(-3, 3)
    half, empty = DAY + dt.timedelta(120), DAY + dt.timedelta(127)
    counts[half] //= 2
    counts[empty] = 0
    rows = [(day,) for day, n in counts.items() for _ in range(n)] + [(None,)] * 50
    found = volume.volume_anomalies({"t": F.col("day")}, {"t": spark.createDataFrame(rows, "day date")}).collect()
    assert len(found) == 140 - 7 * volume.WEEKS
    for row in found:
        weeks = [counts[row.day - dt.timedelta(7 * k)] for k in range(1, 13)]
        spread = max(1, median(abs(n - median(weeks)) for n in weeks))
        assert (row.row_count, row.expected_rows) == (counts[row.day], median(weeks))
        assert row.is_anomaly == (abs(row.row_count - median(weeks)) > 5 * spread)
    assert {half, empty} <= {row.day for row in found if row.is_anomaly}
    assert sum(row.is_anomaly for row in found) < 6


def test_active_applications_come_from_stored_sketches(spark, scratch):
    rng = random.Random(4)
    rows = [(f"A{rng.randint(0, 3000)}", None, "x", dt.datetime(2025, 1, 1) + dt.timedelta(rng.choice(range(0, 60, 2))))
            for _ in range(9000)] + [(None, None, "x", dt.datetime(2025, 1, 5)), ("A1", None, "x", None)]
    store = TableStore(spark, scratch)
    volume.store_daily_active(store, spark.createDataFrame(rows, EVENTS))
    found = {r[0]: r[1] for r in volume.active_applications(store.read(volume.DAILY_ACTIVE), 10).collect()}
    exact = {day: len({a for a, _, _, t in rows if a and t and 0 <= (day - t.date()).days < 10}) for day in found}
    assert set(found) == {t.date() for a, _, _, t in rows if a and t}
    assert all(n == pytest.approx(exact[day], rel=0.05) for day, n in found.items())


def test_date_order_follows_unambiguous_dates(spark):
    texts = ["13-01-2025", " '1-2-2025' ", "31/12/2024 10:00", "12/31/2024", "5.5.2025", "40.1.2025", "1-2.2025", "1-2-20255",
             "2025-01-13", None, ""]
    lines = spark.createDataFrame([(t,) for t in texts], "d string")
    found = bag(quality.date_order_evidence([("t", "d", lines), ("u", "d", lines.where("d LIKE '12/%'"))]))
    assert found == Counter([("t", "-", 1, 0, 1, "day first"), ("t", "/", 1, 1, 0, "mixed"), ("t", ".", 0, 0, 1, "unknown"),
                             ("u", "/", 0, 1, 0, "month first")])
