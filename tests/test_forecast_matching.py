"""Hire forecasts and candidate suggestions against plain Python versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hirelake.plans import forecast, matching
from hirelake.session import staged

CUTOFF = dt.datetime(2025, 7, 1)
HORIZON = dt.timedelta(days=forecast.HORIZON_DAYS)
EVENTS = "application_id string, event_timestamp timestamp_ntz, new_status string"


def undecided(histories, day):
    """{application: (status, idle step, hired within the horizon)} by reading each history."""
    found = {}
    for app, events in histories.items():
        past = [e for e in events if e[0] < day]
        if past and not any(status in ("Hired", "Rejected", "Withdrawn") for _, status in past):
            last, status = max(past)
            hired = any(s == "Hired" and day <= ts < day + HORIZON for ts, s in events)
            found[app] = (status, math.floor(2 * math.log2(1 + (day.date() - last.date()).days)), hired)
    return found


def test_forecast_matches_counted_shares(spark):
    rng = random.Random(4)
    statuses = ["Applied", "Screening", "Offer", "Hired", "Rejected", "hired"]
    histories = {f"A{i}": [(CUTOFF + dt.timedelta(days=rng.randint(-420, 80), hours=rng.randint(0, 23)), rng.choice(statuses))
                           for _ in range(rng.randint(1, 3))] for i in range(600)}
    # An event at the cutoff itself lies in the future.
    histories["edge"] = [(CUTOFF - dt.timedelta(days=1), "Offer"), (CUTOFF, "Hired")]
    histories["future"] = [(CUTOFF, "Applied")]
    rows = [(app, ts, status) for app, events in histories.items() for ts, status in events]
    found = {r[0]: r[1] for r in forecast.forecast_hires(spark.createDataFrame(rows + rows[:50], EVENTS), CUTOFF).collect()}

    known = {app: [e for e in events if e[0] < CUTOFF] for app, events in histories.items()}
    cells, idles, total = defaultdict(list), defaultdict(list), []
    for i in range(forecast.LOOKS_BACK):
        for status, idle, hired in undecided(known, CUTOFF - HORIZON - dt.timedelta(days=forecast.DAYS_BETWEEN * i)).values():
            cells[status, idle].append(hired)
            idles[idle].append(hired)
            total.append(hired)
    draw = lambda rows, wider: (sum(rows) + forecast.SMOOTHING * wider) / (len(rows) + forecast.SMOOTHING)
    share = sum(total) / len(total)
    expected = {app: draw(cells[status, idle], draw(idles[idle], share))
                for app, (status, idle, _) in undecided(histories, CUTOFF).items()}
    assert "edge" in expected and "future" not in expected
    assert found == pytest.approx(expected)


def test_forecast_without_history(spark):
    assert forecast.forecast_hires(spark.createDataFrame([], EVENTS), CUTOFF).count() == 0
    fresh = spark.createDataFrame([("A", CUTOFF - dt.timedelta(days=1), None)], EVENTS)
    assert [tuple(r) for r in forecast.forecast_hires(fresh, CUTOFF).collect()] == [("A", 0.0)]


def suggested(jobs, candidates, facts):
    """Suggestions by comparing every open job with every candidate."""
    skills = {c: set(s) for c, s in candidates.items()}
    title_of = {job: title for job, title, _ in jobs}
    hired = {(title_of[j], c) for j, c, yes in facts if yes and title_of.get(j) is not None}
    counts = defaultdict(Counter)
    for title, c in hired:
        counts[title].update(skills.get(c, ()))
    profiles = {t: {s for s, _ in sorted(n.items(), key=lambda x: (-x[1], x[0]))[:10]} for t, n in counts.items()}
    applied = {(j, c) for j, c, _ in facts}
    rows = set()
    for job, title, status in jobs:
        if status and status.upper() == "OPEN" and profiles.get(title):
            ranked = sorted((-len(s & profiles[title]) / len(s | profiles[title]), c) for c, s in skills.items()
                            if s & profiles[title] and (job, c) not in applied)
            rows |= {(job, i + 1, c, -match) for i, (match, c) in enumerate(ranked[:10])}
    return rows


@pytest.mark.parametrize("depth", [100, 10])
def test_suggestions_match_every_pair(spark, monkeypatch, depth):
    monkeypatch.setattr(matching, "FIRST_DEPTH", depth)
    rng = random.Random(7)
    names = [f"skill {i}" for i in range(16)]
    candidates = {f"C{i:03d}": rng.sample(names, rng.randint(0, 8)) for i in range(150)}
    jobs = [(f"J{i}", rng.choice(["a", "b", "c", None]), rng.choice(["Open", "OPEN", "Open ", "Closed", None])) for i in range(30)]
    jobs += [("busy", "a", "open"), ("rare", "nobody hired", "open")]
    facts = [(f"J{rng.randint(0, 33)}", f"C{rng.randint(0, 160):03d}", rng.random() < 0.3) for _ in range(300)]
    # Most of the best candidates for this job applied to it.
    facts += [("busy", f"C{i:03d}", False) for i in range(130)]
    texts = [(c, json.dumps([*s, *(x.upper() for x in s[:1])])) for c, s in candidates.items()]
    found = matching.suggest_candidates(
        spark.createDataFrame(jobs, "job_id string, title string, status string"),
        spark.createDataFrame(texts + [("X1", None), ("X2", "{}"), ("X3", "no json")], "candidate_id string, skills string"),
        spark.createDataFrame(facts + facts[:20], "job_id string, candidate_id string, is_hired boolean"))
    expected = suggested(jobs, candidates, facts)
    assert {tuple(r) for r in found.collect()} == expected
    assert any(job == "busy" for job, *_ in expected) and found.count() == len(expected)


def test_pairs_of_title_and_candidate_are_not_shuffled(spark, monkeypatch):
    plans = {}

    def kept(frame, name):
        plans[name] = frame._jdf.queryExecution().executedPlan().toString()
        return staged(frame, name)

    monkeypatch.setattr(matching, "staged", kept)
    jobs = spark.createDataFrame([("J1", "a", "Open"), ("J2", "b", "Open")], "job_id string, title string, status string")
    people = spark.createDataFrame([(f"C{i}", '["x", "y"]') for i in range(30)], "candidate_id string, skills string")
    facts = spark.createDataFrame([("J1", "C1", True), ("J2", "C2", True)], "job_id string, candidate_id string, is_hired boolean")
    assert matching.suggest_candidates(jobs, people, facts).count() == 20
    assert not re.search(r"hashpartitioning\(title#\d+, candidate_id", plans["title-matches"])
