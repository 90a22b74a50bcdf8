"""Event-order checks against brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from hirelake import jobs
from hirelake.operators.ordering import global_rank, previous_times
from hirelake.plans import quality


def test_previous_times_and_chain_breaks(spark):
    base = dt.datetime(2025, 1, 1)
    rows = []
    for app in ["A", "B", "C"]:
        for i in range(40):
            ts = base + dt.timedelta(minutes=37 * i * (1 + (app == "B")))
            status = ["Applied", "Screening", "Interview", "Hired"][i % 4]
            old = ["Hired", "Applied", "Screening", "Offer"][i % 4] if i else (None if app != "C" else "X")
            rows.append((app, old, status, ts))
            if i % 7 == 0:
                rows.append((app, "Applied", "Withdrawn", ts))
    df = spark.createDataFrame(rows, "application_id string, old_status string, new_status string, "
                                     "event_timestamp timestamp_ntz")
    prev = {(r.application_id, r.event_timestamp): r.previous_ts for r in
            previous_times(df, "application_id", "event_timestamp").collect()}
    times = defaultdict(set)
    for app, _, _, ts in rows:
        times[app].add(ts)
    for (app, ts), p in prev.items():
        earlier = [t for t in times[app] if t < ts]
        assert p == (max(earlier) if earlier else None)

    got = {(r.application_id, r.new_status, r.event_timestamp) for r in quality.status_chain_breaks(df).collect()}
    want = set()
    for app, old, new, ts in rows:
        earlier = [t for t in times[app] if t < ts]
        if not earlier:
            if old is not None:
                want.add((app, new, ts))
            continue
        last = max(earlier)
        statuses = {n for a, _, n, t in rows if a == app and t == last}
        if old not in statuses:
            want.add((app, new, ts))
    assert got == want


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = global_rank(df, [F.col("v").desc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert all(r.v == 1000 - r["rank"] for r in ranked)


def test_hired_before_applied_counts_each_event(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    events = jobs.hired_before_applied(spark, source).collect()
    fact = jobs.build_fct_applications(spark, source).where("is_hired_before_applied_anomaly").count()
    assert len(events) >= fact
