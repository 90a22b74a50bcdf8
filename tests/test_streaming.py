"""Streaming event loads equal the batch load, across files, batches and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from collections import Counter

import pandas as pd
import pytest

from hirelake.plans import analytics, ingest, models, quality
from hirelake.sources.extracts import read_extracts
from hirelake.sources.tables import TableStore
from hirelake.streaming import events as streaming

RUN = dt.datetime(2026, 1, 1)
COLS = ["application_id", "old_status", "new_status", "event_timestamp"]


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_stream_matches_batch_with_restart(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    extracts = read_extracts(spark, source)
    # Split the event extract into three files in order; the stream sees them one per batch.
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    events = pd.read_parquet(f"{source}/workflow_events.parquet")
    parts = [events.iloc[k * len(events) // 3:(k + 1) * len(events) // 3] for k in range(3)]
    for k, part in enumerate(parts):
        part.to_parquet(f"{scratch}/events-{k}.parquet", index=False)

    batch_store = TableStore(spark, f"{scratch}/batch")
    ingest.load_raw_layer(spark, extracts, batch_store, RUN)

    store = TableStore(spark, f"{scratch}/stream")
    for name in ["raw_jobs", "raw_candidates", "raw_applications"]:
        store.overwrite(name, batch_store.read(name))
    checkpoint = f"{scratch}/checkpoint"
    status_checkpoint = f"{scratch}/status-checkpoint"
    for k in range(3):
        shutil.copy(f"{scratch}/events-{k}.parquet", f"{incoming}/events-{k}.parquet")
        stream = streaming.event_stream(spark, incoming, max_files_per_trigger=1)
        streaming.run_event_loader(spark, stream, store, RUN, checkpoint, views=["daily_counts", "alerts"])
        streaming.run_application_status(spark, streaming.event_stream(spark, incoming), store, status_checkpoint)

    raw_batch = batch_store.read("raw_workflow_events")
    assert _bag(store.read("raw_workflow_events"), COLS) == _bag(raw_batch, COLS)
    assert _bag(store.read(streaming.DAILY_COUNTS), ["event_date", "events"]) == _bag(
        analytics.daily_event_volume(raw_batch), ["event_date", "events"])
    alerts_cols = ["application_id", "apply_date", "event_timestamp"]
    assert _bag(store.read(streaming.ALERTS), alerts_cols) == _bag(
        quality.hired_before_applied(raw_batch, batch_store.read("raw_applications")), alerts_cols)
    status_cols = ["application_id", "hired_date", "current_status", "is_hired"]
    fact = models.fct_application_rows(batch_store.read("raw_applications"),
                                       models.application_event_summary(raw_batch))
    assert _bag(streaming.update_fct_applications(store, RUN), status_cols) == _bag(fact, status_cols)

    # A replay of an already committed batch of the same stream changes nothing.
    with open(f"{checkpoint}/metadata") as file:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", json.load(file)["id"])
    before = store.read("raw_workflow_events").count()
    loader = streaming.EventBatchLoader(store, RUN, views=["daily_counts"])
    loader(spark.read.parquet(f"{incoming}/events-0.parquet"), 0)
    assert store.read("raw_workflow_events").count() == before
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)


def test_new_streams_folders_and_late_applications_lose_nothing(spark, scratch):
    line = "application_id string, old_status string, new_status string, event_timestamp string"
    store = TableStore(spark, f"{scratch}/tables")
    application = "application_id string, job_id string, candidate_id string, apply_date date"
    store.overwrite("raw_applications", spark.createDataFrame([("A1", "J", "C", None)], application))
    for k, day in enumerate(["2025-01-01", "2025-01-02"]):
        # Each extract is a folder of part files, read by a stream with a checkpoint of its own.
        folder = f"{scratch}/extract-{k}/workflow_events.parquet"
        spark.createDataFrame([("A1", None, "Applied", day), ("A2", None, "Hired", day)], line).write.parquet(folder)
        streaming.run_event_loader(spark, streaming.event_stream(spark, folder), store, RUN, f"{scratch}/ck-{k}",
                                   views=["daily_counts"])
    assert store.read("raw_workflow_events").count() == 2
    assert [r["events"] for r in store.read(streaming.DAILY_COUNTS).collect()] == [1, 1]
    streaming.run_application_status(spark, streaming.event_stream(spark, folder), store, f"{scratch}/status")
    both = spark.createDataFrame([("A1", "J", "C", None), ("A2", "J", "C", None)], application)
    store.overwrite("raw_applications", both)
    status = {r["application_id"]: r["is_hired"] for r in streaming.update_fct_applications(store, RUN).collect()}
    assert status == {"A1": False, "A2": True}


def test_events_wait_for_their_application(spark, scratch, monkeypatch):
    line = "application_id string, old_status string, new_status string, event_timestamp string"
    application = "application_id string, job_id string, candidate_id string, apply_date date"
    store, one = TableStore(spark, f"{scratch}/tables"), TableStore(spark, f"{scratch}/one")
    store.overwrite("raw_applications", spark.createDataFrame([("A1", "J", "C", None)], application))
    first = [("A1", None, "Applied", "2025-01-01"), ("A2", "early", "Hired", "2025-01-02"), ("A2", None, None, None), ("A9", None, "x", "")]
    second = [("A2", "late", "Hired", "2025-01-02"), ("A2", None, None, None), ("A1", None, "Offer", "2025-01-03"), (None, None, "x", "")]
    loaded = spark.createDataFrame([("A1", "J", "C", None), ("A2", "J", "C", None)], application)

    def stream(number, rows):
        folder = f"{scratch}/events-{number}"
        spark.createDataFrame(rows, line).coalesce(1).write.parquet(folder)
        streaming.run_event_loader(spark, streaming.event_stream(spark, folder), store, RUN, f"{scratch}/ck-{number}", hold=True)

    stream(0, first)
    assert _bag(store.read("raw_workflow_events"), COLS[:1]) == Counter([("A1",)])
    store.overwrite("raw_applications", loaded)
    # The release stops between its two commits and is run again.
    publish = store.publish
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", lambda name, record: publish(name, record) if name != streaming.WAITING else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            streaming.release_waiting(store, RUN)
    streaming.release_waiting(store, RUN)
    streaming.release_waiting(store, RUN)
    stream(1, second)
    for _ in range(2):
        streaming.reject_waiting(store, RUN)
    one.overwrite("raw_applications", loaded)
    spark.createDataFrame(first + second, line).coalesce(1).write.parquet(f"{scratch}/all")
    streaming.run_event_loader(spark, streaming.event_stream(spark, f"{scratch}/all"), one, RUN, f"{scratch}/ck-all")
    assert _bag(store.read("raw_workflow_events"), COLS) == _bag(one.read("raw_workflow_events"), COLS)
    assert store.read("raw_workflow_events").where("new_status IS NULL").count() == 2
    assert _bag(store.read(streaming.QUARANTINE), ["reason", "record"]) == _bag(one.read(streaming.QUARANTINE), ["reason", "record"])
    assert store.read(streaming.WAITING).count() == 0
