"""Continuous loading of workflow events and the views kept up to date from it.

Events arrive as files. `event_stream` reads them with Structured Streaming;
each micro-batch goes through the same validation and merge as the batch
loader (``plans.ingest.merge_events``), so late events of any age are
accepted and the stored table equals one batch load of all lines.

Exactly-once across restarts comes from two things: the streaming
checkpoint, which replays an unfinished micro-batch with the same batch id,
and the table store's commit log, in which every sink records the last batch
id it published for each stream; a replayed batch skips the sinks that already have it. The
raw table is published last, after the views derived from its new rows, so a
replay recomputes the same new rows.

There is no watermark: a watermark would drop or finalize state for late
events, which this data must accept whatever their age. Deduplication uses
the stored raw table (an anti join limited to the dates in the batch) rather
than streaming state, so state does not grow with the event history.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.functions.dates import with_parsed_timestamp
from hirelake.operators.constraints import split_by_reference
from hirelake.plans.ingest import events_by_date, merge_events, read_raw, rejections
from hirelake.plans.models import fct_application_rows, merge_fct_applications
from hirelake.plans.summaries import append_summaries, merged, statuses, summarize
from hirelake.session import ts_literal
from hirelake.sources.extracts import ORD
from hirelake.sources.tables import TableStore

BATCH = "stream_batch"
RAW_EVENTS = "raw_workflow_events"
DAILY_COUNTS = "daily_event_counts"
ALERTS = "hired_before_applied_alerts"
QUARANTINE = "stream_quarantine"
WAITING = "waiting_events"
STATUS = "application_status"


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of event lines from the Parquet files at `path`, a folder or one file.

    Columns are those of the workflow_events extract plus ``_ord`` (file
    path and row index), so lines keep their file order within a batch;
    earlier batches rank before later ones because they are stored first.
    """
    reader = spark.readStream.schema(schemas.WORKFLOW_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    return df.select(
        *schemas.columns(schemas.WORKFLOW_EVENTS),
        F.struct(F.col("_metadata.file_path").alias("file"), F.lit(0).cast("long").alias("block"),
                 F.col("_metadata.row_index").alias("row")).alias(ORD),
    )


def _stream_key(batch: DataFrame) -> str:
    """Metadata key of the running stream. Its id lives in its checkpoint, so a restart keeps it and a new stream gets its own."""
    return f"{BATCH}:{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId') or ''}"


def _done(store: TableStore, table: str, stream: str, batch_id: int) -> bool:
    record = store.current(table)
    return record is not None and record["meta"].get(stream, -1) >= batch_id


def _marked(store: TableStore, table: str, stream: str, batch_id: int) -> dict:
    """The table's metadata with this batch as the last one of its stream."""
    record = store.current(table)
    return {**(record["meta"] if record else {}), stream: batch_id}


class EventBatchLoader:
    """foreachBatch handler: merge a micro-batch into raw_workflow_events.

    `views` selects derived tables kept up to date from the rows each batch
    adds: ``"daily_counts"`` (raw events per event date, untimed under NULL)
    and ``"alerts"`` (new 'Hired' events timed before their application's
    apply date). With `hold`, lines whose application isn't loaded wait in
    table waiting_events instead of being rejected (see `release_waiting`).
    """

    def __init__(self, store: TableStore, run_ts: object, views: Iterable[str] = (), hold: bool = False):
        self.store = store
        self.run_ts = run_ts
        self.views = set(views)
        self.hold = hold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, stream = self.store, _stream_key(batch)
        if _done(store, RAW_EVENTS, stream, batch_id):
            return
        applications = store.read("raw_applications", schemas.RAW_APPLICATIONS)
        if self.hold:
            finish_release(store)
            known, early = split_by_reference(batch, "application_id", applications, "application_id", stage=store.stage)
            if not _done(store, WAITING, stream, batch_id):
                store.append(WAITING, early, meta={stream: batch_id})
            batch = known
        # The batch number tells replays apart, so every line arrives once.
        merged = merge_events(batch, applications, read_raw(store, RAW_EVENTS), self.run_ts,
                              f"s{batch_id}-{uuid.uuid4().hex[:8]}", stage=store.stage, replays=False)
        if not _done(store, QUARANTINE, stream, batch_id):
            store.append(QUARANTINE, merged.rejected.withColumn("run_ts", ts_literal(self.run_ts)),
                         meta={stream: batch_id})
        staged = store.stage_append(RAW_EVENTS, events_by_date(merged.rows), partition_by=schemas.EVENT_PARTITIONS,
                                    meta={stream: batch_id})
        added = store.read_segment(RAW_EVENTS, staged)
        if "daily_counts" in self.views and not _done(store, DAILY_COUNTS, stream, batch_id):
            self._update_counts(added, stream, batch_id)
        if "alerts" in self.views and not _done(store, ALERTS, stream, batch_id):
            self._append_alerts(added, applications, stream, batch_id)
        store.publish(RAW_EVENTS, staged)
        store.drop_staged()

    def _update_counts(self, added: DataFrame, stream: str, batch_id: int) -> None:
        delta = added.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(F.count(F.lit(1)).alias("events"))
        if self.store.exists(DAILY_COUNTS):
            delta = delta.unionByName(self.store.read(DAILY_COUNTS))
        totals = delta.groupBy("event_date").agg(F.sum("events").cast("bigint").alias("events"))
        self.store.overwrite(DAILY_COUNTS, totals, meta=_marked(self.store, DAILY_COUNTS, stream, batch_id))

    def _append_alerts(self, added: DataFrame, applications: DataFrame, stream: str, batch_id: int) -> None:
        hires = added.where((F.col("new_status") == "Hired") & F.col("event_timestamp").isNotNull())
        alerts = (hires.join(applications.select("application_id", "apply_date"), "application_id")
                  .where(F.col("event_timestamp") < F.col("apply_date").cast("timestamp_ntz"))
                  .select("application_id", "apply_date", "event_timestamp"))
        self.store.append(ALERTS, alerts, meta={stream: batch_id})


def finish_release(store: TableStore) -> None:
    """Take released lines off table waiting_events if a release stopped between its two commits."""
    left = store.current(RAW_EVENTS)["meta"].get("left_waiting") if store.exists(RAW_EVENTS) else None
    if left and left["version"] == store.current(WAITING)["version"] + 1:
        store.publish(WAITING, left)


def release_waiting(store: TableStore, run_ts: object) -> None:
    """Merge waiting event lines whose application has been loaded by now; run it after applications load.

    Lines are released once, also when a run stops half-way: the commit that
    adds them to the raw events names the lines left waiting, which the next
    run then publishes first.
    """
    if not store.exists(WAITING):
        return
    finish_release(store)
    applications = store.read("raw_applications", schemas.RAW_APPLICATIONS)
    ready, early = split_by_reference(store.read(WAITING), "application_id", applications, "application_id", stage=store.stage)
    merged = merge_events(ready, applications, read_raw(store, RAW_EVENTS), run_ts, f"w-{uuid.uuid4().hex[:8]}",
                          stage=store.stage, replays=False)
    left = store.stage_append(WAITING, early)
    left = {**left, "segments": [left["staged"]]}
    added = store.stage_append(RAW_EVENTS, events_by_date(merged.rows), partition_by=schemas.EVENT_PARTITIONS,
                               meta={"left_waiting": left})
    store.publish(RAW_EVENTS, added)
    finish_release(store)
    store.drop_staged()


def reject_waiting(store: TableStore, run_ts: object) -> None:
    """Move event lines that still wait to the quarantine, as orphans: their application never came."""
    if not store.exists(WAITING):
        return
    finish_release(store)
    record = store.current(WAITING)
    if not _done(store, QUARANTINE, "rejected_waiting", record["version"]):
        lines = rejections(store.read(WAITING), "workflow_events", "orphan").withColumn("run_ts", ts_literal(run_ts))
        store.append(QUARANTINE, lines, meta={"rejected_waiting": record["version"]})
    store.overwrite(WAITING, store.read(WAITING).limit(0), meta=record["meta"])


def run_event_loader(spark: SparkSession, stream: DataFrame, store: TableStore, run_ts: object,
                     checkpoint: str, views: Iterable[str] = (), available_now: bool = True, hold: bool = False):
    """Start the loader; with `available_now` process what is there and stop."""
    writer = (stream.writeStream.foreachBatch(EventBatchLoader(store, run_ts, views, hold))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


class StatusSummarizer:
    """foreachBatch handler: add the summaries of a micro-batch's events, one row per application in it."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stream = _stream_key(batch)
        if not _done(self.store, STATUS, stream, batch_id):
            parsed = with_parsed_timestamp(batch, "event_timestamp", "event_timestamp")
            append_summaries(self.store, STATUS, summarize(parsed), {stream: batch_id})


def run_application_status(spark: SparkSession, stream: DataFrame, store: TableStore, checkpoint: str,
                           available_now: bool = True):
    """Keep what decides hired_date, current_status and is_hired per application as events stream in.

    Each micro-batch adds its own summaries to table application_status; they
    merge on read (see `plans.summaries`), so a batch writes only what it
    brought, no streaming state grows with the history, and repeated lines
    change nothing. Events of applications that are not loaded yet are kept
    too, for when the application is there (see `update_fct_applications`).
    """
    writer = stream.writeStream.foreachBatch(StatusSummarizer(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def update_fct_applications(store: TableStore, run_ts: object) -> DataFrame:
    """Bring the streamed statuses into fct_applications and return it.

    Run it once a stream has caught up, or on a schedule beside a continuous
    one: the fact then equals one built from all raw events, and applications
    loaded after their events have their status too.
    """
    applications = store.read("raw_applications")
    streamed = store.read(STATUS) if store.exists(STATUS) else summarize(store.read(RAW_EVENTS, schemas.RAW_WORKFLOW_EVENTS))
    rows = fct_application_rows(applications, statuses(merged(streamed)))
    store.overwrite("fct_applications", merge_fct_applications(read_raw(store, "fct_applications"), rows, run_ts))
    return store.read("fct_applications")
