"""What the application fact needs to know of events, stored per application.

An application's hire date, current status and hired flag are maxima over its
events. Summaries of separate batches therefore merge into that of all events,
and repeated events change nothing. Table application_summaries holds one
segment of summaries per load of events; an update of the fact reads the
newest segments and the summaries of the applications they name, not the
events of the past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.merge import grouped
from hirelake.sources.keyed import MOST_SEGMENTS
from hirelake.sources.tables import TableStore

SUMMARIES = "application_summaries"
HIRED = "Hired"


def summarize(events: DataFrame) -> DataFrame:
    """(application_id, hired_date, latest, is_hired) over the events of each application.

    hired_date is the latest time of an event whose status is exactly
    'Hired'. latest is the last timed event with a status, else an untimed
    one; ties go to the greatest status text.
    """
    status, ts = F.col("new_status"), F.col("event_timestamp")
    latest = F.when(status.isNotNull(), F.struct(ts.isNotNull().alias("timed"), ts.alias("ts"), status.alias("status")))
    return grouped(events.where(F.col("application_id").isNotNull()), ["application_id"]).agg(
        F.max(F.when(status == HIRED, ts)).alias("hired_date"), F.max(latest).alias("latest"),
        F.coalesce(F.bool_or(status == HIRED), F.lit(False)).alias("is_hired")).drop("_hash")


def merged(summaries: DataFrame) -> DataFrame:
    """One summary per application from those of several batches."""
    return grouped(summaries, ["application_id"]).agg(
        F.max("hired_date").alias("hired_date"), F.max("latest").alias("latest"),
        F.bool_or("is_hired").alias("is_hired")).drop("_hash")


def of_all_events(store: TableStore) -> DataFrame:
    """One summary per application over all events that application_summaries covers."""
    summaries = store.read(SUMMARIES)
    # A single batch has one per application already.
    return summaries if len(store.current(SUMMARIES)["segments"]) == 1 else merged(summaries)


def statuses(summary: DataFrame) -> DataFrame:
    """(application_id, hired_date, current_status, is_hired) of merged summaries."""
    return summary.select("application_id", "hired_date", F.col("latest.status").alias("current_status"), "is_hired")


def append_summaries(store: TableStore, name: str, rows: DataFrame, meta: dict) -> None:
    """Add a batch's summaries to table `name`; after many batches they are merged into one segment."""
    record = store.current(name)
    if record is not None and len(record["segments"]) >= MOST_SEGMENTS:
        store.overwrite(name, merged(store.read(name).unionByName(rows)), meta={**record["meta"], **meta})
    else:
        store.append(name, rows, meta=meta)


def refresh(store: TableStore) -> None:
    """Bring application_summaries up to date with raw_workflow_events.

    Only events loaded since the last refresh are read, unless stored events
    were replaced or removed; then all are.
    """
    events, have = "raw_workflow_events", store.current(SUMMARIES)
    new = store.added_since(events, have["meta"].get("events")) if have else None
    if new is None:
        store.overwrite(SUMMARIES, summarize(store.read(events)), meta={"events": store.mark(events)})
    elif new:
        append_summaries(store, SUMMARIES, summarize(store.read(events, segments=new)), {"events": store.mark(events)})
