"""Entry points that chain the jobs: raw load, warehouse build, full run.

All of them read and write tables through one `TableStore` and take the run
timestamp as an argument, so a run is reproducible and every row it writes
carries the same audit stamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators.constraints import split_by_key_set
from hirelake.operators.ordering import global_rank
from hirelake.plans import analytics, models, quality
from hirelake.operators.merge import first_per_key
from hirelake.plans.ingest import EVENT_KEY, LOAD_ORDER, events_by_date, load_raw_layer, write_events
from hirelake.plans.summaries import SUMMARIES, merged, of_all_events, refresh, statuses
from hirelake.session import ts_literal
from hirelake.sources.keyed import part_for, write_part
from hirelake.sources.tables import TableStore

RAW_TABLES = [raw for _, raw in LOAD_ORDER]


def raw_tables(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name, schemas.TABLES[name]) for name in RAW_TABLES}


def analyses(store: TableStore) -> DataFrame:
    """Open jobs, top departments and frequent candidates stacked as (query, rank, label, value)."""
    raw_jobs = store.read("raw_jobs")
    raw_apps = store.read("raw_applications")
    open_jobs = analytics.open_jobs(raw_jobs).select(
        F.lit("open_jobs").alias("query"), F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("label"), F.col("open_jobs").cast("bigint").alias("value"))
    top = global_rank(analytics.top_departments(raw_jobs, raw_apps),
                      [F.col("total_applications").desc(), F.col("department").asc_nulls_last()])
    top = top.select(F.lit("top_departments").alias("query"), "rank", F.col("department").alias("label"),
                     F.col("total_applications").cast("bigint").alias("value"))
    freq = global_rank(analytics.frequent_candidates(raw_apps),
                       [F.col("total_applications").desc(), F.col("candidate_id").asc()])
    freq = freq.select(F.lit("frequent_candidates").alias("query"), "rank", F.col("candidate_id").alias("label"),
                       F.col("total_applications").cast("bigint").alias("value"))
    return open_jobs.unionByName(top).unionByName(freq)


def ingest_and_analyse(spark: SparkSession, extracts: dict[str, DataFrame], store: TableStore,
                       run_ts: object) -> DataFrame:
    """Load the raw layer, then answer the three analysis questions on it."""
    load_raw_layer(spark, extracts, store, run_ts)
    return analyses(store)


# Raw tables that each warehouse table is built from, in build order.
MODEL_INPUTS = {
    "dim_job": ["raw_jobs"],
    "dim_candidate": ["raw_candidates", "raw_education"],
    "fct_workflow_events": ["raw_workflow_events"],
    "fct_applications": ["raw_applications", "raw_workflow_events"],
}


def build_fct_workflow_events(store: TableStore, run_ts: object) -> None:
    """Purge incomplete rows from the stored event fact, then insert new triples.

    When the stored fact holds no incomplete row (the usual case, since none
    is ever inserted) nothing needs deleting and the new rows are appended;
    otherwise the purged fact is rewritten together with them. A first build
    takes over the layout of the raw events, each file of which holds events
    of one date, and so needs no shuffle.
    """
    raw = store.read("raw_workflow_events")
    stored = store.read("fct_workflow_events") if store.exists("fct_workflow_events") else None
    rows = models.fct_event_rows(raw, stored, run_ts)
    if stored is None:
        store.append("fct_workflow_events", rows, partition_by=schemas.EVENT_PARTITIONS)
    elif stored.where(models.incomplete_event()).limit(1).count() > 0:
        kept = stored.where(~models.incomplete_event())
        store.overwrite("fct_workflow_events", events_by_date(kept.unionByName(rows)),
                        partition_by=schemas.EVENT_PARTITIONS)
    else:
        write_events(store, "fct_workflow_events", rows)


def build_model(store: TableStore, name: str, run_ts: object,
                update: Sequence[str] = models.FACT_UPDATE) -> None:
    """Build or rebuild one warehouse table; `update` names the columns a rebuild of fct_applications refreshes."""
    if name == "fct_workflow_events":
        build_fct_workflow_events(store, run_ts)
        return
    stored = store.read(name) if store.exists(name) else None
    if name == "fct_applications":
        refresh(store)
        rows = models.fct_application_rows(store.read("raw_applications"), statuses(of_all_events(store)))
        store.overwrite(name, models.merge_fct_applications(stored, rows, run_ts, update),
                        meta={"summaries": store.mark(SUMMARIES)})
        return
    raw = [store.read(table, schemas.TABLES[table]) for table in MODEL_INPUTS[name]]
    if name == "dim_job":
        rows = models.build_dim_job(*raw, stored, run_ts)
    else:
        rows = models.build_dim_candidate(*raw, stored, run_ts)
    store.overwrite(name, rows)


def build_warehouse(spark: SparkSession, store: TableStore, run_ts: object) -> DataFrame:
    """Build dim_job, dim_candidate, fct_workflow_events and fct_applications, then time to hire."""
    for name in MODEL_INPUTS:
        build_model(store, name, run_ts)
    return analytics.time_to_hire(store.read("fct_applications"), store.read("dim_job"))


def update_fct_applications(store: TableStore, since: object, run_ts: object) -> None:
    """Bring fct_applications up to date with applications stored since `since` and with all events new to it.

    Only applications that are new, changed or have new events are computed
    again, from their stored summaries, and only the part of the fact that
    holds them is written. The result equals a full rebuild.
    """
    refresh(store)
    key, apps = "application_id", store.read("raw_applications")
    new = store.added_since(SUMMARIES, store.current("fct_applications")["meta"].get("summaries"))
    if new is None:
        build_model(store, "fct_applications", run_ts)
        return
    changed = apps.where(F.col("updated_at") >= ts_literal(since)).select(key)
    touched = store.stage(changed.unionByName(store.read(SUMMARIES, segments=new).select(key)).distinct(), "touched")
    part = part_for(store, "fct_applications", key, touched)
    apps = part_for(store, "raw_applications", key, touched).rows
    # The ids are broadcast after a size check, so stored rows are filtered where they are.
    _, apps = split_by_key_set(apps, key, touched, key, stage=store.stage)
    _, summaries = split_by_key_set(store.read(SUMMARIES), key, touched, key, stage=store.stage)
    rows = models.fct_application_rows(apps, statuses(merged(summaries)))
    write_part(store, "fct_applications", key, models.merge_fct_applications(part.rows, rows, run_ts), part,
               {"summaries": store.mark(SUMMARIES)})
    store.drop_staged()


def backfill_event_days(store: TableStore, corrected: DataFrame, days: Iterable[dt.date], run_ts: object) -> None:
    """Replace all stored events of whole `days` by `corrected`, and carry the change into both fact tables.

    `corrected` has the columns of raw_workflow_events; of rows with the same
    application, status and time one is stored, incomplete ones all are. Other
    days and untimed events are neither read nor written. Repeating a
    correction changes nothing.
    """
    days = list(days)
    rows = store.stage(corrected.where(F.col("event_date").isin(days)), "corrected-events")
    complete = ~models.incomplete_event()
    once = first_per_key(rows.where(complete), EVENT_KEY, "event_id")
    for table, events in (("raw_workflow_events", once.unionByName(rows.where(~complete))), ("fct_workflow_events", once)):
        columns = schemas.columns(schemas.TABLES[table])
        store.replace(table, events_by_date(events.select(*columns)), "event_date", days)
    store.drop_staged()
    build_model(store, "fct_applications", run_ts)


def restate_time_to_hire(store: TableStore, run_ts: object) -> DataFrame:
    """Bring corrected apply dates into the stored application fact and compare time to hire before and after."""
    published = store.read("fct_applications")
    build_model(store, "fct_applications", run_ts, [*models.FACT_UPDATE, "apply_date"])
    return analytics.restated_time_to_hire(published, store.read("fct_applications"), store.read("dim_job"))


def run_quality_checks(spark: SparkSession, store: TableStore, extracts: dict[str, DataFrame],
                       run_ts: object) -> DataFrame:
    """Compute the quality report and store it as table quality_report."""
    report = quality.quality_report(spark, raw_tables(store), extracts["job_postings"],
                                    extracts["job_applications"])
    store.overwrite("quality_report", report.withColumn("run_ts", ts_literal(run_ts)))
    return store.read("quality_report").drop("run_ts")


def end_to_end_run(spark: SparkSession, extracts: dict[str, DataFrame], store: TableStore,
                   run_ts: object) -> DataFrame:
    """Raw load, the three analyses, warehouse build and quality report; returns time to hire."""
    load_raw_layer(spark, extracts, store, run_ts)
    store.overwrite("analysis_answers", analyses(store))
    result = build_warehouse(spark, store, run_ts)
    run_quality_checks(spark, store, extracts, run_ts)
    return result


BUSINESS_IGNORED = ["event_id", "education_id", "created_at", "updated_at", "event_date"]


def business_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in BUSINESS_IGNORED]


def stored_records(store: TableStore) -> DataFrame:
    """(table_name, record): every row of the raw tables as JSON, without generated ids, audit stamps and partitions."""
    out = None
    for name in RAW_TABLES:
        rows = store.read(name)
        columns = [F.parse_json(c).alias(c) if c == "skills" else F.col(c) for c in business_columns(rows)]
        record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
        part = rows.select(F.lit(name).alias("table_name"), record.alias("record"))
        out = part if out is None else out.unionByName(part)
    return out


def rerun_audit(spark: SparkSession, extracts: dict[str, DataFrame], store: TableStore,
                first_ts: object, second_ts: object) -> DataFrame:
    """Load the same extracts twice and compare the two raw states.

    Returns per raw table rows_after_first, rows_after_second and
    changed_rows: second-state rows without an equal first-state row on the
    business columns, counting multiplicity. An idempotent load gives equal
    counts and no changed rows. Of a table that was only appended to, the
    changed rows are those appended.
    """
    load_raw_layer(spark, extracts, store, first_ts)
    first = {name: (store.read(name), store.mark(name)) for name in RAW_TABLES}
    load_raw_layer(spark, extracts, store, second_ts)
    rows = []
    for name in RAW_TABLES:
        (before, mark), second = first[name], store.read(name)
        cols, added = business_columns(second), store.added_since(name, mark)
        changed = (second.select(*cols).exceptAll(before.select(*cols)) if added is None
                   else store.read(name, segments=added)).count()
        rows.append((name, before.count(), second.count(), changed))
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, changed_rows bigint")
