"""Loaders that merge the five extracts into the keyed raw tables.

Each ``merge_*`` function is pure: it takes the extract lines (with their
``_ord`` file position), the parent tables it checks references against and
the stored table, and returns the table's new contents (or, for the
append-only tables, the rows to append) together with the rejected lines.
`load_raw_layer` runs them in dependency order, writes every table as one
atomic version and writes the rejected lines to a quarantine table of the
run. Findings never stop the load.

Rejection reasons, first applicable wins:
``malformed`` (a line that is no valid JSON; its whole text is kept),
``missing_required`` (a NULL required field), ``bad_year`` (education year
that is not a 32-bit integer) and ``orphan`` (a reference to a row absent
from the parent raw table, parents rejected in the same run included).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirelake import schemas
from hirelake.functions.dates import with_parsed_timestamp
from hirelake.functions.text import int_text_value, json_text
from hirelake.operators.constraints import Stage, missing_required, split_by_key_set, split_by_reference
from hirelake.operators.merge import append_new, complete_key, first_per_key, insert_missing, unique_row_id, upsert
from hirelake.session import staged, ts_literal
from hirelake.sources.extracts import MALFORMED, ORD
from hirelake.sources.keyed import Part, part_for, write_part
from hirelake.sources.tables import TableStore

REQUIRED = {
    "job_postings": ["job_id"],
    "candidate_profiles": ["candidate_id", "first_name", "last_name"],
    "education_records": ["candidate_id"],
    "job_applications": ["application_id", "job_id", "candidate_id"],
    "workflow_events": ["application_id"],
}

# Raw table written from each extract, in load order (parents first).
LOAD_ORDER = [
    ("job_postings", "raw_jobs"),
    ("candidate_profiles", "raw_candidates"),
    ("education_records", "raw_education"),
    ("job_applications", "raw_applications"),
    ("workflow_events", "raw_workflow_events"),
]

# Raw tables that a raw table's reference checks read.
PARENTS = {
    "raw_education": ["raw_candidates"],
    "raw_applications": ["raw_jobs", "raw_candidates"],
    "raw_workflow_events": ["raw_applications"],
}

# Keyed raw tables; a load rewrites the part of them that it touches.
KEYS = {"raw_jobs": "job_id", "raw_candidates": "candidate_id", "raw_applications": "application_id"}

# The time comes first because merges sort by the key: times differ at once, ids only in their last characters.
EVENT_KEY = ["event_timestamp", "application_id", "new_status"]
EVENT_COLUMNS = ["application_id", "old_status", "new_status", "event_timestamp"]
EDUCATION_COLUMNS = ["candidate_id", "degree", "institution", "graduation_year"]


def record_json(extract: str) -> F.Column:
    """The extract line's columns as a JSON object, NULL fields as null."""
    cols = schemas.columns(schemas.EXTRACTS[extract])
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def rejections(lines: DataFrame, extract: str, reason: str) -> DataFrame:
    """Quarantine rows of `lines`: the whole line as JSON text, and its file position for a later reload."""
    record = record_json(extract)
    if MALFORMED in lines.columns:
        record = F.coalesce(F.col(MALFORMED), record)
    return lines.select(F.lit(extract).alias("table_name"), F.lit(reason).alias("reason"), record.alias("record"),
                        F.col(ORD).alias("position"))


@dataclass
class Merge:
    """Result of merging one batch: new rows or contents, and rejected lines."""

    rows: DataFrame
    rejected: DataFrame


def _ts(run_ts: object) -> F.Column:
    return ts_literal(run_ts)


def merge_jobs(lines: DataFrame, stored: DataFrame | None, run_ts: object) -> Merge:
    """New raw_jobs contents: one row per job_id, attributes from its last line."""
    missing = missing_required(lines, REQUIRED["job_postings"])
    accepted = with_parsed_timestamp(lines.where(~missing), "posted_date", "posted_date", as_date=True)
    table = upsert(stored, accepted, ["job_id"],
                   update_cols=["title", "department", "posted_date", "status"], keep_cols=[],
                   order_col=ORD, run_ts=run_ts)
    return Merge(table.select(*schemas.columns(schemas.RAW_JOBS)),
                 rejections(lines.where(missing), "job_postings", "missing_required"))


def merge_candidates(lines: DataFrame, stored: DataFrame | None, run_ts: object) -> Merge:
    """New raw_candidates contents: names from the first line, contact and skills from the last."""
    missing = missing_required(lines, REQUIRED["candidate_profiles"])
    accepted = lines.where(~missing).withColumn("skills", json_text(F.col("skills")))
    table = upsert(stored, accepted, ["candidate_id"],
                   update_cols=["email", "phone", "skills"], keep_cols=["first_name", "last_name"],
                   order_col=ORD, run_ts=run_ts)
    return Merge(table.select(*schemas.columns(schemas.RAW_CANDIDATES)),
                 rejections(lines.where(missing), "candidate_profiles", "missing_required"))


def merge_education(lines: DataFrame, raw_candidates: DataFrame, stored: DataFrame | None,
                    run_ts: object, run_id: str,
                    stage: Stage = staged) -> Merge:
    """Rows to append to raw_education: accepted lines in surplus over stored rows.

    `stage` may write the new rows before they get their ids, so that a
    repeated task numbers them alike.
    """
    missing = missing_required(lines, REQUIRED["education_records"])
    typed = lines.withColumn("graduation_year", int_text_value(F.col("year")))
    bad_year = F.col("year").isNotNull() & F.col("graduation_year").isNull()
    checked = typed.where(~missing & ~bad_year)
    known, orphans = split_by_reference(checked, "candidate_id", raw_candidates, "candidate_id", stage=stage)
    new_rows = stage(append_new(stored, known, EDUCATION_COLUMNS, ORD), "new-education")
    rows = new_rows.select(
        unique_row_id(run_id).alias("education_id"), *EDUCATION_COLUMNS, _ts(run_ts).alias("created_at"))
    rejected = (
        rejections(lines.where(missing), "education_records", "missing_required")
        .unionByName(rejections(typed.where(~missing & bad_year), "education_records", "bad_year"))
        .unionByName(rejections(orphans, "education_records", "orphan"))
    )
    return Merge(rows, rejected)


def merge_applications(lines: DataFrame, raw_jobs: DataFrame, raw_candidates: DataFrame,
                       stored: DataFrame | None, run_ts: object,
                       stage: Stage = staged) -> Merge:
    """New raw_applications contents.

    Accepted lines merge by application_id: links from the first line (or
    the stored row) never change, apply_date comes from the last line. The
    reference check runs after the merge on the links that would be stored,
    so later lines' links are never checked; an application that fails it is
    rejected with all its lines. `stage` may materialize the parsed lines,
    which several of the following jobs read.
    """
    missing = missing_required(lines, REQUIRED["job_applications"])
    parsed = with_parsed_timestamp(lines.where(~missing), "apply_date", "_apply_date", as_date=True)
    accepted = stage(parsed, "applications")
    links = first_per_key(accepted, ["application_id"], ORD, ["job_id", "candidate_id"])
    if stored is not None:
        links = links.join(stored.select("application_id"), "application_id", "left_anti")
    # Both reference checks read the links twice.
    links = stage(links, "links")
    _, bad_job = split_by_reference(links, "job_id", raw_jobs, "job_id", stage=stage)
    _, bad_candidate = split_by_reference(links, "candidate_id", raw_candidates, "candidate_id", stage=stage)
    orphan_ids = bad_job.select("application_id").unionByName(bad_candidate.select("application_id"))
    ok, orphan_lines = split_by_key_set(accepted, "application_id", orphan_ids, "application_id", stage=stage)
    ok = ok.drop("apply_date").withColumnRenamed("_apply_date", "apply_date")
    table = upsert(stored, ok, ["application_id"], update_cols=["apply_date"],
                   keep_cols=["job_id", "candidate_id"], order_col=ORD, run_ts=run_ts)
    rejected = (
        rejections(lines.where(missing), "job_applications", "missing_required")
        .unionByName(rejections(orphan_lines, "job_applications", "orphan"))
    )
    return Merge(table.select(*schemas.columns(schemas.RAW_APPLICATIONS)), rejected)


def event_lines(lines: DataFrame) -> DataFrame:
    """Event lines with event_timestamp parsed and their event_date."""
    return (with_parsed_timestamp(lines, "event_timestamp", "event_timestamp")
            .withColumn("event_date", F.to_date(F.col("event_timestamp"))))


def on_dates_of(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored events on the dates that `lines` touch; an event of another date equals none of them.

    The dates (at most one per calendar day) become a filter on the stored
    table's partitions, so a load reads what its batch touches and not the
    whole history.
    """
    dates = {row["event_date"] for row in lines.select("event_date").distinct().collect()}
    touched = F.col("event_date").isin(sorted(dates - {None}))
    return stored.where(touched | F.col("event_date").isNull() if None in dates else touched)


def merge_events(lines: DataFrame, raw_applications: DataFrame, stored: DataFrame | None,
                 run_ts: object, run_id: str, stage: Stage = staged, replays: bool = True) -> Merge:
    """Rows to append to raw_workflow_events.

    Lines naming a loaded application are kept; among complete keys
    (application_id, new_status, parsed time) the first line wins and keys
    already stored are skipped; lines with a NULL status or time are all
    kept, minus copies already stored; without `replays`, for lines that are
    known to arrive only once, also those. `stage` may materialize the parsed
    lines, which several branches read when there are stored events, and the
    new rows before they get their ids, so that a repeated task numbers them
    alike.
    """
    malformed = F.col(MALFORMED).isNotNull() if MALFORMED in lines.columns else F.lit(False)
    missing = missing_required(lines, REQUIRED["workflow_events"])
    known, orphans = split_by_reference(lines.where(~missing), "application_id",
                                        raw_applications, "application_id", stage=stage)
    complete = complete_key(["new_status", "event_timestamp"])
    if stored is None:
        # Nothing to compare with, so one pass over the lines does: an incomplete line is a group of its own.
        own = F.when(~complete, F.monotonically_increasing_id())
        new = first_per_key(event_lines(known).withColumn("_own", own), [*EVENT_KEY, "event_date", "_own"], ORD, ["old_status"])
    else:
        parsed = stage(event_lines(known), "events")
        stored = on_dates_of(stored, parsed)
        firsts = insert_missing(stored.where(complete), parsed.where(complete), EVENT_KEY, ORD,
                                ["old_status"], extra_join_keys=["event_date"])
        extra = append_new(stored.where(~complete) if replays else None, parsed.where(~complete), EVENT_COLUMNS, ORD)
        new = firsts.select(*EVENT_COLUMNS).unionByName(extra)
    new_rows = stage(new.select(*EVENT_COLUMNS), "new-events")
    rows = new_rows.select(
        unique_row_id(run_id).alias("event_id"), *EVENT_COLUMNS, _ts(run_ts).alias("created_at"),
        F.to_date(F.col("event_timestamp")).alias("event_date"),
    )
    rejected = (
        rejections(lines.where(malformed), "workflow_events", "malformed")
        .unionByName(rejections(lines.where(missing & ~malformed), "workflow_events", "missing_required"))
        .unionByName(rejections(orphans, "workflow_events", "orphan"))
    )
    return Merge(rows, rejected)


def events_by_date(rows: DataFrame) -> DataFrame:
    """Event rows laid out for a write partitioned by date.

    Range partitioning by event date first gives each task a contiguous slice
    of dates, so a write makes about one file per date plus one per task
    instead of one per task and date. The
    other columns, down to the row id, split a large date, one application
    that fills it, and even its copies of one untimed event over several
    tasks. Within a task only the dates are sorted, which compares numbers and
    no ids. The partition count is the session's shuffle partitions, given
    explicitly so that adaptive execution does not merge a small batch into a
    single writing task.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, "event_date", "event_timestamp", "application_id", "event_id").sortWithinPartitions(
        "event_date")


def write_events(store: TableStore, name: str, rows: DataFrame, meta: dict | None = None) -> dict:
    """Append event rows to `name`, partitioned by date (untimed rows under NULL)."""
    return store.append(name, events_by_date(rows), partition_by=schemas.EVENT_PARTITIONS, meta=meta)


def read_raw(store: TableStore, name: str) -> DataFrame | None:
    return store.read(name) if store.exists(name) else None


class LoadRejected(ValueError):
    """Raised by a strict load when an extract has lines the raw tables reject."""


def with_parents(tables: Iterable[str]) -> list[str]:
    """`tables` and all raw tables their reference checks need, in load order."""
    wanted = set(tables)
    for _, table in reversed(LOAD_ORDER):
        if table in wanted:
            wanted.update(PARENTS.get(table, []))
    return [table for _, table in LOAD_ORDER if table in wanted]


def _merge_into(table: str, lines: DataFrame, stored: DataFrame | None, store: TableStore, run_ts: object,
                run_id: str) -> Merge:
    if table == "raw_jobs":
        return merge_jobs(lines, stored, run_ts)
    if table == "raw_candidates":
        return merge_candidates(lines, stored, run_ts)
    if table == "raw_education":
        return merge_education(lines, store.read("raw_candidates"), stored, run_ts, run_id, stage=store.stage)
    if table == "raw_applications":
        return merge_applications(lines, store.read("raw_jobs"), store.read("raw_candidates"), stored, run_ts,
                                  stage=store.stage)
    return merge_events(lines, store.read("raw_applications"), stored, run_ts, run_id, stage=store.stage)


def load_raw_tables(extracts: dict[str, DataFrame], store: TableStore, run_ts: object, tables: Iterable[str],
                    quarantine: str | None = None, on_step: Callable[[str], None] | None = None,
                    on_violation: str = "quarantine") -> None:
    """Load the extracts of the raw tables named, parents first; see `load_raw_layer`.

    Reference checks read the parent tables as they are stored by then. The
    rejected lines become the new contents of table `quarantine`, if given.
    """
    if on_violation not in ("quarantine", "fail"):
        raise ValueError("on_violation must be 'quarantine' or 'fail'")
    run_id = uuid.uuid4().hex[:12]
    tables, rejected = set(tables), None
    for extract, table in LOAD_ORDER:
        if table not in tables:
            continue
        lines, key = extracts[extract], KEYS.get(table)
        part = part_for(store, table, key, lines) if key else Part(read_raw(store, table))
        merge = _merge_into(table, lines, part.rows, store, run_ts, run_id)
        if on_violation == "fail":
            bad = merge.rejected.limit(1).collect()
            if bad:
                raise LoadRejected(f"{table}: rejected line {bad[0].record} ({bad[0].reason})")
        if table == "raw_workflow_events":
            write_events(store, table, merge.rows)
        elif table == "raw_education":
            store.append(table, merge.rows)
        else:
            write_part(store, table, key, merge.rows, part)
        rejected = merge.rejected if rejected is None else rejected.unionByName(merge.rejected)
        if on_step is not None:
            on_step(table)
    if quarantine is not None and rejected is not None:
        store.overwrite(quarantine, rejected.withColumn("run_ts", _ts(run_ts)))
        if on_step is not None:
            on_step("quarantine")
    store.drop_staged()


def load_raw_layer(spark: SparkSession, extracts: dict[str, DataFrame], store: TableStore,
                   run_ts: object, on_step: Callable[[str], None] | None = None,
                   on_violation: str = "quarantine", quarantine: str | None = None) -> DataFrame:
    """Load all five extracts into the raw tables under one run timestamp.

    Parents load before children and reference checks read the parent raw
    tables of this run. Each table is published as one atomic version, so a
    stop at any point leaves every table at its prior or its new version;
    running the load again completes it. Rejected lines go to the table
    `quarantine`, by default ``quarantine_<random id>``. Returns one row per
    raw table: table_name, row_count (rows stored after the run) and
    rejected_lines.

    With ``on_violation="fail"`` the load stops, before writing the table,
    at the first extract that has rejected lines; tables written earlier in
    the run keep their new versions and the others their prior ones.
    """
    quarantine = quarantine or f"quarantine_{uuid.uuid4().hex[:12]}"
    load_raw_tables(extracts, store, run_ts, [table for _, table in LOAD_ORDER], quarantine, on_step, on_violation)
    return load_summary(spark, store, quarantine)


def reload_quarantine(spark: SparkSession, store: TableStore, quarantine: str, run_ts: object,
                      mended: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                      arrived: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load the quarantined lines again, once what was wrong with them is mended.

    `mended` may correct the quarantine rows (table_name, reason, record,
    position) and `arrived` brings lines that were missing, by extract. All
    lines load parents first and in their original file order. Lines that load leave the
    quarantine table and the others stay. Returns the summary of the load.
    """
    rows, lines = mended(store.read(quarantine)), {}
    for extract, schema in schemas.EXTRACTS.items():
        record = F.from_json("record", StructType(schema.fields + [StructField(MALFORMED, StringType())]),
                             {"columnNameOfCorruptRecord": MALFORMED})
        lines[extract] = (rows.where(F.col("table_name") == extract)
                          .select(record.alias("line"), F.col("position").alias(ORD)).select("line.*", ORD))
        if arrived and extract in arrived:
            lines[extract] = lines[extract].unionByName(arrived[extract], allowMissingColumns=True)
    return load_raw_layer(spark, lines, store, run_ts, quarantine=quarantine)


def load_summary(spark: SparkSession, store: TableStore, quarantine_name: str) -> DataFrame:
    """(table_name, row_count, rejected_lines) after a load."""
    counts = [(raw, store.read(raw).count()) for _, raw in LOAD_ORDER]
    sizes = spark.createDataFrame(counts, "table_name string, row_count bigint")
    names = spark.createDataFrame(LOAD_ORDER, "extract string, table_name string")
    per_extract = store.read(quarantine_name).groupBy(F.col("table_name").alias("extract")) \
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
    return (sizes.join(names, "table_name")
            .join(per_extract, "extract", "left")
            .select("table_name", "row_count",
                    F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("bigint").alias("rejected_lines")))
