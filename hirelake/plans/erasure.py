"""Erasure of candidates who ask for it, from every table that holds their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.constraints import split_by_key_set
from hirelake.plans.ingest import events_by_date
from hirelake.plans.summaries import SUMMARIES
from hirelake.schemas import EVENT_PARTITIONS
from hirelake.sources.tables import TableStore

# Tables that hold candidates' rows, by the id that names whose they are. Applications come last
# among the raw tables' readers, since they tell which events are a candidate's.
ERASED_BY = {
    "raw_candidates": "candidate_id",
    "raw_education": "candidate_id",
    "dim_candidate": "candidate_id",
    "raw_workflow_events": "application_id",
    "fct_workflow_events": "application_id",
    "fct_applications": "candidate_id",
    "raw_applications": "candidate_id",
}


def erase_candidates(spark: SparkSession, store: TableStore, requests: DataFrame,
                     quarantine: str | None = None) -> tuple[DataFrame, list[str]]:
    """Erase the candidates in `requests` (candidate_id) with their education, applications and events.

    Every table is rewritten without their rows, then older versions of it
    are deleted; the stored summaries and table `quarantine` lose what names
    them or their applications, even lines that are no valid JSON. Returns table_name, erased_rows and remaining_rows per
    table, and the folders of older versions that earlier runs wrote, which
    their owner has to delete. Raw applications are rewritten last, so a run
    that stops half-way still finds all events when it is repeated.
    """
    people = store.stage(requests.select("candidate_id").where(F.col("candidate_id").isNotNull()).distinct(), "people")
    _, theirs = split_by_key_set(store.read("raw_applications"), "candidate_id", people, "candidate_id", stage=store.stage)
    applications = store.stage(theirs.select("application_id"), "applications")
    keys = {"candidate_id": people, "application_id": applications}
    counts, left_over = [], []

    def rewrite(table: str, kept: DataFrame) -> None:
        before, events = store.read(table).count(), table.endswith("_workflow_events")
        meta = {k: v for k, v in store.current(table)["meta"].items() if k != "buckets"}
        store.overwrite(table, events_by_date(kept) if events else kept, EVENT_PARTITIONS if events else None, meta)
        after = store.read(table).count()
        left_over.extend(store.drop_old_versions(table))
        counts.append((table, before - after, after))

    if store.exists(SUMMARIES):
        rewrite(SUMMARIES, split_by_key_set(store.read(SUMMARIES), "application_id", applications, "application_id",
                                            stage=store.stage)[0])
        counts.clear()
    if quarantine is not None:
        lines = store.read(quarantine)
        for key, ids in keys.items():
            # Lines that are no valid JSON still show whose they are.
            shown = F.nullif(F.regexp_extract("record", rf'"{key}"\s*:\s*"([^"]*)', 1), F.lit(""))
            lines = lines.withColumn("_id", F.coalesce(F.get_json_object("record", f"$.{key}"), shown))
            lines = split_by_key_set(lines, "_id", ids, key, stage=store.stage)[0].drop("_id")
        rewrite(quarantine, lines)
        counts.clear()
    for table, key in ERASED_BY.items():
        rewrite(table, split_by_key_set(store.read(table), key, keys[key], key, stage=store.stage)[0])
    store.drop_staged()
    return spark.createDataFrame(counts, "table_name string, erased_rows bigint, remaining_rows bigint"), left_over
