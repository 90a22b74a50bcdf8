"""Checks compared with SQL statements of their results, run by DuckDB over the same extracts."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from hirelake import jobs
from hirelake.plans import quality

EXTRACTS = ["job_postings", "candidate_profiles", "education_records", "job_applications", "workflow_events"]

CASES = {
    "duplicate_applications": (jobs.duplicate_applications, quality.DUPLICATE_APPLICATIONS_SQL),
    "null_candidate_ids": (jobs.null_candidate_ids, quality.NULL_CANDIDATE_IDS_SQL),
    "duplicate_source_keys": (jobs.duplicate_source_keys, quality.DUPLICATE_SOURCE_KEYS_SQL),
    "missing_required_fields": (jobs.missing_required_fields, quality.MISSING_REQUIRED_FIELDS_SQL),
    "bad_graduation_years": (jobs.bad_graduation_years, quality.BAD_GRADUATION_YEARS_SQL),
    "job_date_formats": (jobs.job_date_formats, quality.JOB_DATE_FORMATS_SQL),
    "application_date_formats": (jobs.application_date_formats, quality.APPLICATION_DATE_FORMATS_SQL),
    "date_format_consistency": (jobs.date_format_consistency, quality.DATE_FORMAT_CONSISTENCY_SQL),
    "orphan_education": (jobs.orphan_education, quality.ORPHAN_EDUCATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in EXTRACTS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    want = Counter(tuple(r) for r in con.sql(sql).fetchall())
    got = Counter(tuple(r) for r in job(spark, source).collect())
    assert got == want
