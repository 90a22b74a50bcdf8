"""Data-quality checks: they report findings and never change data.

Each check returns a small DataFrame; offending rows stay distributed.
`quality_report` stacks the standard checks into one report with a status
per finding ('warn' or 'ok').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import DATE_SHAPES, UNMATCHED, clean_text, date_shape, with_parsed_timestamp
from hirelake.functions.text import int_text_value, trim_spaces
from hirelake.operators.constraints import duplicate_keys, null_counts, unknown_keys
from hirelake.operators.ordering import previous_times
from hirelake.plans.ingest import REQUIRED
from hirelake.plans.summaries import HIRED


def duplicate_applications(applications: DataFrame) -> DataFrame:
    """(application_id, cnt) for ids on more than one line; NULL ids ignored."""
    return duplicate_keys(applications, ["application_id"], "cnt")


def null_candidate_ids(candidates: DataFrame) -> DataFrame:
    """(null_candidate_ids): lines whose candidate_id is NULL ('' is not NULL)."""
    return candidates.agg(F.count_if(F.col("candidate_id").isNull()).alias("null_candidate_ids"))


def hired_before_applied(raw_events: DataFrame, raw_applications: DataFrame) -> DataFrame:
    """Every raw 'Hired' event timed before midnight of its application's apply date."""
    hires = raw_events.where((F.col("new_status") == HIRED) & F.col("event_timestamp").isNotNull()) \
        .select("application_id", "event_timestamp")
    apps = raw_applications.where(F.col("apply_date").isNotNull()).select("application_id", "apply_date")
    return (hires.join(apps, "application_id")
            .where(F.col("event_timestamp") < F.col("apply_date").cast("timestamp_ntz"))
            .select("application_id", "apply_date", "event_timestamp"))


def hired_before_applied_event(raw_events: DataFrame) -> DataFrame:
    """Applications whose first timed 'Hired' event precedes their first timed 'Applied' one."""
    ts = F.col("event_timestamp")
    firsts = raw_events.where(ts.isNotNull() & F.col("application_id").isNotNull()).groupBy("application_id").agg(
        F.min(F.when(F.col("new_status") == HIRED, ts)).alias("first_hired"),
        F.min(F.when(F.col("new_status") == "Applied", ts)).alias("first_applied"),
    )
    return firsts.where(F.col("first_hired") < F.col("first_applied"))


def data_freshness(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, last_update): the greatest updated_at of each table."""
    parts = [df.agg(F.max("updated_at").alias("last_update")).select(F.lit(name).alias("table_name"), "last_update")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def volume_check(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, is_empty) per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_empty", F.col("row_count") == 0)


def empty_departments(raw_jobs: DataFrame) -> DataFrame:
    """(empty_departments): jobs whose department is NULL or blank after trimming spaces."""
    d = F.col("department")
    return raw_jobs.agg(F.count_if(d.isNull() | (trim_spaces(d) == "")).alias("empty_departments"))


def date_format_histogram(lines: DataFrame, column: str,
                          shapes: Sequence[tuple[str, str]] = DATE_SHAPES) -> DataFrame:
    """(format, records): lines of any extract per textual shape of `column`, empty shapes kept.

    `shapes` are (name, pattern) pairs; a text counts for the first pattern
    it matches, or as unmatched. One pass with a counter per shape (partially
    aggregated on every executor), then unpivoted to one row per shape.
    """
    names = [name for name, _ in shapes] + [UNMATCHED]
    counts = lines.select(date_shape(F.col(column), shapes).alias("_shape")).agg(
        *[F.count_if(F.col("_shape") == name).alias(f"s{i}") for i, name in enumerate(names)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("format"), F.col(f"s{i}").alias("records")) for i, name in enumerate(names)])))


def date_format_consistency(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Both shape histograms stacked under dataset 'jobs' and 'applications'."""
    return (date_format_histogram(jobs, "posted_date").select(F.lit("jobs").alias("dataset"), "format", "records")
            .unionByName(date_format_histogram(applications, "apply_date")
                         .select(F.lit("applications").alias("dataset"), "format", "records")))


def date_load_audit(raw_jobs: DataFrame, raw_applications: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Parsed-date completeness of the three loaded date columns."""
    def audit(name: str, df: DataFrame, col: str) -> DataFrame:
        d = F.to_date(F.col(col))
        return df.agg(
            F.count(F.lit(1)).alias("total_rows"), F.count(F.col(col)).alias("parsed_dates"),
            F.min(d).alias("min_date"), F.max(d).alias("max_date"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "parsed_dates",
                 (F.col("total_rows") - F.col("parsed_dates")).alias("null_dates_after_parse"),
                 "min_date", "max_date")
    return (audit("raw_jobs", raw_jobs, "posted_date")
            .unionByName(audit("raw_applications", raw_applications, "apply_date"))
            .unionByName(audit("raw_workflow_events", raw_events, "event_timestamp")))


def duplicate_event_keys(events: DataFrame) -> DataFrame:
    """Complete event keys (application, status, parsed time) on several lines.

    copies counts the lines and old_statuses the distinct non-null old
    statuses among them.
    """
    parsed = with_parsed_timestamp(events, "event_timestamp", "event_timestamp")
    complete = parsed.where(F.col("application_id").isNotNull() & F.col("new_status").isNotNull()
                            & F.col("event_timestamp").isNotNull())
    return (complete.groupBy("application_id", "new_status", "event_timestamp")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("old_status").alias("old_statuses"))
            .where(F.col("copies") > 1))


def duplicate_source_keys(jobs: DataFrame, candidates: DataFrame, applications: DataFrame) -> DataFrame:
    """(table_name, key_value, copies) for key texts on more than one extract line."""
    def dup(name: str, df: DataFrame, key: str) -> DataFrame:
        return duplicate_keys(df, [key], "copies").select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "copies")
    return (dup("job_postings", jobs, "job_id")
            .unionByName(dup("candidate_profiles", candidates, "candidate_id"))
            .unionByName(dup("job_applications", applications, "application_id")))


def missing_required_fields(extracts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_lines) for every field the raw load requires."""
    out = None
    for name, required in REQUIRED.items():
        part = null_counts(extracts[name], name, required)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_applications(applications: DataFrame, jobs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Applications whose first complete links name an unknown job or candidate.

    Links come from each application's first line with both links present.
    Known jobs are non-null job ids of the postings; known candidates are
    ids of profile lines carrying id, first and last name.
    """
    from hirelake.operators.merge import first_per_key
    from hirelake.sources.extracts import ORD

    complete = applications.where(F.col("application_id").isNotNull() & F.col("job_id").isNotNull()
                                  & F.col("candidate_id").isNotNull())
    links = first_per_key(complete, ["application_id"], ORD, ["job_id", "candidate_id"])
    known_candidates = candidates.where(F.col("candidate_id").isNotNull() & F.col("first_name").isNotNull()
                                        & F.col("last_name").isNotNull())
    bad_jobs = unknown_keys(links, "job_id", jobs, "job_id").select(F.col("_ref").alias("job_id"),
                                                                    F.lit(True).alias("_bad_job"))
    bad_cands = unknown_keys(links, "candidate_id", known_candidates, "candidate_id").select(
        F.col("_ref").alias("candidate_id"), F.lit(True).alias("_bad_cand"))
    flagged = links.join(bad_jobs, "job_id", "left").join(bad_cands, "candidate_id", "left")
    missing = (F.when(F.col("_bad_job") & F.col("_bad_cand"), F.lit("both"))
               .when(F.col("_bad_job"), F.lit("job")).when(F.col("_bad_cand"), F.lit("candidate")))
    return flagged.select("application_id", "job_id", "candidate_id", missing.alias("missing")) \
        .where(F.col("missing").isNotNull())


def unknown_reference_lines(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """(child_col, lines): non-null child keys absent from the parent, with line counts."""
    counts = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(parent.select(F.col(parent_col).alias(child_col)), child_col, "left_anti")


def orphan_events(events: DataFrame, raw_applications: DataFrame) -> DataFrame:
    return unknown_reference_lines(events, "application_id", raw_applications, "application_id")


def orphan_education(education: DataFrame, raw_candidates: DataFrame) -> DataFrame:
    return unknown_reference_lines(education, "candidate_id", raw_candidates, "candidate_id")


def bad_graduation_years(education: DataFrame) -> DataFrame:
    """(year, lines) per raw year text that is not a valid 32-bit integer."""
    counts = education.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(int_text_value(F.col("year")).isNull())


def unparsed_dates(columns: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """(table_name, column_name, value, lines) for raw texts the date rule rejects.

    Lines are first counted per distinct text (partially aggregated), and the
    date rule then runs once per distinct text instead of once per line.
    """
    out = None
    for table_name, column, df in columns:
        counts = (df.where(F.col(column).isNotNull() & (F.col(column) != ""))
                  .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("lines")))
        part = with_parsed_timestamp(counts, "value", "parsed").where(F.col("parsed").isNull()).select(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "lines")
        out = part if out is None else out.unionByName(part)
    return out


# One or two digits, a separator, one or two digits, the same separator and a year.
NUMERIC_DATE = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2[0-9]{4}(?![0-9])"


def date_order_evidence(columns: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per table and separator: whether numeric dates are written day first or month first, and the lines that show it.

    A number above 12 can only be a day. date_order is 'day first' or 'month
    first' if all evidence agrees, 'mixed' if not, and 'unknown' without any.
    """
    out = None
    for table_name, column, df in columns:
        text = df.select(clean_text(F.col(column)).alias("text")).where(F.col("text").rlike(NUMERIC_DATE))
        found = text.select(F.lit(table_name).alias("table_name"), *[
            F.regexp_extract("text", NUMERIC_DATE, group).alias(name)
            for group, name in ((2, "separator"), (1, "one"), (3, "two"))])
        out = found if out is None else out.unionByName(found)
    one, two = F.col("one").cast("int"), F.col("two").cast("int")
    counts = out.groupBy("table_name", "separator").agg(
        F.count_if(one.between(13, 31) & two.between(1, 12)).alias("day_first"),
        F.count_if(one.between(1, 12) & two.between(13, 31)).alias("month_first"),
        F.count_if(one.between(1, 12) & two.between(1, 12)).alias("ambiguous"))
    day, month = F.col("day_first") > 0, F.col("month_first") > 0
    return counts.withColumn("date_order", F.when(day & month, "mixed").when(day, "day first")
                             .when(month, "month first").otherwise("unknown"))


def status_chain_breaks(fct_events: DataFrame) -> DataFrame:
    """Events whose old_status matches no new_status at the application's previous time.

    The previous time is the latest strictly earlier event time of the same
    application (found without a per-application window, see
    ``operators.ordering``). An application's first event breaks the chain
    when its old_status is non-null.
    """
    events = fct_events.select("application_id", "new_status", "event_timestamp", "old_status")
    prev = previous_times(events, "application_id", "event_timestamp")
    with_prev = events.join(prev, ["application_id", "event_timestamp"])
    # A first event has no earlier one to match, so one anti join settles both kinds of break.
    candidates = with_prev.where(F.col("previous_ts").isNotNull() | F.col("old_status").isNotNull())
    earlier = events.select(F.col("application_id").alias("_app"), F.col("event_timestamp").alias("_ts"),
                            F.col("new_status").alias("_status"))
    matched = ((F.col("application_id") == F.col("_app")) & (F.col("previous_ts") == F.col("_ts"))
               & (F.col("old_status") == F.col("_status")))
    return candidates.join(earlier, matched, "left_anti").select("application_id", "new_status", "event_timestamp",
                                                                 "old_status")


def _warn(cond: F.Column) -> F.Column:
    return F.when(cond, F.lit("warn")).otherwise(F.lit("ok"))


def quality_report(spark: SparkSession, raw: dict[str, DataFrame], jobs_extract: DataFrame,
                   applications_extract: DataFrame) -> DataFrame:
    """One report: (check, table_name, metric, value, last_update, status).

    Count checks warn above zero, freshness warns on NULL, volume on zero
    rows and date formats on any UNMATCHED value. Findings never fail.
    """
    def count_row(check: str, table: str, metric: str, value_df: DataFrame, col: str) -> DataFrame:
        return value_df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                               F.lit(metric).alias("metric"), F.col(col).cast("bigint").alias("value"),
                               F.lit(None).cast("timestamp_ntz").alias("last_update"),
                               _warn(F.col(col) > 0).alias("status"))

    parts = [
        count_row("duplicate_applications", "raw_applications", "duplicate_ids",
                  duplicate_applications(raw["raw_applications"]).agg(F.count(F.lit(1)).alias("n")), "n"),
        count_row("null_candidate_ids", "raw_candidates", "null_ids",
                  null_candidate_ids(raw["raw_candidates"]), "null_candidate_ids"),
        count_row("hired_before_applied", "raw_workflow_events", "early_hire_events",
                  hired_before_applied(raw["raw_workflow_events"], raw["raw_applications"])
                  .agg(F.count(F.lit(1)).alias("n")), "n"),
    ]
    fresh = data_freshness(spark, {n: raw[n] for n in ["raw_applications", "raw_candidates", "raw_jobs"]})
    parts.append(fresh.select(F.lit("freshness").alias("check"), "table_name", F.lit("last_update").alias("metric"),
                              F.lit(None).cast("bigint").alias("value"), "last_update",
                              _warn(F.col("last_update").isNull()).alias("status")))
    vol = volume_check({n: raw[n] for n in ["raw_applications", "raw_candidates", "raw_jobs", "raw_workflow_events"]})
    parts.append(vol.select(F.lit("volume").alias("check"), "table_name", F.lit("row_count").alias("metric"),
                            F.col("row_count").cast("bigint").alias("value"),
                            F.lit(None).cast("timestamp_ntz").alias("last_update"),
                            _warn(F.col("row_count") == 0).alias("status")))
    parts.append(count_row("empty_departments", "raw_jobs", "blank_departments",
                           empty_departments(raw["raw_jobs"]), "empty_departments"))
    for table, lines, col in [("job_postings", jobs_extract, "posted_date"),
                              ("job_applications", applications_extract, "apply_date")]:
        hist = date_format_histogram(lines, col)
        parts.append(hist.select(
            F.lit("date_formats").alias("check"), F.lit(table).alias("table_name"), F.col("format").alias("metric"),
            F.col("records").cast("bigint").alias("value"), F.lit(None).cast("timestamp_ntz").alias("last_update"),
            _warn((F.col("format") == "UNMATCHED") & (F.col("records") > 0)).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_apply_dates(fct_applications: DataFrame, raw_applications: DataFrame) -> DataFrame:
    """Applications whose fact apply_date differs from the raw one (NULL counts as a value).

    The fact keeps the apply date of its first build, so a correction that
    reached raw_applications later shows up here. days_diff is raw minus
    fact in days, NULL when either is NULL.
    """
    fact = fct_applications.select("application_id", F.col("apply_date").alias("fact_apply_date"))
    raw = raw_applications.select("application_id", F.col("apply_date").alias("raw_apply_date"))
    joined = fact.join(raw, "application_id")
    return joined.where(~F.col("fact_apply_date").eqNullSafe(F.col("raw_apply_date"))).select(
        "application_id", "fact_apply_date", "raw_apply_date",
        F.datediff("raw_apply_date", "fact_apply_date").alias("days_diff"))


# -- expected results as SQL (DuckDB, extracts registered as views under their names) --
# Independent statements of what some checks return, used by the tests.

DUPLICATE_APPLICATIONS_SQL = """
SELECT application_id, count(*)::BIGINT AS cnt
FROM job_applications
WHERE application_id IS NOT NULL
GROUP BY application_id
HAVING count(*) > 1
"""

NULL_CANDIDATE_IDS_SQL = """
SELECT count(*) FILTER (WHERE candidate_id IS NULL)::BIGINT AS null_candidate_ids
FROM candidate_profiles
"""

DUPLICATE_SOURCE_KEYS_SQL = """
SELECT 'job_postings' AS table_name, job_id AS key_value, count(*)::BIGINT AS copies
FROM job_postings WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
UNION ALL
SELECT 'candidate_profiles', candidate_id, count(*)::BIGINT
FROM candidate_profiles WHERE candidate_id IS NOT NULL GROUP BY candidate_id HAVING count(*) > 1
UNION ALL
SELECT 'job_applications', application_id, count(*)::BIGINT
FROM job_applications WHERE application_id IS NOT NULL GROUP BY application_id HAVING count(*) > 1
"""

MISSING_REQUIRED_FIELDS_SQL = """
SELECT 'job_postings' AS table_name, 'job_id' AS column_name,
       count(*) FILTER (WHERE job_id IS NULL)::BIGINT AS null_lines FROM job_postings
UNION ALL SELECT 'candidate_profiles', 'candidate_id', count(*) FILTER (WHERE candidate_id IS NULL)::BIGINT
  FROM candidate_profiles
UNION ALL SELECT 'candidate_profiles', 'first_name', count(*) FILTER (WHERE first_name IS NULL)::BIGINT
  FROM candidate_profiles
UNION ALL SELECT 'candidate_profiles', 'last_name', count(*) FILTER (WHERE last_name IS NULL)::BIGINT
  FROM candidate_profiles
UNION ALL SELECT 'education_records', 'candidate_id', count(*) FILTER (WHERE candidate_id IS NULL)::BIGINT
  FROM education_records
UNION ALL SELECT 'job_applications', 'application_id', count(*) FILTER (WHERE application_id IS NULL)::BIGINT
  FROM job_applications
UNION ALL SELECT 'job_applications', 'job_id', count(*) FILTER (WHERE job_id IS NULL)::BIGINT
  FROM job_applications
UNION ALL SELECT 'job_applications', 'candidate_id', count(*) FILTER (WHERE candidate_id IS NULL)::BIGINT
  FROM job_applications
UNION ALL SELECT 'workflow_events', 'application_id', count(*) FILTER (WHERE application_id IS NULL)::BIGINT
  FROM workflow_events
"""

BAD_GRADUATION_YEARS_SQL = r"""
SELECT year, count(*)::BIGINT AS lines
FROM education_records
WHERE year IS NOT NULL
  AND TRY_CAST(regexp_extract(year, '^[\s\x1c-\x1f]*([+-]?[0-9]+)[\s\x1c-\x1f]*$', 1) AS INTEGER) IS NULL
GROUP BY year
"""

_DATE_SHAPE_SQL = r"""
WITH cleaned AS (
  SELECT regexp_replace(regexp_replace(regexp_replace({column}, '^\s+|\s+$', '', 'g'),
                                       '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g') AS t
  FROM {table}
  WHERE {column} IS NOT NULL
),
shaped AS (
  SELECT CASE
    WHEN regexp_full_match(t, '\p{{Nd}}{{4}}-\p{{Nd}}{{2}}-\p{{Nd}}{{2}}') THEN 'YYYY-MM-DD (ISO standard)'
    WHEN regexp_full_match(t, '\p{{Nd}}{{4}}/\p{{Nd}}{{2}}/\p{{Nd}}{{2}}') THEN 'YYYY/MM/DD (slash)'
    WHEN regexp_full_match(t, '\p{{Nd}}{{4}}\.\p{{Nd}}{{2}}\.\p{{Nd}}{{2}}') THEN 'YYYY.MM.DD (dot)'
    WHEN regexp_full_match(t, '\p{{Nd}}{{2}}-[A-Za-z]{{3}}-\p{{Nd}}{{4}}') THEN 'DD-Mon-YYYY (abbreviated month)'
    WHEN regexp_full_match(t, '[A-Za-z]+ \p{{Nd}}{{1,2}}, \p{{Nd}}{{4}}') THEN 'Month DD, YYYY (full month)'
    WHEN regexp_full_match(t, '[A-Za-z]{{3}} \p{{Nd}}{{1,2}}, \p{{Nd}}{{4}}') THEN 'Mon DD, YYYY (abbreviated month)'
    WHEN regexp_full_match(t, '\p{{Nd}}{{2}}-\p{{Nd}}{{2}}-\p{{Nd}}{{4}}') THEN 'DD-MM-YYYY'
    WHEN regexp_full_match(t, '\p{{Nd}}{{4}}-\p{{Nd}}{{2}}-\p{{Nd}}{{2}}T\p{{Nd}}{{2}}:\p{{Nd}}{{2}}:\p{{Nd}}{{2}}')
      THEN 'ISO timestamp'
    ELSE 'UNMATCHED' END AS format
  FROM cleaned
  WHERE t <> ''
),
names(format) AS (
  VALUES ('YYYY-MM-DD (ISO standard)'), ('YYYY/MM/DD (slash)'), ('YYYY.MM.DD (dot)'),
         ('DD-Mon-YYYY (abbreviated month)'), ('Month DD, YYYY (full month)'),
         ('Mon DD, YYYY (abbreviated month)'), ('DD-MM-YYYY'), ('ISO timestamp'), ('UNMATCHED')
)
SELECT n.format, count(s.format)::BIGINT AS records
FROM names n LEFT JOIN shaped s ON s.format = n.format
GROUP BY n.format
"""

JOB_DATE_FORMATS_SQL = _DATE_SHAPE_SQL.format(table="job_postings", column="posted_date")
APPLICATION_DATE_FORMATS_SQL = _DATE_SHAPE_SQL.format(table="job_applications", column="apply_date")
DATE_FORMAT_CONSISTENCY_SQL = (
    f"SELECT 'jobs' AS dataset, format, records FROM ({JOB_DATE_FORMATS_SQL})\n"
    f"UNION ALL\nSELECT 'applications', format, records FROM ({APPLICATION_DATE_FORMATS_SQL})"
)

ORPHAN_EDUCATION_SQL = """
SELECT candidate_id, count(*)::BIGINT AS lines
FROM education_records
WHERE candidate_id IS NOT NULL
  AND candidate_id NOT IN (
    SELECT candidate_id FROM candidate_profiles
    WHERE candidate_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL)
GROUP BY candidate_id
"""
