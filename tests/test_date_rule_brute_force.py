"""The Spark date rule against a plain-Python reading of the same rule, on every distinct text."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from hirelake.functions.dates import parse_timestamp

MONTHS = {name: i for i, name in enumerate(
    ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
     "november", "december"], start=1)}
MONTHS.update({name[:3]: i for name, i in list(MONTHS.items())})

ISO = re.compile(r"(\d{4})(-?)(\d{2})\2(\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
                 r"(Z|[+-]\d{2}:\d{2})?)?", re.ASCII)
YMD = re.compile(r"(\d{4})([-/.])(\d{1,2})\2(\d{1,2})", re.ASCII)
DMONY = re.compile(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", re.ASCII)
MONTHDY = re.compile(r"([A-Za-z]+) +(\d{1,2}), +(\d{4})", re.ASCII)
DMY = re.compile(r"(\d{1,2})-(\d{1,2})-(\d{4})", re.ASCII)


def _make(y, m, d, hh=0, mi=0, ss=0, us=0):
    try:
        return dt.datetime(y, m, d, hh, mi, ss, us)
    except ValueError:
        return None


def read(text):
    if text is None or text == "":
        return None
    t = re.sub(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "", text)
    t = t.strip('"').strip("'")
    if m := ISO.fullmatch(t):
        y, _, mo, d, hh, mi, ss, frac, off = m.groups()
        value = _make(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                      int((frac or "").ljust(6, "0")))
        if value is None:
            return None
        if off and off != "Z":
            oh, om = int(off[1:3]), int(off[4:6])
            if oh >= 24 or om >= 60:
                return None
            sign = -1 if off[0] == "-" else 1
            value -= sign * dt.timedelta(hours=oh, minutes=om)
        return value
    if m := YMD.fullmatch(t):
        return _make(int(m[1]), int(m[3]), int(m[4]))
    if m := DMONY.fullmatch(t):
        mo = MONTHS.get(m[2].lower()) if len(m[2]) == 3 else None
        return _make(int(m[3]), mo, int(m[1])) if mo else None
    if m := MONTHDY.fullmatch(t):
        mo = MONTHS.get(m[1].lower())
        return _make(int(m[3]), mo, int(m[2])) if mo else None
    if m := DMY.fullmatch(t):
        return _make(int(m[3]), int(m[2]), int(m[1]))
    return None


@pytest.mark.parametrize("table,column", [("job_postings", "posted_date"), ("job_applications", "apply_date"),
                                          ("workflow_events", "event_timestamp")])
def test_every_distinct_text(spark, data_dir, table, column):
    texts = [r[0] for r in duckdb.sql(
        f"SELECT DISTINCT {column} FROM read_parquet('{data_dir}/odd/{table}.parquet')").fetchall()]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_timestamp(F.col("t")).alias("ts")).collect()}
    mismatches = [(t, got[t], read(t)) for t in texts if got[t] != read(t)]
    assert mismatches == []
