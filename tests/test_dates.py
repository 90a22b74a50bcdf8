"""The date rule and the date-shape classifier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirelake.functions.dates import date_shape, parse_timestamp, plain_iso, with_parsed_timestamp

CASES = [
    ("2024-11-28", dt.datetime(2024, 11, 28)),
    ("2025/7/5", dt.datetime(2025, 7, 5)),
    ("2025.01.01", dt.datetime(2025, 1, 1)),
    ("15-JUN-2025", dt.datetime(2025, 6, 15)),
    ("December 22, 2024", dt.datetime(2024, 12, 22)),
    ("Jun  15, 2024", dt.datetime(2024, 6, 15)),
    ("03-04-2025", dt.datetime(2025, 4, 3)),
    ("20251108", dt.datetime(2025, 11, 8)),
    ("2025-11-08T10:15:30", dt.datetime(2025, 11, 8, 10, 15, 30)),
    ("2025-11-08 10:15:30.5", dt.datetime(2025, 11, 8, 10, 15, 30, 500000)),
    ("2025-11-08T01:00:00+02:00", dt.datetime(2025, 11, 7, 23, 0, 0)),
    ("2025-01-05T05:15:57-05:00", dt.datetime(2025, 1, 5, 10, 15, 57)),
    ("2025-01-12T23:00:00Z", dt.datetime(2025, 1, 12, 23, 0, 0)),
    ("2025-01-01T10:30", dt.datetime(2025, 1, 1, 10, 30)),
    ('  "2025-01-01"  ', dt.datetime(2025, 1, 1)),
    ("'2025-01-01'", dt.datetime(2025, 1, 1)),
    ('" 2025-01-01"', None),
    ("", None), (None, None), ("2025-02-30", None), ("12/25/2025", None), ("15-12-25", None),
    ("2025", None), ("today", None), ("2025-11-08 junk", None), ("0000-01-01", None),
    ("Sept 1, 2025", None), ("2025-W45-6", None), ("2025-01-01T24:00:00", None),
    ("1712345678", None), ("2025-13-01T00:00:00", None), ("2025-01-01T10:00:00.1234567", None),
]


def test_date_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.ts for r in df.select(parse_timestamp(F.col("t")).alias("ts")).collect()]
    assert got == [want for _, want in CASES]
    staged = [r.ts for r in with_parsed_timestamp(df, "t", "ts").select("ts").collect()]
    assert staged == got


def test_text_is_cleaned_once_not_for_each_reading(spark):
    parsed = with_parsed_timestamp(spark.createDataFrame([("2025-01-01",)], "t string"), "t", "ts")
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") <= 10


def test_plain_text_keeps_to_the_rule(spark):
    cases = [("0000-01-01T00:00:00", None), ("0000/1/1", None), ("2025-02-30T10:00:00", None), ("2025-01-01 23:59:60", None),
             ("2025.2.30", None), ("2025-1/1", None), ("0001-01-01", dt.datetime(1, 1, 1)), ("9999/12/31", dt.datetime(9999, 12, 31)),
             ("1500-02-29", None), ("2024-02-29T23:59:59.123456", dt.datetime(2024, 2, 29, 23, 59, 59, 123456))]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r.ts for r in with_parsed_timestamp(df, "t", "ts").select("ts").collect()] == [want for _, want in cases]


def test_same_instant_two_texts(spark):
    df = spark.createDataFrame([("2025-01-12T23:00:00",), ("2025-01-12 23:00:00",), ("2025-01-13T01:00:00+02:00",)],
                               "t string")
    assert len({r.ts for r in df.select(parse_timestamp(F.col("t")).alias("ts")).collect()}) == 1


def test_date_shapes(spark):
    cases = [
        ("2025-02-30", "YYYY-MM-DD (ISO standard)"), ("2025/7/5", "UNMATCHED"),
        ("Jun 15, 2024", "Month DD, YYYY (full month)"), ("15-Jun-2024", "DD-Mon-YYYY (abbreviated month)"),
        ("2024.11.28", "YYYY.MM.DD (dot)"), ("28-11-2024", "DD-MM-YYYY"),
        ("2024-11-28T10:15:30", "ISO timestamp"), ("２０２４-１１-２８", "YYYY-MM-DD (ISO standard)"),
        (' "2024/11/28" ', "YYYY/MM/DD (slash)"), ("  ", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want string")
    for r in df.select(date_shape(F.col("t")).alias("got"), "want").collect():
        assert r.got == r.want


def test_clean_texts_of_every_reading_are_cast(spark):
    texts = {"5-Jan-2023": "2023-1-5", "MAY 05,  2023": "2023-5-05", "September 5, 2023": "2023-9-5", "5-12-2023": "2023-12-5",
             "2023/1/5": "2023-1-5", "5-Jan-0000": None, "Sept 5, 2023": None, " 5-Jan-2023": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", plain_iso(F.col("t")).alias("iso"))
    assert {r.t: r.iso for r in rows.collect()} == texts


def test_offsets_and_impossible_values(spark):
    texts = {"2023-01-01T00:30:00+01:00": "2022-12-31 23:30:00", "2023-01-01 00:30:00.5-05:30": "2023-01-01 06:00:00.5",
             "2023-01-01T00:30:00Z": "2023-01-01 00:30:00", "2023-02-30T00:30:00Z": None, "2023-01-01T00:30:00+24:00": None,
             "9999-12-31T23:30:00-01:00": None, "0001-01-01T00:30:00+01:00": None, "31-Feb-2023": None, "5-13-2023": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_timestamp(F.col("t")).cast("string").alias("time"))
    assert {r.t: r.time for r in rows.collect()} == texts
