"""Versioned tables: readers see whole versions only."""

from __future__ import annotations

import pytest

from hirelake.sources.tables import TableStore


def test_versions_and_failed_write(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("t")
    store.overwrite("t", spark.range(5).withColumnRenamed("id", "v"))
    first = store.read("t")
    store.append("t", spark.range(5, 8).withColumnRenamed("id", "v"))
    assert store.read("t").count() == 8
    assert first.count() == 5

    failing = spark.range(3).selectExpr("raise_error('stop') as v")
    with pytest.raises(Exception):
        store.overwrite("t", failing)
    assert store.read("t").count() == 8


def test_staged_segment_is_invisible_until_published(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("t", spark.range(2).withColumnRenamed("id", "v"))
    staged = store.stage_append("t", spark.range(10, 13).withColumnRenamed("id", "v"))
    assert store.read("t").count() == 2
    assert store.read_segment("t", staged).count() == 3
    store.publish("t", staged)
    assert store.read("t").count() == 5
