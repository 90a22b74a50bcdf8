"""Small helpers for building extracts in tests."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas
from hirelake.sources.extracts import read_parquet_extract


def write_extract(spark: SparkSession, folder: str, name: str, rows: list[tuple], files: int = 1) -> DataFrame:
    """Write `rows` as extract `name`, split in order over `files` named Parquet files, and read it back."""
    schema = schemas.EXTRACTS[name]
    cols = schemas.columns(schema)
    path = f"{folder}/{name}.parquet"
    os.makedirs(path, exist_ok=True)
    size = max(1, -(-len(rows) // files))
    for i in range(files):
        part = rows[i * size:(i + 1) * size]
        table = pa.table({c: pa.array([r[j] for r in part], pa.string()) for j, c in enumerate(cols)})
        pq.write_table(table, f"{path}/part-{i:05d}.parquet", row_group_size=max(1, len(part)))
    return read_parquet_extract(spark, path, schema)


def bag(df: DataFrame, cols: list[str] | None = None) -> Counter:
    """Rows of `df` as a multiset of tuples."""
    if cols is not None:
        df = df.select(*cols)
    return Counter(tuple(r) for r in df.collect())
