"""Keyed tables whose loads rewrite only what they touch.

An upsert has to meet every stored row whose key the batch holds. A small
table is rewritten whole. A table that outgrows BUCKET_ROWS is dealt into
buckets by a hash of its key; from then on a load reads and replaces the
buckets its keys fall into and leaves the others as they are. The hash leaves
out a key's last characters, so ids given out one after another share a
bucket, and a batch about recent ids touches few.

A load takes two steps: `part_for` gives the stored rows that can matter to a
batch, and `write_part` publishes what became of them as one new version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.sources.tables import BUCKET, TableStore

BUCKET_ROWS = 1_000_000
# Ids that differ only in so many last characters share a bucket.
SHARED_CHARACTERS = 4
# After so many loads the table is written anew, so that reads list few folders.
MOST_SEGMENTS = 32


@dataclass(frozen=True)
class Part:
    """The part of a keyed table that a batch touches: its stored rows (None: no such table yet) and its buckets.

    `touched` is None when the whole table is written anew, in `buckets` buckets.
    """

    rows: DataFrame | None
    buckets: int = 1
    touched: list[int] | None = None


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key, from 0."""
    start = F.left(F.col(key), F.greatest(F.length(key) - SHARED_CHARACTERS, F.lit(0)))
    return F.pmod(F.xxhash64(start), F.lit(buckets)).cast("int")


def part_for(store: TableStore, name: str, key: str, batch: DataFrame) -> Part:
    """The part of table `name` that the keys in `batch` fall into."""
    record = store.current(name)
    if record is None:
        return Part(None)
    stored, buckets = store.read(name), record["meta"].get("buckets", 1)
    # Parquet footers hold the count.
    needed = -(-stored.count() // BUCKET_ROWS)
    if needed >= 2 * buckets or len(record["segments"]) >= MOST_SEGMENTS:
        return Part(stored, max(needed, 1))
    if buckets == 1:
        return Part(stored)
    found = batch.where(F.col(key).isNotNull()).select(bucket_of(key, buckets).alias(BUCKET)).distinct().collect()
    touched = sorted(row[BUCKET] for row in found)
    return Part(store.read(name, store.schema(name)).where(F.col(BUCKET).isin(touched)).drop(BUCKET), buckets, touched)


def write_part(store: TableStore, name: str, key: str, rows: DataFrame, part: Part, meta: dict | None = None) -> dict:
    """Publish `rows` as the new contents of `part` of table `name`."""
    if part.buckets == 1:
        return store.overwrite(name, rows, meta=meta)
    dealt = rows.withColumn(BUCKET, bucket_of(key, part.buckets)).repartition(BUCKET)
    if part.touched is None:
        return store.overwrite(name, dealt, [BUCKET], {**(meta or {}), "buckets": part.buckets})
    return store.replace(name, dealt, BUCKET, part.touched, meta)
