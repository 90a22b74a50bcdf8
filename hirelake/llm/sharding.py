"""Sharding by proportional stratified interleaving.

The rows of every source are shuffled by a seeded hash and ranked. A row's
rank divided by its source's size is its place between 0 and 1; sorted by that
place, all sources are spread evenly over the whole order, so any stretch of
it has the mixture of the whole. The order is cut into shards of equal length.

Nothing is sorted in one task. A source is ranked in blocks of its hash range,
and the order is built in stretches of places. Both hold about BLOCK_ROWS rows
however large a source is, and how many rows lie before each is known from
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import staged

BLOCK_ROWS = 10_000
#: Tables of counts up to this many rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def small(counts: DataFrame) -> DataFrame:
    """Write a table of counts, marked for broadcast if it is small enough."""
    counts = staged(counts, "shard-counts")
    return F.broadcast(counts) if counts.count() <= BROADCAST_ROWS else counts


def rows_before(sizes: DataFrame, order: str, *within: str) -> DataFrame:
    """Add `before`: the sum of `size` over the rows of smaller `order` in the same group."""
    earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*within, order, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))


def interleave(docs: DataFrame, shards: int = 16, seed: int = 12, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of `docs` into `shards` shards of the same mixture of sources.

    Returns all columns of `docs` plus shard (from 0) and slot (place in the
    shard, gapless from 0); columns of those names are replaced. Shard sizes
    differ by one row at most. A source's share of a shard differs from its
    share of the table only by rounding: by a row or two, plus its share of the
    number of sources. Rows without a source form a source of their own, the
    same as an empty name. Equal rows are dealt like any others. An empty table
    gives an empty result, and with fewer rows than shards some stay empty.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    # Half-open hash range [0, 1), and a start per source, so that small sources don't all begin at one place.
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row.doc_id")), 11) / F.lit(2.0 ** 53)
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("source")), 11) / F.lit(2.0 ** 53)
    place = (F.col("rank") - start) / F.col("size")
    stretch = F.floor(place * F.lit(total // block_rows + 1)).alias("stretch")
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.coalesce("row.source", F.lit("")).alias("source"), chance.alias("chance"))

    sources = small(rows.groupBy("source").agg(F.count("*").alias("size")))
    parts = F.floor(F.col("size") / block_rows) + 1
    blocked = rows.join(sources, "source").withColumn("block", F.floor(F.col("chance") * parts))
    blocks = small(rows_before(blocked.groupBy("source", "block").agg(F.count("*").alias("size")), "block", "source"))
    # A source's places depend on its size alone, so they are counted without its rows.
    firsts = sources.select("source", "size", F.explode(F.sequence(
        F.lit(1).cast("long"), "size", F.lit(block_rows).cast("long"))).alias("first"))
    ranks = firsts.select("source", "size", F.explode(F.sequence(
        "first", F.least(F.col("first") + block_rows - 1, "size"))).alias("rank"))
    stretches = small(rows_before(ranks.groupBy(stretch).agg(F.count("*").alias("size")), "stretch"))

    # The whole row settles ties between rows that repeat an id, so a repeated task ranks them alike.
    tie = F.to_json("row") if "map<" in docs.schema.simpleString() else F.col("row")
    in_block = F.row_number().over(Window.partitionBy("source", "block").orderBy("chance", tie))
    ranked = blocked.join(blocks, ["source", "block"]).select(
        "row", "source", "size", (F.col("before") + in_block).alias("rank")).select(
        "row", "source", "rank", place.alias("place"), stretch)
    in_stretch = F.row_number().over(Window.partitionBy("stretch").orderBy("place", "source", "rank"))
    ordered = ranked.join(stretches, "stretch").select("row", (F.col("before") + in_stretch - 1).alias("at"))
    shard = F.expr(f"at * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("at") - first).alias("slot"))
