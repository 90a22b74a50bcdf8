"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again along a random direction, near
the median. Vectors close to a split go to both sides (spill), so neighbours
are seldom torn apart, and several trees make up for each other. Vectors that
share a leaf are compared exactly in double precision, and the links found are
united into components. Within a component every pair is then compared, which
gives each vector its exact number of links without storing pairs.

The trees' upper splits are fitted on a bounded sample (SAMPLE_ROWS); every
vector is routed through them. Leaves that are still large are then halved
round by round, each at quantiles of its own vectors, so leaves stay near
LEAF_ROWS however many vectors there are. Equal vectors are merged first.
Leaves of alike vectors and components can have any size; they are dealt into
parts of bounded size that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.links import components, link_roots
from hirelake.session import staged

MIN_COSINE = 0.9
TREES = 8
SPILL = 0.06
LEAF_ROWS = 1000
SAMPLE_ROWS = 20_000
LEAST_SAMPLE_LEAF = 24
PART_ROWS = 1024
ROUTED_TOGETHER = 1000


@dataclass(frozen=True)
class Split:
    """One inner node: rows below `high` go left and rows from `low` on go right, so those between go both ways."""

    direction: np.ndarray
    low: float
    high: float
    left: Split | int
    right: Split | int


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of `vectors` in double precision at length 1."""
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def grow(sample: np.ndarray, leaf_rows: float, rng: np.random.Generator, leaves: Iterator[int]) -> Split | int:
    """Split `sample` until parts have `leaf_rows` rows, or are too small or too alike to split."""
    if len(sample) > max(leaf_rows, LEAST_SAMPLE_LEAF):
        direction = rng.standard_normal(sample.shape[1])
        along = sample @ direction
        low, high = np.quantile(along, [0.5 - SPILL, 0.5 + SPILL])
        left, right = sample[along < high], sample[along >= low]
        if max(len(left), len(right)) < 0.9 * len(sample):
            return Split(direction, low, high, grow(left, leaf_rows, rng, leaves), grow(right, leaf_rows, rng, leaves))
    return next(leaves)


def route(tree: Split | int, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that `rows` of `vectors` fall into."""
    if isinstance(tree, int):
        yield tree, rows
    elif rows.size:
        along = vectors[rows] @ tree.direction
        yield from route(tree.left, vectors, rows[along < tree.high])
        yield from route(tree.right, vectors, rows[along >= tree.low])


def in_parts(members: DataFrame, group: str) -> DataFrame:
    """Deal members (group, node, copies, vector) into parts of about PART_ROWS rows, one row per part."""
    # Written first, so that the join deals both sides anew and can split the rows of a large group.
    sizes = staged(members.groupBy(group).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")), "group-sizes")
    return (members.join(sizes, group)
            .groupBy(group, F.expr("pmod(xxhash64(node), parts)").alias("part"))
            .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows"))
            .select(group, "part", F.col("rows.node").alias("nodes"), F.col("rows.copies").alias("copies"),
                    F.flatten("rows.vector").alias("vectors")))


def halve_large_leaves(spread: DataFrame, count: int, seed: int) -> DataFrame:
    """Split leaves of more than twice LEAF_ROWS of the rows (node, copies, vector, leaf) until none is left."""
    done = []

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units, along = unit(np.stack(batch["vector"].to_numpy())), np.zeros(len(batch))
            for leaf, rows in batch.groupby("leaf").indices.items():
                along[rows] = units[rows] @ np.random.default_rng((seed, leaf & 0xFFFFFFFF)).standard_normal(units.shape[1])
            yield batch.assign(along=along)

    # Vectors in one direction can't be told apart by a split, so their leaves stay large when the rounds end.
    for _ in range(2 * int(np.log2(count / LEAF_ROWS + 1)) + 2):
        sizes = staged(spread.groupBy("leaf").agg((F.count("*") > 2 * LEAF_ROWS).alias("large")), "leaf-sizes")
        if sizes.where("large").isEmpty():
            break
        done.append(spread.join(sizes.where("NOT large"), "leaf", "left_semi").select(spread.columns))
        rows = staged(spread.join(sizes.where("large"), "leaf", "left_semi").select(spread.columns).mapInPandas(
            placed, spread.withColumn("along", F.lit(0.0)).schema), "large-leaves")
        cuts = staged(rows.groupBy("leaf").agg(
            F.percentile_approx("along", F.array(F.lit(0.5 - SPILL), F.lit(0.5 + SPILL))).alias("cut")), "leaf-cuts")
        sides = F.array_compact(F.array(F.when(F.col("along") < F.col("cut")[1], 0), F.when(F.col("along") >= F.col("cut")[0], 1)))
        spread = rows.join(cuts, "leaf").withColumn("side", F.explode(sides)).select(
            "node", "copies", "vector", F.xxhash64("leaf", "side").alias("leaf"))
    return reduce(DataFrame.unionAll, [*done, spread])


def part_pairs(parts: DataFrame, group: str) -> DataFrame:
    """Every two parts of a group once, each part also with itself."""
    other = parts.select(group, *[F.col(c).alias(f"other_{c}") for c in ("part", "nodes", "copies", "vectors")])
    return parts.join(other, group).where("part <= other_part")


def close(row: object, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of both parts of a pair, and which of them are within `min_cosine`."""
    a, b = np.asarray(row.nodes), np.asarray(row.other_nodes)
    cosines = unit(np.asarray(row.vectors).reshape(len(a), -1)) @ unit(np.asarray(row.other_vectors).reshape(len(b), -1)).T
    return a, b, cosines >= min_cosine


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not only zeros."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(table: DataFrame, min_cosine: float = MIN_COSINE, seed: int = 11) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least `min_cosine`.

    Returns one row per vector: vec_id, n_links (other vectors linked to it),
    component_id (least vec_id reachable over links) and kept (vec_id =
    component_id). Vectors that are NULL, empty, zero or have NULL or
    non-finite components link with nothing, and vectors of different length
    never link. Repeated rows link with each other. Rows without a vec_id are
    left out; other columns are ignored.
    """
    rows = table.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    sound = rows.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    classes = staged(sound.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                     .withColumn("width", F.size("vector")), "vector-classes")
    links = [forest_links(classes.where(F.col("width") == row["width"]).drop("width"), row["width"], row["n"],
                          min_cosine, seed)
             for row in classes.groupBy("width").agg(F.count("*").alias("n")).orderBy("width").collect()]
    if not links:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = links[0]
    for more in links[1:]:
        found = found.unionAll(more)
    joined = staged(components(found), "vector-components")
    counted = linked_copies(classes.join(joined, "node"), min_cosine)
    labelled = (classes.join(joined, "node", "left").join(counted, "node", "left")
                .select("vector", F.coalesce("component", "node").alias("component_id"),
                        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    sound = sound.join(labelled, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("embedding"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return sound.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def forest_links(classes: DataFrame, width: int, count: int, min_cosine: float, seed: int) -> DataFrame:
    """Links (a, b) that connect the distinct vectors which share a leaf and are close."""
    share = min(1.0, SAMPLE_ROWS / count)
    sample = classes.where(F.expr("pmod(xxhash64(node), 1000000)") < share * 1_000_000).select("node", "vector")
    fitted = sample.toPandas().sort_values("node")
    vectors = unit(np.stack(fitted["vector"].to_numpy())) if len(fitted) else np.zeros((0, width))
    leaves = iter(range(1 << 40))
    trees = [grow(vectors, LEAF_ROWS * share, np.random.default_rng((seed, t)), leaves) for t in range(TREES)]

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROUTED_TOGETHER):
                part = batch.iloc[at:at + ROUTED_TOGETHER]
                units = unit(np.stack(part["vector"].to_numpy()))
                for tree in trees:
                    leaves, found = zip(*route(tree, units, np.arange(len(part))))
                    yield part.iloc[np.concatenate(found)].assign(leaf=np.repeat(leaves, [len(f) for f in found]))

    kind = classes.schema["vector"].dataType.simpleString()
    spread = classes.select("node", "copies", "vector").mapInPandas(
        routed, f"node long, copies long, vector {kind}, leaf long")
    spread = halve_large_leaves(spread, count, seed)
    # Leaves are written before they are compared with themselves.
    parts = staged(in_parts(spread, "leaf"), "leaves")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b, near = close(row, min_cosine)
                nodes, flat = np.unique(np.concatenate((a, b)), return_inverse=True)
                i, j = np.nonzero(near)
                root = link_roots(flat[i], flat[len(a) + j], len(nodes))
                own = np.nonzero(root != np.arange(len(nodes)))[0]
                yield pd.DataFrame({"a": nodes[own], "b": nodes[root[own]]})

    return part_pairs(parts, "leaf").mapInPandas(compared, "a long, b long")


def linked_copies(members: DataFrame, min_cosine: float) -> DataFrame:
    """(node, others): how many vectors of other classes each class links to, from all pairs in its component."""
    parts = staged(in_parts(members, "component"), "component-parts")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b, near = close(row, min_cosine)
                near &= a[:, None] != b[None, :]
                yield pd.DataFrame({"node": a, "others": near @ np.asarray(row.other_copies)})
                if row.part != row.other_part:
                    yield pd.DataFrame({"node": b, "others": np.asarray(row.copies) @ near})

    return part_pairs(parts, "component").mapInPandas(counted, "node long, others long").groupBy("node").agg(
        F.sum("others").alias("others"))
