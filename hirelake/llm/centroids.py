"""Centroid clustering with heap-ordered bounds.

Lloyd's rounds measure every vector against every centroid, although few
vectors change their cluster. Here each cluster keeps a heap of its vectors,
ordered by their gap: how much farther the second nearest centroid is than the
nearest. When centroids move, a gap shrinks by at most the own centroid's move
plus the largest move of another. Those moves add up in one number per cluster,
the drift. A gap is stored with the drift of its time added, so the heap's
order never changes, and a vector has to be looked at again only when the drift
has caught up with it. It is then popped and measured against all centroids.

All arithmetic that decides results is on whole numbers, so they don't depend
on how the vectors are spread over tasks. Vectors stay in the part they were
read in, with that part's heaps; a round reads and writes every part once, in
parallel and without a shuffle, and only sums per centroid leave the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import drop_staged, staged

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components, once scaled, are below this, so that squared distances fit a long.
LARGEST = 1 << 27
PART_ROWS = 2048
#: Heaps lie one after the other in `keys` and `members`; `sizes` has their lengths. `places` and `amounts` are the
#: changes of the centroids' sums, at (cluster, component), where the last component is the number of vectors.
PART = ("ids array<long>, points array<int>, keys array<double>, members array<int>, sizes array<int>, "
        "places array<int>, amounts array<long>")


def whole_numbers(table: DataFrame, width: int) -> DataFrame:
    """(vec_id, point) of the vectors that can be clustered, in scaled whole numbers."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE))
    return table.where("vec_id IS NOT NULL").where((F.size("embedding") == width) & sound).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("point"))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points (rows) to all centroids (columns)."""
    # Doubles hold these sums exactly while components are small, and are much faster.
    small = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 21
    a, b = (x.astype(float if small else np.int64) for x in (points, centroids))
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (the first of equals), and a lower bound of its gap to the second nearest."""
    squared = squared_distances(points, centroids)
    rows = np.arange(len(points))
    cluster = squared.argmin(axis=1)
    own = np.sqrt(squared[rows, cluster].astype(float))
    others = squared.astype(float)
    others[rows, cluster] = np.inf
    second = np.sqrt(others.min(axis=1))
    # A little less than the gap, since square roots are rounded.
    return cluster, np.where(np.isinf(second), np.inf, second - own - 1e-9 * (second + own))


def changed_sums(points: np.ndarray, left: np.ndarray, joined: np.ndarray, clusters: int) -> dict[str, np.ndarray]:
    """How the clusters' sums and sizes change when points leave (-1: they are new) and join clusters."""
    counted = np.column_stack((points, np.ones(len(points), np.int64)))
    change = np.zeros((clusters, counted.shape[1]), np.int64)
    np.add.at(change, joined, counted)
    np.subtract.at(change, left[left >= 0], counted[left >= 0])
    places = np.flatnonzero(change)
    return {"places": places.astype(np.int32), "amounts": change.ravel()[places]}


def packed_heaps(heaps: list[list[tuple[float, int]]]) -> dict[str, np.ndarray]:
    flat = [entry for heap in heaps for entry in heap]
    return {"keys": np.array([key for key, _ in flat]), "members": np.array([row for _, row in flat], np.int32),
            "sizes": np.array([len(heap) for heap in heaps], np.int32)}


def first_parts(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Put vectors into parts, each with its heaps after measuring all its vectors."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PART_ROWS):
                rows = batch.iloc[at:at + PART_ROWS]
                points = np.stack(rows["point"].to_numpy()).astype(np.int64)
                cluster, gap = nearest(points, centroids)
                heaps: list[list[tuple[float, int]]] = [[] for _ in centroids]
                for row, (own, key) in enumerate(zip(cluster.tolist(), gap.tolist())):
                    heaps[own].append((key, row))
                for heap in heaps:
                    heapq.heapify(heap)
                yield pd.DataFrame([{
                    "ids": rows["vec_id"].to_numpy(), "points": points.ravel().astype(np.int32), **packed_heaps(heaps),
                    **changed_sums(points, np.full(len(points), -1), cluster, len(centroids))}])

    return parts


def heaps_of(part: object) -> list[list[tuple[float, int]]]:
    """The heaps of a part, one per cluster."""
    entries = list(zip(part.keys.tolist(), part.members.tolist()))
    ends = np.cumsum(part.sizes).tolist()
    return [entries[end - size:end] for end, size in zip(ends, part.sizes.tolist())]


def next_parts(centroids: np.ndarray, drift: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Measure the vectors whose gap the drift has caught up with, and seat them anew."""
    # Drifts are sums of rounded numbers, so gaps that are nearly used up count as used up.
    limits = (drift + 1e-9 * (1 + drift)).tolist()

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples(index=False):
                heaps, popped, left = heaps_of(part), [], []
                for cluster, (heap, limit) in enumerate(zip(heaps, limits)):
                    while heap and heap[0][0] <= limit:
                        popped.append(heapq.heappop(heap)[1])
                        left.append(cluster)
                points = part.points.reshape(len(part.ids), -1)[popped].astype(np.int64)
                joined, gap = nearest(points, centroids)
                for row, own, key in zip(popped, joined.tolist(), (gap + drift[joined]).tolist()):
                    heapq.heappush(heaps[own], (key, row))
                yield pd.DataFrame([{"ids": part.ids, "points": part.points, **packed_heaps(heaps),
                                     **changed_sums(points, np.array(left, int), joined, len(centroids))}])

    return parts


def members(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each vector's cluster and squared distance to its centroid."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples(index=False):
                cluster = np.zeros(len(part.ids), np.int64)
                cluster[part.members] = np.repeat(np.arange(len(part.sizes)), part.sizes)
                away = part.points.reshape(len(part.ids), -1).astype(np.int64) - centroids[cluster]
                yield pd.DataFrame({"vec_id": part.ids, "cluster": cluster, "distance": (away * away).sum(axis=1)})

    return rows


def cluster_vectors(table: DataFrame, clusters: int = 40, width: int = 64, rounds: int = 5,
                    seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors (vec_id, embedding) of `width` components around `clusters` centroids.

    Components count as whole numbers, floor(256 * x). The first centroids are
    the vectors whose ids come first by SHA-256 of "<seed>:<vec_id>". Each
    round assigns every vector to the nearest centroid (the lower number of
    equals) and moves each centroid to the mean of its vectors, rounded down;
    one without vectors stays. After the last round vectors are assigned again.

    Returns (vec_id, cluster, distance), with squared distances, and
    (cluster, size, inertia, centroid). Vectors that are NULL, of another
    width, or with a NULL or non-finite component are left out; so are rows
    without an id and vectors with a component of 524,288 or more, whose
    squared distances could exceed a long. Repeated rows each count. With fewer
    vectors than `clusters` each is a first centroid, and an empty table gives
    two empty results.
    """
    rows = whole_numbers(table, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    firsts = rows.orderBy(order, "point").limit(clusters).collect()
    centroids = np.array([row["point"] for row in firsts], np.int64).reshape(-1, width)
    sums = np.zeros((len(centroids), width + 1), np.int64)
    drift = np.zeros(len(centroids))
    parts = staged(rows.mapInPandas(first_parts(centroids), PART), "cluster-parts")
    for _ in range(rounds):
        change = parts.select(F.explode(F.arrays_zip("places", "amounts")).alias("at")).groupBy("at.places").agg(
            F.sum("at.amounts").alias("amount")).collect()
        for place, amount in change:
            sums.ravel()[place] += amount
        filled = sums[:, -1] > 0
        moved = centroids.copy()
        moved[filled] = sums[filled, :-1] // sums[filled, -1:]
        moves = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1))
        drift = drift + moves + [np.delete(moves, own).max(initial=0) for own in range(len(moves))]
        centroids, before = moved, parts
        parts = staged(parts.mapInPandas(next_parts(centroids, drift), PART), "cluster-parts")
        drop_staged(before)
    found = staged(parts.mapInPandas(members(centroids), "vec_id long, cluster int, distance long"), "cluster-members")
    drop_staged(parts)
    means = table.sparkSession.createDataFrame(
        [(number, centroid) for number, centroid in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    summary = found.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    return found, means.join(summary, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("inertia", F.lit(0)).alias("inertia"), "centroid")
