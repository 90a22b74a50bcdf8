"""Connected components for the corpus operators.

Every round is written to the shared folder, so its lineage is cut and a later
round that is repeated reads rows instead of recomputing them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import staged


def link_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Label nodes 0..size-1 with the least node they reach over the links.

    Each pass lowers both ends' labels to their minimum and follows labels to
    their own labels, so long chains close in a logarithmic number of passes.
    """
    label = np.arange(size)
    while left.size:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(before, label):
            break
    return label


def components(links: DataFrame) -> DataFrame:
    """Connected components of `links` (columns a, b: long ids).

    Returns (node, component) for every node on a link; component is the least
    node id reachable. Each round connects all larger neighbours of a node to
    the least one, then all smaller ones to the least of those; both steps keep
    connectivity, never add links, and end in one star per component. The steps
    are grouped minimums joined back, so no neighbourhood is collected.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Grouped minimums are written first, so that the joins deal both sides anew and can split a hub's links.
        least = staged(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = staged(large, "large-star")
        lowest = staged(large.groupBy("u").agg(F.min("v").alias("m")), "lowest-neighbours")
        small = (large.join(lowest, "u")
                 .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                         F.col("m").alias("v"))
                 .distinct())
        small = staged(small, "small-star")
        done = small.groupBy("u").count().where("count > 1").isEmpty() and small.join(
            small.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty()
        edges = small
        if done:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select("v", F.col("v").alias("component")).distinct())
