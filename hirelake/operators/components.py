"""Connected components of a bipartite node-link graph.

Nodes (such as candidate ids) are linked through shared link values (such
as normalized emails). Every node ends labelled with the least node id of
its component. The job alternates two aggregations until nothing changes:

* each link takes the least label among its nodes;
* each node takes the least label among its links, then jumps to its
  label's own label (pointer jumping), which shortens long chains to a
  logarithmic number of rounds.

Both steps are grouped minimums, which Spark combines partially on the map
side, so a link shared by a large share of all nodes costs one partial row
per map task. Labels are checkpointed to the session's checkpoint folder
every round to cut the growing lineage. There is no round limit: the loop
stops when no label changes, which is the exact answer.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import drop_staged, staged


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with the least node id of its component.

    `nodes` has one column ``node``; `links` has ``node`` and ``link`` (one
    row per distinct pair). Returns (node, component).
    """
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint()
    edges = links.select("node", "link").checkpoint()
    while True:
        # Written first, so that the next join deals both sides anew and can split a link that very many nodes share.
        link_min = staged(edges.join(labels, "node").groupBy("link").agg(
            F.min("component").alias("link_component")), "link-minimums")
        node_min = (edges.join(link_min, "link")
                    .groupBy("node").agg(F.min("link_component").alias("proposed")))
        stepped = (labels.join(node_min, "node", "left")
                   .select("node", F.least(F.col("component"),
                                           F.coalesce(F.col("proposed"), F.col("component"))).alias("component")))
        jumped = (stepped.alias("a")
                  .join(stepped.alias("b"), F.col("a.component") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.component"),
                                  F.coalesce(F.col("b.component"), F.col("a.component"))).alias("component"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        # Persisting first lets the checkpoint write reuse the computed round;
        # once written, the round is read from the checkpoint folder.
        cached = jumped
        jumped = cached.checkpoint()
        cached.unpersist()
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.component") != F.col("o.component")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
        drop_staged(link_min)
