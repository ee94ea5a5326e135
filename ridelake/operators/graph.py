"""Iterative graph algorithms as DataFrame plans: weighted PageRank and connected components.

Vertices and edges are DataFrames.  Each iteration reads the previous vertex
state exactly once: a left join with the edge list emits, per vertex, its own
record plus one offer per outgoing edge, and one aggregation by vertex (combined
map-side, so a vertex with a huge in-degree costs one row per task before the
shuffle) yields the new state.  The plan therefore grows by one join per
iteration, and ``checkpoint()`` into the cluster's checkpoint folder cuts it
every few iterations, so a lost executor recomputes at most those.  Only a few
numbers per iteration return to the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, weight)``; returns ``(node, rank)``.

    From each node the walk moves to successors in proportion to edge weight;
    nodes without outgoing edges spread their rank evenly over all nodes; the
    teleport is uniform.  Iterates until the total absolute change of the ranks
    falls below ``tolerance``.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = (
        e.join(out_w, "src")
        .select(F.col("src").alias("node"), "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
        .checkpoint()
    )
    nodes = (
        e.select(F.col("src").alias("node"))
        .unionByName(e.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    held = None
    for i in count(1):
        joined = ranks.join(transitions, "node", "left")
        records = joined.select(
            F.explode(
                F.array(
                    F.struct(
                        F.col("node").alias("node"),
                        F.col("rank").alias("old"),
                        F.col("has_out").alias("has_out"),
                        F.lit(0.0).alias("inflow"),
                    ),
                    F.struct(
                        F.col("dst").alias("node"),
                        F.lit(None).cast("double").alias("old"),
                        F.lit(None).cast("boolean").alias("has_out"),
                        (F.col("rank") * F.col("p")).alias("inflow"),
                    ),
                )
            ).alias("r")
        ).select("r.*")
        per_node = (
            records.where(F.col("node").isNotNull())
            .groupBy("node")
            .agg(F.max("old").alias("old"), F.max("has_out").alias("has_out"), F.sum("inflow").alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = per_node.select(
            "node", "has_out", "old", (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank")
        )
        new = new.checkpoint() if i % checkpoint_every == 0 else new.cache()
        # One pass gives both the total change and the next iteration's dangling mass.
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        if held is not None:
            held.unpersist()
        held = new
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            break
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components of ``(src, dst)`` edges; returns ``(node, component)``.

    Each node's label starts as its own id and repeatedly becomes the smallest
    label among itself and its neighbours, until no label changes; the label is
    then the smallest id reachable from the node.  Every round is checkpointed, so that
    the driver never holds the plans of several rounds inside each other.
    """
    und = (
        edges.select(F.col("src").alias("node"), "dst")
        .unionByName(edges.select(F.col("dst").alias("node"), F.col("src").alias("dst")))
        .where(F.col("node") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    labels = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .select("node", F.col("node").alias("label"))
        .checkpoint()
    )
    while True:
        joined = labels.join(und, "node", "left")
        records = joined.select(
            F.explode(
                F.array(
                    F.struct(F.col("node").alias("node"), F.col("label").alias("old"), F.col("label").alias("offer")),
                    F.struct(
                        F.col("dst").alias("node"), F.lit(None).cast(labels.schema["label"].dataType).alias("old"),
                        F.col("label").alias("offer"),
                    ),
                )
            ).alias("r")
        ).select("r.*")
        new = (
            records.where(F.col("node").isNotNull())
            .groupBy("node")
            .agg(F.max("old").alias("old"), F.min("offer").alias("label"))
            .checkpoint()
        )
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.drop("old")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
