"""Graph algorithms over edge DataFrames, as iterated joins and aggregates.

Each round is a Spark job over the edge and vertex tables; lineage is cut every round with a
reliable checkpoint in the folder named by ``spark.checkpoint.dir``, so a long iteration
neither grows its plan nor loses work when an executor goes away. Edges are deduplicated
before iterating, so a hub vertex (the house bot plays a fifth of all games) contributes one
edge per neighbour, and adaptive execution splits any join partition it still skews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstat.config import shared_root


def _cut(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``component`` of every vertex: the smallest vertex id reachable from it.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected). Each round
    takes the least label over neighbours, then jumps every label to its own label's label
    (pointer jumping), so long chains collapse in a logarithmic number of rounds.
    """
    und = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    und = _cut(und)
    labels = _cut(vertices.select("id").distinct().withColumn("label", F.col("id")))
    while True:
        via_edges = und.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy("a").agg(
            F.min("label").alias("near")
        )
        step = labels.join(via_edges, labels["id"] == via_edges["a"], "left").select(
            "id", F.least("label", F.coalesce("near", "label")).alias("label")
        )
        hop = step.alias("s").join(
            step.select(F.col("id").alias("l"), F.col("label").alias("l2")),
            F.col("s.label") == F.col("l"),
            "left",
        ).select("id", F.least("label", F.coalesce("l2", "label")).alias("label"))
        hop = _cut(hop)
        changed = hop.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = hop
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """PageRank ``score`` of every vertex over weighted directed edges (``src``, ``dst``,
    ``weight``). Vertices without out-edges spread their score evenly over all vertices;
    scores sum to 1. Iterates until no score moves by more than ``tolerance``."""
    ids = _cut(vertices.select("id").distinct())
    n = ids.count()
    if n == 0:
        return ids.withColumn("score", F.lit(0.0))
    edges = _cut(edges)
    out_weight = _cut(edges.groupBy("src").agg(F.sum("weight").alias("out_w")))  # read again in every round
    links = _cut(
        edges.join(out_weight, "src").select(
            "src", "dst", (F.col("weight") / F.col("out_w")).alias("share")
        )
    )
    has_out = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    scores = _cut(ids.withColumn("score", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    while True:
        dangling = (
            scores.join(has_out, "id", "left").where(F.col("has_out").isNull())
            .select(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        )
        incoming = links.join(scores.withColumnRenamed("id", "src"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        updated = ids.join(incoming, "id", "left").select(
            "id",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(n))).alias(
                "score"
            ),
        )
        updated = _cut(updated)
        delta = updated.join(scores.withColumnRenamed("score", "old"), "id").select(
            F.max(F.abs(F.col("score") - F.col("old")))
        ).collect()[0][0]
        scores = updated
        if delta is not None and delta <= tolerance:
            return scores
