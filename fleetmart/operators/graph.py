"""Iterative graph algorithms over edge DataFrames.

Each iteration is a join and an aggregation over the edge list; the loop on
the Spark driver program only decides whether to go on, from one number per
iteration.
Loops end when nothing changes any more (for ranks: by less than the tolerance),
never after a fixed number of rounds.  Lineage is cut in every iteration with ``checkpoint()`` into the shared
checkpoint folder, so plans stay small and lost executors recompute from the
last checkpoint rather than from the first iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.session import ensure_checkpoint_dir


def _cut(df: DataFrame, spark: SparkSession) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Nodes of an undirected graph with ``component``, the smallest node of their
    connected part.  Min-label propagation with pointer jumping: every round a
    node takes the smallest label among its neighbours' labels and its label's
    label, which roughly halves the remaining distance each round."""
    spark = edges.sparkSession
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct()
    links = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = _cut(links, spark)
    labels = _cut(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node"), spark)
    while True:
        via_neighbours = links.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("n1"))
        via_label = labels.alias("x").join(labels.alias("y"), F.col("x.label") == F.col("y.node")).select(
            F.col("x.node").alias("a"), F.col("y.label").alias("n2")
        )
        candidates = (
            labels.withColumnRenamed("node", "a")
            .join(via_neighbours, "a", "left")
            .join(via_label, "a", "left")
            .select(F.col("a").alias("node"), F.least("label", "n1", "n2").alias("new"), "label")
        )
        candidates = _cut(candidates, spark)
        changed = candidates.where(F.col("new") < F.col("label")).limit(1).count()
        labels = candidates.select("node", F.col("new").alias("label"))
        if changed == 0:
            break
    return labels.select(F.col("node"), F.col("label").alias("component"))


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-8,
    steps_per_check: int = 5,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    Solves rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + dangling/N)
    by power iteration until the L1 change of one step drops below
    ``tolerance`` (the remaining error is then below ``tolerance * d / (1 - d)``).
    Each step is checkpointed, so its plan reads the previous ranks as a
    stored table; the dangling mass enters a step as a scalar subquery.
    Returns ``node`` and ``rank`` (ranks sum to 1).
    """
    spark = edges.sparkSession
    w = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = w.groupBy("u").agg(F.sum("w").alias("out"))
    share = _cut(w.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p")), spark)
    nodes = w.select(F.col("u").alias("node")).union(w.select(F.col("v").alias("node"))).distinct()
    has_out = out_w.select(F.col("u").alias("node"), F.lit(True).alias("_has_out"))
    nodes = _cut(nodes.join(has_out, "node", "left"), spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        dangling = ranks.where(F.col("_has_out").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        inflow = share.join(ranks.select(F.col("node").alias("u"), "rank"), "u").groupBy("v").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        return ranks.join(inflow.withColumnRenamed("v", "node"), "node", "left").select(
            "node",
            "_has_out",
            F.col("rank").alias("_old"),
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(float(n)))).alias("rank"),
        )

    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for i in count(1):
        ranks = _cut(step(ranks.select("node", "_has_out", "rank")), spark)
        if i % steps_per_check == 0:
            delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0] or 0.0
            if delta < tolerance:
                break
    return ranks.select("node", "rank")


def shortest_hops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest edges from every node to every node it can reach (directed).

    Breadth-first search from all origins at once: the frontier holds the pairs
    first reached in the last round; each round extends it by one edge and
    keeps only pairs not reached before.  Returns ``origin``, ``destination``,
    ``hops`` for distinct nodes.
    """
    spark = edges.sparkSession
    step = _cut(edges.select(F.col(src).alias("o"), F.col(dst).alias("d")).where(F.col("o") != F.col("d")).distinct(), spark)
    reached = _cut(step.withColumn("hops", F.lit(1)), spark)
    frontier = reached
    while True:
        hop = frontier.select("o", F.col("d").alias("m"), "hops").join(step.withColumnRenamed("o", "m"), "m")
        nxt = hop.select("o", "d", (F.col("hops") + 1).alias("hops")).where(F.col("o") != F.col("d")).dropDuplicates(["o", "d"])
        fresh = _cut(nxt.join(reached.select("o", "d"), ["o", "d"], "left_anti"), spark)
        if fresh.limit(1).count() == 0:
            break
        reached = _cut(reached.unionByName(fresh), spark)
        frontier = fresh
    return reached.select(F.col("o").alias("origin"), F.col("d").alias("destination"), F.col("hops").cast("int"))
