"""The trip network: terminals as nodes, trips as weighted directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def trip_edges(trips: DataFrame) -> DataFrame:
    """Edge weights w(a, b): trips from terminal a to terminal b, round trips included."""
    return trips.groupBy(F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    max_iter: int = 500,
    tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """PageRank over weighted edges (src, dst, w): terminal, rank.

    Rank mass of nodes without outgoing edges is spread evenly over all nodes, and
    ranks sum to 1.  With that even spread the PageRank vector is the solution of
    x = (1 - d)/N + d * P^T x (dangling rows of P left empty) scaled to sum 1, so
    each iteration is one join of the rank vector with the out-normalised edges and
    one aggregation by destination, with no global sum inside the loop.  Every
    ``check_every`` iterations the vector is written to the shared checkpoint folder
    (cutting the plan) and the L1 change against the previous check decides whether
    to stop.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Edges are hashed by source once; each iteration's rank vector leaves its
    # aggregation hashed by node the same way, so the join needs no exchange.
    links = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "src")
        .checkpoint()
    )
    zero = nodes.select("node", F.lit(0.0).alias("inflow"))
    rank = nodes.select("node", F.lit(1.0 / n).alias("x")).repartition(parts, "node").checkpoint()
    checked = rank
    for i in range(1, max_iter + 1):
        contrib = rank.join(links, rank.node == links.src).select(
            F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("inflow")
        )
        rank = (
            contrib.unionByName(zero)
            .groupBy("node")
            .agg(F.sum("inflow").alias("inflow"))
            .select("node", (F.lit((1 - damping) / n) + damping * F.col("inflow")).alias("x"))
        )
        if i % check_every == 0 or i == max_iter:
            rank = rank.checkpoint()
            totals = rank.join(checked.withColumnRenamed("x", "old"), "node").agg(
                F.sum(F.abs(F.col("x") - F.col("old"))).alias("delta"), F.sum("x").alias("total")
            ).first()
            checked = rank
            if totals["delta"] < tol * totals["total"]:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations; allow more, or a larger tol")
    total = rank.agg(F.sum("x")).first()[0]
    return rank.select(F.col("node").alias("terminal"), (F.col("x") / F.lit(total)).alias("rank"))
