"""Iterative graph algorithms on DataFrames of edges.

Each round is a join of the current state with the edges and an
aggregation by node. A round's state is written as a table in a fresh
folder under the shared checkpoint folder and read back for the next round:
plans stay flat, a lost executor costs one round, and the per-round figures
(the change, the mass of nodes without out-edges) are gathered by an
``Observation`` during that write, so a round is one Spark job. Rounds end
only when the result has converged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.session import shared_dir
from tarmac.sources.catalog import remove_own_folder


class _Rounds:
    """Round-by-round state tables of one run of an iterative job."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/tarmac-{label}-{uuid.uuid4().hex[:12]}"
        self.n = 0

    def path(self, n: int) -> str:
        return f"{self.root}/round-{n}"

    def drop(self, n: int) -> None:
        """Remove round ``n``'s table once no later round reads it."""
        remove_own_folder(self.spark, self.path(n))

    def keep(self, df: DataFrame, **metrics) -> tuple[DataFrame, dict]:
        """Write ``df`` as the next round's table, gathering ``metrics``
        (name -> aggregate column) in the same job; return the table read
        back and the metric values."""
        self.n += 1
        path = self.path(self.n)
        if metrics:
            obs = Observation(f"round{self.n}-{uuid.uuid4().hex[:6]}")
            df.observe(obs, *[c.alias(k) for k, c in metrics.items()]).write.parquet(path)
            values = obs.get
        else:
            df.write.parquet(path)
            values = {}
        return self.spark.read.schema(df.schema).parquet(path), values


#: PageRank iterations per written round.
ITERATIONS_PER_ROUND = 10


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of a weighted directed graph ``edges(src, dst, weight)``.

    rank(v) = (1-d)/N + d * (sum over u of rank(u) w(u,v)/out(u)
    + sum over nodes without out-edges of rank/N). Returns ``(node, rank)``;
    ranks sum to 1.

    What nodes without out-edges hand on is the same for every node, as is the
    first term. So the ranks are in proportion to the solution of
    y(v) = 1/N + d * sum over u of y(u) w(u,v)/out(u), which needs no total
    in between. Each iteration shrinks the error by ``damping``, and rounds go
    on until the L1 change of an iteration, as a share of the sum, is below
    ``tol``."""
    if not 0 <= damping < 1 or tol <= 0:
        raise ValueError("damping must lie in [0, 1) and tol above 0")
    rounds = _Rounds(edges.sparkSession, "pagerank")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes, counts = rounds.keep(nodes, n=F.count(F.lit(1)))
    n = counts["n"]
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    share, _ = rounds.keep(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    ranks, previous = nodes.withColumn("rank", F.lit(1.0 / n)), None
    while True:
        for _ in range(ITERATIONS_PER_ROUND):
            flow = share.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
                F.col("dst").alias("node")
            ).agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
            old = F.col("rank").alias("old")
            ranks = ranks.select("node", old).join(flow, "node", "left").select(
                "node", "old", (F.lit(1.0 / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
            )
        ranks, stats = rounds.keep(ranks, delta=F.sum(F.abs(F.col("rank") - F.col("old"))), total=F.sum("rank"))
        if previous is not None:
            rounds.drop(previous)
        previous = rounds.n
        if stats["delta"] < tol * stats["total"]:
            return ranks.select("node", (F.col("rank") / F.lit(stats["total"])).alias("rank"))


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """``edges(u, v)`` with ``least``, the least of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").select("u", "v", F.least("u", "least").alias("least"))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: every node gets the least
    node id of its component as ``label``. ``edges(u, v)``, ``nodes(node)``;
    edges with a null end count as none.

    Alternates two steps that keep components and pull edges to their least
    node: each node hands its greater neighbours, then its lesser ones and
    itself, to the least of them. Rounds go on until the edges stay the same;
    their number grows with the logarithm of the graph's size, not with its
    diameter."""
    rounds = _Rounds(edges.sparkSession, "components")
    state = {"n": F.count(F.lit(1)), "sum": F.bit_xor(F.xxhash64("u", "v"))}
    links = edges.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links, last = rounds.keep(links.distinct(), **state)
    while last["n"]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        down = _least_neighbour(up)
        moved = down.select(F.col("v").alias("u"), F.col("least").alias("v")).union(down.select("u", "least"))
        previous = rounds.n
        links, now = rounds.keep(moved.where("u != v").distinct(), **state)
        rounds.drop(previous)
        if now == last:
            break
        last = now
    return nodes.select("node").distinct().join(links.select(F.col("u").alias("node"), F.col("v").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )
