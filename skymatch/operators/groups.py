"""Graph operators over match pairs: connected components and greedy one-to-one matching.

Both are iterative DataFrame jobs whose per-round work is joins and partially aggregated
group-bys over the edge set, never a collect of a group. Every round's result is written
under the session's checkpoint folder and read back, so the plan stays short and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymatch import workspace

MAX_ROUNDS = 200


def _cut(df: DataFrame) -> DataFrame:
    """Write one round to the checkpoint folder and read it back.

    The written table cuts the lineage like ``checkpoint()`` does, but each round is
    computed once (an eager checkpoint computes it once to count and again to save).
    """
    spark = df.sparkSession
    path = f"{workspace.checkpoint_root(spark).rstrip('/')}/skymatch-rounds/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _smallest_neighbours(edges: DataFrame, name: str) -> DataFrame:
    """The smallest ``v`` of every ``u``, written first.

    A join splits the edges of a node with very many neighbours across tasks, but only if the other
    side is a table of its own and no aggregate on the same key.
    """
    return _cut(edges.groupBy("u").agg(F.min("v").alias(name)))


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest member of its neighbourhood."""
    n = _undirected(edges)
    mins = _smallest_neighbours(n, "mv").select("u", F.least(F.col("u"), F.col("mv")).alias("m"))
    out = n.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    n = _undirected(edges).where(F.col("v") < F.col("u"))
    mins = _smallest_neighbours(n, "m")
    joined = n.join(mins, "u")
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        mins.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _normalise(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()


def _differs(a: DataFrame, b: DataFrame) -> bool:
    """Whether two edge sets differ, found with one outer join and stopping at the first."""
    diff = a.withColumn("_a", F.lit(1)).join(b.withColumn("_b", F.lit(1)), ["u", "v"], "full_outer")
    return diff.where(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() > 0


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) turn each component into a star around its minimum in
    O(log^2 n) rounds, however long its chains. ``edges`` has columns ``u`` and ``v``.
    Returns ``(node, group_id)`` for every node, isolated nodes included.
    """
    current = _cut(_normalise(edges))
    for _ in range(MAX_ROUNDS):
        nxt = _cut(_normalise(_small_star(_large_star(current))))
        changed = _differs(nxt, current)
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge is (member, root) with root the component minimum.
    roots = current.groupBy("u").agg(F.min("v").alias("group_id"))
    return (
        nodes.select(F.col(node).alias("u"))
        .distinct()
        .join(roots, "u", "left")
        .select(F.col("u").alias(node), F.coalesce("group_id", "u").alias("group_id"))
    )


def greedy_matching(
    candidates: DataFrame, left: str, right: str, order: list[str]
) -> DataFrame:
    """One-to-one matching that walks candidates in ``order`` and takes a pair when neither
    side is taken yet.

    Computed in rounds of locally dominant pairs: a pair that comes first for both its
    ``left`` and its ``right`` among the remaining candidates is exactly a pair the
    sequential walk takes, so every round accepts all of them at once and drops the
    candidates they block. The first remaining pair is always dominant, so each round makes
    progress; rounds are few because blocking chains are short.
    """
    rank = F.struct(*[F.col(c) for c in order])
    remaining = _cut(candidates)
    accepted = []
    for _ in range(MAX_ROUNDS * 50):
        if remaining.limit(1).count() == 0:
            break
        best_left = remaining.groupBy(left).agg(F.min(rank).alias("_r"))
        best_right = remaining.groupBy(right).agg(F.min(rank).alias("_r"))
        tagged = remaining.withColumn("_r", rank)
        dominant = tagged.join(best_left, [left, "_r"], "left_semi").join(best_right, [right, "_r"], "left_semi").drop("_r")
        dominant = _cut(dominant)
        accepted.append(dominant)
        remaining = _cut(
            remaining.join(dominant.select(left), left, "left_anti").join(dominant.select(right), right, "left_anti")
        )
    else:
        raise RuntimeError("greedy matching did not finish")
    # Each round's pairs lie in a folder of their own, written once.
    return reduce(DataFrame.unionByName, accepted) if accepted else candidates.limit(0)
