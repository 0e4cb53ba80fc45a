"""Connected components and greedy one-to-one matching against sequential brute force, on
generated graphs and on the jobs' own pairs."""

import random

from pyspark.sql import functions as F

from oracle import duck
from skymatch.operators import groups
from skymatch.plans import catalogs, catalogs_sql


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_on_chains_and_stars(spark):
    rng = random.Random(7)
    nodes = list(range(1, 400))
    edges = [(i, i + 1) for i in range(1, 120)]  # a long chain
    edges += [(200, j) for j in range(201, 230)]  # a star
    edges += [(rng.randrange(240, 400), rng.randrange(240, 400)) for _ in range(120)]
    edges = [(a, b) for a, b in edges if a != b]
    ndf = spark.createDataFrame([(n,) for n in nodes], "id long")
    edf = spark.createDataFrame(edges, "u long, v long")
    got = {r.id: r.group_id for r in groups.connected_components(ndf, edf, "id").collect()}
    assert got == _union_find(nodes, edges)


def _walk(pairs):
    used_l, used_r, out = set(), set(), []
    for sep, left, right in sorted(pairs):
        if left not in used_l and right not in used_r:
            used_l.add(left)
            used_r.add(right)
            out.append((left, right))
    return sorted(out)


def test_greedy_matching_equals_sequential_walk(spark):
    rng = random.Random(3)
    pairs = {(rng.randrange(30), rng.randrange(30)) for _ in range(200)}
    rows = [(float(rng.randrange(5)), a, b) for a, b in pairs]  # ties on separation are common
    df = spark.createDataFrame(rows, "separation double, oid long, source_id long")
    got = sorted(
        (r.oid, r.source_id) for r in groups.greedy_matching(df, "oid", "source_id", ["separation", "oid", "source_id"]).collect()
    )
    assert got == _walk(rows)


def test_one_to_one_assignment_on_tables(spark, sf001):
    sql = """WITH {c1}, {c2},
    pairs AS (
      SELECT DISTINCT o.oid, c.source_id,
        degrees(2 * asin(sqrt(least(1.0, pow(sin(radians(c.dec - o.dec) / 2), 2)
          + cos(radians(o.dec)) * cos(radians(c.dec)) * pow(sin(radians(c.ra - o.ra) / 2), 2))))) * 3600 AS separation
      FROM objprobes o JOIN catalog c ON c.dec BETWEEN o.dec - 0.001 AND o.dec + 0.001)
    SELECT * FROM pairs WHERE separation <= 2""".format(
        c1=catalogs_sql.ZONE_CATALOG_CTE, c2=catalogs_sql.CURRENT_OBJECTS_CTE
    )
    cand = duck(sf001, sql)
    expected = _walk([(r.separation, r.oid, r.source_id) for r in cand.itertuples()])
    got = sorted((r.oid, r.source_id) for r in catalogs.one_to_one_assignment(spark, sf001).collect())
    assert got == expected


def test_friends_of_friends_on_tables(spark, sf001):
    sql = """WITH {c},
    pairs AS (
      SELECT a.source_id AS u, b.source_id AS v FROM catalog a JOIN catalog b
        ON b.dec BETWEEN a.dec - 0.001 AND a.dec + 0.001 AND a.source_id < b.source_id
      WHERE degrees(2 * asin(sqrt(least(1.0, pow(sin(radians(b.dec - a.dec) / 2), 2)
          + cos(radians(a.dec)) * cos(radians(b.dec)) * pow(sin(radians(b.ra - a.ra) / 2), 2))))) * 3600 <= 3)
    SELECT * FROM pairs""".format(c=catalogs_sql.ZONE_CATALOG_CTE)
    edges = [tuple(x) for x in duck(sf001, sql)[["u", "v"]].itertuples(index=False)]
    nodes = [r[0] for r in duck(sf001, f"WITH {catalogs_sql.ZONE_CATALOG_CTE} SELECT DISTINCT source_id FROM catalog").itertuples(index=False)]
    roots = _union_find(nodes, edges)
    sizes = {}
    for n, g in roots.items():
        sizes[g] = sizes.get(g, 0) + 1
    got = {r.source_id: (r.group_id, r.group_size) for r in catalogs.friends_of_friends_groups(spark, sf001).collect()}
    assert got == {n: (g, sizes[g]) for n, g in roots.items()}
    assert any(s > 1 for s in sizes.values())


def test_the_neighbours_of_one_node_go_to_several_tasks(spark):
    # One node with very many neighbours; partitions count as skewed from a few kilobytes on.
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        edges = spark.range(1, 20_000).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
        edges = edges.unionByName(spark.range(100_000, 100_500).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v")))
        star = groups._large_star(edges)
        star.collect()
        assert "skew=true" in star._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert groups.connected_components(spark.range(20_000), edges).where("group_id <> 0").count() == 0
