"""Distinct sources per catalog, and shared by catalogs, from small stored summaries.

A Theta sketch keeps a bounded sample of hashed ids. Sketches of parts add up to that of the whole,
and two catalogs are united or intersected without their rows. So when a catalog grows, only a sketch
of its new rows is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Logarithm of the ids that a sketch keeps: 16,384, for a standard error of 0.8 per cent.
SKETCH_SIZE = 14


def add_summary(rows: DataFrame, catalog: str, id_col: str, part: Column, path: str) -> None:
    """Store a sketch of the ids of ``rows`` for each ``part``, beside those stored before.

    Null ids are left out. Adding the same rows again changes no estimate.
    """
    ids = rows.select(part.cast("string").alias("part"), F.col(id_col).cast("string").alias("id")).where(F.col("id").isNotNull())
    sketches = ids.groupBy("part").agg(F.theta_sketch_agg("id", SKETCH_SIZE).alias("sketch"))
    sketches.select(F.lit(catalog).alias("catalog"), "part", "sketch").write.mode("append").parquet(path)


def estimates(spark: SparkSession, path: str) -> DataFrame:
    """``catalog_a, catalog_b, either_est, both_est`` for every pair of summarised catalogs.

    A catalog is also paired with itself, for the number of its own distinct ids. The error is
    within 5 per cent of the ids in either catalog, as six standard errors.
    """
    whole = spark.read.parquet(path).groupBy("catalog").agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch"))
    a, b = (whole.select(F.col("catalog").alias(f"catalog_{x}"), F.col("sketch").alias(x)) for x in "ab")
    # One row a catalog.
    pairs = a.join(F.broadcast(b), F.col("catalog_a") <= F.col("catalog_b"))
    return pairs.select(
        "catalog_a", "catalog_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_SIZE)).alias("either_est"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("both_est"),
    )
