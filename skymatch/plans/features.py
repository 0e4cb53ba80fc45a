"""What classifiers of moving-survey objects need: photometry per filter, infrared counterparts
and periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.operators import match, periods
from skymatch.plans import detections, inputs

FILTERS = (1, 2, 3)
COUNTERPART_RADIUS = 2.0


def infrared_counterparts(spark: SparkSession, data_dir: str, magnitudes: Sequence[str]) -> DataFrame:
    """The nearest zoned source within 2 arcsec of each current object, with its ``magnitudes``."""
    pairs = match.candidate_pairs(
        inputs.object_probes(spark, data_dir),
        inputs.zone_catalog(spark, data_dir, magnitudes),
        COUNTERPART_RADIUS,
        probe_bound=inputs.object_versions(spark, data_dir),
    )
    nearest = pairs.groupBy("oid").agg(F.min(F.struct("distance", "source_id", *magnitudes)).alias("b"))
    return nearest.select(
        "oid",
        F.col("b.source_id").alias("ir_id"),
        F.col("b.distance").alias("ir_distance"),
        *[F.col(f"b.{m}").alias(m) for m in magnitudes],
    )


def object_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current object: count, mean and spread of its good detections in each filter,
    and the magnitude and colours of its infrared counterpart.

    Detections shrink to one row per object before they meet the object table.
    """
    clean = detections.clean_detections(spark, data_dir)
    good = clean.where((F.col("catflags") == 0) & F.col("mag").isNotNull())

    def of_filter(f: int) -> list[Column]:
        mag = F.when(F.col("fid") == f, F.col("mag"))
        return [F.count(mag).alias(f"n_{f}"), F.avg(mag).alias(f"mean_{f}"), F.stddev_samp(mag).alias(f"std_{f}")]

    photometry = good.groupBy("oid").agg(*[c for f in FILTERS for c in of_filter(f)])
    counterparts = infrared_counterparts(spark, data_dir, ("w1mpro", "w2mpro", "w3mpro"))
    per_filter = [
        c for f in FILTERS for c in (F.coalesce(f"n_{f}", F.lit(0)).alias(f"n_{f}"), F.col(f"mean_{f}"), F.col(f"std_{f}"))
    ]
    return (
        inputs.current_objects(spark, data_dir)
        .select("oid")
        .join(photometry, "oid", "left")
        .join(counterparts, "oid", "left")
        .select(
            "oid",
            *per_filter,
            "ir_id",
            "ir_distance",
            "w1mpro",
            (F.col("w1mpro") - F.col("w2mpro")).alias("w1_w2"),
            (F.col("w2mpro") - F.col("w3mpro")).alias("w2_w3"),
        )
    )


def object_period_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely period between 2 and 200 days of each object in each filter, with its power."""
    good = (F.col("catflags") == 0) & F.col("mag").isNotNull() & (F.col("magerr") > 0)
    return periods.strongest_period(
        detections.clean_detections(spark, data_dir).where(good).select("oid", "fid", "hmjd", "mag", "magerr"),
        ("oid", "fid"),
        range(25, 2501),
        0.0002,
        # Repeated deliveries only add to a curve's size.
        size_bound=detections.raw_detections(spark, data_dir).where(good),
    )
