"""Comparing detections of one object that lie close in time.

An object may hold a large share of all detections, so its detections are cut into segments of time
that tasks work on alone. Each segment also gets the neighbouring detections that its own may need.
Inside a segment every window only grows from one end, so its cost follows the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Whole steps in a day. Modified Julian dates since 1948 are doubles that are multiples of it.
STEPS_PER_DAY = 1 << 37


def sudden_changes(good: DataFrame, days: int = 30, threshold: float = 5.0) -> DataFrame:
    """Detections that differ by over ``threshold`` standard errors from the weighted mean of those
    of the same object and filter in the ``days`` before.

    ``good`` has ``candid, oid, fid, hmjd, mag, magerr``, each detection once, with errors above 0.
    What lies before a detection is the start of its own segment and the end of the one before.
    The latter is moved on by ``days``: then it counts if it lies at the detection or after it.
    Detections at the same instant are not before one another.
    """
    step = (F.col("hmjd") * STEPS_PER_DAY).cast("long")
    weight = 1 / (F.col("magerr") * F.col("magerr"))
    own = good.withColumns({"segment": F.floor(F.col("hmjd") / days), "step": step, "weight": weight, "moved": F.lit(False)})
    moved = own.withColumns({"segment": F.col("segment") + 1, "step": F.col("step") + days * STEPS_PER_DAY, "moved": F.lit(True)})
    segment = Window.partitionBy("oid", "fid", "segment")
    earlier = segment.orderBy("step").rangeBetween(Window.unboundedPreceding, -1)
    later = segment.orderBy(F.desc("step")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def before(value):
        start = F.sum(F.when(~F.col("moved"), value)).over(earlier)
        end = F.sum(F.when(F.col("moved"), value)).over(later)
        return F.coalesce(start, F.lit(0)) + F.coalesce(end, F.lit(0))

    summed = own.unionByName(moved).withColumns(
        {"n_before": before(F.lit(1)), "weights": before(F.col("weight")), "weighted": before(F.col("weight") * F.col("mag"))}
    )
    mean = F.col("weighted") / F.col("weights")
    compared = summed.where(~F.col("moved") & (F.col("n_before") > 0)).select(
        "candid", "oid", "fid", "hmjd", "mag", "n_before", mean.alias("mean_before"), (F.col("mag") - mean).alias("change"),
        (F.abs(F.col("mag") - mean) / F.sqrt(F.col("magerr") * F.col("magerr") + 1 / F.col("weights"))).alias("significance"),
    )
    return compared.where(F.col("significance") > threshold)


def colours(good: DataFrame, first: int = 1, second: int = 2, days: float = 0.5) -> DataFrame:
    """Each detection in filter ``first`` with the nearest one in filter ``second`` of the same object.

    ``good`` has ``candid, oid, fid, hmjd, mag, magerr``, each detection once. Partners lie at most
    ``days`` apart; of two equally near ones the earlier is taken, then the smaller ``candid``. A
    detection without a partner gives no row. Segments are twice ``days`` long, so a detection can be
    the partner of others in two segments only.
    """
    length = 2 * days
    ones = good.where(F.col("fid") == first).withColumn("segment", F.floor(F.col("hmjd") / length))
    reached = F.array(*[F.floor((F.col("hmjd") + shift) / length) for shift in (-days, days)])
    twos = good.where(F.col("fid") == second).withColumn("segment", F.explode(reached))
    segment = Window.partitionBy("oid", "segment")
    value = lambda order: F.when(F.col("fid") == second, F.struct("hmjd", order.alias("order"), "candid", "mag", "magerr"))
    until = segment.orderBy("hmjd").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = segment.orderBy(F.desc("hmjd")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = ones.unionByName(twos).withColumns(
        {"before": F.max(value(F.bitwise_not("candid"))).over(until), "after": F.min(value(F.col("candid"))).over(since)}
    )
    near = near.where(F.col("fid") == first)
    to_before, to_after = F.col("hmjd") - F.col("before.hmjd"), F.col("after.hmjd") - F.col("hmjd")
    partner = F.when(F.col("after").isNull() | (to_before <= to_after), F.col("before")).otherwise(F.col("after"))
    paired = near.withColumn("partner", partner).withColumn("gap", F.col("partner.hmjd") - F.col("hmjd"))
    return paired.where(F.abs("gap") <= days).select(
        F.col("candid").alias("candid_1"),
        F.col("partner.candid").alias("candid_2"),
        "oid",
        "hmjd",
        "gap",
        (F.col("mag") - F.col("partner.mag")).alias("colour"),
        F.sqrt(F.col("magerr") * F.col("magerr") + F.col("partner.magerr") * F.col("partner.magerr")).alias("colour_err"),
    )
