"""Jobs over per-epoch detections: de-duplication, light curves, photometry statistics,
variability, lateness, orphans and per-night counts.

Detections are the largest table and one object may hold a large share of them, so every
per-object result is a partially aggregated group-by (map-side combine) and joins to the
object table happen after detections are reduced to one row per (object, night) or per
object. Repeated deliveries share a ``candid`` and are exact copies; removing them is a
shuffle on ``candid``, which is evenly spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymatch import workspace
from skymatch.functions.mjd import delay_days, night
from skymatch.operators import objects
from skymatch.sources import store, tables
from skymatch.sources.writers import read_json, write_json_catalog

DETECTION_COLUMNS = ["candid", "oid", "fid", "hmjd", "mag", "magerr", "clrcoeff", "catflags", "received_at"]

#: Days of observation in one folder of the table stored by time and brightness.
PERIOD_DAYS = 30


def raw_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "detections")


def dedup_detections(df: DataFrame) -> DataFrame:
    """Each delivered detection once (rows sharing a ``candid`` are identical)."""
    return df.dropDuplicates(["candid"])


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_detections(raw_detections(spark, data_dir))


def detection_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated detection table and return it."""
    out_dir = out_dir or workspace.new_run_folder(spark, "detections_clean")
    clean_detections(spark, data_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*DETECTION_COLUMNS)


def late_detections(spark: SparkSession, data_dir: str, min_days: float = 1.0) -> DataFrame:
    """Detections received more than ``min_days`` after they were observed."""
    late = raw_detections(spark, data_dir).withColumn("delay_days", delay_days()).where(
        F.col("delay_days") > min_days
    )
    return dedup_detections(late).select("candid", "oid", "hmjd", "received_at", "delay_days")


def orphan_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per oid unknown to the object table: its detections and first and last reception."""
    known = tables.read_table(spark, data_dir, "sky_objects").select("oid").distinct()
    # One row per object before the join, however many detections it has.
    objects = clean_detections(spark, data_dir).groupBy("oid").agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return objects.join(known, "oid", "left_anti")


def _good(df: DataFrame) -> Column:
    return (F.col("catflags") == 0) & F.col("mag").isNotNull()


def detection_stats(clean: DataFrame) -> DataFrame:
    """Per (oid, fid) with a good detection: counts, mean, spread, extremes and time span."""
    good = _good(clean)

    def over_good(c: str) -> Column:
        return F.when(good, F.col(c))

    stats = clean.groupBy("oid", "fid").agg(
        F.count(F.when(good, 1)).alias("n_good"),
        F.count(F.lit(1)).alias("n_all"),
        F.avg(over_good("mag")).alias("mean_mag"),
        F.stddev_samp(over_good("mag")).alias("std_mag"),
        F.min(over_good("mag")).alias("min_mag"),
        F.max(over_good("mag")).alias("max_mag"),
        F.min(over_good("hmjd")).alias("first_hmjd"),
        F.max(over_good("hmjd")).alias("last_hmjd"),
    )
    return stats.where(F.col("n_good") > 0)


def object_detection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photometry statistics of each object and filter from its good detections."""
    return detection_stats(clean_detections(spark, data_dir))


def variability_candidates(
    spark: SparkSession, data_dir: str, min_points: int = 10, threshold: float = 3.0
) -> DataFrame:
    """Objects whose good photometry in a filter varies more than its errors allow.

    The reduced chi-square about the weighted mean comes from three weighted sums per
    group, ``chi2 = S(m^2 w) - S(m w)^2 / S(w)`` with ``w = 1/err^2``, so it is one
    partially aggregated pass with no second join back to the detections.
    """
    d = clean_detections(spark, data_dir).where(
        (F.col("catflags") == 0) & F.col("mag").isNotNull() & F.col("magerr").isNotNull() & (F.col("magerr") > 0)
    )
    w = 1.0 / (F.col("magerr") * F.col("magerr"))
    sums = d.groupBy("oid", "fid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("sw"),
        F.sum(w * F.col("mag")).alias("swm"),
        F.sum(w * F.col("mag") * F.col("mag")).alias("swm2"),
    )
    mean = F.col("swm") / F.col("sw")
    chi2 = F.greatest(F.col("swm2") - F.col("swm") * F.col("swm") / F.col("sw"), F.lit(0.0))
    return (
        sums.where(F.col("n") >= min_points)
        .select("oid", "fid", "n", mean.alias("weighted_mean"), (chi2 / (F.col("n") - 1)).alias("chi2_red"))
        .where(F.col("chi2_red") > threshold)
    )


def light_curves(clean: DataFrame) -> DataFrame:
    """One row per (oid, fid): its detections as an array ordered by ``hmjd``, then ``candid``."""
    pts = clean.groupBy("oid", "fid").agg(
        F.array_sort(F.collect_list(F.struct("hmjd", "candid", "mag", "magerr", "catflags"))).alias("_p")
    )
    points = F.transform(
        "_p",
        lambda p: F.struct(
            p["hmjd"].alias("hmjd"), p["mag"].alias("mag"), p["magerr"].alias("magerr"), p["catflags"].alias("catflags")
        ),
    )
    return pts.select(
        "oid",
        "fid",
        F.size("_p").cast("bigint").alias("n_points"),
        F.col("_p")[0]["hmjd"].alias("first_hmjd"),
        F.element_at("_p", -1)["hmjd"].alias("last_hmjd"),
        points.alias("points"),
    )


def object_lightcurves(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each object's light curve per filter, written grouped by object and read back."""
    curves = light_curves(clean_detections(spark, data_dir))
    out_dir = out_dir or workspace.new_run_folder(spark, "light_curves")
    curves.sortWithinPartitions("oid", "fid").write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def epochs_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose claimed epochs differ from the detections actually held."""
    current = objects.latest_versions(tables.read_table(spark, data_dir, "sky_objects")).select("oid", "epochs")
    held = clean_detections(spark, data_dir).groupBy("oid").agg(F.count(F.lit(1)).alias("held"))
    joined = current.join(held, "oid", "left").select(
        "oid", "epochs", F.coalesce("held", F.lit(0)).cast("bigint").alias("held")
    )
    return joined.where(F.col("epochs").isNull() | (F.col("epochs") != F.col("held"))).select(
        "oid", "epochs", "held", (F.col("held") - F.col("epochs")).cast("bigint").alias("difference")
    )


def detections_by_field_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections and distinct objects per (field, night).

    Detections are first reduced to one row per (oid, night) - so a prolific object is a
    few rows per night - and only then joined to the current object fields.
    """
    per_object_night = clean_detections(spark, data_dir).groupBy("oid", night().alias("night")).agg(
        F.count(F.lit(1)).alias("n")
    )
    fields = objects.latest_versions(tables.read_table(spark, data_dir, "sky_objects")).select("oid", "field")
    return (
        per_object_night.join(fields, "oid", "left")
        .groupBy("field", "night")
        .agg(F.sum("n").cast("bigint").alias("detections"), F.count(F.lit(1)).alias("objects"))
    )


def observing_period(hmjd: Column) -> Column:
    return F.floor(hmjd / PERIOD_DAYS)


def store_detections_by_range(spark: SparkSession, data_dir: str, path: str) -> str:
    """Store every delivered row for ranges of time and brightness: a folder per observing
    period, and in it files that hold consecutive ranges of ``mag``, ``magerr`` and ``clrcoeff``.
    """
    return store.cluster_by_ranges(
        raw_detections(spark, data_dir),
        path,
        ["mag", "magerr", "clrcoeff", "hmjd"],
        observing_period(F.col("hmjd")),
        "observing_period",
    )


def detection_range_query(
    spark: SparkSession, data_dir: str, hmjd_from: float = 59000.0, hmjd_to: float = 59030.0,
    mag_min: float = 14.0, mag_max: float = 17.0, stored: str | None = None,
) -> DataFrame:
    """Good detections in an observation window and magnitude range.

    ``stored`` names a folder written by ``store_detections_by_range``; without it the detections
    are stored first. Only the folders of the window are read, and in them only the files and
    row groups whose magnitudes reach into the range; copies are removed from the few kept rows.
    """
    if stored is None:
        stored = store_detections_by_range(spark, data_dir, workspace.new_run_folder(spark, "detections_by_range"))
    d = spark.read.parquet(stored).where(
        F.col("observing_period").between(observing_period(F.lit(hmjd_from)), observing_period(F.lit(hmjd_to)))
        & (F.col("hmjd") >= hmjd_from)
        & (F.col("hmjd") < hmjd_to)
        & (F.col("catflags") == 0)
        & (F.col("mag") >= mag_min)
        & (F.col("mag") <= mag_max)
    )
    return dedup_detections(d).select(*DETECTION_COLUMNS)


#: Attributes by whose ranges detections are selected.
RANGE_COLUMNS = ["hmjd", "mag", "magerr", "clrcoeff"]


def detections_in_ranges(stored: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Detections whose attributes lie in ``ranges``, bounds included, each delivery once.

    ``stored`` is the table of ``attribute_store_build``: row groups outside of any one of the ranges
    are not read. A null lies in no range.
    """
    for column, (low, high) in ranges.items():
        stored = stored.where(F.col(column).between(low, high))
    return dedup_detections(stored).select(*DETECTION_COLUMNS)


def approx_nightly_distinct_objects(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct objects per (night, filter) from a HyperLogLog++ sketch (mergeable)."""
    return raw_detections(spark, data_dir).groupBy(night().alias("night"), "fid").agg(
        F.approx_count_distinct("oid", rsd).alias("objects_est")
    )


def object_detection_range_export(
    spark: SparkSession,
    data_dir: str,
    lo: int = 520000000000000,
    hi: int = 520000000100000,
    out_dir: str | None = None,
    max_records_per_file: int = 100_000,
) -> DataFrame:
    """Flat detection-plus-object rows for objects with ``lo <= oid < hi``, as JSON Lines
    files of at most ``max_records_per_file`` records. The id range is pushed into both
    scans. Returns the written rows read back.
    """
    versions = filter_id_range(tables.read_table(spark, data_dir, "sky_objects"), lo, hi)
    objs = workspace.settle(
        objects.latest_versions(versions).select("oid", "source_id", "epochs", "field", "loc")
    )
    dets = dedup_detections(filter_id_range(raw_detections(spark, data_dir), lo, hi))
    flat = join_detections(objs, dets)
    out_dir = out_dir or workspace.new_run_folder(spark, "object_detection_export")
    write_json_catalog(flat, out_dir, max_records_per_file=max_records_per_file)
    schema = T.StructType(
        [
            T.StructField("oid", T.LongType()),
            T.StructField("candid", T.LongType()),
            T.StructField("fid", T.IntegerType()),
            T.StructField("hmjd", T.DoubleType()),
            T.StructField("mag", T.DoubleType()),
            T.StructField("magerr", T.DoubleType()),
            T.StructField("clrcoeff", T.DoubleType()),
            T.StructField("catflags", T.IntegerType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("source_id", T.StringType()),
            T.StructField("epochs", T.IntegerType()),
            T.StructField("field", T.IntegerType()),
            T.StructField(
                "loc",
                T.StructType(
                    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
                ),
            ),
        ]
    )
    return read_json(spark, out_dir, schema)


def join_detections(objs: DataFrame, dets: DataFrame, key: str = "oid") -> DataFrame:
    """One flat row per detection that has an object: detection columns, then the object's.

    When both sides are bucketed alike on ``key`` the join reads buckets without an
    exchange; otherwise the object side (one row per object) is the build side.
    """
    return dets.join(objs, key, "inner").select(
        key, "candid", "fid", "hmjd", "mag", "magerr", "clrcoeff", "catflags", "received_at",
        "source_id", "epochs", "field", "loc",
    )


def filter_id_range(df: DataFrame, lo: int, hi: int, key: str = "oid") -> DataFrame:
    """Rows with ``lo <= key < hi``; the predicate is pushed into the Parquet scan."""
    return df.where((F.col(key) >= lo) & (F.col(key) < hi))
