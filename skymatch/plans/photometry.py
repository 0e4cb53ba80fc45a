"""Jobs that follow the brightness and colour of objects over time, and at uploaded positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.operators import match, photometry
from skymatch.plans import detections, inputs
from skymatch.sources import store

MEASURED = ["candid", "oid", "fid", "hmjd", "mag", "magerr"]


def _good(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = detections.clean_detections(spark, data_dir)
    return clean.where((F.col("catflags") == 0) & F.col("mag").isNotNull()).select(*MEASURED)


def sudden_brightness_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good detections over five standard errors off the object's mean of the 30 days before."""
    return photometry.sudden_changes(_good(spark, data_dir).where("magerr > 0"))


def object_colour_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour of objects: good detections in filter 1 and 2 at most half a day apart."""
    return photometry.colours(_good(spark, data_dir))


def store_detections_by_object(spark: SparkSession, data_dir: str, path: str) -> str:
    """Store every delivered row in the order of objects; a prolific object spans several files."""
    return store.cluster_by_ranges(detections.raw_detections(spark, data_dir), path, ["oid", "hmjd"])


def upload_photometry(spark: SparkSession, data_dir: str, radius: float = 8.0, stored: str | None = None) -> DataFrame:
    """All detections of the current objects within ``radius`` arcsec of each uploaded position.

    ``stored`` names a folder written by ``store_detections_by_object``; without it the detections
    are stored first. Only the parts of it are read that hold objects found.
    """
    if stored is None:
        stored = store_detections_by_object(spark, data_dir, workspace.new_run_folder(spark, "detections_by_object"))
    pairs = match.candidate_pairs(
        inputs.upload_probes(spark, data_dir), inputs.object_probes(spark, data_dir), radius, probe_bound=inputs.upload_lines(spark, data_dir)
    )
    found = workspace.settle(pairs.select("upload_id", "line_no", "oid", "distance"))
    history = store.read_keys(spark.read.parquet(stored), found, "oid")
    return detections.dedup_detections(history).join(found, "oid").select(
        "upload_id", "line_no", "oid", "distance", "candid", "fid", "hmjd", "mag", "magerr", "catflags"
    )
