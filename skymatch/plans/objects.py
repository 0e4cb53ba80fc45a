"""Jobs over moving-survey objects: current versions, the object store, documents, field
counts and attribute lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymatch import workspace
from skymatch.operators import objects
from skymatch.plans import detections
from skymatch.sources import store, tables
from skymatch.sources.writers import write_json_catalog

OBJECT_COLUMNS = list(objects.OBJECT_COLUMNS)
FILTERS = (1, 2, 3)


def sky_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "sky_objects")


def object_latest_version(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current object table: the latest version of each object and how many versions
    were seen. Stored as a new version of the table (keyed by ``oid``) and returned.
    """
    current = objects.latest_versions_counted(sky_objects(spark, data_dir))
    out_dir = out_dir or workspace.new_run_folder(spark, "current_objects")
    current.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*OBJECT_COLUMNS, "versions")


def object_store_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lay out objects by sky position and detections by object.

    Objects (every version) are stored sky-clustered with ``ra``/``dec`` from ``loc``;
    detections are stored bucketed by ``oid`` and sorted by ``hmjd`` inside each bucket.
    Layout parameters are recorded with both. Returns the stored objects.
    """
    out_dir = out_dir or workspace.new_run_folder(spark, "object_store")
    with_pos = objects.with_position(sky_objects(spark, data_dir))
    store.cluster_by_sky(with_pos, f"{out_dir}/objects")
    name = "detections_by_object_" + out_dir.rstrip("/").rsplit("-", 1)[-1]
    store.cluster_by_attributes(
        detections.raw_detections(spark, data_dir), name, hash_by="oid", sort_by=("oid", "hmjd"), path=f"{out_dir}/detections"
    )
    return spark.read.parquet(f"{out_dir}/objects").select(*OBJECT_COLUMNS, "ra", "dec")


LOC_TYPE = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
)


def object_positions_to_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current objects with a position as ``{_id, loc}`` JSON Lines documents."""
    current = objects.latest_versions(sky_objects(spark, data_dir)).where(F.col("loc").isNotNull())
    docs = current.select(F.col("oid").cast("string").alias("_id"), "loc")
    out_dir = out_dir or workspace.new_run_folder(spark, "object_documents")
    write_json_catalog(docs, out_dir)
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("loc", LOC_TYPE)])
    return spark.read.schema(schema).json(out_dir)


def store_objects_by_attributes(spark: SparkSession, data_dir: str, path: str) -> str:
    """Store every object version for lookups by ``fid`` and ranges of ``epochs`` and ``field``."""
    return store.cluster_by_ranges(sky_objects(spark, data_dir), path, ["fid", "epochs", "field"])


def attribute_store_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, group_bytes: int = store.ROW_GROUP_BYTES
) -> DataFrame:
    """Store detections for ranges of time, brightness, its error or colour, alone or together, and
    objects for lookups by filter, epochs and field. Every input row is kept, repeated ones too.

    Single detections and objects are found by their ids as well. Returns the stored detections.
    """
    out_dir = out_dir or workspace.new_run_folder(spark, "attribute_store")
    store.cluster_by_curve(
        sky_objects(spark, data_dir), f"{out_dir}/objects", ["fid", "epochs", "field"], keys=["oid", "source_id"], group_bytes=group_bytes
    )
    stored = store.cluster_by_curve(
        detections.raw_detections(spark, data_dir), f"{out_dir}/detections", detections.RANGE_COLUMNS, keys=["candid"], group_bytes=group_bytes
    )
    return spark.read.parquet(stored).select(*detections.DETECTION_COLUMNS)


def object_attribute_lookup(
    spark: SparkSession, data_dir: str, fid: int = 1, min_epochs: int = 100, stored: str | None = None
) -> DataFrame:
    """Current objects of filter ``fid`` with at least ``min_epochs`` epochs.

    ``stored`` names a folder written by ``store_objects_by_attributes``; without it the objects
    are stored first. Whole rows are read only in the range asked for; of all others just the
    id and time, to leave out versions that a newer one replaced.
    """
    if stored is None:
        stored = store_objects_by_attributes(spark, data_dir, workspace.new_run_folder(spark, "objects_by_attributes"))
    versions = spark.read.parquet(stored)
    newest = versions.groupBy("oid").agg(F.max("updated_at").alias("updated_at"))
    return (
        versions.where((F.col("fid") == fid) & (F.col("epochs") >= min_epochs))
        .select("oid", "field", "epochs", "source_id", "updated_at")
        .dropDuplicates(["oid", "updated_at"])
        .join(newest, ["oid", "updated_at"], "left_semi")
        .select("oid", "field", "epochs", "source_id", "updated_at")
    )


def field_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current objects per survey field and filter, with zero rows for empty fields.

    Objects outside every known field are counted under a null field, per filter, when
    there are any.
    """
    current = objects.latest_versions(sky_objects(spark, data_dir)).select("oid", "field", "fid")
    fields = tables.read_table(spark, data_dir, "survey_fields").select("field")
    known = fields.select("field", F.lit(True).alias("_known"))
    counted = (
        current.join(known, "field", "left")
        .withColumn("field", F.when(F.col("_known"), F.col("field")))
        .groupBy("field", "fid")
        .agg(F.count(F.lit(1)).alias("objects"))
    )
    grid = fields.select("field", F.explode(F.array(*[F.lit(f) for f in FILTERS])).alias("fid"))
    in_fields = grid.join(counted.where(F.col("field").isNotNull()), ["field", "fid"], "left").select(
        "field", "fid", F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects")
    )
    return in_fields.unionByName(counted.where(F.col("field").isNull()).select("field", "fid", "objects"))
