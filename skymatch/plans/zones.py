"""Jobs over the zoned all-sky catalog: zone extracts, document export, the sky-clustered
table, zone statistics, density maps and magnitude quantiles.

``zone`` is the catalog's own 5-degree Dec zoning (1 to 36). A zone range is one filtered
scan: on a zone-partitioned layout it prunes folders; on a single file it is pushed to
the Parquet reader as a row-group filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymatch import workspace
from skymatch.sources import store, tables
from skymatch.sources.zones import curate_positions, read_zone_range
from skymatch.sources.writers import document_loc, write_json_catalog

ZONE_COL = "zone"
LOC_TYPE = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
)


def zone_range_extract(spark: SparkSession, data_dir: str, after: int = 4, through: int = 8) -> DataFrame:
    """Zones 5 to 8 reduced to ids and positions, repeated rows included."""
    rows = read_zone_range(spark, tables.table_path(data_dir, "zone_sources"), after, through)
    return curate_positions(rows, keep=(ZONE_COL,)).select(ZONE_COL, "source_id", "ra", "dec")


def zone_catalog_to_documents(
    spark: SparkSession, data_dir: str, after: int = 0, through: int = 36, out_dir: str | None = None
) -> DataFrame:
    """Id-and-position documents, one JSON Lines folder per zone (``zone=N``).

    Returns the written documents read back with their zone.
    """
    rows = read_zone_range(spark, tables.table_path(data_dir, "zone_sources"), after, through)
    docs = rows.select(
        F.col("source_id").cast("string").alias("_id"),
        document_loc("ra", "dec").alias("loc"),
        ZONE_COL,
    )
    out_dir = out_dir or workspace.new_run_folder(spark, "zone_documents")
    write_json_catalog(docs, out_dir, partition_by=ZONE_COL)
    schema = T.StructType(
        [T.StructField("_id", T.StringType()), T.StructField("loc", LOC_TYPE), T.StructField(ZONE_COL, T.IntegerType())]
    )
    return spark.read.schema(schema).json(out_dir).select(ZONE_COL, "_id", "loc")


def zone_sources_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source: among differing rows, the smallest ``sigra + sigdec``, then ``ra``."""
    z = tables.read_table(spark, data_dir, "zone_sources")
    keep = ["zone", "ra", "dec", "w1mpro", "w2mpro", "cc_flags", "ph_qual"]
    return (
        z.groupBy("source_id")
        .agg(
            F.min_by(
                F.struct(*keep), F.struct((F.col("sigra") + F.col("sigdec")).alias("s"), F.col("ra"))
            ).alias("_best")
        )
        .select("source_id", "_best.*")
    )


def zone_catalog_to_sky_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store ids, positions and chosen measurements clustered by sky position, in folders by
    zone so zone predicates prune on read. Returns the stored table.
    """
    rows = zone_sources_deduplicated(spark, data_dir).withColumn("source_id", F.col("source_id").cast("string"))
    out_dir = out_dir or workspace.new_run_folder(spark, "zone_sky_table")
    store.cluster_by_sky(rows, out_dir, partition_by=ZONE_COL, band_height=5.0)
    return spark.read.parquet(out_dir).select(
        "source_id", "ra", "dec", "w1mpro", "w2mpro", "cc_flags", "ph_qual"
    )


def zone_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, sources, repeated rows, missing magnitudes and Dec range per zone.

    Rows equal in ``source_id`` are copies, so distinct rows are distinct sources. Two
    partially aggregated steps - per (zone, source) then per zone - keep the large zone
    from funnelling raw rows into one task.
    """
    z = tables.read_table(spark, data_dir, "zone_sources")
    per_source = z.groupBy(ZONE_COL, "source_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("w1mpro").isNull(), 1)).alias("null_w1"),
        F.count(F.when(F.col("w2mpro").isNull(), 1)).alias("null_w2"),
        F.min("dec").alias("dec_min"),
        F.max("dec").alias("dec_max"),
    )
    return per_source.groupBy(ZONE_COL).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("sources"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum("null_w1").cast("bigint").alias("null_w1"),
        F.sum("null_w2").cast("bigint").alias("null_w2"),
        F.min("dec_min").alias("dec_min"),
        F.max("dec_max").alias("dec_max"),
    )


def sky_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sources and mean first-band magnitude per 1 x 1 degree cell."""
    z = tables.read_table(spark, data_dir, "zone_sources").where(
        F.col("ra").isNotNull() & F.col("dec").isNotNull()
    )
    dec_bin = F.least(F.floor("dec"), F.lit(89)).cast("int")
    ra_bin = F.when(F.col("ra") >= 360.0, F.lit(0)).otherwise(F.floor("ra")).cast("int")
    per_source = z.groupBy(dec_bin.alias("dec_bin"), ra_bin.alias("ra_bin"), "source_id").agg(
        F.first("w1mpro", ignorenulls=True).alias("w1mpro")
    )
    return per_source.groupBy("dec_bin", "ra_bin").agg(
        F.count(F.lit(1)).alias("sources"), F.avg("w1mpro").alias("mean_w1mpro")
    )


def approx_magnitude_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of w1mpro per zone from a mergeable quantile sketch."""
    z = tables.read_table(spark, data_dir, "zone_sources").where(F.col("w1mpro").isNotNull())
    per_source = z.groupBy(ZONE_COL, "source_id").agg(F.first("w1mpro").alias("w1mpro"))
    est = per_source.groupBy(ZONE_COL).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("w1mpro", F.array(F.lit(0.5), F.lit(0.9)), 10000).alias("q"),
    )
    return est.select(ZONE_COL, "n", F.col("q")[0].alias("median_est"), F.col("q")[1].alias("p90_est"))
