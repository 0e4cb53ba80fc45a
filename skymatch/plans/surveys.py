"""Jobs that weigh catalogs against each other and cut the sky by its density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.operators import error_match, nearest, summaries, tiling
from skymatch.plans import inputs
from skymatch.plans import tiles as tile_jobs
from skymatch.sources import documents, tables, tiles


def position_error_crossmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile and zoned sources that are one body by their own position errors, each pair with its
    likelihood ratio against the local density of sources.
    """
    tile = tile_jobs.tile_catalog(spark, data_dir).select(F.col("source_id").alias("tile_id"), "ra", "dec", "sigra", "sigdec")
    zoned = tables.read_table(spark, data_dir, "zone_sources").select(F.col("source_id").alias("zone_id"), "ra", "dec", "sigra", "sigdec")
    return error_match.match_by_errors(tile.where("tile_id is not null"), zoned.dropDuplicates(["zone_id"]), "tile_id", "zone_id")


def nearest_source_any_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zoned source nearest to each uploaded position, however far away."""
    probes = inputs.upload_probes(spark, data_dir).select("upload_id", "line_no", "ra", "dec")
    return nearest.nearest_source(probes, inputs.zone_catalog(spark, data_dir), ["upload_id", "line_no"])


def balanced_sky_tiles(spark: SparkSession, data_dir: str, most: int = tiling.MOST_SOURCES, out_dir: str | None = None) -> DataFrame:
    """Sky tiles of at most ``most`` zoned sources. The catalog is stored in the order of its tiles,
    so the files of a crowded region are no larger than others.
    """
    catalog = tables.read_table(spark, data_dir, "zone_sources").dropDuplicates(["source_id"])
    found, members = tiling.balanced_tiles(catalog, most)
    order = ["dec_min", "ra_min", "level"]
    out_dir = out_dir or workspace.new_run_folder(spark, "balanced_sky_tiles")
    members.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(out_dir)
    return found


def summarise_catalogs(spark: SparkSession, data_dir: str, path: str) -> str:
    """Store summaries of the ids of all catalogs, by file, zone or month; returns ``path``."""
    read = lambda name: tables.read_table(spark, data_dir, name)
    tile = tile_jobs.read_tile_table(spark, data_dir).select(*tiles.curated_from_tokens(tile_jobs.LINE_KEYS))
    docs = documents.document_rows(read("catalog_docs"), "doc", ("file_name",))
    for rows, name, id_col, part in [
        (tile, "ir_tile_lines", "source_id", F.col("file_name")),
        (docs, "catalog_docs", "source_id", F.col("file_name")),
        (read("zone_sources"), "zone_sources", "source_id", F.col("zone")),
        (read("sky_objects"), "sky_objects", "oid", F.date_format("updated_at", "yyyy-MM")),
        (read("detections"), "detections", "oid", F.date_format("received_at", "yyyy-MM")),
    ]:
        summaries.add_summary(rows, name, id_col, part, path)
    return path


def catalog_distinct_estimates(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Estimated distinct sources of every two catalogs, in either and in both.

    ``stored`` names the folder of an earlier ``summarise_catalogs``; without it the catalogs are
    summarised first. Only the summaries are read for the answer.
    """
    stored = stored or summarise_catalogs(spark, data_dir, workspace.new_run_folder(spark, "catalog_summaries"))
    return summaries.estimates(spark, stored)
