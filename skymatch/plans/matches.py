"""The stored matches between moving-survey objects and the tile catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.operators import match, match_table
from skymatch.plans import documents, inputs
from skymatch.plans import tiles as tile_jobs
from skymatch.sources.writers import replace_catalog

MATCH_TABLE = "object_tile_matches"
MATCH_RADIUS = 2.0


def _tile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tile_jobs.tile_catalog(spark, data_dir).select("source_id", "ra", "dec")


def build_match_table(spark: SparkSession, data_dir: str, name: str = MATCH_TABLE) -> None:
    """Match all current objects to the tile catalog within 2 arcsec and store the pairs."""
    pairs = match.candidate_pairs(
        inputs.object_probes(spark, data_dir), _tile_positions(spark, data_dir), MATCH_RADIUS, probe_bound=inputs.object_versions(spark, data_dir)
    )
    replace_catalog(pairs.select("oid", "source_id", "distance"), name)


def refresh_match_table(spark: SparkSession, data_dir: str, name: str = MATCH_TABLE) -> DataFrame:
    """Bring the stored pairs up to date with the delivered documents; returns what changed.

    Only sources that the delivery adds or moves are matched. A delivery that is repeated finds the
    same pairs again and leaves the table as it is.
    """
    moved = match_table.moved_sources(_tile_positions(spark, data_dir), documents.latest_documents(spark, data_dir))
    changes = match_table.match_changes(spark.table(name), inputs.object_probes(spark, data_dir), moved, MATCH_RADIUS)
    # Written before the table is replaced, which the changes are read from.
    changes = workspace.settle(changes)
    kept = changes.where(F.col("new_distance").isNotNull())
    replace_catalog(kept.select("oid", "source_id", F.col("new_distance").alias("distance")), name)
    return changes


def match_table_refresh(spark: SparkSession, data_dir: str, name: str = MATCH_TABLE) -> DataFrame:
    """Store the matches to the tile catalog, then refresh them after the delivery of documents."""
    build_match_table(spark, data_dir, name)
    return refresh_match_table(spark, data_dir, name)
