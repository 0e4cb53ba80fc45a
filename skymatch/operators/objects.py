"""Moving-survey objects: version merging and positions.

Objects arrive as versions keyed by ``oid`` and ordered by ``updated_at``. Merging keeps the
latest version with a ``max_by`` aggregate, which Spark computes partially on each map task
before the shuffle, so an object with very many versions costs one row per task to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBJECT_COLUMNS = ("oid", "source_id", "epochs", "fid", "field", "loc", "updated_at")


def latest_versions(objects: DataFrame, key: str = "oid", order: str = "updated_at") -> DataFrame:
    """One row per ``key``: the version with the largest ``order``.

    Versions equal in key and order are exact copies, so which one wins does not matter.
    """
    cols = [c for c in objects.columns if c != key]
    return (
        objects.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_latest"))
        .select(key, "_latest.*")
    )


def latest_versions_counted(
    objects: DataFrame, key: str = "oid", order: str = "updated_at", count_col: str = "versions"
) -> DataFrame:
    """``latest_versions`` plus the number of distinct ``order`` values seen per key.

    Two partially aggregated steps: copies collapse map-side per (key, order), then the
    latest version and the count per key - no object's versions gather in one place raw.
    """
    cols = [c for c in objects.columns if c not in (key, order)]
    versions = objects.groupBy(key, order).agg(F.first(F.struct(*cols)).alias("_v"))
    return (
        versions.groupBy(key)
        .agg(
            F.max_by(F.struct(F.col(order), F.col("_v")), F.col(order)).alias("_latest"),
            F.count(F.lit(1)).alias(count_col),
        )
        .select(key, "_latest.*", count_col)
        .select(key, "_v.*", order, count_col)
    )


def with_position(objects: DataFrame, loc: str = "loc") -> DataFrame:
    """Add ``ra = loc.coordinates[0] + 180`` and ``dec = loc.coordinates[1]`` (null without loc)."""
    coords = F.col(f"{loc}.coordinates")
    return objects.withColumn("ra", F.get(coords, 0) + 180.0).withColumn("dec", F.get(coords, 1))
