"""Keeping a stored table of matches up to date when sources of the catalog change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.operators import match


def moved_sources(catalog: DataFrame, delivered: DataFrame, key: str = "source_id") -> DataFrame:
    """The ``delivered`` sources that ``catalog`` lacks or holds at another position.

    Both have ``key, ra, dec``, each source once. A source may gain or lose its position.
    """
    held = catalog.select(key, F.struct("ra", "dec").alias("held"))
    same = F.col("ra").eqNullSafe(F.col("held.ra")) & F.col("dec").eqNullSafe(F.col("held.dec"))
    return delivered.select(key, "ra", "dec").join(held, key, "left").where(F.col("held").isNull() | ~same).drop("held")


def match_changes(
    matches: DataFrame, probes: DataFrame, moved: DataFrame, radius: float, probe_key: str = "oid", source_key: str = "source_id"
) -> DataFrame:
    """How ``moved`` sources change ``matches``, one row per pair that matches before or after.

    ``matches`` has ``probe_key, source_key, distance``. Only the moved sources are matched anew.
    ``status`` is ``new``, ``dropped``, ``moved`` or ``same``; ``old_distance`` and ``new_distance``
    are null where the pair does not match.
    """
    moved = workspace.settle(moved)
    pairs = match.candidate_pairs(probes, moved, radius).select(probe_key, source_key, F.col("distance").alias("found"))
    old = matches.select(probe_key, source_key, F.col("distance").alias("old_distance"))
    old = old.join(moved.select(source_key, F.lit(True).alias("is_moved")), source_key, "left")
    both = old.join(pairs, [probe_key, source_key], "full_outer")
    status = (
        F.when(F.col("old_distance").isNull(), "new")
        .when(F.col("is_moved").isNull(), "same")
        .when(F.col("found").isNull(), "dropped")
        .otherwise("moved")
    )
    new_distance = F.when(status == "same", F.col("old_distance")).otherwise(F.col("found"))
    return both.select(probe_key, source_key, status.alias("status"), "old_distance", new_distance.alias("new_distance"))
