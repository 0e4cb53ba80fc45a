"""Exact lookups, catalog positions used as probes, and the service's match count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymatch.functions import grid


def lookup_position(catalog: DataFrame, ra: float, dec: float, layout: dict | None = None) -> DataFrame:
    """Every source whose stored ``ra`` and ``dec`` equal the arguments exactly.

    No tolerance and no limit. Equality predicates reach the Parquet scan; with the layout
    of a sky-clustered table the band and zone keys prune folders and row groups too.
    """
    pred = (F.col("ra") == F.lit(float(ra))) & (F.col("dec") == F.lit(float(dec)))
    if layout:
        band_h, zone_h = float(layout["band_height"]), float(layout["zone_height"])
        pred &= (F.col(grid.BAND_COL) == grid.band_of(F.lit(float(dec)), band_h)) & (
            F.col(grid.ZONE_COL) == grid.zone_of(F.lit(float(dec)), zone_h)
        )
    return catalog.where(pred)


def probes_from_catalog(catalog: DataFrame, key: str = "source_id") -> DataFrame:
    """One catalog's positions as probes ``(probe_id, ra, dec)``, for catalog-to-catalog
    matching; the matcher then sizes the probe side and shuffles it when it is large."""
    return catalog.select(F.col(key).alias("probe_id"), "ra", "dec")


def match_summary(matches: DataFrame) -> DataFrame:
    """The service's match count: pairs after any per-probe limit (0 when there are none)."""
    return matches.agg(F.count(F.lit(1)).alias("num_objs"))
