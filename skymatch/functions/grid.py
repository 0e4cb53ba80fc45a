"""Sky grid used to turn a distance join into an equi-join.

The sky is cut into declination zones of height ``h`` degrees, and each zone into RA cells
roughly ``h`` wide (fewer cells towards the poles, one at the poles). A catalog source lies
in exactly one ``(sky_zone, sky_cell)``; a probe lists every cell its cone can touch. Joining
on the pair of keys yields a superset of the true matches, which an exact distance filter then
trims. This is the zones method of Gray, Nieto-Santisteban and Szalay (2006) with RA cells
added so that candidate generation is a pure hash key.

Correctness does not depend on ``h``: only the candidate count and the partition sizes do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONE_COL = "sky_zone"
CELL_COL = "sky_cell"
BAND_COL = "sky_band"

DEFAULT_ZONE_HEIGHT = 0.0625  # degrees (225 arcsec); an 8 arcsec cone usually touches one cell
DEFAULT_BAND_HEIGHT = 1.0  # degrees; coarse partition folders of stored tables

# Floating-point guard added to every reach so that a pair exactly on the boundary is
# always a candidate; the exact filter decides.
REACH_PAD_DEG = 1e-9


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def zone_count(h: float) -> int:
    return int(math.ceil(180.0 / h))


LEAST_ZONE_HEIGHT = 0.005  # degrees (18 arcsec)


def zone_height_for(radius_arcsec: float, base: float = LEAST_ZONE_HEIGHT) -> float:
    """Zone height suited to a radius: four radii, so that a probe touches few cells and a cell
    of a dense field holds few sources beyond its matches."""
    return max(base, 4.0 * radius_arcsec / 3600.0)


def zone_of(dec, h: float) -> Column:
    last = zone_count(h) - 1
    z = F.floor((_c(dec) + 90.0) / F.lit(h))
    return F.least(F.greatest(z, F.lit(0)), F.lit(last)).cast("int")


def cells_in_zone(zone: Column, h: float) -> Column:
    centre = (zone.cast("double") + 0.5) * F.lit(h) - 90.0
    n = F.floor(F.lit(360.0) * F.cos(F.radians(centre)) / F.lit(h))
    return F.greatest(n, F.lit(1)).cast("int")


def cell_of(ra, zone: Column, h: float) -> Column:
    n = cells_in_zone(zone, h)
    return F.pmod(F.floor(_c(ra) / 360.0 * n), n).cast("int")


def band_of(dec, band_height: float = DEFAULT_BAND_HEIGHT) -> Column:
    last = int(math.ceil(180.0 / band_height)) - 1
    b = F.floor((_c(dec) + 90.0) / F.lit(band_height))
    return F.least(F.greatest(b, F.lit(0)), F.lit(last)).cast("int")


def with_cell(df: DataFrame, h: float, ra: str = "ra", dec: str = "dec") -> DataFrame:
    """Tag each row with the one grid cell holding its position."""
    zone = zone_of(dec, h)
    return df.select("*", zone.alias(ZONE_COL), cell_of(ra, zone, h).alias(CELL_COL))


def ra_half_width(dec, reach_deg: Column) -> Column:
    """Largest RA offset, in degrees, of any point of a cap of radius ``reach_deg``.

    A cap that contains a pole spans every RA.
    """
    dec = _c(dec)
    ratio = F.sin(F.radians(reach_deg)) / F.cos(F.radians(dec))
    return F.when(F.abs(dec) + reach_deg >= 90.0, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), ratio)))
    )


def with_covering_cells(
    df: DataFrame, h: float, reach_deg: Column, ra: str = "ra", dec: str = "dec"
) -> DataFrame:
    """One row per (input row, grid cell that a cap of ``reach_deg`` around it touches).

    No cell is listed twice for one row: RA indices run over at most one full turn of the
    zone. Inputs must hold valid positions (see ``sphere.valid_position``); an invalid Dec
    would make the sequence bounds meaningless.
    """
    reach = reach_deg + F.lit(REACH_PAD_DEG)
    half = "_cover_half_width"
    idx = "_cover_ra_index"
    zoned = df.select(
        "*",
        ra_half_width(dec, reach).alias(half),
        F.explode(F.sequence(zone_of(_c(dec) - reach, h), zone_of(_c(dec) + reach, h))).alias(ZONE_COL),
    )
    n = cells_in_zone(F.col(ZONE_COL), h)
    lo = F.floor((_c(ra) - F.col(half)) / 360.0 * n)
    hi = F.floor((_c(ra) + F.col(half)) / 360.0 * n)
    covered = zoned.select("*", F.explode(F.sequence(lo, F.least(hi, lo + n - 1))).alias(idx))
    keep = [c for c in df.columns] + [ZONE_COL]
    return covered.select(*keep, F.pmod(F.col(idx), n.cast("long")).cast("int").alias(CELL_COL))
