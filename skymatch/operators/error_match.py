"""Matching by position errors: each pair has its own limit, and a match its likelihood ratio.

Sources are grouped by the size of their position errors, in powers of two. Two groups are matched
at once with the largest radius that their errors allow, so a few badly measured sources do not
widen the search for all others.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.functions import sphere
from skymatch.operators import match

MAX_DEVIATION = 3.0
#: Radius in arcsec within which a source's neighbours are counted.
CROWDING_RADIUS = 60.0
_LEAST_CLASS = 1.0
_WHOLE_SKY = 180.0 * 3600.0


def error_class(ra_error: Column, dec_error: Column) -> Column:
    """The larger error in arcsec, rounded up to a power of two; 1 at least."""
    larger = F.greatest(F.abs(ra_error), F.abs(dec_error), F.lit(_LEAST_CLASS))
    return F.pow(F.lit(2.0), F.ceil(F.log2(larger)))


def _usable(df: DataFrame) -> DataFrame:
    errors = [F.col(c).cast("double") for c in ("sigra", "sigdec")]
    df = df.withColumns(dict(zip(("sigra", "sigdec"), errors))).where(sphere.valid_position("ra", "dec"))
    return df.where(reduce(lambda a, b: a & b, [F.abs(e) < math.inf for e in errors]))


def match_by_errors(
    probes: DataFrame, catalog: DataFrame, probe_key: str, source_key: str, max_deviation: float = MAX_DEVIATION,
    crowding_radius: float = CROWDING_RADIUS,
) -> DataFrame:
    """``probe_key, source_key, separation, deviation, likelihood_ratio`` of every match.

    Both tables have their key, ``ra``, ``dec`` (degrees), ``sigra`` and ``sigdec`` (arcsec), each
    source once. ``deviation`` is the distance in units of the combined errors, and a pair matches up
    to ``max_deviation``. ``likelihood_ratio`` weighs how likely a counterpart lies at that place
    against how likely an unrelated source does, given the density of sources around the probe.
    Sources without a position or an error never match.
    """
    classes = error_class(F.col("sigra"), F.col("sigdec"))
    probes = _usable(probes).select(probe_key, "ra", "dec", F.col("sigra").alias("_ra_error"), F.col("sigdec").alias("_dec_error"), classes.alias("_probe_class"))
    catalog = _usable(catalog).select(source_key, "ra", "dec", "sigra", "sigdec", classes.alias("_class"))
    probes, catalog = workspace.settle(probes), workspace.settle(catalog)
    # A few dozen powers of two at most, whatever the size of the catalogs.
    sizes = [[r[0] for r in df.select(c).distinct().collect()] for df, c in ((probes, "_probe_class"), (catalog, "_class"))]
    near = []
    for of_probe in sizes[0]:
        for of_source in sizes[1]:
            radius = min(max_deviation * math.hypot(of_probe, of_source), _WHOLE_SKY)
            near.append(match.candidate_pairs(
                probes.where(F.col("_probe_class") == of_probe), catalog.where(F.col("_class") == of_source), radius,
                radius_model="exact", distance_col="separation",
            ))
    if not near:
        return probes.join(catalog.drop("ra", "dec"), F.lit(False)).select(probe_key, source_key, *[F.lit(0.0).alias(c) for c in ("separation", "deviation", "likelihood_ratio")])
    # Differences are taken in degrees first: small ones then keep all their digits.
    turn, rise = F.radians(F.col("ra") - F.col("probe_ra")), F.radians(F.col("dec") - F.col("probe_dec"))
    d1, d2 = F.radians("probe_dec"), F.radians("dec")
    aside = F.cos(d2) * F.pow(F.sin(turn / 2.0), 2)
    chord = F.sqrt(F.pow(F.sin(rise / 2.0), 2) + F.cos(d1) * aside)
    direction = F.atan2(F.sin(turn) * F.cos(d2), F.sin(rise) + 2.0 * F.sin(d1) * aside)
    sx, sy = F.hypot("_ra_error", "sigra"), F.hypot("_dec_error", "sigdec")
    deviation = F.hypot(F.col("separation") * F.sin(direction) / sx, F.col("separation") * F.cos(direction) / sy)
    exact = F.degrees(2.0 * F.asin(F.least(chord, F.lit(1.0)))) * sphere.ARCSEC_PER_DEG
    matches = reduce(DataFrame.unionByName, near).where((sx > 0) & (sy > 0)).withColumn("separation", exact)
    matches = matches.select(probe_key, "probe_ra", "probe_dec", source_key, "separation", deviation.alias("deviation"), (sx * sy).alias("_spread"))
    matches = workspace.settle(matches.where(F.col("deviation") <= max_deviation))
    centres = matches.select(probe_key, F.col("probe_ra").alias("ra"), F.col("probe_dec").alias("dec")).dropDuplicates([probe_key])
    crowd = match.candidate_pairs(centres, catalog.select(source_key, "ra", "dec"), crowding_radius, radius_model="exact")
    crowd = crowd.groupBy(probe_key).agg(F.count(F.lit(1)).alias("_n"))
    density = F.greatest(F.coalesce("_n", F.lit(1)), F.lit(1)) / (math.pi * crowding_radius**2)
    ratio = F.exp(-F.pow("deviation", F.lit(2)) / 2.0) / (2.0 * math.pi * F.col("_spread") * density)
    return matches.join(crowd, probe_key, "left").select(probe_key, source_key, "separation", "deviation", ratio.alias("likelihood_ratio"))
