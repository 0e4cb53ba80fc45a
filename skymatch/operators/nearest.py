"""The nearest source at any distance, by branch and bound over cubes around the sky.

Positions are points on the unit sphere, so neither the poles nor the turn of RA need care. Space is
cut into cubes, each into smaller ones. At least one source lies in an occupied cube, so the farthest
corner of the best cube limits how far the nearest source can be, and every cube that begins beyond
is dropped. The few cubes that are left are opened further, down to single sources. The first limit
comes from the smallest occupied cube around the probe itself, so few cubes are ever opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.functions import sphere

#: Halvings of the cube around the sky at each step; the last cubes are 1.6 arcsec wide.
LEVELS = (3, 6, 10, 14, 18)
#: Up to this level the sphere meets some 20,000 cubes at most, which every executor can hold.
_BROADCAST_LEVEL = 6
#: Cubes down to this level, 100 arcsec wide, are tried for a first limit.
_BOUND_LEVEL = 12
_AXES = ("x", "y", "z")
#: Rounding errors of squared distances stay below.
_SLACK = 1e-15


def _point(ra: str, dec: str) -> dict[str, Column]:
    a, d = F.radians(ra), F.radians(dec)
    return {"_x": F.cos(d) * F.cos(a), "_y": F.cos(d) * F.sin(a), "_z": F.sin(d)}


def _cube(level: int) -> list[Column]:
    """Number of the cube along each axis that holds a point."""
    last = (1 << level) - 1
    return [F.least(F.floor((F.col(f"_{a}") + 1.0) * (1 << level) / 2.0), F.lit(last)).cast("int").alias(a) for a in _AXES]


def _reach(size: float | Column, farthest: bool) -> Column:
    """Squared distance from a row's point to the nearest or the farthest place of its cube."""
    total = F.lit(0.0)
    for axis in _AXES:
        low = F.col(axis) * size - 1.0 - F.col(f"_{axis}")
        high = low + size
        off = F.greatest(F.abs(low), F.abs(high)) if farthest else F.greatest(low, -high, F.lit(0.0))
        total += F.pow(off, F.lit(2))
    return total


def _within(near: Column, bound: Column) -> Column:
    return near <= bound * (1.0 + 1e-9) + _SLACK


def _first_bound(probes: DataFrame, occupied: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and ``bound``: the squared distance within which a source is sure to lie.

    It reaches to the farthest corner of the smallest occupied cube that holds the probe, or across
    the sphere where no cube below the whole sky does.
    """
    levels = F.explode(F.sequence(F.lit(1), F.lit(_BOUND_LEVEL))).alias("level")
    up = F.lit(_BOUND_LEVEL) - F.col("level")
    cube = [F.call_function("shiftright", F.col(a), up).alias(a) for a in _AXES]
    held = occupied.select(*[F.shiftright(a, LEVELS[-1] - _BOUND_LEVEL).alias(a) for a in _AXES]).distinct()
    held = held.select(*_AXES, levels).select("level", *cube).distinct()
    own = probes.select(*columns, *_cube(_BOUND_LEVEL)).select(*columns, *_AXES, levels).select(*columns, "level", *cube)
    own = own.join(held.withColumn("held", F.lit(True)), ["level", *_AXES], "left")
    size = F.pow(F.lit(2.0), 1 - F.col("level"))
    return own.groupBy(*columns).agg(F.coalesce(F.min(F.when(F.col("held"), _reach(size, True))), F.lit(4.0)).alias("bound"))


def nearest_source(probes: DataFrame, catalog: DataFrame, probe_keys: Sequence[str], source_key: str = "source_id") -> DataFrame:
    """For each probe ``probe_keys``, the ``source_key, ra, dec, distance`` of the nearest source.

    Both tables have ``ra`` and ``dec``; probes are told apart by their keys. ``distance`` is in
    arcsec as in matching by radius. Equal distances go to the smaller key. Without sources there
    are no rows, and rows without a position are left out.
    """
    keys = list(probe_keys)
    deepest = LEVELS[-1]
    # Sources at one place are equally far, so the smallest key stands for them.
    sources = catalog.where(sphere.valid_position("ra", "dec")).groupBy("ra", "dec").agg(F.min(F.struct(source_key)).alias("s"))
    sources = workspace.settle(sources.withColumns(_point("ra", "dec")).select(f"s.{source_key}", "ra", "dec", *_cube(deepest)))
    occupied = sources.select(*_AXES).distinct()
    point = ["probe_ra", "probe_dec", "_x", "_y", "_z"]
    front = probes.where(sphere.valid_position("ra", "dec")).select(*keys, F.col("ra").alias("probe_ra"), F.col("dec").alias("probe_dec"))
    front = _first_bound(front.withColumns(_point("probe_ra", "probe_dec")), occupied, keys + point)
    front = front.withColumn("cubes", F.array(F.struct(F.lit(0.0).alias("near"), *[F.lit(0).alias(a) for a in _AXES])))
    for before, level in zip((0, *LEVELS), LEVELS):
        inner = occupied.select(*[F.shiftright(a, deepest - level).alias(a) for a in _AXES])
        parent = [F.shiftright(a, level - before).alias(f"_in_{a}") for a in _AXES]
        # At most 4,096 cubes lie in one; some 400 meet the sphere.
        inner = inner.groupBy(*parent).agg(F.collect_set(F.struct(*_AXES)).alias("inner"))
        if level <= _BROADCAST_LEVEL:
            inner = F.broadcast(inner)
        opened = front.select(*keys, *point, "bound", F.explode("cubes").alias("c")).select(*keys, *point, "bound", *[F.col(f"c.{a}").alias(f"_in_{a}") for a in _AXES])
        cubes = opened.join(inner, [f"_in_{a}" for a in _AXES]).select(*keys, *point, "bound", F.inline("inner"))
        measured = cubes.select(*keys, *point, "bound", _reach(2.0 / (1 << level), True).alias("far"), F.struct(_reach(2.0 / (1 << level), False).alias("near"), *_AXES).alias("c"))
        # Most cubes are dropped here, before any are brought together.
        measured = measured.where(_within(F.col("c.near"), F.col("bound")))
        found = measured.groupBy(*keys, *point).agg(F.least(F.min("bound"), F.min("far")).alias("bound"), F.collect_list("c").alias("cubes"))
        front = found.select(*keys, *point, "bound", F.filter("cubes", lambda c: _within(c["near"], F.col("bound"))).alias("cubes"))
    pairs = front.select(*keys, "probe_ra", "probe_dec", F.inline("cubes")).join(sources, list(_AXES))
    separation = sphere.separation_arcsec("probe_ra", "probe_dec", "ra", "dec")
    best = pairs.groupBy(*keys, "probe_dec").agg(F.min(F.struct(separation.alias("separation"), source_key, "ra", "dec")).alias("best"))
    distance = sphere.reported_distance(F.col("best.separation"), sphere.radius_scale("probe_dec"))
    return best.select(*keys, F.col(f"best.{source_key}").alias(source_key), "best.ra", "best.dec", distance.alias("distance"))
