"""Sky tiles that hold few sources each, however crowded the sky: a tree of halved ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.functions import sphere

MOST_SOURCES = 200
DEEPEST_LEVEL = 20
#: Levels that are counted in one pass over the sources.
LEVELS_AT_ONCE = 7
#: Tiles of this level are so few, 65,536, that every executor can hold what is known of them.
_COARSE_LEVEL = 8
_TILE = ["level", "i", "j"]


def _index(value: Column, width: float) -> Column:
    """Number of the range of the deepest level that holds ``value``, exact at its bounds."""
    count = 1 << DEEPEST_LEVEL
    i = F.floor(value / width * count)
    i = F.when(value < i * width / count, i - 1).when(value >= (i + 1) * width / count, i + 1).otherwise(i)
    return F.least(i, F.lit(count - 1)).cast("int")


def _tiles(df: DataFrame, first: Column, last: Column, *keep: str) -> DataFrame:
    """One row for each source and level, with the source's tile of that level."""
    level = F.explode(F.sequence(first, last)).alias("level")
    up = F.lit(DEEPEST_LEVEL) - F.col("level")
    return df.select(*keep, "_i", "_j", level).select(*keep, "level", *[F.call_function("shiftright", F.col(f"_{a}"), up).alias(a) for a in "ij"])


def balanced_tiles(catalog: DataFrame, most: int = MOST_SOURCES) -> tuple[DataFrame, DataFrame]:
    """Tiles with at most ``most`` sources, and the catalog with the tile of each source.

    A tile with more is cut in the middle of its ``ra`` and ``dec`` range into four, down to level
    20. Both tables have ``level, ra_min, ra_max, dec_min, dec_max``; the first also ``sources``.
    Rows without a position are in no tile. Only tiles that are cut further are counted further.
    """
    placed = catalog.where(sphere.valid_position("ra", "dec"))
    placed = placed.withColumns({"_i": _index(F.pmod("ra", F.lit(360.0)), 360.0), "_j": _index(F.col("dec") + 90.0, 180.0)})
    placed = workspace.settle(placed)
    left, tiles = placed.select("_i", "_j"), None
    for first in range(0, DEEPEST_LEVEL + 1, LEVELS_AT_ONCE):
        last = min(first + LEVELS_AT_ONCE - 1, DEEPEST_LEVEL)
        counted = workspace.settle(_tiles(left, F.lit(first), F.lit(last)).groupBy(*_TILE).agg(F.count(F.lit(1)).alias("sources")))
        cut = counted.where((F.col("sources") > most) & (F.col("level") < DEEPEST_LEVEL)).select(*_TILE)
        whole = counted.join(cut, _TILE, "left_anti")
        inside = F.explode(F.array(*[F.struct((F.col("i") * 2 + a).alias("i"), (F.col("j") * 2 + b).alias("j")) for a in (0, 1) for b in (0, 1)]))
        quarters = cut.select((F.col("level") + 1).alias("level"), inside.alias("q")).select("level", "q.*")
        whole = whole.where(F.col("level") == first).unionByName(whole.where(F.col("level") > first).join(quarters, _TILE, "left_semi"))
        tiles = whole if tiles is None else tiles.unionByName(whole)
        crowded = cut.where(F.col("level") == last)
        if last == DEEPEST_LEVEL or crowded.isEmpty():
            break
        up = DEEPEST_LEVEL - last
        parent = [F.shiftright("_i", up) == F.col("i"), F.shiftright("_j", up) == F.col("j")]
        left = workspace.settle(left.join(crowded, parent, "left_semi"))
    tiles = workspace.settle(tiles)
    size = F.pow(F.lit(2.0), -F.col("level"))
    bounds = ["level", (F.col("i") * 360.0 * size).alias("ra_min"), ((F.col("i") + 1) * 360.0 * size).alias("ra_max"),
              (F.col("j") * 180.0 * size - 90.0).alias("dec_min"), ((F.col("j") + 1) * 180.0 * size - 90.0).alias("dec_max")]
    return tiles.select(*bounds, "sources"), _members(placed, tiles, catalog.columns).select(*catalog.columns, *bounds)


def _depths(small: DataFrame) -> DataFrame:
    """``_part_i, _part_j, _least, _most``: levels of the ``small`` tiles in each part of the sky."""
    up = F.col("level") - _COARSE_LEVEL
    part = [F.call_function("shiftright", F.col(a), up).alias(f"_part_{a}") for a in "ij"]
    return small.groupBy(*part).agg(F.min("level").alias("_least"), F.max("level").alias("_most"))


def _members(placed: DataFrame, tiles: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each source with its tile.

    A source is looked up at those levels only that the tiles around it have: large tiles are known
    everywhere, and smaller ones are mostly of one or two levels in one part of the sky.
    """
    large = tiles.where(F.col("level") <= _COARSE_LEVEL).select(*_TILE)
    small = tiles.where(F.col("level") > _COARSE_LEVEL)
    here = [F.shiftright(f"_{a}", DEEPEST_LEVEL - _COARSE_LEVEL).alias(f"_part_{a}") for a in "ij"]
    found = placed.select("*", *here).join(F.broadcast(_depths(small)), ["_part_i", "_part_j"], "left")
    in_large = _tiles(found.where(F.col("_least").isNull()), F.lit(0), F.lit(_COARSE_LEVEL), *columns).join(F.broadcast(large), _TILE)
    in_small = _tiles(found.where(F.col("_least").isNotNull()), F.col("_least"), F.col("_most"), *columns).join(small.select(*_TILE), _TILE)
    return in_large.unionByName(in_small)
