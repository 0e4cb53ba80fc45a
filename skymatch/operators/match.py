"""Distributed spherical distance joins: cross-match, k-nearest, radius sweeps and cones.

Every join here is an equi-join on the sky grid (``functions.grid``) followed by an exact
distance filter, so Spark never plans a Cartesian product or a nested-loop join:

* the catalog side gets one ``(sky_zone, sky_cell)`` per row and is only scanned and
  tagged - it is never exploded, sorted or de-duplicated as a whole;
* the probe side is exploded into the cells its cone can touch (one to a few rows each);
* when the exploded probe side is proven small by a bounded count, it is broadcast and the
  catalog streams through a map-only hash join; otherwise both sides are shuffled on the
  cell keys and adaptive execution splits hot cells (dense clouds) across tasks.

Catalogs may hold exact repeated rows. Copies share a source key and give identical pairs,
so repeats are removed from the (small) match output rather than from the whole catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymatch.functions import grid, sphere

DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_CONF = "spark.skymatch.broadcastProbeRows"

_SCALE = "_probe_scale"


def _as_list(x) -> list[str]:
    if x is None:
        return []
    if isinstance(x, str):
        return [x]
    return list(x)


def normalise_limit(k: int | None) -> int | None:
    """Per-probe limit with the service's rules: None or 0 mean no limit, -k acts as k."""
    if k is None or k == 0:
        return None
    return abs(int(k))


def _check_radius(radius: float) -> float:
    radius = float(radius)
    if not radius >= 0.0:
        raise ValueError(f"radius must be a non-negative number of arcsec, got {radius!r}")
    return radius


def broadcast_row_limit(spark) -> int:
    value = spark.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counted on the executors."""
    return df.count() <= max_rows


def cells_per_probe_bound(reach_deg: float, h: float) -> int:
    """Most grid cells one probe's cap of radius ``reach_deg`` can be listed in.

    A cap spans at most ``floor(2r/h) + 2`` zones. Away from the poles it covers about
    ``2r/h + 2`` cells of a zone; a cap near a pole lies in zones of at most
    ``2 pi (2r/h + 1)`` cells. The larger of the two bounds every zone.
    """
    import math

    zones = math.floor(2.0 * reach_deg / h) + 2
    per_zone = max(math.ceil(2.0 * reach_deg / h) + 2, math.ceil(2.0 * math.pi * (2.0 * reach_deg / h + 1.0)) + 2)
    return zones * per_zone


def candidate_pairs(
    probes: DataFrame,
    catalog: DataFrame,
    radius: float,
    *,
    radius_model: str = "wgs84",
    zone_height: float | None = None,
    broadcast: bool | None = None,
    probe_bound: DataFrame | None = None,
    stored_zone_height: float | None = None,
    distance_col: str = "distance",
    ra: str = "ra",
    dec: str = "dec",
) -> DataFrame:
    """All (probe, catalog row) pairs within ``radius`` arcsec, repeats of the catalog kept.

    ``probes`` holds ``ra`` and ``dec`` plus any key or payload columns; these come out as
    ``probe_ra``, ``probe_dec`` and the other probe columns. The catalog's columns pass
    through untouched. ``distance`` is the separation divided by the radius model's scale
    at the probe's Dec, and a pair matches when ``distance <= radius``.

    ``broadcast``: None broadcasts the exploded probe side when a bounded count of probes
    times the most cells a probe can be listed in stays within
    ``spark.skymatch.broadcastProbeRows``; True or False force the strategy.
    ``probe_bound`` is a frame with at least as many rows as ``probes`` that needs no shuffle
    (for example the lines a probe table was aggregated from); counting it instead of an
    aggregated probe side keeps the size check a short map-only scan.

    ``stored_zone_height`` says the catalog already carries ``sky_zone`` and ``sky_cell``
    computed at that height (a table written by ``sources.store.bucket_by_sky``): the probes
    are cut on the same grid and the join uses the stored keys, so a catalog bucketed on
    them is read bucket by bucket and never shuffled.
    """
    radius = _check_radius(radius)
    h = stored_zone_height or zone_height or grid.zone_height_for(radius * 1.01)
    probe_cols = [c for c in probes.columns if c not in (ra, dec)]
    clash = set(probe_cols) & (set(catalog.columns) - {grid.ZONE_COL, grid.CELL_COL})
    if clash:
        raise ValueError(f"probe and catalog columns collide: {sorted(clash)}")

    p = probes.where(sphere.valid_position(ra, dec)).select(
        *probe_cols,
        F.col(ra).alias("probe_ra"),
        F.col(dec).alias("probe_dec"),
        sphere.radius_scale(dec, radius_model).alias(_SCALE),
    )
    if broadcast is None:
        max_reach = radius * sphere.LEGACY_SCALE_EQUATOR / (1.0 - sphere.LEGACY_ECC2) ** 1.5 / 3600.0
        per_probe = cells_per_probe_bound(max_reach + grid.REACH_PAD_DEG, h)
        bound = p if probe_bound is None else probe_bound
        broadcast = fits_broadcast(bound, broadcast_row_limit(probes.sparkSession) // per_probe)

    reach = F.lit(radius) * F.col(_SCALE) / sphere.ARCSEC_PER_DEG
    p = grid.with_covering_cells(p, h, reach, "probe_ra", "probe_dec")

    c = catalog.where(sphere.valid_position(ra, dec))
    if stored_zone_height is None:
        c = grid.with_cell(c, h, ra, dec)

    if broadcast:
        p = F.broadcast(p)

    joined = p.join(c, [grid.ZONE_COL, grid.CELL_COL], "inner")
    distance = sphere.separation_arcsec("probe_ra", "probe_dec", ra, dec) / F.col(_SCALE)
    out_cols = [x for x in p.columns if x not in (grid.ZONE_COL, grid.CELL_COL, _SCALE)]
    out_cols += [x for x in catalog.columns if x not in (grid.ZONE_COL, grid.CELL_COL)]
    return joined.select(*out_cols, distance.alias(distance_col)).where(F.col(distance_col) <= F.lit(radius))


def crossmatch(
    probes: DataFrame,
    catalog: DataFrame,
    radius: float,
    probe_keys: Sequence[str] | str,
    *,
    source_key: str = "source_id",
    where: Column | str | None = None,
    catalog_unique: bool = False,
    **options,
) -> DataFrame:
    """Many-to-many inner join of probes to catalog rows within ``radius`` arcsec.

    An unmatched probe gives no row; a source near two probes appears twice. ``where``
    filters the catalog before matching. Repeated catalog rows (same ``source_key``) give
    one pair unless ``catalog_unique`` says there are none to remove.
    """
    if where is not None:
        catalog = catalog.where(where)
    pairs = candidate_pairs(probes, catalog, radius, **options)
    if catalog_unique:
        return pairs
    return pairs.dropDuplicates(_as_list(probe_keys) + [source_key])


def rank_matches(
    pairs: DataFrame,
    probe_keys: Sequence[str] | str,
    k: int | None = None,
    *,
    source_key: str = "source_id",
    distance_col: str = "distance",
    rank_col: str = "match_rank",
    dedup: bool = True,
) -> DataFrame:
    """Rank each probe's matches by distance, then source key, keeping ranks 1..k.

    ``dense_rank`` gives copies of one source the same rank, so repeats are dropped after
    ranking inside the same hash partitioning - one shuffle on the probe keys in total, and
    Spark applies the rank limit map-side (``WindowGroupLimit``) before that shuffle.
    """
    keys = _as_list(probe_keys)
    k = normalise_limit(k)
    w = Window.partitionBy(*keys).orderBy(F.col(distance_col), F.col(source_key))
    ranked = pairs.withColumn(rank_col, F.dense_rank().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(k))
    if dedup:
        ranked = ranked.dropDuplicates(keys + [source_key])
    return ranked


def crossmatch_nearest(
    probes: DataFrame,
    catalog: DataFrame,
    radius: float,
    k: int | None,
    probe_keys: Sequence[str] | str,
    *,
    source_key: str = "source_id",
    where: Column | str | None = None,
    catalog_unique: bool = False,
    **options,
) -> DataFrame:
    """The k nearest catalog sources within ``radius`` of each probe (per probe, not global).

    ``k`` follows the service's limit rules (None or 0: all; negative: absolute value).
    """
    if where is not None:
        catalog = catalog.where(where)
    pairs = candidate_pairs(probes, catalog, radius, **options)
    return rank_matches(
        pairs,
        probe_keys,
        k,
        source_key=source_key,
        distance_col=options.get("distance_col", "distance"),
        dedup=not catalog_unique,
    )


def radius_sweep(
    probes: DataFrame,
    catalog: DataFrame,
    radii: Sequence[float],
    k: int | None,
    probe_keys: Sequence[str] | str,
    *,
    source_key: str = "source_id",
    catalog_unique: bool = False,
    **options,
) -> DataFrame:
    """The k nearest sources of each probe at each radius, from one join at the largest.

    Cones are cumulative, so the ranks within a smaller radius are a prefix of those within
    the largest: rank once, then keep ``distance <= r`` and ``rank <= k`` per radius.
    """
    radii = sorted({float(r) for r in radii})
    ranked = crossmatch_nearest(
        probes,
        catalog,
        radii[-1],
        k,
        probe_keys,
        source_key=source_key,
        catalog_unique=catalog_unique,
        **options,
    )
    dist = options.get("distance_col", "distance")
    return ranked.withColumn(
        "radius", F.explode(F.array(*[F.lit(r) for r in radii]))
    ).where(F.col(dist) <= F.col("radius"))


def cone_search(
    catalog: DataFrame,
    ra: float,
    dec: float,
    radius: float = 10.0,
    limit: int | None = None,
    columns: Sequence[str] | None = None,
    *,
    where: Column | str | None = None,
    radius_model: str = "wgs84",
    frame: str = "ra",
    source_key: str = "source_id",
    distance_col: str = "distance",
    ra_col: str = "ra",
    dec_col: str = "dec",
    layout: dict | None = None,
) -> DataFrame:
    """Sources within ``radius`` arcsec of one literal position, nearest first.

    The Dec band and RA window are literal range predicates, so Parquet row-group
    statistics prune the scan before the exact distance filter. With the ``layout`` of a
    sky-clustered table (``sources.store.read_layout``), predicates on its stored
    ``sky_band`` and ``sky_zone`` keys also prune partition folders and sorted row groups.
    ``frame="lon"`` takes ``ra`` as the stored longitude (true RA minus 180), the
    service's behaviour for callers who send true RA.
    """
    import math

    radius = _check_radius(radius)
    if frame == "lon":
        ra = (ra + 180.0) % 360.0
    elif frame != "ra":
        raise ValueError("frame must be 'ra' or 'lon'")
    if not (math.isfinite(ra) and math.isfinite(dec) and -90.0 <= dec <= 90.0):
        raise ValueError(f"invalid position ({ra}, {dec})")
    if where is not None:
        catalog = catalog.where(where)

    s = math.sin(math.radians(dec))
    scale = (
        1.0
        if radius_model == "exact"
        else sphere.LEGACY_SCALE_EQUATOR / (1.0 - sphere.LEGACY_ECC2 * s * s) ** 1.5
    )
    reach = radius * scale / 3600.0 + grid.REACH_PAD_DEG
    pred = F.col(dec_col).between(dec - reach, dec + reach)
    if layout:
        pred &= _stored_key_window(layout, dec, reach)
    if abs(dec) + reach < 90.0:
        half = math.degrees(math.asin(min(1.0, math.sin(math.radians(reach)) / math.cos(math.radians(dec)))))
        lo, hi = ra - half, ra + half
        if lo < 0.0:
            pred &= (F.col(ra_col) >= lo + 360.0) | (F.col(ra_col) <= hi)
        elif hi >= 360.0:
            pred &= (F.col(ra_col) >= lo) | (F.col(ra_col) <= hi - 360.0)
        else:
            pred &= F.col(ra_col).between(lo, hi)

    distance = sphere.separation_arcsec(F.lit(ra), F.lit(dec), ra_col, dec_col) / F.lit(scale)
    out = (
        catalog.where(pred & sphere.valid_position(ra_col, dec_col))
        .withColumn(distance_col, distance)
        .where(F.col(distance_col) <= F.lit(radius))
    )
    if columns is not None:
        keep = list(dict.fromkeys([source_key, ra_col, dec_col, *columns, distance_col]))
        out = out.select(*keep)
    out = out.orderBy(distance_col, source_key)
    k = normalise_limit(limit)
    return out.limit(k) if k is not None else out


def _stored_key_window(layout: dict, dec: float, reach: float) -> Column:
    """Predicates on a sky-clustered table's stored keys covering ``dec +- reach``."""
    import math

    def index(value: float, height: float, count: int) -> int:
        return min(max(int(math.floor((value + 90.0) / height)), 0), count - 1)

    band_h = float(layout["band_height"])
    zone_h = float(layout["zone_height"])
    n_band = int(math.ceil(180.0 / band_h))
    n_zone = grid.zone_count(zone_h)
    return F.col(grid.BAND_COL).between(
        index(dec - reach, band_h, n_band), index(dec + reach, band_h, n_band)
    ) & F.col(grid.ZONE_COL).between(index(dec - reach, zone_h, n_zone), index(dec + reach, zone_h, n_zone))


def cone_search_where(
    catalog: DataFrame,
    ra: float,
    dec: float,
    radius: float,
    where: Column | str | None = None,
    distance_col: str = "distance",
    limit: int | None = 10,
    **options,
) -> DataFrame:
    """Cone search with an attribute predicate applied before the limit.

    Returns only the source key, the position and the distance, under ``distance_col``.
    """
    key = options.get("source_key", "source_id")
    ra_col = options.get("ra_col", "ra")
    dec_col = options.get("dec_col", "dec")
    return cone_search(
        catalog, ra, dec, radius, limit, where=where, distance_col=distance_col, **options
    ).select(key, ra_col, dec_col, distance_col)
