"""Cross-matches between catalogs and around named targets.

* Target jobs (cone searches, radius sweeps) probe with a handful of named positions, so
  their probe side is broadcast and the catalog is scanned once, map-side.
* Catalog-to-catalog jobs (tile catalog or current objects against the zoned catalog, the
  zoned catalog against itself) have catalog-sized probe sides: both sides shuffle on the
  sky cell keys, and adaptive execution splits cells of the dense cloud across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.functions import sphere
from skymatch.operators import groups, match
from skymatch.plans import inputs, zones
from skymatch.plans import tiles as tile_jobs
from skymatch.sources import store, tables, tiles

SWEEP_RADII = (1.0, 2.0, 4.0, 8.0, 16.0)


def target_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest sources of every target at 1, 2, 4, 8 and 16 arcsec."""
    swept = match.radius_sweep(
        inputs.sweep_targets(spark, data_dir), inputs.zone_catalog(spark, data_dir), SWEEP_RADII, 3, "target_id"
    )
    return swept.select("target_id", "radius", "match_rank", "source_id", "ra", "dec", "distance")


def cone_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source within 10 arcsec of each target, ranked nearest first, no limit."""
    ranked = match.crossmatch_nearest(
        inputs.sweep_targets(spark, data_dir), inputs.zone_catalog(spark, data_dir), 10.0, None, "target_id"
    )
    return ranked.select("target_id", "match_rank", "source_id", "ra", "dec", "distance")


def stored_catalog_cone_search(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Full rows of the stored tile catalog within 10 arcsec of each target, nearest first.

    ``stored`` names the folder of an earlier ``curate_tile_catalog``; without it the catalog is
    stored first. Only the sky bands of the targets are read.
    """
    if stored is None:
        stored = workspace.new_run_folder(spark, "tile_catalog")
        tile_jobs.curate_tile_catalog(spark, data_dir, stored)
    searched = inputs.sweep_targets(spark, data_dir)
    catalog, zone_height = store.read_near(spark, stored, searched, 10.0)
    ranked = match.crossmatch_nearest(
        searched, catalog, 10.0, None, "target_id", catalog_unique=True, stored_zone_height=zone_height
    )
    return ranked.select("target_id", "match_rank", "distance", *tiles.CATALOG_COLUMNS)


def stored_catalog_crossmatch(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Stored zoned sources within 8 arcsec of every uploaded position.

    ``stored`` names the folder of an earlier ``zone_catalog_to_sky_table``; without it the table
    is stored first. Only the sky bands that hold positions are read.
    """
    if stored is None:
        stored = workspace.new_run_folder(spark, "zone_sky_table")
        zones.zone_catalog_to_sky_table(spark, data_dir, stored)
    probes = inputs.upload_probes(spark, data_dir).select("upload_id", "line_no", "ra", "dec")
    catalog, zone_height = store.read_near(spark, stored, probes, 8.0)
    pairs = match.crossmatch(
        probes, catalog, 8.0, ("upload_id", "line_no"), catalog_unique=True, stored_zone_height=zone_height
    )
    return pairs.select(
        "upload_id", "line_no", "probe_ra", "probe_dec", "distance",
        "source_id", "ra", "dec", "w1mpro", "w2mpro", "cc_flags", "ph_qual",
    )


def cone_search_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest bright, clean sources within 16 arcsec of each target.

    The attribute filter applies before ranking; only id, position and distance return.
    """
    bright_clean = (F.col("w1mpro") < 15.0) & (F.col("cc_flags") == "0000")
    ranked = match.crossmatch_nearest(
        inputs.sweep_targets(spark, data_dir),
        inputs.zone_catalog(spark, data_dir, ("w1mpro", "cc_flags")),
        16.0,
        10,
        "target_id",
        where=bright_clean,
    )
    return ranked.select("target_id", "match_rank", "source_id", "ra", "dec", "distance")


def object_cone_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current moving-survey objects within 60 arcsec of each target, nearest first."""
    objects = inputs.object_probes(spark, data_dir)
    ranked = match.crossmatch_nearest(
        inputs.sweep_targets(spark, data_dir), objects, 60.0, None, "target_id", source_key="oid", catalog_unique=True
    )
    return ranked.select("target_id", "match_rank", "oid", "ra", "dec", "distance")


def objects_to_catalog_crossmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All zoned sources within 2 arcsec of each current object (catalog-to-catalog)."""
    pairs = match.crossmatch(
        inputs.object_probes(spark, data_dir),
        inputs.zone_catalog(spark, data_dir),
        2.0,
        "oid",
        probe_bound=inputs.object_versions(spark, data_dir),
    )
    return pairs.select("oid", "source_id", "probe_ra", "probe_dec", "ra", "dec", "distance")


def _tile_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        tile_jobs.tile_catalog(spark, data_dir)
        .where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
        .select(F.col("source_id").alias("tile_id"), "ra", "dec")
    )


def _zone_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.zone_catalog(spark, data_dir).withColumnRenamed("source_id", "zone_id")


def tile_to_zone_pairs(spark: SparkSession, data_dir: str, radius: float) -> DataFrame:
    return match.crossmatch(
        _tile_probes(spark, data_dir),
        _zone_targets(spark, data_dir),
        radius,
        "tile_id",
        source_key="zone_id",
        probe_bound=tile_jobs.read_tile_table(spark, data_dir),
    )


def tile_to_stored_zone_crossmatch(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """``tile_to_zone_crossmatch`` against the zoned catalog stored bucketed by sky cell.

    The zoned catalog is written once as a table bucketed on ``(sky_zone, sky_cell)``; the
    match then shuffles only the tile probes into those buckets and reads the catalog
    without an exchange, the layout a survey-sized catalog is kept in for repeated matching.
    """
    import uuid

    name = f"zone_catalog_buckets_{uuid.uuid4().hex[:12]}"
    store.bucket_by_sky(_zone_targets(spark, data_dir), name, buckets=buckets)
    catalog = spark.table(name)
    return match.crossmatch(
        _tile_probes(spark, data_dir),
        catalog,
        1.0,
        "tile_id",
        source_key="zone_id",
        stored_zone_height=store.stored_zone_height(spark, name),
        probe_bound=tile_jobs.read_tile_table(spark, data_dir),
    ).select("tile_id", "zone_id", "distance")


def tile_to_zone_crossmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tile source against the zoned catalog within 1 arcsec."""
    return tile_to_zone_pairs(spark, data_dir, 1.0).select("tile_id", "zone_id", "distance")


def zone_overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: sources, those with a tile counterpart within 1 arcsec, and the rest."""
    matched = tile_to_zone_pairs(spark, data_dir, 1.0).select(F.col("zone_id").alias("source_id")).distinct()
    sources = tables.read_table(spark, data_dir, "zone_sources").select("zone", "source_id").distinct()
    flagged = sources.join(matched.withColumn("_m", F.lit(1)), "source_id", "left")
    return flagged.groupBy("zone").agg(
        F.count(F.lit(1)).alias("sources"),
        F.count("_m").alias("matched"),
        (F.count(F.lit(1)) - F.count("_m")).alias("unmatched"),
    )


def mutual_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile and zoned sources that are each other's nearest within 2 arcsec.

    Nearest on each side is a partially aggregated ``min_by`` over the pairs; the answer is
    the pairs chosen from both sides.
    """
    pairs = tile_to_zone_pairs(spark, data_dir, 2.0).select("tile_id", "zone_id", "distance")
    best_for_tile = pairs.groupBy("tile_id").agg(F.min(F.struct("distance", "zone_id")).alias("b")).select(
        "tile_id", F.col("b.zone_id").alias("zone_id"), F.col("b.distance").alias("distance")
    )
    best_for_zone = pairs.groupBy("zone_id").agg(F.min(F.struct("distance", "tile_id")).alias("b")).select(
        "zone_id", F.col("b.tile_id").alias("tile_id")
    )
    return best_for_tile.join(best_for_zone, ["tile_id", "zone_id"], "inner").select("tile_id", "zone_id", "distance")


def infrared_master_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One catalog of both surveys, written and read back: bodies that are each other's best match
    once, with the measurements of both, and every other source on its own.
    """
    tile = tile_jobs.tile_catalog(spark, data_dir).select(
        F.col("source_id").alias("tile_id"), F.col("ra").alias("tile_ra"), F.col("dec").alias("tile_dec"), "w1mag", "w2mag"
    )
    zoned = tables.read_table(spark, data_dir, "zone_sources").distinct().select(
        F.col("source_id").alias("zone_id"), F.col("ra").alias("zone_ra"), F.col("dec").alias("zone_dec"), "w1mpro", "w2mpro"
    )
    pairs = workspace.settle(mutual_best_match(spark, data_dir))
    known = zoned.join(pairs, "zone_id", "left")
    both = known.where(F.col("tile_id").isNotNull()).join(tile, "tile_id", "right").withColumns(
        {"ra": F.col("tile_ra"), "dec": F.col("tile_dec")}
    )
    zoned_only = known.where(F.col("tile_id").isNull()).withColumns({"ra": F.col("zone_ra"), "dec": F.col("zone_dec")})
    master = both.unionByName(zoned_only, allowMissingColumns=True).select(
        "tile_id", "zone_id", "ra", "dec", "distance", "w1mag", "w2mag", "w1mpro", "w2mpro"
    )
    out_dir = out_dir or workspace.new_run_folder(spark, "infrared_master_catalog")
    store.cluster_by_sky(master, out_dir)
    return store.read_sky_table(spark, out_dir).select(*master.columns)


#: Middle of the moving survey (MJD), to which proper motions are carried.
SURVEY_MIDDLE = 59762.0
DAYS_PER_YEAR = 365.25


def proper_motion_crossmatch(spark: SparkSession, data_dir: str, epoch: float = SURVEY_MIDDLE) -> DataFrame:
    """Tile sources within 2 arcsec of each current object once carried along their proper
    motion to ``epoch``; ``ra`` and ``dec`` are the moved position.
    """
    rows = tile_jobs.read_tile_table(spark, data_dir).select(
        *tiles.curated_from_tokens(tile_jobs.LINE_KEYS), tiles.token("MeanObsMJD").try_cast("double").alias("observed")
    )
    sources = tiles.first_per_key(rows, "source_id", tile_jobs.LINE_KEYS)
    ra, dec = sphere.moved_position(
        "ra", "dec", F.col("PMRA").cast("double"), F.col("PMDec").cast("double"), (epoch - F.col("observed")) / DAYS_PER_YEAR
    )
    pairs = match.crossmatch(
        inputs.object_probes(spark, data_dir),
        sources.where(sphere.valid_position("ra", "dec")).select("source_id", ra.alias("ra"), dec.alias("dec")),
        2.0,
        "oid",
        catalog_unique=True,
        probe_bound=inputs.object_versions(spark, data_dir),
    )
    return pairs.select("oid", "source_id", "ra", "dec", "distance")


def _named_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.zone_catalog(spark, data_dir)


def _named_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.object_probes(spark, data_dir).withColumnRenamed("oid", "source_id")


#: Catalogs that callers can name, each read as ``source_id, ra, dec``.
NAMED_CATALOGS = {
    "catwise2020": tile_jobs.tile_catalog,
    "zone_sources": _named_zoned,
    "sky_objects": _named_objects,
}


def search_named_catalog(spark: SparkSession, data_dir: str, catalog: str = "catwise2020", radius: float = 8.0) -> DataFrame:
    """Sources of the catalog called ``catalog`` within ``radius`` arcsec of every uploaded position."""
    if catalog not in NAMED_CATALOGS:
        raise ValueError(f"unknown catalog {catalog!r}; known: {sorted(NAMED_CATALOGS)}")
    sources = NAMED_CATALOGS[catalog](spark, data_dir).select(F.col("source_id").cast("string").alias("source_id"), "ra", "dec")
    pairs = match.crossmatch(inputs.upload_probes(spark, data_dir), sources, radius, ("upload_id", "line_no"))
    return pairs.select(F.lit(catalog).alias("catalog"), "upload_id", "line_no", "source_id", "ra", "dec", "distance")


def named_catalog_crossmatch(spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(NAMED_CATALOGS)) -> DataFrame:
    """``search_named_catalog`` for each of ``names``, as one table."""
    return reduce(DataFrame.unionByName, [search_named_catalog(spark, data_dir, name) for name in names])


def objects_nearest_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current object's nearest tile source within 2 arcsec, with the match count."""
    tile = tile_jobs.tile_catalog(spark, data_dir).select("source_id", "ra", "dec")
    pairs = match.crossmatch(
        inputs.object_probes(spark, data_dir),
        tile,
        2.0,
        "oid",
        catalog_unique=True,
        probe_bound=inputs.object_versions(spark, data_dir),
    )
    return pairs.groupBy("oid").agg(
        F.min(F.struct("distance", "source_id")).alias("b"), F.count(F.lit(1)).alias("n_within")
    ).select("oid", F.col("b.source_id").alias("source_id"), F.col("b.distance").alias("distance"), "n_within")


def _zone_self_pairs(spark: SparkSession, data_dir: str, radius: float) -> DataFrame:
    """Distinct zoned source pairs ``a < b`` within ``radius`` arcsec of true angle."""
    z = inputs.zone_catalog(spark, data_dir)
    probes = z.select(F.col("source_id").alias("id_a"), "ra", "dec")
    pairs = match.candidate_pairs(probes, z, radius, radius_model="exact", distance_col="separation")
    return (
        pairs.where(F.col("id_a") < F.col("source_id"))
        .select("id_a", F.col("source_id").alias("id_b"), "separation")
        .dropDuplicates(["id_a", "id_b"])
    )


def catalog_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zoned source pairs within 1 arcsec of each other, each pair once."""
    return _zone_self_pairs(spark, data_dir, 1.0)


def friends_of_friends_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friends-of-friends groups at a 3 arcsec linking length.

    Friends are pairs within 3 arcsec; groups are connected components of that relation,
    labelled by their smallest source id.
    """
    z = inputs.zone_catalog(spark, data_dir)
    nodes = z.where(F.col("ra").isNotNull() & F.col("dec").isNotNull()).select(F.col("source_id").alias("id"))
    edges = _zone_self_pairs(spark, data_dir, 3.0).select(F.col("id_a").alias("u"), F.col("id_b").alias("v"))
    labels = groups.connected_components(nodes, edges, "id")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("id").alias("source_id"), "group_id", "group_size")


def one_to_one_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects assigned to zoned sources one-to-one within 2 arcsec, closest pairs first."""
    pairs = match.crossmatch(
        inputs.object_probes(spark, data_dir),
        inputs.zone_catalog(spark, data_dir),
        2.0,
        "oid",
        radius_model="exact",
        distance_col="separation",
        probe_bound=inputs.object_versions(spark, data_dir),
    ).select("oid", "source_id", "separation")
    return groups.greedy_matching(pairs, "oid", "source_id", ["separation", "oid", "source_id"]).select(
        "oid", "source_id", "separation"
    )
