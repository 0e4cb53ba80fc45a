"""Cross-match jobs over uploaded position lists, as the cross-match service answers them.

Probes are the good lines of ``probe_uploads`` identified by ``(upload_id, line_no)``;
the catalog is ``zone_sources``. Upload probe sets are small next to a survey catalog, so
the matcher normally broadcasts the exploded probes (after a bounded count) and streams
the catalog through a map-only join; the match output is then de-duplicated and ranked
with one shuffle on the probe key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymatch import workspace
from skymatch.functions import sphere
from skymatch.operators import match
from skymatch.plans import inputs
from skymatch.sources import positions
from skymatch.sources.writers import write_matches

PROBE_KEYS = ("upload_id", "line_no")
SERVICE_RADIUS = 8.0
SWEEP_RADII = (1.0, 2.0, 4.0, 8.0, 16.0)
DISTANCE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)

PAIR_COLUMNS = ("upload_id", "line_no", "probe_ra", "probe_dec", "source_id", "ra", "dec", "distance")


def read_position_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed probes of every upload; order and repeated lines kept, bad lines left out."""
    return inputs.upload_probes(spark, data_dir)


def upload_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded line that is neither a probe nor skipped, with the first failing reason."""
    return positions.position_rejects(inputs.upload_lines(spark, data_dir), PROBE_KEYS)


def upload_pairs(
    spark: SparkSession, data_dir: str, radius: float = SERVICE_RADIUS, **options
) -> DataFrame:
    probes = inputs.upload_probes(spark, data_dir)
    catalog = inputs.zone_catalog(spark, data_dir)
    return match.crossmatch(probes, catalog, radius, PROBE_KEYS, **options)


def upload_crossmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalog sources within 8 arcsec (service units) of every uploaded position."""
    return upload_pairs(spark, data_dir).select(*PAIR_COLUMNS)


def crossmatch_true_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``upload_crossmatch`` but within 8 arcsec of true angle, without latitude scaling."""
    return upload_pairs(spark, data_dir, radius_model="exact").select(*PAIR_COLUMNS)


def crossmatch_legacy_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's answer for callers who send true RA: the search lands 180 degrees away.

    Each probe is searched at ``(ra + 180) mod 360``; ``probe_ra`` stays the given RA.
    """
    probes = inputs.upload_probes(spark, data_dir).select(
        *PROBE_KEYS,
        F.col("ra").alias("given_ra"),
        F.pmod(F.col("ra") + 180.0, F.lit(360.0)).alias("ra"),
        "dec",
    )
    pairs = match.crossmatch(probes, inputs.zone_catalog(spark, data_dir), SERVICE_RADIUS, PROBE_KEYS)
    return pairs.select(
        *PROBE_KEYS,
        F.col("given_ra").alias("probe_ra"),
        "probe_dec",
        "source_id",
        "ra",
        "dec",
        "distance",
        F.col("probe_ra").alias("search_ra"),
    )


def _nearest(spark, data_dir, k, where=None, radius=SERVICE_RADIUS) -> DataFrame:
    probes = inputs.upload_probes(spark, data_dir)
    extra = ("cc_flags", "ext_flg", "ph_qual") if where is not None else ()
    catalog = inputs.zone_catalog(spark, data_dir, extra)
    ranked = match.crossmatch_nearest(probes, catalog, radius, k, PROBE_KEYS, where=where)
    return ranked.select(*PAIR_COLUMNS, "match_rank")


def crossmatch_quality_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest clean sources per probe within 8 arcsec; the filter comes first."""
    clean = (
        (F.col("cc_flags") == "0000") & (F.col("ext_flg") == 0) & F.col("ph_qual").startswith("A")
    )
    return _nearest(spark, data_dir, 3, where=clean)


def batch_crossmatch_to_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten nearest sources within 8 arcsec per probe, written in probe order, nearest first.

    Returns the written file read back, so the result is what a consumer of the file sees.
    """
    ranked = _nearest(spark, data_dir, 10)
    out_dir = out_dir or workspace.new_run_folder(spark, "batch_crossmatch_to_file")
    write_matches(ranked, out_dir, order=("upload_id", "line_no", "match_rank"))
    schema = T.StructType(
        [
            T.StructField("upload_id", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("probe_ra", T.DoubleType()),
            T.StructField("probe_dec", T.DoubleType()),
            T.StructField("source_id", T.LongType()),
            T.StructField("ra", T.DoubleType()),
            T.StructField("dec", T.DoubleType()),
            T.StructField("distance", T.DoubleType()),
            T.StructField("match_rank", T.IntegerType()),
        ]
    )
    return spark.read.schema(schema).json(out_dir)


def upload_crossmatch_limited(spark: SparkSession, data_dir: str, ks=(3, 0, -2)) -> DataFrame:
    """The k nearest per probe for each k, with the service's rules: 0 is no limit, -k is k.

    All k share one join and one ranking; each k is a filter on the rank.
    """
    limits = [(int(k), match.normalise_limit(k)) for k in ks]
    ranked = _nearest(spark, data_dir, None)
    per_k = F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.lit(lim if lim is not None else 2**31 - 1).alias("lim"))
            for k, lim in limits
        ]
    )
    return (
        ranked.withColumn("_k", F.explode(per_k))
        .where(F.col("match_rank") <= F.col("_k.lim"))
        .select(F.col("_k.k").alias("k"), *PROBE_KEYS, "match_rank", "source_id", "distance")
    )


def unmatched_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probes with no catalog source within 8 arcsec (an anti join against the matches)."""
    probes = inputs.upload_probes(spark, data_dir)
    matched = upload_pairs(spark, data_dir).select(*PROBE_KEYS).distinct()
    return probes.join(matched, list(PROBE_KEYS), "left_anti").select(*PROBE_KEYS, "ra", "dec")


def _per_probe_pairs(spark, data_dir, radius) -> DataFrame:
    """One row per probe that has matches: pair count and nearest distance, repeats removed.

    The catalog's copies are removed in the same hash partitioning on the probe key that
    the per-probe aggregate uses, so this costs one shuffle of the match output.
    """
    probes = inputs.upload_probes(spark, data_dir)
    pairs = match.candidate_pairs(probes, inputs.zone_catalog(spark, data_dir), radius)
    return (
        pairs.repartition(*PROBE_KEYS)
        .dropDuplicates([*PROBE_KEYS, "source_id"])
        .groupBy(*PROBE_KEYS)
        .agg(
            F.min_by(F.struct("distance", "source_id"), F.struct("distance", "source_id")).alias("near"),
            *[
                F.count(F.when(F.col("distance") <= r, 1)).alias(f"n_{i}")
                for i, r in enumerate(SWEEP_RADII)
            ],
        )
    )


def upload_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: probes read, probes matched and matched pairs (the service's count)."""
    lines = inputs.upload_lines(spark, data_dir)
    probes = inputs.upload_probes(spark, data_dir)
    pairs = upload_pairs(spark, data_dir)
    uploads = lines.select("upload_id").distinct()
    probe_counts = probes.groupBy("upload_id").agg(F.count(F.lit(1)).alias("probes"))
    per_probe = pairs.groupBy(*PROBE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    match_counts = per_probe.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("matched_probes"), F.sum("n").alias("num_objs")
    )
    return (
        uploads.join(probe_counts, "upload_id", "left")
        .join(match_counts, "upload_id", "left")
        .select(
            "upload_id",
            F.coalesce("probes", F.lit(0)).cast("bigint").alias("probes"),
            F.coalesce("matched_probes", F.lit(0)).cast("bigint").alias("matched_probes"),
            F.coalesce("num_objs", F.lit(0)).cast("bigint").alias("num_objs"),
        )
    )


def sweep_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair and probe counts at 1, 2, 4, 8 and 16 arcsec from one join at the largest radius."""
    per_probe = _per_probe_pairs(spark, data_dir, max(SWEEP_RADII))
    aggs = []
    for i, r in enumerate(SWEEP_RADII):
        hit = F.col("near.distance") <= r
        aggs += [
            F.coalesce(F.sum(f"n_{i}"), F.lit(0)).cast("bigint").alias(f"pairs_{i}"),
            F.count(F.when(hit, 1)).alias(f"matched_{i}"),
            F.count(F.when(hit & F.col("near.source_id").isNotNull(), 1)).alias(f"nearest_{i}"),
        ]
    totals = per_probe.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("radius"),
                F.col(f"pairs_{i}").alias("pairs"),
                F.col(f"matched_{i}").alias("matched_probes"),
                F.col(f"nearest_{i}").alias("nearest_only"),
            )
            for i, r in enumerate(SWEEP_RADII)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")


#: How far, towards the equator, a position is displaced to see what it matches by accident.
DISPLACEMENT_ARCSEC = 60.0


def chance_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per radius, probes with a match and probes whose displaced copy has one.

    A displaced position has no source of its own, so its matches are accidents. True and
    displaced positions are searched together; only the nearest distance of each is kept.
    """
    probes = inputs.upload_probes(spark, data_dir)
    step = DISPLACEMENT_ARCSEC / sphere.ARCSEC_PER_DEG
    places = F.array(
        F.struct(F.lit(False).alias("displaced"), F.col("dec").alias("dec")),
        F.struct(F.lit(True).alias("displaced"), (F.col("dec") - F.when(F.col("dec") >= 0, step).otherwise(-step)).alias("dec")),
    )
    searched = probes.select(*PROBE_KEYS, "ra", F.explode(places).alias("p")).select(*PROBE_KEYS, "ra", "p.displaced", "p.dec")
    nearest = (
        match.candidate_pairs(searched, inputs.zone_catalog(spark, data_dir), max(SWEEP_RADII))
        .groupBy(*PROBE_KEYS, "displaced")
        .agg(F.min("distance").alias("distance"))
        .select("displaced", "distance")
    )
    given = probes.select(F.lit(None).cast("boolean").alias("displaced"), F.lit(None).cast("double").alias("distance"))

    def within(r: float, displaced: bool) -> Column:
        return F.count(F.when((F.col("displaced") == displaced) & (F.col("distance") <= r), 1))

    totals = nearest.unionByName(given).agg(
        F.count(F.when(F.col("displaced").isNull(), 1)).alias("probes"),
        *[within(r, False).alias(f"matched_{i}") for i, r in enumerate(SWEEP_RADII)],
        *[within(r, True).alias(f"chance_{i}") for i, r in enumerate(SWEEP_RADII)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("radius"),
                "probes",
                F.col(f"matched_{i}").alias("matched_probes"),
                F.col(f"chance_{i}").alias("chance_probes"),
                F.try_divide(F.col(f"chance_{i}"), F.col(f"matched_{i}")).alias("chance_share"),
            )
            for i, r in enumerate(SWEEP_RADII)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def approx_match_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the 8 arcsec match distance from a mergeable sketch, plus the pair count.

    ``percentile_approx`` with accuracy 10,000 bounds the rank error at 1e-4, far inside
    the 0.01 tolerance, and aggregates partially on every task.
    """
    pairs = upload_pairs(spark, data_dir)
    qs = list(DISTANCE_QUANTILES)
    stats = pairs.agg(
        F.percentile_approx("distance", F.array(*[F.lit(q) for q in qs]), 10000).alias("est"),
        F.count(F.lit(1)).alias("pairs"),
    )
    return stats.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "est", "pairs"
    ).select("q", F.col("est")[F.col("i")].alias("distance_q"), "pairs")


def upload_probe_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions given on more than one line of an upload, with the first line."""
    probes = inputs.upload_probes(spark, data_dir)
    return (
        probes.groupBy("upload_id", "ra", "dec")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line"))
        .where(F.col("occurrences") > 1)
    )
