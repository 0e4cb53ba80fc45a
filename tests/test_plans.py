"""Physical plans have the intended shape: equi-joins on grid cells (never Cartesian or
nested-loop), broadcast only after the size check, map-side rank limits, filters pushed
to the Parquet scan, and no Python evaluation anywhere."""

import pytest

from oracle import plan_text
from skymatch.operators import match
from skymatch.plans import catalogs, detections, documents, tiles, uploads, zones

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize(
    "job",
    [
        uploads.upload_crossmatch,
        uploads.crossmatch_quality_filtered,
        uploads.sweep_match_counts,
        catalogs.target_radius_sweep,
        catalogs.tile_to_zone_crossmatch,
        catalogs.mutual_best_match,
        catalogs.catalog_close_pairs,
        documents.exact_position_lookup,
        detections.detections_by_field_night,
        detections.variability_candidates,
    ],
)
def test_no_cartesian_nested_loop_or_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan


def test_small_probe_side_is_broadcast(spark, sf001):
    plan = plan_text(uploads.upload_crossmatch(spark, sf001))
    assert "BroadcastHashJoin" in plan and "sky_zone" in plan


def test_large_probe_side_shuffles_on_cells(spark, sf001):
    spark.conf.set(match.BROADCAST_ROWS_CONF, "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(catalogs.tile_to_zone_crossmatch(spark, sf001))
    finally:
        spark.conf.unset(match.BROADCAST_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(sky_zone" in plan


def test_top_k_is_limited_map_side(spark, sf001):
    plan = plan_text(uploads.crossmatch_quality_filtered(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(zones.zone_range_extract(spark, sf001))
    assert "PushedFilters: [IsNotNull(zone), GreaterThan(zone,4), LessThanOrEqual(zone,8)]" in plan
    plan = plan_text(detections.detection_range_query(spark, sf001))
    assert "GreaterThanOrEqual(hmjd,59000.0)" in plan and "LessThan(hmjd,59030.0)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(uploads.upload_crossmatch(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert any("struct<source_id:bigint,ra:double,dec:double>" in s for s in schemas)


def test_tile_lines_are_split_into_tokens_once(spark, sf001):
    assert plan_text(tiles.tile_line_validation(spark, sf001)).count("regexp_extract_all") == 1


def test_bucketed_catalog_is_not_shuffled(spark, sf001):
    from oracle import assert_same, duck
    from skymatch.plans import catalogs_sql

    spark.conf.set(match.BROADCAST_ROWS_CONF, "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = catalogs.tile_to_stored_zone_crossmatch(spark, sf001)
        plan = plan_text(df)
        assert_same(df, duck(sf001, catalogs_sql.TILE_TO_ZONE_CROSSMATCH_SQL), key=["tile_id", "zone_id"])
    finally:
        spark.conf.unset(match.BROADCAST_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    assert plan.count("hashpartitioning(sky_zone") == 1
    assert "Bucketed: true" in plan


def test_stored_cone_search_reads_only_bands_of_the_targets(spark, sf001, scratch_dir):
    from skymatch.plans import tiles
    from skymatch.sources import store

    path = f"{scratch_dir}/tiles"
    tiles.curate_tile_catalog(spark, sf001, path)
    near = spark.createDataFrame([(142.75, -63.22)], "ra double, dec double")
    part, _ = store.read_near(spark, path, near, 10.0)
    assert 0 < len(part.inputFiles()) and "PartitionFilters: [sky_band" in plan_text(part).replace("isnotnull(sky_band", "sky_band")
    assert part.select("sky_band").distinct().count() == 1
