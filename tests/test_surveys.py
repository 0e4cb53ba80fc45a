"""Matching by errors, search at any distance, tiles and summaries on made-up positions."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from oracle import duck
from skymatch.operators import error_match, nearest, summaries, tiling
from skymatch.plans import surveys, surveys_sql


def separation(a, b):
    (a1, d1), (a2, d2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((a2 - a1) / 2) ** 2
    return math.degrees(2 * math.asin(min(1, math.sqrt(h)))) * 3600


def test_nearest_equals_brute_force_everywhere(spark):
    rng = random.Random(3)
    sky = lambda: (rng.uniform(0, 360), math.degrees(math.asin(rng.uniform(-0.2, 1))))
    sources = [sky() for _ in range(300)] + [(0.0, 90.0), (120.0, 89.9999), (359.99999, 10.0), (180.0, 20.0), (180.0, 20.0)]
    sources += [(50 + rng.gauss(0, 0.001), 5 + rng.gauss(0, 0.001)) for _ in range(200)]
    probes = [(0.0, -90.0), (77.0, -89.0), (0.00001, 10.0), (300.0, 90.0), (240.0, 89.99), (180.0, 20.0), (50.0, 6.0), (51.0, 5.0), (0.0, 0.0)]
    probes += [(rng.uniform(0, 360), rng.uniform(-90, 90)) for _ in range(150)] + [(None, 1.0), (1.0, None), (1.0, 95.0), (math.nan, 0.0)]
    catalog = spark.createDataFrame([(i, *p) for i, p in enumerate(sources)], "source_id long, ra double, dec double")
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(probes)], "id long, ra double, dec double")
    found = {r["id"]: r for r in nearest.nearest_source(frame, catalog, ["id"]).collect()}
    assert set(found) == set(range(len(probes) - 4))
    for i, r in found.items():
        best = min((separation(probes[i], s), k) for k, s in enumerate(sources))
        assert separation(probes[i], sources[r["source_id"]]) == pytest.approx(best[0], rel=1e-9, abs=1e-7)
    assert found[5]["source_id"] == 303
    assert nearest.nearest_source(frame, catalog.limit(0), ["id"]).count() == 0


def test_search_starts_from_a_close_limit(spark):
    rng = random.Random(4)
    sources = [(rng.uniform(0, 360), rng.uniform(-60, 60)) for _ in range(300)]
    places = spark.createDataFrame(sources, "ra double, dec double").withColumns(nearest._point("ra", "dec"))
    occupied = places.select(*nearest._cube(nearest.LEVELS[-1])).distinct()
    bounds = [r["bound"] for r in nearest._first_bound(places, occupied, ["ra", "dec", "_x", "_y", "_z"]).collect()]
    # Each place holds a source, so no limit exceeds the diagonal of the smallest cube tried.
    assert len(bounds) == 300 and max(bounds) <= 3 * (2 / 2**nearest._BOUND_LEVEL) ** 2 * 1.0001
    far = spark.createDataFrame([(10.0, 89.0)], "ra double, dec double").withColumns(nearest._point("ra", "dec"))
    bound = nearest._first_bound(far, occupied, ["ra", "dec", "_x", "_y", "_z"]).first()["bound"]
    assert bound >= min((2 * math.sin(math.radians(separation((10.0, 89.0), s) / 7200))) ** 2 for s in sources)


def test_each_pair_has_its_own_limit(spark):
    step = 1 / 3600
    probes = [("a", 10.0, 60.0, 0.3, 0.1), ("b", 20.0, 0.0, 9.0, 9.0), ("c", 30.0, 0.0, 0.0, 0.0), ("d", 40.0, 0.0, None, 1.0), ("e", 359.9999, -30.0, 0.5, 0.5)]
    catalog = [
        (1, 10.0 + 2 * step, 60.0, 0.4, 0.1), (2, 10.0, 60.0 + 1 * step, 0.4, 0.1), (3, 20.0, 25 * step, 0.1, 0.1), (4, 30.0, 0.0, 0.0, 0.0),
        (5, 40.0, 0.0, 1.0, 1.0), (6, 0.0, -30.0, 0.1, 0.1), (7, 20.0, 29 * step, 0.1, 0.1), (8, None, 0.0, 1.0, 1.0),
    ]
    schema = "{} {}, ra double, dec double, sigra double, sigdec double"
    args = [spark.createDataFrame(probes, schema.format("p", "string")), spark.createDataFrame(catalog, schema.format("s", "long"))]
    found = {(r["p"], r["s"]): r for r in error_match.match_by_errors(*args, "p", "s").collect()}
    # An arcsecond north is beyond three errors in Dec; one east (two in RA at 60 degrees) is not.
    assert set(found) == {("a", 1), ("b", 3), ("e", 6)}
    row = found["a", 1]
    assert row["deviation"] == pytest.approx(2, abs=1e-4)
    density = 2 / (3600 * math.pi)
    assert row["likelihood_ratio"] == pytest.approx(math.exp(-row["deviation"] ** 2 / 2) / (2 * math.pi * 0.5 * math.hypot(0.1, 0.1) * density))
    assert error_match.match_by_errors(args[0].limit(0), args[1], "p", "s").count() == 0


def test_tiles_hold_every_source_once(spark):
    rng = random.Random(8)
    sky = [(rng.uniform(0, 360), rng.uniform(-90, 90)) for _ in range(200)] + [(45.0, 22.5)] * 30 + [(0.0, 90.0), (360.0, -90.0), (180.0, 0.0), (None, 0.0)]
    sky += [(90 + rng.gauss(0, 1e-3), 45 + rng.gauss(0, 1e-3)) for _ in range(100)]
    tiles, members = tiling.balanced_tiles(spark.createDataFrame([(i, *p) for i, p in enumerate(sky)], "id long, ra double, dec double"), most=10)
    inside = {}
    for r in members.collect():
        assert r["ra_min"] <= r["ra"] % 360 < r["ra_max"] and r["dec_min"] <= r["dec"] and (r["dec"] < r["dec_max"] or r["dec"] == 90)
        inside.setdefault((r["level"], r["ra_min"], r["dec_min"]), []).append(r["id"])
    assert sorted(itertools.chain(*inside.values())) == [i for i, p in enumerate(sky) if p[0] is not None]
    assert {k: len(v) for k, v in inside.items()} == {(t["level"], t["ra_min"], t["dec_min"]): t["sources"] for t in tiles.collect()}
    assert {k[0] for k, v in inside.items() if len(v) > 10} == {tiling.DEEPEST_LEVEL}


def test_sources_are_looked_up_at_the_levels_around_them_only(spark):
    # An evenly crowded field: all of its tiles are of one level.
    field = [(90 + (x + 0.5) * 360 / 2**14, 45 + (y + 0.5) * 180 / 2**14) for x in range(64) for y in range(64)]
    catalog = spark.createDataFrame([(i, *p) for i, p in enumerate(field + [(200.0, 0.0)])], "id long, ra double, dec double")
    tiles, members = tiling.balanced_tiles(catalog, most=20)
    assert {r["level"] for r in tiles.collect()} == {1, 12}
    assert members.count() == 64 * 64 + 1
    numbered = tiles.where("level > 8").selectExpr("level", "int(ra_min / 360 * pow(2, level)) AS i", "int((dec_min + 90) / 180 * pow(2, level)) AS j")
    assert [(r["_least"], r["_most"]) for r in tiling._depths(numbered).collect()] == [(12, 12)]


def test_estimates_stay_within_their_error(spark, sf001, scratch_dir):
    ids = {}
    for catalog, key in duck(sf001, surveys_sql.CATALOG_IDS_SQL).dropna().itertuples(index=False):
        ids.setdefault(catalog, set()).add(key)
    stored = surveys.summarise_catalogs(spark, sf001, f"{scratch_dir}/summaries")
    for _ in range(2):
        rows = surveys.catalog_distinct_estimates(spark, sf001, stored).collect()
        assert len(rows) == 15
        for r in rows:
            a, b = ids[r["catalog_a"]], ids[r["catalog_b"]]
            assert abs(r["either_est"] - len(a | b)) <= 0.05 * len(a | b) + 1
            assert abs(r["both_est"] - len(a & b)) <= 0.05 * len(a | b) + 1
        # New rows of one catalog: only they are summarised.
        ids["detections"] |= {str(-i) for i in range(40_000)}
        summaries.add_summary(spark.range(40_000).selectExpr("-id AS oid"), "detections", "oid", F.lit("new"), stored)
