"""Sketch-based jobs stay within their stated error of the exact answer."""

import bisect

from oracle import duck
from skymatch.plans import detections, uploads, uploads_sql, zones


def _fraction_at_most(values, x):
    return bisect.bisect_right(values, x) / len(values)


def test_match_distance_quantiles(spark, sf001):
    exact = sorted(duck(sf001, uploads_sql.UPLOAD_CROSSMATCH_SQL)["distance"])
    got = uploads.approx_match_distance_quantiles(spark, sf001).collect()
    assert sorted(r.q for r in got) == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in got:
        assert r.pairs == len(exact)
        assert 0.0 <= r.distance_q <= 8.0
        assert abs(_fraction_at_most(exact, r.distance_q) - r.q) <= 0.01 + 1.0 / len(exact)


def test_magnitude_quantiles_by_zone(spark, sf001):
    df = duck(sf001, "SELECT DISTINCT source_id, zone, w1mpro FROM zone_sources WHERE w1mpro IS NOT NULL")
    per_zone = {z: sorted(g["w1mpro"]) for z, g in df.groupby("zone")}
    got = zones.approx_magnitude_quantiles_by_zone(spark, sf001).collect()
    assert {r.zone for r in got} == set(per_zone)
    for r in got:
        vals = per_zone[r.zone]
        assert r.n == len(vals)
        for q, est in ((0.5, r.median_est), (0.9, r.p90_est)):
            assert abs(_fraction_at_most(vals, est) - q) <= 0.01 + 1.0 / len(vals)


def test_nightly_distinct_objects(spark, sf001):
    exact = duck(
        sf001,
        "SELECT CAST(floor(hmjd) AS INTEGER) AS night, fid, count(DISTINCT oid) AS n FROM detections GROUP BY 1, 2",
    )
    want = {(r.night, r.fid): r.n for r in exact.itertuples()}
    got = {(r.night, r.fid): r.objects_est for r in detections.approx_nightly_distinct_objects(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n + 1
