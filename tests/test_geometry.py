"""Distance, radius model and sky-grid join, checked against hand-computed cases and a
brute-force cross join on generated positions."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skymatch.operators import match

# (probe, source, exact distance, legacy-model distance) in degrees and arcsec.
CASES = [
    ((10.0, 20.0), (10.0, 20.0), 0.0, 0.0),
    ((359.9995, 0.0), (0.0005, 0.0), 3.6, 3.6240),
    ((179.9995, 0.0), (180.0005, 0.0), 3.6, 3.6240),
    ((0.0, 89.9995), (180.0, 89.9995), 3.6, 3.5876),
    ((0.0, -90.0), (123.0, -89.999), 3.6, 3.5876),
    ((10.0, 60.0), (10.004, 60.0), 7.2, 7.1934),
    ((10.0, 0.0), (10.0, 0.00277), 9.972, 10.0383),
    ((0.0, 90.0), (0.0, 89.997215), 10.026, 9.9915),
]


def _frames(spark, probes, sources):
    p = spark.createDataFrame(probes, "probe_id long, ra double, dec double")
    s = spark.createDataFrame(sources, "source_id string, ra double, dec double")
    return p, s


@pytest.mark.parametrize("model,col", [("exact", 2), ("wgs84", 3)])
def test_hand_cases(spark, model, col):
    probes = [(i, c[0][0], c[0][1]) for i, c in enumerate(CASES)]
    sources = [(f"s{i}", c[1][0], c[1][1]) for i, c in enumerate(CASES)]
    p, s = _frames(spark, probes, sources)
    got = {
        (r.probe_id, r.source_id): r.distance
        for r in match.crossmatch(p, s, 12.0, "probe_id", radius_model=model).collect()
    }
    for i, case in enumerate(CASES):
        assert got[(i, f"s{i}")] == pytest.approx(case[col], abs=1e-3)


def test_radius_boundary_by_model(spark):
    p, s = _frames(spark, [(0, 10.0, 0.0), (1, 0.0, 90.0)], [("a", 10.0, 0.00277), ("b", 0.0, 89.997215)])
    exact = {(r.probe_id, r.source_id) for r in match.crossmatch(p, s, 10.0, "probe_id", radius_model="exact").collect()}
    legacy = {(r.probe_id, r.source_id) for r in match.crossmatch(p, s, 10.0, "probe_id").collect()}
    assert (0, "a") in exact and (0, "a") not in legacy
    assert (1, "b") in legacy and (1, "b") not in exact


def _brute(probes, sources, radius, model):
    out = set()
    for pid, pra, pdec in probes:
        s = math.sin(math.radians(pdec))
        f = 1.0 if model == "exact" else 0.99339085 / (1 - 0.00669438 * s * s) ** 1.5
        for sid, sra, sdec in sources:
            a1, d1, a2, d2 = map(math.radians, (pra, pdec, sra, sdec))
            h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((a2 - a1) / 2) ** 2
            sep = math.degrees(2 * math.asin(math.sqrt(min(1.0, h)))) * 3600.0
            if sep / f <= radius * (1 - 1e-12):
                out.add((pid, sid))
            elif sep / f <= radius * (1 + 1e-12):
                out.add((pid, sid, "edge"))
    return out


positions = st.tuples(
    st.floats(0, 360, allow_nan=False, exclude_max=True),
    st.one_of(st.floats(-90, 90, allow_nan=False), st.sampled_from([-90.0, 90.0, 89.9999, -89.9999, 0.0])),
)


@settings(max_examples=15, deadline=None)
@given(
    centre=positions,
    offsets=st.lists(st.tuples(st.floats(-0.02, 0.02), st.floats(-0.02, 0.02)), min_size=1, max_size=25),
    radius=st.sampled_from([1.0, 8.0, 30.0, 90.0]),
    zone_height=st.sampled_from([None, 0.0005, 1.0]),
    model=st.sampled_from(["exact", "wgs84"]),
)
def test_grid_join_equals_cross_join(spark, centre, offsets, radius, zone_height, model):
    ra0, dec0 = centre
    pts = [((ra0 + dx) % 360.0, max(-90.0, min(90.0, dec0 + dy))) for dx, dy in offsets]
    probes = [(i, ra, dec) for i, (ra, dec) in enumerate(pts[: len(pts) // 2 + 1])]
    sources = [(f"s{i}", ra, dec) for i, (ra, dec) in enumerate(pts)]
    p, s = _frames(spark, probes, sources)
    got = {
        (r.probe_id, r.source_id)
        for r in match.crossmatch(p, s, radius, "probe_id", radius_model=model, zone_height=zone_height).collect()
    }
    expected = _brute(probes, sources, radius, model)
    sure = {x for x in expected if len(x) == 2}
    edge = {x[:2] for x in expected if len(x) == 3}
    assert sure <= got and got <= sure | edge


def test_limit_rules_and_ties(spark):
    p, s = _frames(
        spark,
        [(0, 10.0, 10.0), (1, 50.0, 50.0)],
        [("b", 10.0, 10.0), ("a", 10.0, 10.0), ("c", 10.0, 10.0005), ("a", 10.0, 10.0)],
    )
    def ranks(k):
        return sorted(
            (r.probe_id, r.match_rank, r.source_id)
            for r in match.crossmatch_nearest(p, s, 10.0, k, "probe_id").collect()
        )
    assert ranks(None) == [(0, 1, "a"), (0, 2, "b"), (0, 3, "c")]
    assert ranks(0) == ranks(None)
    assert ranks(-2) == [(0, 1, "a"), (0, 2, "b")]
    assert ranks(1) == [(0, 1, "a")]


def test_where_applies_before_limit(spark):
    p = spark.createDataFrame([(0, 10.0, 10.0)], "probe_id long, ra double, dec double")
    s = spark.createDataFrame(
        [("near", 10.0, 10.0, 20.0), ("far", 10.0, 10.001, 12.0)], "source_id string, ra double, dec double, mag double"
    )
    got = match.crossmatch_nearest(p, s, 10.0, 1, "probe_id", where="mag < 15").collect()
    assert [r.source_id for r in got] == ["far"]


def test_null_positions_and_empty_inputs(spark):
    p, s = _frames(spark, [(0, 10.0, 10.0), (1, None, 10.0)], [("a", 10.0, 10.0), ("n", None, None)])
    assert {r.source_id for r in match.crossmatch(p, s, 5.0, "probe_id").collect()} == {"a"}
    empty = p.limit(0)
    assert match.crossmatch(empty, s, 5.0, "probe_id").count() == 0


def test_broadcast_and_shuffle_paths_agree(spark):
    probes = [(i, (i * 7.3) % 360, (i * 3.1) % 170 - 85) for i in range(200)]
    sources = [(f"s{i}", (ra + 0.001 * (i % 3)) % 360, dec) for i, (_, ra, dec) in enumerate(probes)]
    p, s = _frames(spark, probes, sources)
    a = {tuple(r) for r in match.crossmatch(p, s, 8.0, "probe_id", broadcast=True).select("probe_id", "source_id").collect()}
    b = {tuple(r) for r in match.crossmatch(p, s, 8.0, "probe_id", broadcast=False).select("probe_id", "source_id").collect()}
    assert a == b and len(a) > 0


def test_literal_cone_equals_one_probe_join(spark):
    sources = [(f"s{i}", 359.999 + 0.0004 * i, 0.0005 * (i % 5)) for i in range(10)]
    s = spark.createDataFrame([(a, b % 360, c) for a, b, c in sources], "source_id string, ra double, dec double")
    cone = [(r.source_id, round(r.distance, 9)) for r in match.cone_search(s, 0.0, 0.0, 10.0).collect()]
    p = spark.createDataFrame([(0, 0.0, 0.0)], "probe_id long, ra double, dec double")
    joined = sorted(
        (r.source_id, round(r.distance, 9))
        for r in match.crossmatch(p, s, 10.0, "probe_id").collect()
    )
    assert sorted(cone) == joined
    assert [d for _, d in cone] == sorted(d for _, d in cone)
    assert match.cone_search(s, 180.0, 0.0, 10.0, frame="lon").count() == len(cone)


def test_radius_sweep_is_cumulative(spark):
    p = spark.createDataFrame([(0, 20.0, 20.0)], "probe_id long, ra double, dec double")
    s = spark.createDataFrame(
        [(f"s{i}", 20.0, 20.0 + i * 0.999 / 3600.0) for i in range(6)], "source_id string, ra double, dec double"
    )
    rows = match.radius_sweep(p, s, (1, 2, 4), 3, "probe_id", radius_model="exact").collect()
    by_r = {}
    for r in rows:
        by_r.setdefault(r.radius, []).append((r.match_rank, r.source_id))
    assert sorted(by_r[1.0]) == [(1, "s0"), (2, "s1")]
    assert sorted(by_r[4.0]) == [(1, "s0"), (2, "s1"), (3, "s2")]


def test_negative_radius_rejected(spark):
    p, s = _frames(spark, [(0, 1.0, 1.0)], [("a", 1.0, 1.0)])
    with pytest.raises(ValueError):
        match.crossmatch(p, s, -1.0, "probe_id")


@settings(max_examples=10, deadline=None)
@given(
    centres=st.lists(positions, min_size=1, max_size=30),
    radius=st.sampled_from([1.0, 8.0, 60.0, 900.0]),
    zone_height=st.sampled_from([None, 0.001, 0.0625]),
)
def test_cells_per_probe_stay_within_the_bound(spark, centres, radius, zone_height):
    from pyspark.sql import functions as F

    from skymatch.functions import grid

    h = zone_height or grid.zone_height_for(radius * 1.01)
    df = spark.createDataFrame([(i, ra, dec) for i, (ra, dec) in enumerate(centres)], "id long, ra double, dec double")
    reach = radius * 1.0035 / 3600.0
    cells = grid.with_covering_cells(df, h, F.lit(reach), "ra", "dec")
    worst = cells.groupBy("id").count().agg(F.max("count")).collect()[0][0]
    assert worst <= match.cells_per_probe_bound(reach + grid.REACH_PAD_DEG, h)
