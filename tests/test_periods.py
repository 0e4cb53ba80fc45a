"""The period search against a plain least-squares fit at every trial frequency."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymatch.operators import periods

KS = range(25, 2501, 5)
UNIT = 0.0002


def plain_search(t, y, err):
    w = 1 / err
    x0 = np.sum(((y - np.average(y, weights=w**2)) * w) ** 2)
    powers = []
    for k in KS:
        phase = 2 * np.pi * k * UNIT * t
        design = np.column_stack([np.ones_like(t), np.sin(phase), np.cos(phase)]) * w[:, None]
        fit, *_ = np.linalg.lstsq(design, y * w, rcond=1e-9)
        powers.append(1 - np.sum((y * w - design @ fit) ** 2) / x0)
    best = int(np.argmax(np.round(powers, 9)))
    return 1 / (KS[best] * UNIT), powers[best]


@pytest.fixture(scope="module")
def curves():
    """Invented light curves: a clear period, noise, whole-day times, and two to leave out."""
    rng = np.random.default_rng(5)
    out = {}
    for oid, n, period in ((1, 400, 12.5), (2, 40, None), (3, 12, 40.0)):
        t = 59000 + rng.uniform(0, 900, n)
        y = 17 + rng.normal(0, 0.1, n) + (0.5 * np.sin(2 * np.pi * t / period) if period else 0)
        out[oid] = (t, y, rng.uniform(0.02, 0.2, n))
    days = 59000.0 + np.arange(0, 60, 2)
    out[4] = (days, 15 + rng.normal(0, 0.1, 30), np.full(30, 0.1))
    out[5] = (days, np.full(30, 15.0), np.full(30, 0.1))
    out[6] = (np.repeat(days[:9], 2), 15 + rng.normal(0, 0.1, 18), np.full(18, 0.1))
    return out


@pytest.mark.parametrize("rows_per_part", [20_000, 50])
def test_equals_plain_fit(spark, curves, rows_per_part):
    rows = [(oid, float(a), float(b), float(c)) for oid, (t, y, e) in curves.items() for a, b, c in zip(t, y, e)]
    df = spark.createDataFrame(rows, "oid long, hmjd double, mag double, magerr double")
    found = {r.oid: r for r in periods.strongest_period(df, ["oid"], KS, UNIT, rows_per_part=rows_per_part).collect()}
    assert set(found) == {1, 2, 3, 4}
    for oid, r in found.items():
        period, power = plain_search(*curves[oid])
        assert r.n == len(curves[oid][0])
        assert r.power == pytest.approx(power, abs=1e-8)
        assert r.period == pytest.approx(period)
    assert found[1].period == pytest.approx(12.5, rel=0.01)


@pytest.mark.parametrize("rows_per_part", [20_000, 5])
def test_odd_curves(spark, rows_per_part):
    """Made-up measurements without an object, without a time, and with too few times or rows."""
    wave = lambda i: 15 + 0.1 * (i % 3)
    rows = [(None, float(i), wave(i), 0.1) for i in range(12)]
    rows += [(1, float(i) if i else None, wave(i), 0.1) for i in range(12)]
    rows += [(2, float(i) if i > 2 else None, wave(i), 0.1) for i in range(12)]
    rows += [(3, float(i), wave(i), 0.1) for i in range(9)]
    df = spark.createDataFrame(rows, "oid long, hmjd double, mag double, magerr double")
    found = periods.strongest_period(df, ["oid"], KS, UNIT, rows_per_part=rows_per_part).collect()
    assert [tuple(r) for r in found] == [(1, 12, pytest.approx(200.0), 0.0)]


def test_only_the_size_bound_is_read_beforehand(spark):
    unread = F.raise_error(F.lit("read")).cast("double")
    df = spark.range(20).select((F.col("id") % 2).alias("oid"), *[unread.alias(c) for c in ("hmjd", "mag", "magerr")])
    found = periods.strongest_period(df, ["oid"], KS, UNIT, size_bound=df.select("oid"))
    assert found.columns == ["oid", "n", "period", "power"]


def test_all_sums_come_from_few_steps(monkeypatch):
    rng = np.random.default_rng(6)
    t, y, w = rng.uniform(-400, 400, 30), rng.normal(0, 0.1, 30), rng.uniform(1, 9, 30)
    steps, exp = [], np.exp
    monkeypatch.setattr(periods.np, "exp", lambda x: steps.append(1) or exp(x))
    found = periods.wave_sums(t, y, w, 0.005, 0.0002, 2476)
    assert len(steps) <= 4
    phase = 2 * np.pi * np.outer(0.005 + 0.0002 * np.arange(2476), t)
    plain = [np.cos(phase) @ w, np.sin(phase) @ w, np.cos(phase) @ (w * y), np.sin(phase) @ (w * y), np.cos(2 * phase) @ w, np.sin(2 * phase) @ w]
    assert np.allclose(found[3:], plain, rtol=0, atol=1e-9)
