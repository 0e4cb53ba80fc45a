"""Period search in unevenly sampled light curves.

For every trial frequency a constant and one sine wave are fitted to the measurements by weighted
least squares; the power is the share of the weighted scatter that the wave explains. The fit
needs only sums over the measurements, so a long light curve is cut into parts whose sums are
added up: no object, however often observed, has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.operators import match

#: Most measurements of one light curve that one task fits on its own.
ROWS_PER_PART = 20_000
#: Powers that agree to this many decimals count as ties.
TIE_DECIMALS = 10

SUMS = ("w", "y", "yy", "c", "s", "yc", "ys", "c2", "s2")
_BLOCK = 50


def wave_sums(t: np.ndarray, y: np.ndarray, w: np.ndarray, first: float, step: float, count: int) -> np.ndarray:
    """The ``SUMS`` per trial frequency ``first + i * step``, as an array of 9 by ``count``.

    With ``phase = 2 pi f t``: weighted sums of 1, y, y squared, the cosine and sine of the phase,
    these times y, and the cosine and sine of twice the phase.
    """
    out = np.empty((len(SUMS), count))
    out[0], out[1], out[2] = w.sum(), (w * y).sum(), (w * y * y).sum()
    turn = 2j * np.pi * t
    # A wave is that of the first frequency of its block times that of its place there, so all
    # sums are products of two small matrices.
    starts = np.exp(np.outer(first + np.arange(0, count, _BLOCK) * step, turn))
    within = np.exp(np.outer(turn * step, np.arange(_BLOCK)))
    waves = [(starts * w) @ within, (starts * (w * y)) @ within, (starts * starts * w) @ (within * within)]
    for i, wave in enumerate(waves):
        wave = wave.ravel()[:count]
        out[3 + 2 * i], out[4 + 2 * i] = wave.real, wave.imag
    return out


def wave_power(sums: np.ndarray) -> np.ndarray:
    """Share of the weighted scatter explained by the fitted wave, in [0, 1], per frequency."""
    w, y, yy, c, s, yc, ys, c2, s2 = sums
    y, c, s = y / w, c / w, s / w
    scatter = yy / w - y * y
    yc, ys = yc / w - y * c, ys / w - y * s
    cc = (1 + c2 / w) / 2 - c * c
    ss = (1 - c2 / w) / 2 - s * s
    cs = s2 / w / 2 - c * s
    size, area = cc + ss, cc * ss - cs * cs
    # Sine and cosine may coincide on the given times; then they are one curve, not two.
    full = area > 1e-12 * size * size
    with np.errstate(divide="ignore", invalid="ignore"):
        two = (ss * yc**2 + cc * ys**2 - 2 * cs * yc * ys) / area
        one = np.where(size > 1e-12, (yc**2 + ys**2) / size, 0.0)
        power = np.where(full, two, one) / scatter
    return np.clip(np.nan_to_num(power), 0.0, 1.0)


def strongest_period(
    measurements: DataFrame,
    keys: Sequence[str],
    frequencies: range,
    unit: float,
    min_times: int = 10,
    rows_per_part: int = ROWS_PER_PART,
    size_bound: DataFrame | None = None,
) -> DataFrame:
    """The period of greatest power per light curve: ``*keys, n, period, power``.

    ``measurements`` holds ``hmjd``, ``mag`` and a positive ``magerr``. Trial frequencies are
    ``unit`` times each of ``frequencies``, per day; of equal powers the longest period wins.
    Curves with fewer than ``min_times`` distinct times or a single magnitude are left out.
    ``size_bound`` may hold at least as many rows of each curve where they are cheaper to count.
    """
    keys = list(keys)
    ks = np.arange(frequencies.start, frequencies.stop, frequencies.step)
    first, step = float(ks[0]) * unit, frequencies.step * unit
    counted = measurements if size_bound is None else size_bound
    long_keys = workspace.settle(
        counted.groupBy(*keys)
        .agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts"))
        .where(F.col("_parts") > 1)
    )
    few = match.fits_broadcast(long_keys, match.broadcast_row_limit(measurements.sparkSession))
    if few:
        long_keys = F.broadcast(long_keys)
    # Times and magnitudes from their means keep the sums small and exact.
    centred = [
        (F.col("hmjd") - F.col("_middle")).alias("t"),
        (F.col("mag") - F.col("_mean")).alias("y"),
        (1.0 / (F.col("magerr") * F.col("magerr"))).alias("w"),
    ]
    key_types = ", ".join(f"{k} {measurements.schema[k].dataType.simpleString()}" for k in keys)

    def sums_of(part: pa.Table) -> np.ndarray:
        return wave_sums(*(part[c].to_numpy() for c in ("t", "y", "w")), first, step, len(ks))

    def search(curve: pa.Table) -> pa.Table:
        out = curve.select([*keys, "n"]).slice(0, 1)
        if len(np.unique(curve["t"].drop_null().to_numpy())) < min_times:
            out = out.slice(0, 0)
            return out.append_column("k", pa.array([], pa.int64())).append_column("power", pa.array([], pa.float64()))
        power = wave_power(sums_of(curve))
        best = int(np.argmax(np.round(power, TIE_DECIMALS)))
        return out.append_column("k", pa.array([int(ks[best])])).append_column("power", pa.array([power[best]]))

    def part_sums(part: pa.Table) -> pa.Table:
        same = {c: pa.repeat(part[c][0], len(ks)) for c in [*keys, "n"]}
        return pa.table({**same, "k": pa.array(ks, pa.int64()), **dict(zip(SUMS, sums_of(part)))})

    def with_power(batches):
        for b in batches:
            yield b[[*keys, "n", "k"]].assign(power=wave_power(b[list(SUMS)].to_numpy("float64").T))

    found = f"{key_types}, n long, k long, power double"
    # A short curve is shuffled once; its size and means are found where it is fitted.
    curve = Window.partitionBy(*keys)
    short = (
        measurements.dropna(subset=keys)
        .join(long_keys, keys, "left_anti")
        .select(
            *keys,
            "hmjd",
            "mag",
            "magerr",
            F.count(F.lit(1)).over(curve).alias("n"),
            F.avg("mag").over(curve).alias("_mean"),
            F.avg("hmjd").over(curve).alias("_middle"),
            (F.max("mag").over(curve) > F.min("mag").over(curve)).alias("_varies"),
        )
        .where((F.col("n") >= min_times) & F.col("_varies"))
        .select(*keys, "n", *centred)
        .groupBy(*keys)
        .applyInArrow(search, found)
    )
    # Measurements are counted by their errors: as both uses of the parts read the same columns,
    # Spark shuffles the parts once.
    part = F.pmod(F.xxhash64("hmjd", "mag", "magerr"), F.col("_parts")).alias("_part")
    parts = measurements.join(long_keys, keys).select(*keys, part, "hmjd", "mag", "magerr").repartition(*keys, "_part")
    curves = (
        parts.groupBy(*keys)
        .agg(
            F.count("magerr").alias("n"),
            F.countDistinct("hmjd").alias("_times"),
            F.avg("mag").alias("_mean"),
            F.avg("hmjd").alias("_middle"),
            (F.max("mag") > F.min("mag")).alias("_varies"),
        )
        .where((F.col("_times") >= min_times) & F.col("_varies"))
        .select(*keys, "n", "_mean", "_middle")
    )
    long = (
        parts.join(F.broadcast(curves) if few else workspace.settle(curves), keys)
        .select(*keys, "n", "_part", *centred)
        .groupBy(*keys, "_part")
        .applyInArrow(part_sums, f"{key_types}, n long, k long, " + ", ".join(f"{c} double" for c in SUMS))
        .groupBy(*keys, "n", "k")
        .agg(*[F.sum(c).alias(c) for c in SUMS])
        .mapInPandas(with_power, found)
        .groupBy(*keys, "n")
        .agg(F.max(F.struct(F.round("power", TIE_DECIMALS), -F.col("k"), "power")).alias("best"))
        .select(*keys, "n", (-F.col("best.col2")).alias("k"), F.col("best.power").alias("power"))
    )
    return short.unionByName(long).select(*keys, "n", (1.0 / (F.col("k") * unit)).alias("period"), "power")
