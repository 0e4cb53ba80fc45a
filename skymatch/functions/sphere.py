"""Angular geometry on the celestial sphere, as native Spark column expressions.

Every function here returns a ``Column`` so that Catalyst keeps the arithmetic inside
whole-stage code generation; nothing is evaluated in Python.

Angles are degrees unless a name says otherwise; separations and radii are arcseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSEC_PER_DEG = 3600.0

# Legacy radius convention of the cross-match service. It converts a radius in arcseconds
# to metres on the WGS 84 ellipsoid at the probe's declination and then measures on a
# sphere, so the effective cone is scaled by
#     f(dec) = LEGACY_SCALE_EQUATOR / (1 - LEGACY_ECC2 * sin^2(dec)) ** 1.5
# (about 0.9934 at the equator and 1.0035 at the poles). Values as the service applies them:
LEGACY_SCALE_EQUATOR = 0.99339085
LEGACY_ECC2 = 0.00669438

RADIUS_MODELS = ("wgs84", "exact")


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def separation_arcsec(ra1, dec1, ra2, dec2) -> Column:
    """Great-circle separation in arcseconds by the haversine formula.

    The haversine keeps full precision for sub-arcsecond separations, where the arccosine
    form does not; the argument is clamped to 1 so rounding never yields NaN.
    """
    ra1, dec1, ra2, dec2 = (F.radians(_c(c)) for c in (ra1, dec1, ra2, dec2))
    sin_ddec = F.sin((dec2 - dec1) / 2.0)
    sin_dra = F.sin((ra2 - ra1) / 2.0)
    h = sin_ddec * sin_ddec + F.cos(dec1) * F.cos(dec2) * sin_dra * sin_dra
    return F.degrees(2.0 * F.asin(F.sqrt(F.least(F.lit(1.0), h)))) * ARCSEC_PER_DEG


def radius_scale(dec, radius_model: str = "wgs84") -> Column:
    """Factor f by which a requested radius is widened at declination ``dec``.

    ``"wgs84"`` reproduces the service's latitude-dependent cone; ``"exact"`` is 1.
    """
    if radius_model == "exact":
        return F.lit(1.0)
    if radius_model != "wgs84":
        raise ValueError(f"radius_model must be one of {RADIUS_MODELS}, got {radius_model!r}")
    s = F.sin(F.radians(_c(dec)))
    return F.lit(LEGACY_SCALE_EQUATOR) / F.pow(1.0 - F.lit(LEGACY_ECC2) * s * s, 1.5)


def reported_distance(separation: Column, scale: Column) -> Column:
    """Distance in the units a radius is given in: the true separation divided by f."""
    return separation / scale


def valid_position(ra, dec) -> Column:
    """True when a position can take part in a match: finite RA, Dec within [-90, 90]."""
    ra, dec = _c(ra), _c(dec)
    return (
        ra.isNotNull()
        & dec.isNotNull()
        & ~F.isnan(ra)
        & ~F.isnan(dec)
        & (F.abs(ra) < F.lit(float("inf")))
        & dec.between(-90.0, 90.0)
    )


def moved_position(ra, dec, pm_ra, pm_dec, years) -> tuple[Column, Column]:
    """``(ra, dec)`` after ``years`` of proper motion, given in arcsec per year east and north.

    The motion is a step along the tangent of the sphere, brought back to length 1, so it holds
    near the poles too. Where the motion or the time is null the position stays as it is.
    """
    a, d = F.radians(_c(ra)), F.radians(_c(dec))
    east = F.radians(_c(pm_ra) * _c(years) / ARCSEC_PER_DEG)
    north = F.radians(_c(pm_dec) * _c(years) / ARCSEC_PER_DEG)
    along = F.cos(d) - north * F.sin(d)
    x = along * F.cos(a) - east * F.sin(a)
    y = along * F.sin(a) + east * F.cos(a)
    z = F.sin(d) + north * F.cos(d)
    new_ra = F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))
    new_dec = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    # A tiny negative angle can round up to a full turn.
    new_ra = F.when(new_ra >= 360.0, 0.0).otherwise(new_ra)
    return F.coalesce(new_ra, _c(ra)), F.coalesce(new_dec, _c(dec))


def lon_to_ra(lon) -> Column:
    """Stored document longitude (ra - 180) back to RA in [0, 360)."""
    return _c(lon) + 180.0


def ra_to_lon(ra) -> Column:
    """RA to the stored document longitude in [-180, 180)."""
    return _c(ra) - 180.0
