"""Observation times given as Modified Julian Dates, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MJD_UNIX_EPOCH = 40587.0  # MJD of 1970-01-01 00:00 UTC
SECONDS_PER_DAY = 86400.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def night(hmjd="hmjd") -> Column:
    """Integer MJD of the observing night."""
    return F.floor(_c(hmjd)).cast("int")


def observed_at(hmjd="hmjd") -> Column:
    """The instant of an MJD as a timestamp (microsecond precision)."""
    return F.timestamp_micros(F.round((_c(hmjd) - MJD_UNIX_EPOCH) * SECONDS_PER_DAY * 1e6).cast("long"))


def delay_days(received="received_at", hmjd="hmjd") -> Column:
    """Days between observation (MJD ``hmjd``) and reception (timestamp ``received``)."""
    r = F.unix_micros(_c(received)).cast("double") / 1e6
    observed = (_c(hmjd) - MJD_UNIX_EPOCH) * SECONDS_PER_DAY
    return (r - observed) / SECONDS_PER_DAY
