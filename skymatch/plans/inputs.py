"""The standard inputs of the jobs, read from a data folder and brought to catalog shape.

Catalog shape is ``source_id, ra, dec`` plus payload columns. Each reader selects only the
columns its job needs, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.operators import objects
from skymatch.sources import positions, tables


def zone_catalog(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """The zoned all-sky catalog as ``source_id, ra, dec, *extra``.

    Exact repeated rows are kept here; the matchers remove them from their output, which
    is far smaller than the catalog.
    """
    return tables.read_table(spark, data_dir, "zone_sources").select(
        "source_id", "ra", "dec", *extra
    )


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "probe_uploads")


def upload_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good probe lines of every upload as ``upload_id, line_no, ra, dec``."""
    return positions.parse_positions(upload_lines(spark, data_dir))


def sweep_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "sweep_targets").select("target_id", "ra", "dec")


def current_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each moving-survey object, with ``ra``/``dec`` from ``loc``."""
    return objects.with_position(
        objects.latest_versions(tables.read_table(spark, data_dir, "sky_objects"))
    )


def object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object version with a position: at least as many rows as ``object_probes``."""
    return tables.read_table(spark, data_dir, "sky_objects").where(F.col("loc").isNotNull()).select("oid")


def object_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current objects with a position, as probes ``oid, ra, dec``."""
    return current_objects(spark, data_dir).where(F.col("loc").isNotNull()).select(
        "oid", "ra", "dec"
    )
