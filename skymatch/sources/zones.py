"""Zoned survey tables: files grouped by a Dec zone number.

A zone range is one filtered scan. On a zone-partitioned layout (``zone=N/`` folders) the
predicate prunes folders; on plain files it is pushed to the Parquet reader as a row-group
filter. Either way only the zones asked for are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_COL = "zone"


def read_zone_range(spark: SparkSession, root: str, after: int, through: int) -> DataFrame:
    """Rows of zones ``after < zone <= through``; ``through`` is a bound, not a count."""
    return spark.read.parquet(root).where((F.col(ZONE_COL) > after) & (F.col(ZONE_COL) <= through))


def curate_positions(df: DataFrame, id_col: str = "source_id", keep=()) -> DataFrame:
    """A string id and the unrounded position, plus ``keep`` columns."""
    return df.select(F.col(id_col).cast("string").alias("source_id"), "ra", "dec", *keep)
