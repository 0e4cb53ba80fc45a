"""Loading new catalog rows: insert-only appends and keyed upserts.

Both are set operations on keys, never per-row lookups:

* insert-only is "first copy of each key" (a partially aggregated ``min_by``) followed by a
  ``left_anti`` join against the keys already stored;
* upsert is a union of stored and incoming rows reduced per key by priority (``max_by``),
  which needs no join at all.

The rows to insert are staged (written) before they are counted and appended, so the
counts describe exactly what was appended and re-evaluating the anti join after the
append - which would find nothing - never happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymatch.sources.tiles import first_per_key


def new_keys_only(
    incoming: DataFrame,
    existing_keys: DataFrame,
    key: str = "source_id",
    order: Sequence[str] = ("_file", "_line"),
) -> DataFrame:
    """Incoming rows whose key is new: one per key, the first in ``order``; null keys never."""
    firsts = first_per_key(incoming.where(F.col(key).isNotNull()), key, order)
    return firsts.join(existing_keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def append_new_sources(
    incoming: DataFrame,
    catalog_path: str,
    staging_path: str,
    key: str = "source_id",
    order: Sequence[str] = ("_file", "_line"),
    prepare=None,
    per_file: str | None = "_file",
    partition_by: str | None = None,
) -> DataFrame:
    """Append rows with new keys to the Parquet catalog at ``catalog_path``.

    Existing rows are never touched and a rerun inserts nothing. ``prepare`` maps staged
    rows to the catalog's stored layout (for example adding sky keys). Returns inserted
    counts per ``per_file`` value (or one total), computed from the staged rows.
    """
    spark = incoming.sparkSession
    existing = spark.read.parquet(catalog_path).select(key)
    new_rows = new_keys_only(incoming, existing, key, order)
    new_rows.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    if per_file:
        counts = staged.groupBy(per_file).agg(F.count(F.lit(1)).alias("rows_inserted"))
    else:
        counts = staged.agg(F.count(F.lit(1)).alias("rows_inserted"))
    counts.write.mode("errorifexists").parquet(f"{staging_path.rstrip('/')}_counts")
    counted = spark.read.parquet(f"{staging_path.rstrip('/')}_counts")
    to_store = staged.drop(*[c for c in order if c in staged.columns])
    if prepare is not None:
        to_store = prepare(to_store)
    catalog_columns = spark.read.parquet(catalog_path).columns
    writer = to_store.select(*catalog_columns).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(catalog_path)
    return counted


def upsert_by_key(
    base: DataFrame,
    updates: DataFrame,
    key: str = "source_id",
    origin_col: str = "origin",
    base_origin: str = "tile",
    update_origin: str = "document",
) -> DataFrame:
    """One row per key of either side: the update's row when there is one, else the base's.

    A union reduced per key by priority; ``max_by`` aggregates partially on every task.
    """
    cols = [c for c in base.columns if c != key]
    tagged = base.select(key, F.struct(*cols).alias("_row"), F.lit(0).alias("_prio"), F.lit(base_origin).alias(origin_col)).unionByName(
        updates.select(key, F.struct(*cols).alias("_row"), F.lit(1).alias("_prio"), F.lit(update_origin).alias(origin_col))
    )
    return (
        tagged.groupBy(key)
        .agg(F.max_by(F.struct("_row", origin_col), F.col("_prio")).alias("_win"))
        .select(key, "_win._row.*", f"_win.{origin_col}")
    )
