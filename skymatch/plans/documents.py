"""Jobs over incoming JSON Lines catalog documents: bulk replace, insert-only and upsert
loads, validation, key conflicts and exact position lookups.

The input table holds one row per line of each incoming file (``file_name``, ``line_no``,
``doc``); ``(file_name, line_no)`` is the order in which documents arrived.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.functions import grid
from skymatch.operators import ingest, match
from skymatch.plans import tiles as tile_jobs
from skymatch.sources import documents, store, tables
from skymatch.sources.writers import replace_catalog

log = logging.getLogger(__name__)

LINE_KEYS = ("file_name", "line_no")
DEFAULT_CATALOG = "documents_catalog"


def catalog_doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "catalog_docs")


def document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid documents in catalog shape with their ``file_name`` and ``line_no``."""
    return documents.document_rows(catalog_doc_lines(spark, data_dir), "doc", LINE_KEYS)


def documents_bulk_replace(spark: SparkSession, data_dir: str, name: str = DEFAULT_CATALOG) -> DataFrame:
    """Load every valid document and make the named catalog hold exactly those rows.

    Corrupt lines are counted and logged; the catalog is replaced by publishing a new
    version and switching the table to it. Returns the table as now stored.
    """
    lines = catalog_doc_lines(spark, data_dir)
    parsed = documents.parse_documents(lines)
    corrupt = parsed.where(~F.col("_valid")).count()
    log.info("bulk replace of %s: %d corrupt lines", name, corrupt)
    rows = parsed.where(F.col("_valid")).select(*documents.catalog_columns())
    replace_catalog(rows, name)
    return spark.table(name).select(*documents.CATALOG_COLUMNS)


WHOLE_CATALOG = "whole_documents_catalog"


def documents_whole_load(spark: SparkSession, data_dir: str, name: str = WHOLE_CATALOG) -> DataFrame:
    """Load valid documents with all their fields and report the fields: ``field, type, documents``.

    The named catalog then holds one row per valid line: where it came from, its text as it came
    (``doc``), and the same as a ``VARIANT`` (``document``), in which any field can be queried, as in
    ``SELECT document:remark::string``. Corrupt lines are counted and logged.
    """
    lines = documents.with_variant(catalog_doc_lines(spark, data_dir), "document")
    corrupt = lines.where(F.col("document").isNull()).count()
    log.info("whole load of %s: %d corrupt lines", name, corrupt)
    replace_catalog(lines.where(F.col("document").isNotNull()).select(*LINE_KEYS, "doc", "document"), name)
    return documents.field_summary(spark.table(name))


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cannot be loaded as a catalog source, with the first failing reason."""
    return documents.document_problems(catalog_doc_lines(spark, data_dir), "doc", LINE_KEYS)


def document_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys given more than once, in how many files, whether the copies disagree, and where
    the first copy is. Equality is checked by comparing the smallest and largest parsed row
    per key, so no key's copies are ever gathered into one list.
    """
    rows = document_rows(spark, data_dir).where(F.col("source_id").isNotNull())
    value = F.struct(*[c for c in documents.CATALOG_COLUMNS if c != "source_id"])
    per_key = rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("file_name").alias("files"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.min(F.struct(*LINE_KEYS)).alias("_first"),
    )
    return per_key.where(F.col("occurrences") > 1).select(
        "source_id",
        "occurrences",
        "files",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line"),
    )


def _store_tile_catalog(spark: SparkSession, data_dir: str) -> str:
    path = workspace.new_run_folder(spark, "tile_catalog")
    store.cluster_by_sky(tile_jobs.tile_catalog(spark, data_dir), path)
    return path


def _sky_layout(path_params: dict):
    def prepare(df: DataFrame) -> DataFrame:
        return store.with_sky_keys(
            df, path_params.get("zone_height", grid.DEFAULT_ZONE_HEIGHT), path_params.get("band_height", grid.DEFAULT_BAND_HEIGHT)
        )

    return prepare


def documents_incremental_load(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Insert documents whose key is new to the tile catalog; count lines read and rows
    inserted per incoming file.

    Without ``catalog_path`` the tile catalog is first built from the tile files into a
    fresh folder. A second run over the same documents inserts nothing.
    """
    catalog_path = catalog_path or _store_tile_catalog(spark, data_dir)
    layout = store.read_layout(spark, catalog_path)
    incoming = document_rows(spark, data_dir).withColumnRenamed("file_name", "_file").withColumnRenamed(
        "line_no", "_line"
    )
    staging = workspace.new_run_folder(spark, "documents_incremental_load_staging")
    inserted = ingest.append_new_sources(
        incoming,
        catalog_path,
        staging,
        prepare=_sky_layout(layout),
        partition_by=layout.get("partition_by"),
    )
    read = catalog_doc_lines(spark, data_dir).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read"))
    return (
        read.join(inserted.withColumnRenamed("_file", "file_name"), "file_name", "left")
        .select(
            "file_name",
            "rows_read",
            F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
        )
    )


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last valid document of each key in arrival order, in catalog shape."""
    docs = document_rows(spark, data_dir).where(F.col("source_id").isNotNull())
    rest = [c for c in docs.columns if c != "source_id"]
    return (
        docs.groupBy("source_id")
        .agg(F.max_by(F.struct(*rest), F.struct(*LINE_KEYS)).alias("_last"))
        .select("source_id", "_last.*")
        .select(*documents.CATALOG_COLUMNS)
    )


def catalog_changes(stored: DataFrame, delivered: DataFrame, key: str = "source_id") -> DataFrame:
    """What replacing ``stored`` by ``delivered`` would change, one row per ``key`` of either.

    ``status`` is ``new``, ``missing``, ``changed`` or ``same``; ``changed_columns`` names the
    columns of ``stored`` whose values differ. Two nulls are equal, and differ from any value.
    """
    values = [c for c in stored.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*values).alias(name))

    both = side(stored, "_old").join(side(delivered, "_new"), key, "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values])
    )
    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    compared = both.select(
        key, "_old", "_new", F.when(in_both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    )
    status = (
        F.when(F.col("_old").isNull(), "new")
        .when(F.col("_new").isNull(), "missing")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    return compared.select(key, status.alias("status"), "changed_columns")


def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivered documents would change in the tile catalog if they replaced it."""
    return catalog_changes(tile_jobs.tile_catalog(spark, data_dir), latest_documents(spark, data_dir))


def documents_upsert_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge documents into the tile catalog: the newest document for a key replaces the
    stored row; keys without a document keep their tile row. Stores the merged catalog as a
    new sky-clustered version and returns it.
    """
    base = tile_jobs.tile_catalog(spark, data_dir)
    merged = ingest.upsert_by_key(base, latest_documents(spark, data_dir))
    out_dir = out_dir or workspace.new_run_folder(spark, "tile_catalog_merged")
    store.cluster_by_sky(merged, out_dir)
    return spark.read.parquet(out_dir).select(*documents.CATALOG_COLUMNS, "origin")


def exact_position_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile sources whose stored position equals each document's position exactly.

    An equi-join on ``(ra, dec)``; the lookup side is broadcast when a bounded count
    proves it small, otherwise both sides shuffle on the position and adaptive execution
    splits a hot position.
    """
    lookups = (
        document_rows(spark, data_dir)
        .where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
        .select(*LINE_KEYS, F.col("source_id").alias("doc_id"), "ra", "dec")
    )
    catalog = tile_jobs.tile_catalog(spark, data_dir).select("source_id", "ra", "dec")
    if match.fits_broadcast(lookups, match.broadcast_row_limit(spark)):
        lookups = F.broadcast(lookups)
    return lookups.join(catalog, ["ra", "dec"], "inner").select(
        *LINE_KEYS, "doc_id", "source_id", "ra", "dec"
    )
