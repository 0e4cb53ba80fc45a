"""Jobs over raw infrared tile files: conversion, curation, validation and profiling.

The input table holds one row per text line of each tile file (``file_name``, ``line_no``,
``line``). Everything is a narrow projection of those lines except where a job needs one
row per source, which is a partially aggregated ``min_by`` on ``source_id``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymatch import workspace
from skymatch.sources import store, tables, tiles
from skymatch.sources.writers import write_json_catalog

log = logging.getLogger(__name__)

LINE_KEYS = ("file_name", "line_no")


def tile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "ir_tile_lines")


def read_tile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines of every tile file (exactly 187 tokens), repeats included."""
    return tiles.source_rows(tile_lines(spark, data_dir), "line", LINE_KEYS)


def tile_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed source rows with ``file_name``, ``line_no``; one per source line."""
    return read_tile_table(spark, data_dir).select(*tiles.curated_from_tokens(LINE_KEYS))


def tile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tile catalog: one row per ``source_id``, the first line in file order wins."""
    rows = tile_catalog_rows(spark, data_dir)
    return tiles.first_per_key(rows, "source_id", LINE_KEYS).select(*tiles.CATALOG_COLUMNS)


def curate_tile_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the typed tile catalog and store it clustered by sky position.

    Returns the stored table read back, restricted to the catalog columns.
    """
    out_dir = out_dir or workspace.new_run_folder(spark, "tile_catalog")
    store.cluster_by_sky(tile_catalog(spark, data_dir), out_dir)
    return spark.read.parquet(out_dir).select(*tiles.CATALOG_COLUMNS)


DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField(
            "loc",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
        *[
            T.StructField(name, tiles.spark_type(t))
            for _, name, t in tiles.KEPT_MEASUREMENTS
        ],
    ]
)


def tile_files_to_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert tile files to JSON Lines documents with 19 typed fields.

    Bad lines (token count other than 187) are written beside the documents under
    ``rejects`` with their count. Returns the written documents read back.
    """
    out_dir = out_dir or workspace.new_run_folder(spark, "tile_documents")
    lines = tile_lines(spark, data_dir)
    docs = tiles.source_rows(lines).select(*tiles.documents_from_tokens())
    write_json_catalog(docs, f"{out_dir}/documents")
    bad = tiles.bad_lines(lines, "line", LINE_KEYS)
    write_json_catalog(bad, f"{out_dir}/rejects")
    n_bad = spark.read.schema("file_name string, line_no int, n_tokens int").json(f"{out_dir}/rejects").count()
    log.info("tile conversion: %d bad lines written to %s/rejects", n_bad, out_dir)
    return spark.read.schema(DOCUMENT_SCHEMA).json(f"{out_dir}/documents")


def tile_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines the conversion would reject or whose kept values are unusable.

    Checks run on every line in parallel; only the (rare) problem lines are shuffled to
    report each repeated line once.
    """
    t = tiles.tokenize_lines(tile_lines(spark, data_dir))

    def is_number(c):
        return c.rlike(tiles.NUMBER_TOKEN)

    def not_number(name):
        tok = tiles.token(name)
        return (tok != tiles.NULL_TOKEN) & ~is_number(tok)

    ra = tiles.token("ra").try_cast("double")
    dec = tiles.token("dec").try_cast("double")
    bad_position = (
        not_number("ra")
        | not_number("dec")
        | (is_number(tiles.token("ra")) & ((ra < 0.0) | (ra >= 360.0)))
        | (is_number(tiles.token("dec")) & ((dec < -90.0) | (dec > 90.0)))
    )
    overflow = F.lit(False)
    for name, spark_type in (
        ("w1mag", "decimal(10,3)"),
        ("w1sigm", "decimal(10,3)"),
        ("w2mag", "decimal(10,3)"),
        ("w2sigm", "decimal(10,3)"),
        ("sigra", "decimal(13,4)"),
        ("sigdec", "decimal(13,4)"),
    ):
        tok = tiles.token(name)
        overflow = overflow | (is_number(tok) & tok.try_cast(spark_type).isNull())
    width_ok = F.col("n_tokens") == tiles.TILE_WIDTH
    reason = (
        F.when(~width_ok, F.array(F.lit("token_count")))
        .when(bad_position, F.array(F.lit("bad_position")))
        .when(overflow, F.array(F.lit("overflow")))
    )
    # Good lines have no reason to explode. A filter would run before the lines are split into
    # tokens, and split each line again for every token it tests.
    problems = t.select(*LINE_KEYS, F.col("n_tokens").alias("tokens"), F.explode(reason).alias("reason"))
    return problems.dropDuplicates(list(LINE_KEYS))


def tile_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept column: source lines, ``null`` tokens and other values that fail the cast.

    One aggregate of 60 conditional counts over all source lines, computed partially on
    every task, then turned into one row per column.
    """
    rows = read_tile_table(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (name, spark_type) in enumerate(tiles.KEPT_RAW):
        tok = tiles.token(name)
        is_null_token = tok == tiles.NULL_TOKEN
        aggs.append(F.count(F.when(is_null_token, 1)).alias(f"n{i}"))
        if spark_type == "string":
            aggs.append(F.lit(0).cast("bigint").alias(f"f{i}"))
        else:
            failed = ~is_null_token & tok.try_cast(spark_type).isNull()
            aggs.append(F.count(F.when(failed, 1)).alias(f"f{i}"))
    totals = rows.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"n{i}").alias("null_tokens"),
                F.col(f"f{i}").alias("cast_failures"),
            )
            for i, (name, _) in enumerate(tiles.KEPT_RAW)
        ]
    )
    return totals.select(F.explode(per_column).alias("c")).select("c.*")
