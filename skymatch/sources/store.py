"""Physical layouts of stored catalogs and the catalog inventory.

* ``cluster_by_sky`` lays a catalog out so that positional queries read little: folders by
  coarse Dec band, rows sorted by grid zone and cell inside them, so band predicates prune
  folders and Parquet min/max statistics on ``sky_zone`` prune row groups. It stands in for
  a spherical index.
* ``cluster_by_attributes`` buckets a table by a key and sorts it inside each bucket, for
  key lookups and co-located joins without an exchange.
* ``cluster_by_ranges`` orders a table by chosen columns, for range selections on the first.
* ``cluster_by_curve`` orders it along a curve through chosen columns, so that a range of any one
  of them reads little, and keeps filters for looking up single keys.

Layout parameters are recorded as table properties and in a ``_layout`` JSON file beside
the data (hidden from Parquet readers), so readers only trust stored cell keys whose zone
height they know.
"""

from __future__ import annotations

import functools
import json
import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.functions import grid, sphere

LAYOUT_FOLDER = "_layout"


def with_sky_keys(
    df: DataFrame,
    zone_height: float = grid.DEFAULT_ZONE_HEIGHT,
    band_height: float = grid.DEFAULT_BAND_HEIGHT,
    ra: str = "ra",
    dec: str = "dec",
) -> DataFrame:
    """Add ``sky_band``, ``sky_zone`` and ``sky_cell``; rows without a position get nulls."""
    df = grid.with_cell(df, zone_height, ra, dec)
    return df.withColumn(grid.BAND_COL, grid.band_of(dec, band_height))


def _write_layout(spark: SparkSession, path: str, params: dict) -> None:
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{path.rstrip('/')}/{LAYOUT_FOLDER}")


def read_layout(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(f"{path.rstrip('/')}/{LAYOUT_FOLDER}").collect()
    return json.loads(rows[0][0]) if rows else {}


def _register(spark: SparkSession, name: str | None, path: str, params: dict) -> None:
    if not name:
        return
    props = ", ".join(f"'skymatch.{k}' = '{v}'" for k, v in sorted(params.items()))
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}' TBLPROPERTIES ({props})")
    if params.get("partition_by"):
        spark.sql(f"MSCK REPAIR TABLE {name}")


#: Height in degrees of the band folders. Suited to any size, as zones order the rows within a
#: band; survey-sized catalogs searched by position may take 1 degree.
STORED_BAND_HEIGHT = 15.0


def cluster_by_sky(
    df: DataFrame,
    path: str | None = None,
    name: str | None = None,
    zone_height: float = grid.DEFAULT_ZONE_HEIGHT,
    band_height: float = STORED_BAND_HEIGHT,
    partition_by: str = grid.BAND_COL,
) -> str:
    """Write ``df`` clustered by sky position; returns the data folder.

    ``repartitionByRange`` samples the keys, so a dense region is split across tasks
    instead of landing in one; each task then sorts its slice by band, zone and cell, so
    every file is in sky order.
    """
    spark = df.sparkSession
    path = path or workspace.new_run_folder(spark, f"sky_{name or 'table'}".replace(".", "_"))
    keyed = with_sky_keys(df, zone_height, band_height)
    order = [partition_by, grid.ZONE_COL, grid.CELL_COL]
    if partition_by not in (grid.BAND_COL,):
        order = [partition_by, grid.BAND_COL, grid.ZONE_COL, grid.CELL_COL]
    laid = keyed.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order, "dec")
    laid.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    params = {
        "layout": "sky",
        "zone_height": zone_height,
        "band_height": band_height,
        "partition_by": partition_by,
    }
    _write_layout(spark, path, params)
    _register(spark, name, path, params)
    return path


def read_sky_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_near(spark: SparkSession, path: str, positions: DataFrame, radius: float, ra: str = "ra", dec: str = "dec") -> tuple[DataFrame, float]:
    """The part of a table stored by ``cluster_by_sky`` whose bands come within ``radius`` arcsec
    of ``positions``, and the height of its sky zones (for ``stored_zone_height`` in matching).

    The bands, at most 180 degrees divided by their height, become a filter on the stored band,
    so folders or row groups elsewhere in the sky are not read.
    """
    layout = read_layout(spark, path)
    reach = radius * 1.01 / sphere.ARCSEC_PER_DEG
    height = float(layout["band_height"])
    touched = F.sequence(grid.band_of(F.col(dec) - reach, height), grid.band_of(F.col(dec) + reach, height))
    bands = positions.where(sphere.valid_position(ra, dec)).select(F.explode(touched).alias("band")).agg(F.collect_set("band")).first()[0]
    return read_sky_table(spark, path).where(F.col(grid.BAND_COL).isin(bands)), float(layout["zone_height"])


def bucket_by_sky(
    df: DataFrame,
    name: str,
    buckets: int = 256,
    zone_height: float = grid.DEFAULT_ZONE_HEIGHT,
    path: str | None = None,
) -> str:
    """Store a catalog as a table bucketed and sorted on its grid cell ``(sky_zone, sky_cell)``.

    A cross-match against it (``crossmatch(..., stored_zone_height=zone_height)``) shuffles
    only the probe side, into the table's buckets: the catalog, usually the far larger side,
    is read bucket by bucket with no exchange. Each writing task writes its own rows per
    bucket, so a dense region never funnels through one task. Returns the data folder.
    """
    spark = df.sparkSession
    path = path or workspace.new_run_folder(spark, f"bucketed_{name}".replace(".", "_"))
    keyed = grid.with_cell(df, zone_height)
    (
        keyed.write.mode("errorifexists")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, grid.ZONE_COL, grid.CELL_COL)
        .sortBy(grid.ZONE_COL, grid.CELL_COL)
        .saveAsTable(name)
    )
    params = {"layout": "sky_buckets", "zone_height": zone_height, "buckets": buckets}
    props = ", ".join(f"'skymatch.{k}' = '{v}'" for k, v in sorted(params.items()))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
    return path


def stored_zone_height(spark: SparkSession, name: str) -> float:
    """The zone height recorded with a table written by ``bucket_by_sky``."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name} ('skymatch.zone_height')").collect()
    return float(rows[0]["value"])


def cluster_by_attributes(
    df: DataFrame,
    name: str,
    hash_by: str | None = None,
    sort_by: Sequence[str] = (),
    buckets: int = 64,
    path: str | None = None,
) -> str:
    """Store ``df`` as a table bucketed by ``hash_by`` and sorted by ``sort_by`` in buckets.

    Bucketing needs no shuffle to write: every task writes its own rows per bucket, so a
    very frequent key never funnels through one task. Joins and aggregations on the bucket
    key later read the buckets without an exchange. Without ``hash_by`` the table is range
    partitioned on ``sort_by`` so Parquet statistics serve range predicates.
    """
    spark = df.sparkSession
    path = path or workspace.new_run_folder(spark, f"table_{name}".replace(".", "_"))
    w = df.write.mode("errorifexists").option("path", path).format("parquet")
    if hash_by:
        w = w.bucketBy(buckets, hash_by)
        if sort_by:
            w = w.sortBy(*sort_by)
    else:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
        w = df.write.mode("errorifexists").option("path", path).format("parquet")
    w.saveAsTable(name)
    params = {"layout": "attributes", "hash_by": hash_by or "", "sort_by": ",".join(sort_by), "buckets": buckets}
    props = ", ".join(f"'skymatch.{k}' = '{v}'" for k, v in sorted(params.items()))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
    return path


#: Size of the row groups of tables stored for ranges; the filters of a key take a sixteenth of it.
ROW_GROUP_BYTES = 128 << 20
#: Bits of each column's rank in the order of ``cluster_by_curve``.
RANK_BITS = 8


def curve_place(df: DataFrame, columns: Sequence[str], name: str, bits: int = RANK_BITS) -> DataFrame:
    """Add ``name``, the place of each row on a curve that fills the space of ``columns``.

    Each column is cut into ranges of about equal row counts, whatever its distribution, and the
    bits of the range numbers are interleaved and read as a Gray code: from one cell to the next,
    only one column changes. Rows close on the curve are close in every column. Nulls and NaN share
    a range of their own at the end.
    """
    values, ranks = ([f"_{kind}_{i}" for i in range(len(columns))] for kind in ("value", "rank"))
    df = df.withColumns({v: F.col(c).cast("double") for v, c in zip(values, columns)})
    ranges = 1 << bits
    bounds = df.approxQuantile(values, [k / ranges for k in range(1, ranges - 1)], 0.5 / ranges)
    splits = [[-math.inf, *sorted(set(cuts) - {math.inf, -math.inf} or {0.0}), math.inf] for cuts in bounds]
    ranked = Bucketizer(splitsArray=splits, inputCols=values, outputCols=ranks, handleInvalid="keep").transform(df)
    place = F.lit(0).cast("long")
    for i, rank in enumerate(ranks):
        for bit in range(bits):
            one = F.shiftright(F.col(rank).cast("long"), bit).bitwiseAND(F.lit(1).cast("long"))
            place += F.shiftleft(one, bit * len(columns) + len(columns) - 1 - i)
    halvings = F.array(*[F.lit(1 << k) for k in range((bits * len(columns) - 1).bit_length())])
    place = F.aggregate(halvings, place, lambda x, by: x.bitwiseXOR(F.call_function("shiftright", x, by)))
    return ranked.withColumn(name, place).drop(*values, *ranks)


def cluster_by_ranges(
    df: DataFrame, path: str, order: Sequence[str], folder: Column | None = None, folder_name: str = "part_range"
) -> str:
    """Write ``df`` so that ranges of the ``order`` columns read few files; returns ``path``.

    Files hold consecutive ranges of ``order``, sorted, so the smallest and largest values that
    Parquet keeps per file, row group and page rule most of them out. ``folder`` divides the table
    into folders first, named by the value of that expression. Rows are neither added nor lost;
    null values sort first.
    """
    keys = list(order)
    if folder is not None:
        df = df.withColumn(folder_name, folder)
        keys = [folder_name, *keys]
    writer = df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists")
    if folder is not None:
        writer = writer.partitionBy(folder_name)
    writer.parquet(path)
    return path


def cluster_by_curve(
    df: DataFrame, path: str, columns: Sequence[str], keys: Sequence[str] = (), group_bytes: int = ROW_GROUP_BYTES
) -> str:
    """Write ``df`` so that a range of any of ``columns`` reads few row groups; returns ``path``.

    Rows lie in the order of ``curve_place``, so every file and row group spans a small range of
    each column, and the smallest and largest values that Parquet keeps rule most of them out: of n
    row groups, a narrow range of one of d columns reads about n^(1 - 1/d). ``keys`` are columns
    looked up by single values: each row group gets a Bloom filter for them. Rows are neither added
    nor lost.
    """
    place = "_curve_place"
    laid = curve_place(df, columns, place).repartitionByRange(place).sortWithinPartitions(place, *columns).drop(place)
    writer = laid.write.mode("errorifexists").option("parquet.block.size", group_bytes)
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.option("parquet.bloom.filter.max.bytes", group_bytes // 16).parquet(path)
    return path


#: Most ranges that ``read_keys`` looks up.
KEY_RANGES = 64


def read_keys(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The part of ``stored``, a table in the order of the number ``key``, that may hold ``keys``.

    The keys, however many, are summed up as at most ``KEY_RANGES`` ranges. These become a filter on
    the stored column, so files and row groups between them are not read. Other keys inside of a range
    remain: join with ``keys`` to leave them out.
    """
    low, high = keys.agg(F.min(key), F.max(key)).first()
    if low is None:
        return stored.where(F.lit(False))
    part = F.floor((F.col(key) - low) / ((high - low + 1) / KEY_RANGES))
    ranges = keys.groupBy(part).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    within = [F.col(key).between(r["low"], r["high"]) for r in ranges]
    return stored.where(functools.reduce(Column.__or__, within))


def catalog_inventory(spark: SparkSession, database: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Catalog tables of a database with their row counts: ``(catalog, count)``.

    Each count is a separate partially aggregated job; the list is one row per table.
    """
    tables = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    if names is not None:
        unknown = set(names) - set(tables)
        if unknown:
            raise ValueError(f"unknown catalogs: {sorted(unknown)}")
        tables = list(names)
    prefix = f"{database}." if database else ""
    return inventory_of({t: spark.table(prefix + t) for t in tables})


def inventory_of(frames: dict[str, DataFrame]) -> DataFrame:
    """``(catalog, count)`` for named DataFrames, one row each, as one union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name.lower()).alias("catalog"), "count")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
