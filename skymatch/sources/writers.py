"""Sinks: JSON Lines documents, ordered match files and named catalog tables.

Writers never delete anything on their own: the default mode fails if the target exists.
Replacing a named catalog publishes the new rows in a new folder and then points the table
at it, so readers of the previous version are never cut off mid-read and the old folder
stays available until an operator removes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch import workspace
from skymatch.functions import sphere


# Timestamps in JSON keep microseconds, so a written file reads back to the same instants.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines written by ``write_json_catalog`` with an explicit schema."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def document_loc(ra="ra", dec="dec") -> Column:
    """GeoJSON point of the document shape: ``{type: 'Point', coordinates: [ra - 180, dec]}``."""
    ra = F.col(ra) if isinstance(ra, str) else ra
    dec = F.col(dec) if isinstance(dec, str) else dec
    return F.when(
        ra.isNotNull() & dec.isNotNull(),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(sphere.ra_to_lon(ra).cast("double"), dec.cast("double")).alias("coordinates"),
        ),
    )


def write_json_catalog(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | str | None = None,
    max_records_per_file: int | None = None,
    compression: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write JSON Lines, one document per line; null fields are omitted from each line."""
    w = df.write.mode(mode).option("ignoreNullFields", True).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def write_matches(
    matches: DataFrame,
    path: str,
    format: str = "json",
    order: Sequence[str] = ("probe_id", "distance", "source_id"),
    mode: str = "errorifexists",
) -> None:
    """Write matches in probe order, nearest first.

    A global sort range-partitions the rows, so part files are themselves in order and
    each is written by its own task.
    """
    matches.orderBy(*order).write.mode(mode).format(format).save(path)


def replace_catalog(
    df: DataFrame, name: str, format: str = "parquet", location: str | None = None, **options
) -> str:
    """Make the named catalog table hold exactly ``df``'s rows; returns the new data folder.

    The rows are written to a fresh folder first, and only then does the table point to it. So a
    failed write leaves the previous catalog in place, and readers find a table at any moment. Only
    where columns or format change must the table be dropped and created anew.
    """
    spark: SparkSession = df.sparkSession
    location = location or workspace.new_run_folder(spark, f"catalog_{name.replace('.', '_')}")
    writer = df.write.mode("errorifexists").format(format)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(location)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source=format)
        return location
    details = _table_details(spark, name)
    if details.get("Type", "").upper() != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; replace it through its owner")
    columns = [(f.name, f.dataType) for f in spark.read.format(format).load(location).schema]
    if columns == [(f.name, f.dataType) for f in spark.table(name).schema] and details.get("Provider", "").lower() == format:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=location, source=format)
    return location


def _table_details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name in ('Type', 'Provider')").collect()
    return {r["col_name"]: r["data_type"] for r in rows}
