"""JSON Lines catalog documents: parsing, validation and restoration of catalog shape.

A document holds ``_id`` (or, from older producers, ``source_id``), ``source_name``, a
GeoJSON point ``loc`` with ``coordinates = [ra - 180, dec]`` and typed measurements.

Parsing is ``from_json`` with every top-level field read as text, then ``try_cast`` to its
type. Reading fields as text means one badly typed field nulls only itself, never the
whole document, and decimals are cast from their literal text without a detour through
binary floating point.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.sources import tiles

MEASUREMENTS = tuple((name, t) for _, name, t in tiles.KEPT_MEASUREMENTS)
TEXT_FIELDS = ("_id", "source_id", "source_name", "loc") + tuple(n for n, _ in MEASUREMENTS)
_TEXT_SCHEMA = ", ".join(f"`{f}` string" for f in TEXT_FIELDS)
_LOC_SCHEMA = "type string, coordinates array<string>"

CATALOG_COLUMNS = tiles.CATALOG_COLUMNS
POSITION_DECIMALS = 7

VALIDATION_REASONS = ("corrupt", "no_key", "legacy_key", "no_loc", "bad_loc")


_DUPLICATE_NAMES_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_variant(docs: DataFrame, name: str, doc_col: str = "doc") -> DataFrame:
    """Add ``name``: the line as a ``VARIANT``, or null unless it is exactly one JSON object.

    A parser stops at the end of the first value, so the line is parsed as the first element of an
    array that ends with a checksum of the line: text after the object breaks the array or moves the
    checksum. Where an object gives a name twice, the last value counts.
    """
    spark = docs.sparkSession
    before = spark.conf.get(_DUPLICATE_NAMES_CONF, None)
    # The setting is read when the expression is built.
    spark.conf.set(_DUPLICATE_NAMES_CONF, "true")
    try:
        checksum = F.xxhash64(doc_col)
        parts = F.try_parse_json(F.concat(F.lit("["), F.col(doc_col), F.lit(","), checksum.cast("string"), F.lit("]")))
        whole = F.ltrim(F.col(doc_col), F.lit(" \t\r\n")).startswith("{") & (F.try_variant_get(parts, "$[1]", "long") == checksum)
        return docs.withColumn(name, F.when(whole, F.try_variant_get(parts, "$[0]", "variant")))
    finally:
        if before is None:
            spark.conf.unset(_DUPLICATE_NAMES_CONF)
        else:
            spark.conf.set(_DUPLICATE_NAMES_CONF, before)


def parse_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``_valid`` (the line is exactly one JSON object), the text fields and the parsed ``_loc``."""
    parsed = with_variant(docs, "_whole", doc_col).withColumn("_valid", F.col("_whole").isNotNull()).drop("_whole")
    parsed = parsed.withColumn("_j", F.from_json(F.col(doc_col), _TEXT_SCHEMA))
    return parsed.withColumn("_loc", F.from_json(F.col("_j.loc"), _LOC_SCHEMA))


def _type_name(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    names = {str: "string", int: "number", float: "number", dict: "object", list: "array"}
    return "null" if value is None else names[type(value)]


def document_fields(document: dict) -> set[tuple[str, str]]:
    """``(field, type)`` of every field, those of nested objects by their path."""
    found, open_objects = set(), [("", document)]
    while open_objects:
        prefix, fields = open_objects.pop()
        for name, value in fields.items():
            found.add((prefix + name, _type_name(value)))
            if isinstance(value, dict):
                open_objects.append((f"{prefix}{name}.", value))
    return found


def field_summary(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """``field, type, documents``: how many documents hold each field with each type.

    ``docs`` has valid documents only. Each task counts its own; only the counts are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for line in batch.column(0):
                counts.update(document_fields(json.loads(line.as_py())))
            rows = [(*key, n) for key, n in counts.items()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["field", "type", "documents"])

    counted = docs.select(doc_col).mapInArrow(count, "field string, type string, documents long")
    return counted.groupBy("field", "type").agg(F.sum("documents").alias("documents"))


def _coordinate(i: int) -> Column:
    return F.get(F.col("_loc.coordinates"), i).try_cast("double")


def catalog_columns(ra_decimals: int | None = POSITION_DECIMALS) -> list[Column]:
    """Catalog shape from a parsed document: key, name, position and typed measurements.

    ``ra = coordinates[0] + 180``, rounded to ``ra_decimals`` so a stored RA that went
    through the longitude shift compares equal to its original; ``dec = coordinates[1]``.
    """
    ra = _coordinate(0) + 180.0
    if ra_decimals is not None:
        ra = F.round(ra, ra_decimals)
    return [
        F.coalesce(F.col("_j._id"), F.col("_j.source_id")).alias("source_id"),
        F.col("_j.source_name").alias("source_name"),
        ra.alias("ra"),
        _coordinate(1).alias("dec"),
        *[F.col(f"_j.`{n}`").try_cast(t).alias(n) for n, t in MEASUREMENTS],
    ]


def document_rows(docs: DataFrame, doc_col: str = "doc", keep=(), ra_decimals=POSITION_DECIMALS) -> DataFrame:
    """One catalog-shape row per valid JSON object line; unlisted fields are dropped."""
    return parse_documents(docs, doc_col).where(F.col("_valid")).select(
        *keep, *catalog_columns(ra_decimals)
    )


def validation_reason() -> Column:
    """First failing check of a parsed document, or null when it loads cleanly."""
    has_id = F.col("_j._id").isNotNull()
    has_legacy = F.col("_j.source_id").isNotNull()
    coords = F.col("_loc.coordinates")
    quoted = F.contains(F.from_json(F.col("_j.loc"), "coordinates string")["coordinates"], F.lit('"'))
    two_numbers = (
        coords.isNotNull()
        & ~quoted
        & (F.size(coords) == 2)
        & _coordinate(0).isNotNull()
        & _coordinate(1).isNotNull()
    )
    lon, lat = _coordinate(0), _coordinate(1)
    return (
        F.when(~F.col("_valid"), F.lit("corrupt"))
        .when(~has_id & ~has_legacy, F.lit("no_key"))
        .when(~has_id & has_legacy, F.lit("legacy_key"))
        .when(F.col("_j.loc").isNull() | ~two_numbers, F.lit("no_loc"))
        .when(~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0), F.lit("bad_loc"))
    )


def document_problems(docs: DataFrame, doc_col: str = "doc", keep=()) -> DataFrame:
    """Lines that cannot be loaded as a catalog source, with the first failing reason."""
    return (
        parse_documents(docs, doc_col)
        .select(*keep, validation_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_json_catalog(
    spark: SparkSession,
    path: str,
    ra_decimals: int | None = None,
    with_origin: bool = False,
    glob: str | None = "*.json",
) -> DataFrame:
    """Read JSON Lines source documents in catalog shape.

    ``with_origin`` adds ``_file`` and a 1-based ``_line`` per file, the order an
    insert-only load needs to pick the first copy of a key.
    """
    from skymatch.sources.positions import number_text_lines

    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = number_text_lines(reader.text(path))
    keep = ("file", "line_no") if with_origin else ()
    rows = document_rows(lines, "value", keep, ra_decimals)
    if with_origin:
        rows = rows.withColumnRenamed("file", "_file").withColumnRenamed("line_no", "_line")
    return rows
