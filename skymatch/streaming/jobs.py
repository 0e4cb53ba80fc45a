"""Structured Streaming jobs: landing-area ingest, insert-only and upsert loads, detection
de-duplication and running statistics, feed monitoring and streaming cross-matches.

Every job reads a folder of files as a file stream (each file is taken once, recorded in
the checkpoint), runs with ``Trigger.AvailableNow`` so it processes what has landed and
stops, and can be restarted from its checkpoint at any time. Results are a ``BatchLog``
written from ``foreachBatch`` and merged on read. Aggregate results keep per-batch partial aggregates, so late rows simply
add a partial for their night or object and nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymatch import workspace
from skymatch.functions.mjd import delay_days, night
from skymatch.operators import ingest, match, objects
from skymatch.sources import documents, positions, tiles
from skymatch.streaming.batchlog import BatchLog

def file_stream(
    spark: SparkSession,
    folder: str,
    glob: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over ``folder`` restricted to files matching ``glob``.

    Without ``schema`` the schema is taken from the files already present.
    """
    if schema is None:
        schema = spark.read.format(fmt).option("pathGlobFilter", glob).load(folder).schema
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


STATE_PARTITIONS_CONF = "spark.skymatch.statePartitions"


def start_query(writer, spark: SparkSession, state_partitions: int | None = None):
    """Start a streaming query, fixing its number of state partitions.

    A new query takes its state partitions from ``spark.sql.shuffle.partitions`` when it
    starts and keeps them in its checkpoint for life. ``state_partitions`` (or the
    ``spark.skymatch.statePartitions`` setting) sizes them for the expected state - a few
    for tests, thousands for a survey - without changing the session for other jobs.
    """
    n = state_partitions or spark.conf.get(STATE_PARTITIONS_CONF, None)
    if not n:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(int(n)))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_available(
    df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], state_partitions: int | None = None
) -> None:
    """Process everything that has landed with ``handler`` per micro-batch, then stop."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler).trigger(availableNow=True)
    start_query(writer, df.sparkSession, state_partitions).awaitTermination()


# --- landing-area ingest of tile lines --------------------------------------------------

TILE_ROW_SCHEMA = T.StructType(
    [T.StructField("source_id", T.StringType()), T.StructField("source_name", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("ra", "dec")]
    + [T.StructField(name, tiles.spark_type(t)) for _, name, t in tiles.KEPT_MEASUREMENTS]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def tile_ingest_logs(spark: SparkSession, out_dir: str) -> tuple[BatchLog, BatchLog]:
    return (
        BatchLog(spark, f"{out_dir}/catalog", TILE_ROW_SCHEMA),
        BatchLog(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA),
    )


def ingest_tile_lines(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Type every source line of newly landed tile files and append it to the catalog at
    ``out_dir``; lines without 187 tokens go to the quarantine log. ``lines`` is a stream
    of ``(file_name, line_no, line)``.
    """
    spark = lines.sparkSession
    catalog, quarantine = tile_ingest_logs(spark, out_dir)
    keys = ("file_name", "line_no")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tok = tiles.tokenize_lines(batch)
        catalog.write(
            tok.where(F.col("n_tokens") == tiles.TILE_WIDTH).select(*tiles.curated_from_tokens(keys)), batch_id
        )
        quarantine.write(tok.where(F.col("n_tokens") != tiles.TILE_WIDTH).select(*keys, "n_tokens", "line"), batch_id)

    run_available(lines, checkpoint, handle)


def ingest_new_files(spark: SparkSession, raw_dir: str, out_dir: str, checkpoint: str, glob: str = "*.tbl.gz") -> None:
    """Convert every raw tile file landing in ``raw_dir`` once; input files are never deleted.

    Each micro-batch holds whole files, so line numbers are taken per file inside it.
    """
    stream = spark.readStream.format("text").option("pathGlobFilter", glob).load(raw_dir)
    catalog, quarantine = tile_ingest_logs(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        numbered = positions.number_text_lines(batch).select(
            F.element_at(F.split("file", "/"), -1).alias("file_name"), "line_no", F.col("value").alias("line")
        )
        tok = tiles.tokenize_lines(numbered)
        keys = ("file_name", "line_no")
        catalog.write(
            tok.where(F.col("n_tokens") == tiles.TILE_WIDTH).select(*tiles.curated_from_tokens(keys)), batch_id
        )
        quarantine.write(tok.where(F.col("n_tokens") != tiles.TILE_WIDTH).select(*keys, "n_tokens", "line"), batch_id)

    run_available(stream.select("value", "_metadata"), checkpoint, handle)


# --- insert-only document stream -------------------------------------------------------

DOC_ROW_SCHEMA = T.StructType(
    [f for f in TILE_ROW_SCHEMA.fields if f.name not in ("file_name", "line_no")]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
)


def append_document_stream(doc_lines: DataFrame, existing_keys: DataFrame, out_dir: str, checkpoint: str) -> BatchLog:
    """Insert documents whose key is new, each key once, from a stream of document lines.

    Per micro-batch: the first copy of each key in ``(file_name, line_no)`` order, minus keys
    of the existing catalog and keys this stream inserted before. Returns the insert log.
    """
    spark = doc_lines.sparkSession
    inserted = BatchLog(spark, f"{out_dir}/inserted", DOC_ROW_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = documents.document_rows(batch, "doc", ("file_name", "line_no"))
        # A batch repeated after a stop must not take its own rows for known ones.
        earlier = inserted.read(with_batch=True).where(F.col("batch_id") < batch_id)
        known = existing_keys.select("source_id").unionByName(earlier.select("source_id"))
        new = ingest.new_keys_only(rows, known, "source_id", ("file_name", "line_no"))
        inserted.write(new, batch_id)

    run_available(doc_lines, checkpoint, handle)
    return inserted


# --- object versions -------------------------------------------------------------------

def upsert_object_stream(versions: DataFrame, out_dir: str, checkpoint: str) -> BatchLog:
    """Merge a stream of object versions into a current-object log; read with
    ``current_objects_from_log``. Each micro-batch contributes its latest version per oid.
    """
    spark = versions.sparkSession
    log = BatchLog(spark, f"{out_dir}/versions", versions.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(objects.latest_versions(batch).select(*versions.columns), batch_id)

    run_available(versions, checkpoint, handle)
    return log


def current_objects_from_log(log: BatchLog) -> DataFrame:
    """The latest version per oid over all batches; an older version arriving later never wins."""
    return objects.latest_versions(log.read())


MATCH_SCHEMA = T.StructType(
    [
        T.StructField("oid", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("probe_ra", T.DoubleType()),
        T.StructField("probe_dec", T.DoubleType()),
        T.StructField("ra", T.DoubleType()),
        T.StructField("dec", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
    ]
)
VERSION_SCHEMA = T.StructType([T.StructField("oid", T.LongType()), T.StructField("updated_at", T.TimestampType())])


def crossmatch_object_stream(
    versions: DataFrame, catalog: DataFrame, radius: float, out_dir: str, checkpoint: str
) -> tuple[BatchLog, BatchLog]:
    """Match each micro-batch's newest object versions to ``catalog``; keep the versions seen.

    Read with ``current_matches``: only matches of each object's newest version remain.
    """
    spark = versions.sparkSession
    matches = BatchLog(spark, f"{out_dir}/matches", MATCH_SCHEMA)
    seen = BatchLog(spark, f"{out_dir}/versions", VERSION_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = objects.with_position(objects.latest_versions(batch))
        seen.write(latest.select("oid", "updated_at"), batch_id)
        probes = latest.where(F.col("loc").isNotNull()).select("oid", "updated_at", "ra", "dec")
        pairs = match.crossmatch(probes, catalog, radius, ["oid", "updated_at"])
        matches.write(pairs, batch_id)

    run_available(versions, checkpoint, handle)
    return matches, seen


def current_matches(matches: BatchLog, seen: BatchLog) -> DataFrame:
    newest = seen.read().groupBy("oid").agg(F.max("updated_at").alias("updated_at"))
    return matches.read().join(newest, ["oid", "updated_at"], "left_semi").drop("updated_at")


# --- detections ------------------------------------------------------------------------

SEEN_SCHEMA = T.StructType([T.StructField("candid", T.LongType()), T.StructField("hmjd", T.DoubleType())])


def first_deliveries(
    batch: DataFrame, seen: BatchLog, batch_id: int, period: str = "hmjd", keys: tuple[str, ...] = ("candid",)
) -> DataFrame:
    """Rows of a micro-batch whose ``keys`` no earlier batch had, each once.

    However late a file lands, nothing is dropped for it. Repeated deliveries share
    ``period``, so only the part of ``seen`` between the batch's first and last is read.
    """
    first, last = batch.agg(F.min(period), F.max(period)).first()
    earlier = seen.read(with_batch=True).where(F.col("batch_id") < batch_id)
    if first is not None:
        earlier = earlier.where(F.col(period).between(first, last) | F.col(period).isNull())
    return batch.dropDuplicates([*keys]).join(earlier.select(*keys), [*keys], "left_anti")


def dedup_detection_stream(
    detections: DataFrame, out_dir: str, checkpoint: str, state_partitions: int | None = None
) -> BatchLog:
    """Append streamed detections to a table, each ``candid`` once, in whatever order files land."""
    table = BatchLog(detections.sparkSession, out_dir, detections.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(first_deliveries(batch, table, batch_id).sortWithinPartitions("hmjd"), batch_id)

    run_available(detections, checkpoint, handle, state_partitions)
    return table


def enrich_detection_stream(detections: DataFrame, known: DataFrame, out_dir: str, checkpoint: str) -> BatchLog:
    """Pass on each ``candid`` once, with the columns that ``known`` holds for its ``oid``.

    ``known`` has one row per ``oid`` and is stored when the stream first runs; later runs with the
    same ``out_dir`` use that copy, so all detections of an object carry the same values.
    Detections of other objects are passed on with nulls.
    """
    spark = detections.sparkSession
    facts = BatchLog(spark, f"{out_dir}/known", known.schema)
    if not facts.has_batches():
        facts.write(known, 0)
    added = [f for f in known.schema.fields if f.name != "oid"]
    enriched = BatchLog(spark, f"{out_dir}/enriched", T.StructType(detections.schema.fields + added))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, enriched, batch_id)
        enriched.write(fresh.join(facts.read(), "oid", "left"), batch_id)

    run_available(detections, checkpoint, handle)
    return enriched


OBJECT_VALUES = ["source_id", "epochs", "field", "loc", "updated_at"]


def join_detection_object_streams(
    detections: DataFrame, versions: DataFrame, out_dir: str, checkpoint: str
) -> tuple[BatchLog, BatchLog]:
    """Pass on each ``candid`` with its object, as soon as both have arrived; either may be first.

    One query reads both streams, so a restart resumes them together. Detections of unknown objects
    are stored and wait without limit. A batch reads only those of objects that it brings itself.
    Returns what was passed on, with the object as it was then, and the object versions; read with
    ``detections_with_current_objects`` to have later versions replace earlier ones.
    """
    spark = detections.sparkSession
    versions = versions.select("oid", *OBJECT_VALUES)
    joined_schema = T.StructType(detections.schema.fields + [f for f in versions.schema.fields if f.name != "oid"])
    seen = BatchLog(spark, f"{out_dir}/seen", SEEN_SCHEMA)
    waiting = BatchLog(spark, f"{out_dir}/waiting", detections.schema)
    known = BatchLog(spark, f"{out_dir}/objects", versions.schema)
    joined = BatchLog(spark, f"{out_dir}/joined", joined_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("detection").isNotNull()).select("detection.*")
        # Settled, as a frequent object's detections are split across tasks only when joined to a plain table.
        fresh = workspace.settle(first_deliveries(arrived, seen, batch_id))
        known.write(objects.latest_versions(batch.where(F.col("version").isNotNull()).select("version.*")), batch_id)
        per_object = known.read(with_batch=True).groupBy("oid").agg(
            F.max_by(F.struct(*OBJECT_VALUES), "updated_at").alias("current"), F.min("batch_id").alias("since")
        )
        current = workspace.settle(per_object.select("oid", "current.*", "since"))
        earlier = waiting.read(with_batch=True).where(F.col("batch_id") < batch_id).drop("batch_id")
        released = earlier.join(current.where(F.col("since") == batch_id), "oid")
        joined.write(fresh.join(current, "oid").unionByName(released), batch_id)
        waiting.write(fresh.join(current, "oid", "left_anti"), batch_id)
        seen.write(fresh.sortWithinPartitions("hmjd"), batch_id)

    as_detection, as_version = F.struct(*detections.columns), F.struct(*versions.columns)
    none = lambda df: F.lit(None).cast(T.StructType(df.schema.fields))
    both = detections.select(as_detection.alias("detection"), none(versions).alias("version")).unionByName(
        versions.select(none(detections).alias("detection"), as_version.alias("version"))
    )
    run_available(both, checkpoint, handle)
    return joined, known


def detections_with_current_objects(joined: BatchLog, known: BatchLog) -> DataFrame:
    """The detections passed on, each with the newest version of its object."""
    current = workspace.settle(objects.latest_versions(known.read()))
    return joined.read().drop(*OBJECT_VALUES).join(current, "oid")


NIGHTLY_SCHEMA = T.StructType(
    [
        T.StructField("night", T.IntegerType()),
        T.StructField("fid", T.IntegerType()),
        T.StructField("oid", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("bad", T.LongType()),
    ]
)


def nightly_count_stream(
    detections: DataFrame,
    out_dir: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> BatchLog:
    """Per-batch partial counts per (night, fid, oid) of de-duplicated detections.

    Read with ``nightly_counts``; a late detection adds to its own night's partials.
    """
    spark = detections.sparkSession
    log = BatchLog(spark, f"{out_dir}/partials", NIGHTLY_SCHEMA)
    seen = BatchLog(spark, f"{out_dir}/seen", SEEN_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = first_deliveries(batch, seen, batch_id)
        seen.write(batch.sortWithinPartitions("hmjd"), batch_id)
        partial = batch.groupBy(night().alias("night"), "fid", "oid").agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("catflags") != 0, 1)).alias("bad")
        )
        log.write(partial, batch_id)

    run_available(detections, checkpoint, handle, state_partitions)
    return log


def nightly_counts(log: BatchLog) -> DataFrame:
    return log.read().groupBy("night", "fid").agg(
        F.sum("n").cast("bigint").alias("detections"),
        F.countDistinct("oid").alias("objects"),
        F.sum("bad").cast("bigint").alias("bad"),
    )


STATS_SCHEMA = T.StructType(
    [
        T.StructField("oid", T.LongType()),
        T.StructField("fid", T.IntegerType()),
        T.StructField("n_all", T.LongType()),
        T.StructField("n_good", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
        T.StructField("min_mag", T.DoubleType()),
        T.StructField("max_mag", T.DoubleType()),
        T.StructField("first_hmjd", T.DoubleType()),
        T.StructField("last_hmjd", T.DoubleType()),
    ]
)


def object_stats_stream(
    detections: DataFrame,
    out_dir: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> BatchLog:
    """Per-batch mergeable photometry partials per (oid, fid): counts, mean and sum of
    squared deviations of good magnitudes, extremes and time span. Read with
    ``object_stats``.
    """
    spark = detections.sparkSession
    log = BatchLog(spark, f"{out_dir}/partials", STATS_SCHEMA)
    seen = BatchLog(spark, f"{out_dir}/seen", SEEN_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = first_deliveries(batch, seen, batch_id)
        seen.write(batch.sortWithinPartitions("hmjd"), batch_id)
        good = (F.col("catflags") == 0) & F.col("mag").isNotNull()
        g = F.when(good, F.col("mag"))
        partial = batch.groupBy("oid", "fid").agg(
            F.count(F.lit(1)).alias("n_all"),
            F.count(g).alias("n_good"),
            F.avg(g).alias("mean"),
            (F.coalesce(F.var_pop(g), F.lit(0.0)) * F.count(g)).alias("m2"),
            F.min(g).alias("min_mag"),
            F.max(g).alias("max_mag"),
            F.min(F.when(good, F.col("hmjd"))).alias("first_hmjd"),
            F.max(F.when(good, F.col("hmjd"))).alias("last_hmjd"),
        )
        log.write(partial, batch_id)

    run_available(detections, checkpoint, handle, state_partitions)
    return log


def object_stats(log: BatchLog) -> DataFrame:
    """Merge the partials (pairwise-stable combination of means and squared deviations)."""
    parts = log.read()
    totals = parts.groupBy("oid", "fid").agg(
        F.sum("n_all").alias("n_all"),
        F.sum("n_good").alias("n_good"),
        (F.sum(F.col("mean") * F.col("n_good")) / F.sum("n_good")).alias("mean_mag"),
        F.min("min_mag").alias("min_mag"),
        F.max("max_mag").alias("max_mag"),
        F.min("first_hmjd").alias("first_hmjd"),
        F.max("last_hmjd").alias("last_hmjd"),
    )
    spread = (
        parts.where(F.col("n_good") > 0)
        .join(totals.select("oid", "fid", F.col("mean_mag").alias("_mu")), ["oid", "fid"])
        .groupBy("oid", "fid")
        .agg(F.sum(F.col("m2") + F.col("n_good") * (F.col("mean") - F.col("_mu")) ** 2).alias("_m2"))
    )
    out = totals.where(F.col("n_good") > 0).join(spread, ["oid", "fid"], "left")
    return out.select(
        "oid",
        "fid",
        F.col("n_good").cast("bigint").alias("n_good"),
        F.col("n_all").cast("bigint").alias("n_all"),
        "mean_mag",
        F.when(F.col("n_good") > 1, F.sqrt(F.col("_m2") / (F.col("n_good") - 1))).alias("std_mag"),
        "min_mag",
        "max_mag",
        "first_hmjd",
        "last_hmjd",
    )


RATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)
DISTINCT_SCHEMA = T.StructType([T.StructField("candid", T.LongType()), T.StructField("hour", T.LongType())])


def arrival_rate_stream(
    detections: DataFrame,
    out_dir: str,
    checkpoint: str,
    late_after_days: float = 1.0,
    state_partitions: int | None = None,
) -> tuple[BatchLog, BatchLog]:
    """Hourly reception counts: a log of all rows and late rows per hour, and one that holds each
    ``candid`` once per hour it was received in. Read with ``arrival_rates``.
    """
    spark = detections.sparkSession
    rates = BatchLog(spark, f"{out_dir}/rows", RATE_SCHEMA)
    distinct = BatchLog(spark, f"{out_dir}/distinct", DISTINCT_SCHEMA)
    # Whole UTC hours from epoch seconds, independent of the session time zone.
    hour = F.floor(F.unix_seconds(F.col("received_at")) / 3600)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rates.write(
            batch.groupBy(F.timestamp_seconds(hour * 3600).alias("window_start")).agg(
                F.count(F.lit(1)).alias("rows"), F.count(F.when(delay_days() > late_after_days, 1)).alias("late_rows")
            ),
            batch_id,
        )
        received = batch.select("candid", hour.alias("hour"))
        fresh = first_deliveries(received, distinct, batch_id, "hour", ("candid", "hour"))
        distinct.write(fresh.sortWithinPartitions("hour"), batch_id)

    run_available(detections, checkpoint, handle, state_partitions)
    return rates, distinct


def arrival_rates(rates: BatchLog, distinct: BatchLog) -> DataFrame:
    r = rates.read().groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
    window = F.timestamp_seconds(F.col("hour") * 3600).alias("window_start")
    d = distinct.read().groupBy(window).agg(F.count(F.lit(1)).alias("distinct_candid"))
    return r.join(d, "window_start", "left").select(
        "window_start", "rows", F.coalesce("distinct_candid", F.lit(0)).cast("bigint").alias("distinct_candid"), "late_rows"
    )


# --- uploads ---------------------------------------------------------------------------

UPLOAD_MATCH_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("probe_ra", T.DoubleType()),
        T.StructField("probe_dec", T.DoubleType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("ra", T.DoubleType()),
        T.StructField("dec", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def crossmatch_upload_stream(lines: DataFrame, catalog: DataFrame, radius: float, out_dir: str, checkpoint: str) -> BatchLog:
    """Match uploaded lines as they arrive; each line's matches are written exactly once.

    Matching is per probe line, so an upload whose lines span several micro-batches is
    matched piecewise with the same result as matching it whole.
    """
    spark = lines.sparkSession
    log = BatchLog(spark, f"{out_dir}/matches", UPLOAD_MATCH_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        probes = positions.parse_positions(batch)
        log.write(match.crossmatch(probes, catalog, radius, ("upload_id", "line_no")), batch_id)

    run_available(lines, checkpoint, handle)
    return log
