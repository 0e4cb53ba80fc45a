"""Streaming jobs over files that land in several steps: each run processes only new files,
a rerun with nothing new adds nothing, and the final result equals the batch answer."""

import gzip
import os

import pyarrow as pa
import pyarrow.parquet as pq

from oracle import assert_same, duck
from skymatch.plans import documents_sql, objects_sql, tiles_sql
from skymatch.sources import tables
from skymatch.streaming import jobs


def _land(folder, name, table: pa.Table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _split(table: pa.Table, parts: int):
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _stream(spark, folder, schema):
    return jobs.file_stream(spark, folder, "*.parquet", schema)


def test_detection_dedup_resumes(spark, sf001, scratch_dir):
    src = pq.read_table(tables.table_path(sf001, "detections"))
    parts = _split(src, 3)
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    _land(landing, "part-0.parquet", parts[0])
    _land(landing, "part-1.parquet", parts[1])
    schema = spark.read.parquet(landing).schema
    first = jobs.dedup_detection_stream(_stream(spark, landing, schema), out, ckpt).read().count()
    _land(landing, "part-2.parquet", parts[2])
    for _ in range(2):
        table = jobs.dedup_detection_stream(_stream(spark, landing, schema), out, ckpt)
    result = table.read()
    assert first < result.count()
    assert_same(result, duck(sf001, objects_sql.DETECTION_DEDUP_SQL), key=["candid"])


def test_nightly_counts_take_late_rows(spark, sf001, scratch_dir):
    src = pq.read_table(tables.table_path(sf001, "detections"))
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    parts = _split(src, 2)
    _land(landing, "a.parquet", parts[0])
    schema = spark.read.parquet(landing).schema
    jobs.nightly_count_stream(_stream(spark, landing, schema), out, ckpt)
    _land(landing, "b.parquet", parts[1])
    log = jobs.nightly_count_stream(_stream(spark, landing, schema), out, ckpt)
    jobs.nightly_count_stream(_stream(spark, landing, schema), out, ckpt)
    assert_same(
        jobs.nightly_counts(log), duck(sf001, objects_sql.DETECTION_STREAM_NIGHTLY_COUNTS_SQL), key=["night", "fid"]
    )


def test_object_upsert_keeps_newest_even_when_it_arrives_first(spark, sf001, scratch_dir):
    src = pq.read_table(tables.table_path(sf001, "sky_objects"))
    newest_first = src.sort_by([("updated_at", "descending")])
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    parts = _split(newest_first, 3)
    _land(landing, "v0.parquet", parts[0])
    schema = spark.read.parquet(landing).schema
    jobs.upsert_object_stream(_stream(spark, landing, schema), out, ckpt)
    _land(landing, "v1.parquet", parts[1])
    _land(landing, "v2.parquet", parts[2])
    log = jobs.upsert_object_stream(_stream(spark, landing, schema), out, ckpt)
    log = jobs.upsert_object_stream(_stream(spark, landing, schema), out, ckpt)
    assert_same(jobs.current_objects_from_log(log), duck(sf001, objects_sql.OBJECT_UPSERT_STREAM_SQL), key=["oid"])


def test_document_stream_inserts_each_key_once(spark, sf001, scratch_dir):
    from skymatch.plans import tiles as tile_jobs

    src = pq.read_table(tables.table_path(sf001, "catalog_docs")).sort_by([("file_name", "ascending"), ("line_no", "ascending")])
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    parts = _split(src, 2)
    existing = tile_jobs.tile_catalog(spark, sf001).select("source_id")
    _land(landing, "d0.parquet", parts[0])
    schema = spark.read.parquet(landing).schema
    jobs.append_document_stream(_stream(spark, landing, schema), existing, out, ckpt)
    _land(landing, "d1.parquet", parts[1])
    log = jobs.append_document_stream(_stream(spark, landing, schema), existing, out, ckpt)
    before = log.read().count()
    log = jobs.append_document_stream(_stream(spark, landing, schema), existing, out, ckpt)
    assert log.read().count() == before
    assert_same(log.read(), duck(sf001, documents_sql.DOCUMENT_STREAM_APPEND_SQL), key=["source_id"])


def test_raw_tile_files_are_ingested_once(spark, sf001, scratch_dir):
    lines = duck(sf001, "SELECT file_name, line_no, line FROM ir_tile_lines")
    lines = lines.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    raw, out, ckpt = (os.path.join(scratch_dir, x) for x in ("raw", "out", "ckpt"))
    os.makedirs(raw)
    texts = ["\n".join(lines["line"]) + "\n"]
    # Split the tile into two landed files at a data line, so both carry sources.
    head, tail = texts[0].split("\n", 60)[:60], texts[0].split("\n", 60)[60]
    with gzip.open(os.path.join(raw, "00001_v2_cat_b0.tbl.gz"), "wt") as f:
        f.write("\n".join(head) + "\n")
    jobs.ingest_new_files(spark, raw, out, ckpt)
    catalog, quarantine = jobs.tile_ingest_logs(spark, out)
    first = catalog.read().count()
    with gzip.open(os.path.join(raw, "00002_v2_cat_b0.tbl.gz"), "wt") as f:
        f.write(tail)
    jobs.ingest_new_files(spark, raw, out, ckpt)
    jobs.ingest_new_files(spark, raw, out, ckpt)
    expected = duck(sf001, f"WITH {tiles_sql.TILE_TOKENS_CTE} SELECT count(*) AS n FROM (SELECT DISTINCT file_name, line_no, line FROM src)")
    assert 0 < first < catalog.read().count() == int(expected["n"][0])
    assert quarantine.read().count() == int(
        duck(sf001, f"WITH {tiles_sql.TILE_TOKENS_CTE} SELECT count(*) AS n FROM (SELECT DISTINCT file_name, line_no FROM tok WHERE len(t) <> 187)")["n"][0]
    )
    assert sorted(os.listdir(raw)) == ["00001_v2_cat_b0.tbl.gz", "00002_v2_cat_b0.tbl.gz"]


def test_state_partitions_are_set_for_the_query_only(spark, sf001, scratch_dir):
    src = pq.read_table(tables.table_path(sf001, "detections"))
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    _land(landing, "part-0.parquet", src)
    schema = spark.read.parquet(landing).schema
    before = spark.conf.get("spark.sql.shuffle.partitions")
    table = jobs.dedup_detection_stream(_stream(spark, landing, schema), out, ckpt, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = sorted(f for f in os.listdir(os.path.join(ckpt, "offsets")) if f.isdigit())
    with open(os.path.join(ckpt, "offsets", offsets[0])) as f:
        assert '"spark.sql.shuffle.partitions":"3"' in f.read()
    assert_same(table.read(), duck(sf001, objects_sql.DETECTION_DEDUP_SQL), key=["candid"])


def test_nothing_is_lost_when_the_newest_file_lands_first(spark, sf001, scratch_dir):
    src = pq.read_table(tables.table_path(sf001, "detections"))
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    old, new = _split(src, 2)
    _land(landing, "a.parquet", new)
    schema = spark.read.parquet(landing).schema
    jobs.dedup_detection_stream(_stream(spark, landing, schema), out, ckpt)
    _land(landing, "b.parquet", old)
    table = jobs.dedup_detection_stream(_stream(spark, landing, schema), out, ckpt)
    assert_same(table.read(), duck(sf001, objects_sql.DETECTION_DEDUP_SQL), key=["candid"])


def test_a_document_batch_repeated_after_a_stop_keeps_its_rows(spark, sf001, scratch_dir):
    src = pq.read_table(tables.table_path(sf001, "catalog_docs"))
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    _land(landing, "d0.parquet", src)
    schema = spark.read.parquet(landing).schema
    existing = spark.createDataFrame([], "source_id string")
    expected = jobs.append_document_stream(_stream(spark, landing, schema), existing, out, ckpt).read().toPandas()
    # Without the commit record of its batch, the stream is as if stopped before it.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    log = jobs.append_document_stream(_stream(spark, landing, schema), existing, out, ckpt)
    attempts = os.listdir(os.path.join(out, "inserted", "data", "batch_id=0"))
    assert len([a for a in attempts if a.startswith("attempt=")]) == 2
    for attempt in attempts:
        if attempt.startswith("attempt="):
            assert spark.read.parquet(os.path.join(out, "inserted", "data", "batch_id=0", attempt)).count() == len(expected)
    assert_same(log.read(), expected, key=["source_id"])


def test_detections_and_objects_meet_in_any_order(spark, sf001, scratch_dir):
    dets = _split(pq.read_table(tables.table_path(sf001, "detections")), 3)
    versions = pq.read_table(tables.table_path(sf001, "sky_objects")).sort_by([("updated_at", "descending")])
    versions = _split(versions, 2)
    det_dir, object_dir, out, ckpt = (os.path.join(scratch_dir, x) for x in ("dets", "objects", "out", "ckpt"))

    def run():
        streams = [_stream(spark, folder, spark.read.parquet(folder).schema) for folder in (det_dir, object_dir)]
        return jobs.join_detection_object_streams(*streams, out, ckpt)

    _land(det_dir, "a.parquet", dets[2])
    _land(object_dir, "none.parquet", versions[0].slice(0, 0))
    joined, _ = run()
    assert joined.read().count() == 0
    _land(object_dir, "a.parquet", versions[0])
    joined, _ = run()
    assert joined.read().count() > 0
    _land(det_dir, "b.parquet", dets[0])
    _land(det_dir, "c.parquet", dets[1])
    _land(object_dir, "b.parquet", versions[1])
    run()
    # Without the commit record of its last batch, the stream is as if stopped before it.
    last = max(int(f) for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    joined, known = run()
    assert_same(
        jobs.detections_with_current_objects(joined, known), duck(sf001, objects_sql.DETECTION_OBJECT_STREAM_JOIN_SQL), key=["candid"]
    )
