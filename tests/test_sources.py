"""Readers and writers: position lines, sexagesimal lists, tile lines, documents, JSON and
CSV round trips, catalog replacement and insert-only appends."""

import json
import os

import pytest
from pyspark.sql import functions as F

from oracle import duck, plan_text
from skymatch.operators import ingest
from skymatch.plans import tiles as tile_jobs
from skymatch.sources import documents, positions, store, tiles, writers


def test_position_line_rules(spark):
    lines = [
        (1, "ra,dec"),
        (2, "80.893860,-69.756126"),
        (3, "80.893860,-69.756126"),
        (4, "10.5, 20.1,99"),
        (5, "10.5,20.1,Hydra"),
        (6, "RA,DEC"),
        (7, "   "),
        (8, "10.5"),
        (9, "nan,0"),
        (10, "10,95"),
        (11, "abc,def"),
        (12, "361,0"),
        (13, "12.5,1e400"),
        (14, "1.5d,2"),
        (15, "359.5,-10\r"),
    ]
    df = spark.createDataFrame([("u", n, t) for n, t in lines], "upload_id string, line_no int, line string")
    good = {(r.line_no, r.ra, r.dec) for r in positions.parse_positions(df).collect()}
    assert good == {(2, 80.89386, -69.756126), (3, 80.89386, -69.756126), (4, 10.5, 20.1), (15, 359.5, -10.0)}
    bad = {r.line_no: r.reason for r in positions.position_rejects(df).collect()}
    assert bad == {6: "not_number", 8: "fields", 9: "not_finite", 10: "dec_range", 11: "not_number",
                   12: "ra_range", 13: "not_finite", 14: "not_number"}
    lon = positions.parse_positions(df, frame="lon").where("line_no = 4").collect()[0]
    assert lon.ra == pytest.approx(190.5)
    first = {r.line_no for r in positions.parse_positions(df, header="first_line").collect()}
    assert first == {2, 3, 4, 5, 15}
    assert {r.line_no: r.reason for r in positions.position_rejects(df, header="first_line").collect()}[6] == "not_number"


def test_sexagesimal_cases(spark):
    rows = [
        ("l", 1, "05 23 34.5264", "-69 45 22.0536", 80.893860, -69.756126),
        ("l", 2, "00:52:44.78112", "-72:49:42.9564", 13.186588, -72.828599),
        ("l", 3, "12 00 00", "-00 30 00", 180.0, -0.5),
        ("l", 4, "00 00 00", "+90 00 00", 0.0, 90.0),
        ("l", 5, "  07  24  06.2180", "-26 08 18.776 ", 111.025908, -26.138549),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "list_id string, row_no int, ra_text string, dec_text string")
    got = {r.row_no: (r.ra, r.dec) for r in positions.sexagesimal_to_degrees(df, keys=("list_id", "row_no")).collect()}
    for r in rows:
        assert got[r[1]] == pytest.approx((r[4], r[5]), abs=1e-6)
    bad = spark.createDataFrame(
        [("l", 1, None, "+10 00 00"), ("l", 2, "25 10 00", "+10 00 00"), ("l", 3, "12 30", "-05 61 00"),
         ("l", 4, "10 00 00", "-05 61 00"), ("l", 5, "10 00 00", "+91 00 00")],
        "list_id string, row_no int, ra_text string, dec_text string",
    )
    reasons = {r.row_no: r.reason for r in positions.sexagesimal_rejects(bad, keys=("list_id", "row_no")).collect()}
    assert reasons == {1: "null", 2: "range", 3: "parts", 4: "range", 5: "range"}


def test_tile_header_matches_column_order(sf001):
    header = duck(sf001, "SELECT line FROM ir_tile_lines WHERE starts_with(line, '|source_name') LIMIT 1")["line"][0]
    names = [x for x in header.strip("|").split("|")]
    assert tuple(names[: len(tiles.TILE_COLUMNS)]) == tiles.TILE_COLUMNS


def test_read_ipac_table_from_gzip(spark, scratch_dir):
    import gzip

    row = ["1.0"] * tiles.TILE_WIDTH
    row[0], row[1], row[2], row[3], row[34] = "J0", "id-1", "10.0000001", "-5.5", "1.2345"
    text = "\\ comment\n|source_name|source_id|\n  " + "\t".join(row) + "\n"
    path = os.path.join(scratch_dir, "00001_v2_cat_b0.tbl.gz")
    with gzip.open(path, "wt") as f:
        f.write(text)
    raw = tiles.read_ipac_table(spark, path)
    cur = tiles.curate_catwise(raw).collect()[0]
    assert cur.source_id == "id-1" and cur.ra == 10.0000001 and float(cur.w1mag) == 1.235
    with gzip.open(path, "at") as f:
        f.write(" ".join(row[:-1]) + "\n")
    with pytest.raises(ValueError):
        tiles.read_ipac_table(spark, path)
    assert tiles.read_ipac_table(spark, path, on_error="drop").count() == 1


def test_tile_line_problems(spark, scratch_dir):
    """Made-up tile lines: the first failing check names the problem, copies count once."""

    def line(**values):
        return "  " + " \t".join(values.get(c, "1.5") for c in tiles.TILE_COLUMNS)

    lines = [
        line(), line(ra="null", dec="null", w1mag="null"), None, "\\ comment", "| ra |", "",
        "1 2 3", line() + " 9", line(ra="360"), line(dec="x", w1mag="1e9"), line(w1mag="1e9"), line(w1mag="x"),
    ]
    rows = [("f", i, text) for i, text in enumerate(lines)] + [("f", 8, lines[8]), (None, None, lines[6])]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{scratch_dir}/ir_tile_lines.parquet")
    found = sorted((tuple(r) for r in tile_jobs.tile_line_validation(spark, scratch_dir).collect()), key=str)
    assert found == [
        ("f", 10, 187, "overflow"), ("f", 5, 0, "token_count"), ("f", 6, 3, "token_count"), ("f", 7, 188, "token_count"),
        ("f", 8, 187, "bad_position"), ("f", 9, 187, "bad_position"), (None, None, 3, "token_count"),
    ]


def test_document_parsing_reasons(spark):
    # Documents made up for the test, including deliberately broken lines.
    docs = [
        (1, '{"_id":"a","loc":{"type":"Point","coordinates":[-170.0,10.0]},"w1flg":2,"w1mag":1.2345}'),
        (2, '{"_id":"b","loc":{"type":"Po'),
        (3, '{"source_id":"c","loc":{"type":"Point","coordinates":[1.0,2.0]}}'),
        (4, '{"loc":{"type":"Point","coordinates":[1.0,2.0]}}'),
        (5, '{"_id":"e"}'),
        (6, '{"_id":"f","loc":{"type":"Point","coordinates":[190.0,2.0]}}'),
        (7, '{"_id":"g","loc":{"type":"Point","coordinates":["x",2.0]},"w1flg":1.5}'),
        (8, '[1,2]'),
    ]
    df = spark.createDataFrame([("f", n, d) for n, d in docs], "file_name string, line_no int, doc string")
    reasons = {r.line_no: r.reason for r in documents.document_problems(df, keep=("line_no",)).collect()}
    assert reasons == {2: "corrupt", 3: "legacy_key", 4: "no_key", 5: "no_loc", 6: "bad_loc", 7: "no_loc", 8: "corrupt"}
    rows = {r.line_no: r for r in documents.document_rows(df, keep=("line_no",)).collect()}
    assert set(rows) == {1, 3, 4, 5, 6, 7}
    assert rows[1].ra == 10.0 and rows[1].w1flg == 2 and float(rows[1].w1mag) == 1.235
    assert rows[3].source_id == "c" and rows[4].source_id is None and rows[7].w1flg is None


def test_json_round_trip_omits_nulls(spark, scratch_dir):
    df = spark.createDataFrame([("a", 10.0, 5.0), ("b", None, None)], "source_id string, ra double, dec double")
    docs = df.select(F.col("source_id").alias("_id"), writers.document_loc().alias("loc"))
    path = os.path.join(scratch_dir, "docs")
    writers.write_json_catalog(docs, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".json"))
    lines = sorted(json.loads(x)["_id"] for x in text.splitlines())
    assert lines == ["a", "b"] and '"loc"' in text and "null" not in text
    back = documents.read_json_catalog(spark, path, ra_decimals=7).collect()
    assert {(r.source_id, r.ra, r.dec) for r in back} == {("a", 10.0, 5.0), ("b", None, None)}


def test_positions_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1.25, -3.5), (359.0, 89.0)], "ra double, dec double")
    path = os.path.join(scratch_dir, "pos")
    positions.write_positions_csv(df, path)
    back = positions.read_positions(spark, path)
    assert sorted((r.ra, r.dec) for r in back.collect()) == [(1.25, -3.5), (359.0, 89.0)]
    assert {r.line_no for r in back.collect()} == {2, 3} or {r.line_no for r in back.collect()} <= {2, 3}


def test_replace_catalog_switches_table(spark):
    a = spark.createDataFrame([("x", 1.0, 1.0)], "source_id string, ra double, dec double")
    b = spark.createDataFrame([("y", 2.0, 2.0), ("z", 3.0, 3.0)], "source_id string, ra double, dec double")
    writers.replace_catalog(a, "replace_case")
    writers.replace_catalog(b, "replace_case")
    assert sorted(r.source_id for r in spark.table("replace_case").collect()) == ["y", "z"]


def test_append_new_sources_inserts_each_new_key_once(spark, scratch_dir):
    existing = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 2.0)], "source_id string, ra double, dec double")
    cat = os.path.join(scratch_dir, "cat")
    store.cluster_by_sky(existing, cat)
    incoming = spark.createDataFrame(
        [("b", 9.0, 9.0, "f1", 1), ("c", 3.0, 3.0, "f1", 2), ("c", 4.0, 4.0, "f2", 1), ("d", 5.0, 5.0, "f2", 2), (None, 6.0, 6.0, "f2", 3)],
        "source_id string, ra double, dec double, _file string, _line int",
    )
    layout = store.read_layout(spark, cat)

    def prepare(df):
        return store.with_sky_keys(df, layout["zone_height"], layout["band_height"])

    counts = ingest.append_new_sources(incoming, cat, os.path.join(scratch_dir, "s1"), prepare=prepare, partition_by=layout["partition_by"])
    assert {r._file: r.rows_inserted for r in counts.collect()} == {"f1": 1, "f2": 1}
    stored = {r.source_id: (r.ra, r.dec) for r in spark.read.parquet(cat).collect()}
    assert stored == {"a": (1.0, 1.0), "b": (2.0, 2.0), "c": (3.0, 3.0), "d": (5.0, 5.0)}
    again = ingest.append_new_sources(incoming, cat, os.path.join(scratch_dir, "s2"), prepare=prepare, partition_by=layout["partition_by"])
    assert again.count() == 0 and spark.read.parquet(cat).count() == 4


def test_upsert_prefers_updates(spark):
    base = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "source_id string, v double")
    upd = spark.createDataFrame([("b", 20.0), ("c", 30.0)], "source_id string, v double")
    got = {(r.source_id, r.v, r.origin) for r in ingest.upsert_by_key(base, upd).collect()}
    assert got == {("a", 1.0, "tile"), ("b", 20.0, "document"), ("c", 30.0, "document")}


def test_sky_layout_prunes_by_band(spark, scratch_dir):
    from skymatch.operators import match

    rows = [(f"s{i}", (i * 0.37) % 360, (i * 0.173) % 170 - 85) for i in range(3000)]
    df = spark.createDataFrame(rows, "source_id string, ra double, dec double")
    path = os.path.join(scratch_dir, "sky")
    store.cluster_by_sky(df, path, band_height=5.0)
    assert store.read_layout(spark, path)["band_height"] == 5.0
    table = store.read_sky_table(spark, path)
    layout = store.read_layout(spark, path)
    cone = match.cone_search(table, rows[100][1], rows[100][2], 5.0, layout=layout)
    assert [r.source_id for r in cone.collect()] == ["s100"]
    assert match.cone_search(table, rows[100][1], rows[100][2], 5.0).count() == 1
    plan = plan_text(cone)
    assert "PartitionFilters: [isnotnull(sky_band" in plan
    assert "sky_zone" in plan.split("PushedFilters:")[1].split("]")[0]


def test_line_numbers_span_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "many.csv")
    with open(path, "w") as f:
        f.write("ra,dec\n")
        for i in range(20000):
            f.write(f"{i % 360}.5,{(i % 170) - 85}.25\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = positions.read_positions(spark, path).collect()
        splits = spark.read.text(path).select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert splits > 1
    by_line = {r.line_no: (r.ra, r.dec) for r in rows}
    assert sorted(by_line) == list(range(2, 20002))
    for i in (0, 1, 4567, 19999):
        assert by_line[i + 2] == (float(f"{i % 360}.5"), float(f"{(i % 170) - 85}.25"))


def test_lookup_probes_and_summary(spark, scratch_dir):
    from skymatch.operators import lookup, match

    cat = spark.createDataFrame(
        [("a", 10.5, -20.25), ("b", 10.5, -20.25), ("c", 10.5000001, -20.25)], "source_id string, ra double, dec double"
    )
    assert sorted(r.source_id for r in lookup.lookup_position(cat, 10.5, -20.25).collect()) == ["a", "b"]
    path = os.path.join(scratch_dir, "sky")
    store.cluster_by_sky(cat, path)
    stored = store.read_sky_table(spark, path)
    got = lookup.lookup_position(stored, 10.5, -20.25, store.read_layout(spark, path))
    assert sorted(r.source_id for r in got.collect()) == ["a", "b"]
    pairs = match.crossmatch(lookup.probes_from_catalog(cat), cat.withColumnRenamed("source_id", "s"), 1.0, "probe_id", source_key="s")
    assert lookup.match_summary(pairs).collect()[0].num_objs == 9
    assert lookup.match_summary(pairs.limit(0)).collect()[0].num_objs == 0


def test_stored_sky_files_are_in_sky_order(spark, sf001, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    from skymatch.sources import store, tables

    path = store.cluster_by_sky(tables.read_table(spark, sf001, "zone_sources"), os.path.join(scratch_dir, "sky"))
    files = glob.glob(os.path.join(path, "sky_band=*", "*.parquet"))
    assert files
    for name in files:
        keys = pq.ParquetFile(name).read(["sky_zone", "sky_cell"]).to_pylist()
        order = [(r["sky_zone"], r["sky_cell"]) for r in keys]
        assert order == sorted(order)
