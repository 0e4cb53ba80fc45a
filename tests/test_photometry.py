"""Detections compared in time at the edges of what counts, and stored matches kept up to date."""

import os

from oracle import assert_same, duck, rows
from skymatch.operators import match_table, photometry
from skymatch.plans import detections, matches, matches_sql
from skymatch.plans import photometry as photometry_jobs
from skymatch.sources import store

SCHEMA = "candid long, oid long, fid int, hmjd double, mag double, magerr double"


def test_thirty_days_before_count_and_the_same_instant_does_not(spark):
    df = spark.createDataFrame(
        [
            (1, 7, 1, 59000.123, 15.0, 0.1),
            (2, 7, 1, 59030.123, 17.0, 0.1),  # 30 days after the first
            (3, 7, 1, 59030.123, 17.0, 0.1),  # at the same instant
            (4, 7, 1, 59060.124, 19.0, 0.1),  # just over 30 days after
            (5, 7, 2, 59030.2, 30.0, 0.1),  # another filter
        ],
        SCHEMA,
    )
    found = {r["candid"]: r for r in photometry.sudden_changes(df).collect()}
    assert set(found) == {2, 3}
    assert found[2]["n_before"] == 1 and found[2]["mean_before"] == 15.0 and found[2]["change"] == 2.0


def test_the_nearest_partner_is_the_earlier_then_the_smaller(spark):
    df = spark.createDataFrame(
        [
            (1, 7, 1, 59000.0, 15.0, 0.3),
            (2, 7, 2, 58999.75, 14.0, 0.4),
            (3, 7, 2, 58999.75, 13.0, 0.4),
            (4, 7, 2, 59000.25, 12.0, 0.4),
            (5, 7, 1, 59000.75, 15.0, None),  # half a day after candid 4
            (6, 7, 1, 59002.0, 15.0, 0.3),  # too far from any
            (7, 8, 1, 59000.0, 15.0, 0.3),  # another object
        ],
        SCHEMA,
    )
    found = {r["candid_1"]: r for r in photometry.colours(df).collect()}
    assert set(found) == {1, 5}
    assert (found[1]["candid_2"], found[1]["gap"], found[1]["colour"]) == (2, -0.25, 1.0)
    assert abs(found[1]["colour_err"] - 0.5) < 1e-12
    assert (found[5]["candid_2"], found[5]["colour_err"]) == (4, None)


def test_history_of_few_objects_reads_few_row_groups(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "by_object")
    store.cluster_by_ranges(detections.raw_detections(spark, sf001).repartition(8), path, ["oid", "hmjd"])
    stored = spark.read.parquet(path)
    oids = [r["oid"] for r in stored.select("oid").distinct().orderBy("oid").limit(2).collect()]
    keys = spark.createDataFrame([(o,) for o in oids], "oid long")
    part = store.read_keys(stored, keys, "oid")
    assert part.count() == stored.where(stored["oid"].isin(oids)).count() > 0
    assert store.read_keys(stored, keys.limit(0), "oid").count() == 0
    assert_same(photometry_jobs.upload_photometry(spark, sf001), photometry_jobs.upload_photometry(spark, sf001, stored=path).toPandas())


def test_a_repeated_delivery_leaves_the_match_table_as_it_is(spark, sf001):
    name = "matches_refreshed_twice"
    matches.match_table_refresh(spark, sf001, name)
    once = spark.table(name).toPandas()
    changes = matches.refresh_match_table(spark, sf001, name)
    assert_same(spark.table(name), once, key=["oid", "source_id"])
    assert changes.where("status in ('new', 'dropped')").count() == 0
    expected = duck(sf001, f"SELECT oid, source_id, new_distance AS distance FROM ({matches_sql.MATCH_TABLE_REFRESH_SQL}) WHERE new_distance IS NOT NULL")
    assert_same(spark.table(name), expected, key=["oid", "source_id"])


def test_sources_that_come_go_and_move(spark):
    position = "source_id string, ra double, dec double"
    catalog = spark.createDataFrame([("stays", 10.0, 0.0), ("moves", 10.0, 0.0), ("leaves", 10.0, 0.0), ("fades", 10.0, 0.0)], position)
    delivered = spark.createDataFrame(
        [("stays", 10.0, 0.0), ("moves", 10.0001, 0.0), ("leaves", 20.0, 0.0), ("fades", None, None), ("comes", 10.0, 0.0)], position
    )
    probes = spark.createDataFrame([(1, 10.0, 0.0)], "oid long, ra double, dec double")
    stored = spark.createDataFrame([(1, s, 0.0) for s in ("stays", "moves", "leaves", "fades")], "oid long, source_id string, distance double")
    moved = match_table.moved_sources(catalog, delivered)
    assert {r["source_id"] for r in moved.collect()} == {"moves", "leaves", "fades", "comes"}
    got = match_table.match_changes(stored, probes, moved, 2.0).toPandas()
    status = dict(rows(got, ["source_id", "status"]))
    assert status == {"stays": "same", "moves": "moved", "leaves": "dropped", "fades": "dropped", "comes": "new"}
