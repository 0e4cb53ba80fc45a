"""Tables stored for range access: searches read the folders and row groups they need."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from oracle import plan_text
from skymatch import workspace
from skymatch.plans import detections, objects
from skymatch.sources import store


def test_range_query_prunes_folders_and_pushes_ranges(spark, sf0001):
    stored = detections.store_detections_by_range(spark, sf0001, workspace.new_run_folder(spark, "ranges"))
    plan = plan_text(detections.detection_range_query(spark, sf0001, stored=stored))
    assert "PartitionFilters: [isnotnull(observing_period" in plan
    assert "GreaterThanOrEqual(mag,14.0)" in plan
    assert len([d for d in os.listdir(stored) if d.startswith("observing_period=")]) > 12


def test_lookup_leaves_out_replaced_versions(spark, scratch_dir):
    day = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    rows = [
        (1, "a", 150, 1, None, None, day[0]),
        (1, "a", 90, 1, 7, None, day[1]),
        (2, "b", 50, 2, 7, None, day[0]),
        (2, "b", 120, 1, 7, None, day[1]),
        (2, "b", 120, 1, 7, None, day[1]),
    ]
    schema = "oid long, source_id string, epochs int, fid int, field int, loc struct<type: string, coordinates: array<double>>, updated_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/sky_objects.parquet")
    assert [r.oid for r in objects.object_attribute_lookup(spark, scratch_dir).collect()] == [2]


def rows_read(df):
    """Rows that the scan of a filtered table hands on: those of the parts it could not rule out."""
    run = df._jdf.queryExecution()
    run.toRdd().count()
    return run.executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_any_attribute_and_single_keys_read_little(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    # Row groups of a few dozen rows stand for those of a large table.
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    for check in ("block", "page"):
        for bound in ("min", "max"):
            settings.setInt(f"parquet.{check}.size.row.check.{bound}", 40)
    objects.attribute_store_build(spark, data_dir, f"{scratch_dir}/store", group_bytes=1024)
    given, stored = detections.raw_detections(spark, data_dir), spark.read.parquet(f"{scratch_dir}/store/detections")
    total = given.count()
    cuts = given.approxQuantile(detections.RANGE_COLUMNS, [x for k in (1, 3, 5, 7, 9) for x in (k / 10, k / 10 + 0.005)], 0.0005)
    for column, bounds in zip(detections.RANGE_COLUMNS, cuts):
        ranges = list(zip(bounds[::2], bounds[1::2]))
        assert sum(rows_read(stored.where(F.col(column).between(*r))) for r in ranges) / len(ranges) < total / 4
        found = [detections.detections_in_ranges(table, {column: ranges[2]}) for table in (stored, given)]
        assert found[0].count() == found[1].count() == found[0].intersect(found[1]).count() > 0
    one = given.where("candid is not null").first()["candid"]
    assert 0 < rows_read(stored.where(F.col("candid") == one)) < total / 50


def test_rows_without_values_are_stored(spark, scratch_dir):
    # Made-up rows: nulls, NaN, infinities, and a column with one value only.
    rows = [(i, [None, math.nan, math.inf, -math.inf, float(i)][i % 5], 7) for i in range(50)] + [(1, None, None)]
    df = spark.createDataFrame(rows, "id long, x double, same int")
    store.cluster_by_curve(df, f"{scratch_dir}/t", ["x", "same"], keys=["id"])
    assert sorted(map(str, spark.read.parquet(f"{scratch_dir}/t").collect())) == sorted(map(str, df.collect()))
    store.cluster_by_curve(df.limit(0), f"{scratch_dir}/empty", ["x", "same"])
    assert spark.read.schema(df.schema).parquet(f"{scratch_dir}/empty").count() == 0
