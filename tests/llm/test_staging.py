"""Tests of the intermediate tables that text operators write."""

import time

from pyspark.sql import functions as F

from skymatch.llm.staging import Scratch


def test_no_shuffle_files_stay_behind_a_staged_table(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = [files.apply(i).getName() for i in range(files.size())]
        return {n for n in names if n.startswith("shuffle_")}

    before = shuffle_files()
    counts = Scratch(spark).staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.time() + 10
    while not shuffle_files() <= before and time.time() < until:
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert {r["k"] for r in counts.collect()} == set(range(7))
