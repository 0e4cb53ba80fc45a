"""Intermediate tables in the shared checkpoint folder.

An expensive intermediate result is written once and read back: the plan after it stays
short, and a lost executor costs a file read instead of a recomputation.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame

from skymatch import workspace


def new_folder(spark, name: str) -> str:
    """A path under the session's checkpoint folder that nothing has written to yet."""
    return f"{workspace.checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_files_removed(spark):
    """Spark removes the shuffle files of each query that is run inside as soon as it has ended.

    Otherwise they stay until the JVM happens to collect the query's garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Scratch:
    """Staged tables of one job, which removes them as soon as no later step reads them.

    Only folders that this object wrote are removed. What is read from a removed table must have
    been staged itself before.
    """

    def __init__(self, spark):
        self.spark = spark
        self.folders = {}

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        self.folders[name] = new_folder(self.spark, name)
        with shuffle_files_removed(self.spark):
            df.write.parquet(self.folders[name])
        return self.spark.read.schema(df.schema).parquet(self.folders[name])

    def remove(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
