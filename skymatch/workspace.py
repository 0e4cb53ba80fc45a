"""Where jobs write: output folders and the lineage checkpoint folder.

Jobs never write to a machine-local temporary folder. Outputs go under the folder named by
``spark.skymatch.outputDir``, else under the session's checkpoint folder, else under the
SQL warehouse - all of which a cluster points at shared storage. Each run of a job writes a
new folder of its own, so a run never removes what another run wrote.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.skymatch.outputDir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a folder under the warehouse when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder.

    A join can split a frequent key across tasks only when neither side is an aggregate on that
    key; settling the aggregated side first makes it an ordinary table.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "skymatch_runs")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing exists there yet."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return _join(output_root(spark), job, f"run-{stamp}-{uuid.uuid4().hex[:10]}")
