"""Whitening of embeddings: projections on principal components, each with variance one.

Copied texts have equal vectors, so equal vectors are grouped first. The fit weighs every distinct
vector by the number of its copies, or by one where copies should not count. Each distinct vector
is whitened once, and the rows get their result back by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.llm.staging import staged
from skymatch.sources.tables import read_table

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
#: Components with less variance than this share of the largest are rounding errors.
LEAST_VARIANCE = 1e-10


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``id, x`` with every component as floor(scale * component) + offset; rows whose vector is
    null or holds a null or non-finite component are left out."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != math.inf)
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("_v"))
    rows = rows.where(F.col("_v").isNotNull() & F.forall("_v", finite))
    return rows.select("id", F.transform("_v", lambda c: F.floor(c * F.lit(float(scale))) + offset).alias("x"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _added(rows: DataFrame, kind: str) -> np.ndarray:
    """Sum of the ``values`` that tasks give for each ``part``, as one row per part."""
    cells = rows.select("part", F.posexplode("values")).groupBy("part", "pos").agg(F.sum("col").alias("total"))
    found = cells.orderBy("part", "pos").toArrow()
    parts = len(np.unique(found["part"].to_numpy()))
    return found["total"].to_numpy().astype(kind).reshape(parts, -1)


def weighted_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Sum of the weights, and of each dimension of the vectors times their weight.

    ``vectors`` has ``x`` and ``weight``; at least one row.
    """
    kind = vectors.schema["x"].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x, w = _matrix(batch.column(0)), batch.column(1).to_numpy()
                sums = np.append((x * w[:, None]).sum(0), w.sum())
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([total])], ["part", "values"])

    sums = _added(vectors.select("x", "weight").mapInArrow(add, f"part int, values array<{kind}>"), "int64" if kind == "bigint" else "float64")[0]
    return int(sums[-1]), sums[:-1]


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less its mean ``sums / n``; whole numbers lose no digit to a large common offset."""
    if x.dtype == np.int64:
        base = sums // n
        return (x - base).astype(np.float64) - (sums - base * n) / n
    return x - sums / n


def weighted_covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n``: one centred, weighted matrix product per batch."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                d = centred(_matrix(batch.column(0)), n, sums)
                total += (d * batch.column(1).to_numpy()[:, None]).T @ d
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(total))], ["part", "values"])

    return _added(vectors.select("x", "weight").mapInArrow(multiply, "part int, values array<double>"), "float64") / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact sum over the dimensions of ``(n * x - sums)^2`` for each row."""
    reach = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) * n + int(np.abs(sums).max(initial=0))
    off = n * x - sums if reach < 2**62 else n * x.astype(object) - sums.astype(object)
    if int(np.abs(off).max(initial=0)) ** 2 * len(sums) >= 2**63:
        off = off.astype(object)
    return (off * off).sum(axis=1)


def whiten(vectors: DataFrame, components: int = COMPONENTS, copies_count: bool = True) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` of every row and component.

    ``vectors`` has ``id`` and a vector of longs ``x``; shorter vectors are filled up with zeros.
    ``n`` is the number of vectors in the fit: all rows, or the distinct vectors only where
    ``copies_count`` is false. Components are numbered from 1 by falling variance; there are fewer
    than asked for if the vectors span fewer, and none (and no rows) if all vectors are equal.
    ``deviation`` is null where it does not fit a long. Rows with a null id and repeated rows are kept.
    """
    spark = vectors.sparkSession
    longest = vectors.agg(F.max(F.size("x"))).first()[0]
    empty = spark.createDataFrame([], "id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not longest:
        return empty
    filled = F.when(F.size("x") == longest, F.col("x")).otherwise(F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("x"))))
    vectors = vectors.select("id", filled.alias("x"))
    weight = F.count("*") if copies_count else F.lit(1).cast("long")
    distinct = staged(vectors.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    n, sums = weighted_sums(distinct)
    covariance = weighted_covariance(distinct, n, sums)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max()]
    if not len(order):
        return empty
    projection = axes[:, order] / np.sqrt(variances[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                exact = [int(d) if d < 2**63 else None for d in deviations(x, n, sums)]
                white = pa.array(list(centred(x, n, sums) @ projection))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(exact, pa.int64()), white], ["x", "weight", "deviation", "whitened"])

    white = staged(distinct.mapInArrow(project, "x array<long>, weight long, deviation long, whitened array<double>"), "white-vectors")
    fitted = white.select(F.col("whitened").alias("x"), F.col("weight").cast("double").alias("weight"))
    spread = weighted_covariance(fitted, n, weighted_sums(fitted)[1])
    error = float(np.abs(spread - np.eye(len(order))).max())
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variances[order]])
    rows = vectors.join(white.select("x", "deviation", "whitened").hint("merge"), "x").select("id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        "id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def white_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 32 components of equal variance."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return whiten(vectors).withColumnRenamed("id", "vec_id")
