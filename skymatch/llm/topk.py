"""Exact top-k inner-product search by columnar branch and bound.

Candidates lie in vertical layout, one row per dimension. Products are summed up block by
block of dimensions. After each block, what the remaining dimensions can still add is at most
the product of the remaining lengths of query and candidate (Cauchy-Schwarz), so candidates
that can no longer reach a query's k-th best score are dropped and the survivors compacted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymatch.llm.staging import new_folder
from skymatch.sources.tables import read_table

SCALE = 1024
TOP = 10
QUERY_SHARE = 100
BLOCK_DIMENSIONS = 16
#: Queries sent to the executors at once: at 1024 dimensions, 32 MB.
QUERIES_AT_ONCE = 4096
CANDIDATES_AT_ONCE = 8192


def quantised(df: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id, v`` with every component x as floor(scale * x); rows with a null id, a null or
    empty vector, or a null or non-finite component are left out."""
    x = F.col("_v")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != math.inf))
    rows = df.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<double>").alias("_v"))
    rows = rows.where(F.col("_id").isNotNull() & (F.size(x) > 0) & finite)
    return rows.select(F.col("_id").alias("id"), F.transform(x, lambda c: F.floor(c * F.lit(float(scale)))).alias("v"))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == dimensions).all():
        return flat.reshape(-1, dimensions)
    out = np.zeros((len(sizes), dimensions), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _rest(columns: np.ndarray, edges: list[int]) -> np.ndarray:
    """Length of each vector from each edge on, rounded up a little."""
    squares = np.cumsum((columns.astype(np.float64) ** 2)[::-1], axis=0)[::-1]
    tail = np.vstack([squares, np.zeros(columns.shape[1])])
    return np.sqrt(tail[edges]) * (1 + 1e-12)


class Search:
    """Best scores of a block of queries over the candidates seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.edges = [*range(0, queries.shape[1], BLOCK_DIMENSIONS), queries.shape[1]]
        self.queries, self.rest = queries, _rest(queries.T, self.edges)
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        columns = np.ascontiguousarray(vectors.T)
        rest = _rest(columns, self.edges)
        if self.rest[0].max(initial=0) * rest[0].max(initial=0) < 2**52:  # whole numbers stay exact in doubles
            queries, columns = self.queries.astype(np.float64), columns.astype(np.float64)
        else:
            queries = self.queries
        first = queries[:, : self.edges[1]] @ columns[: self.edges[1]]
        for q, partial in enumerate(first):
            scores, found = self.best[q]
            alive = np.arange(len(ids))
            for block in range(1, len(self.edges)):
                if block > 1:
                    a, b = self.edges[block - 1 : block + 1]
                    partial = partial + queries[q, a:b] @ columns[a:b, alive]
                slack = self.rest[block, q] * rest[block, alive]
                floor = scores[-1] if len(scores) == self.k else -np.inf
                if len(alive) > self.k:
                    low = partial - slack
                    floor = max(floor, np.partition(low, len(low) - self.k)[len(low) - self.k])
                keep = partial + slack >= floor - 1e-6 * abs(floor)
                partial, alive = partial[keep], alive[keep]
            scores = np.concatenate([scores, partial.astype(np.int64)])
            found = np.concatenate([found, ids[alive]])
            order = np.lexsort((found, -scores))[: self.k]
            self.best[q] = scores[order], found[order]

    def result(self) -> pa.RecordBatch:
        sizes = [len(s) for s, _ in self.best]
        query = np.repeat(np.arange(len(self.ids)), sizes)
        joined = [np.concatenate([b[i] for b in self.best]) if self.best else np.zeros(0, np.int64) for i in (1, 0)]
        return pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, joined)], ["query", "vec_id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` and an integer vector ``v``. A query's own row is left out: one
    candidate of the same id and vector. Ties go to the smaller id; vectors of unequal length
    are compared as if the shorter ended in zeros. A repeated query row is answered once per
    row. Scores must fit a long.

    Queries go out in blocks of bounded size, each against all candidates, which stay where
    they are; only the best of each task are shuffled. A block's answers are written to the
    shared checkpoint folder before the next block starts.
    """
    spark = candidates.sparkSession
    blocks = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    numbered = queries.withColumn("_block", F.pmod(F.xxhash64("id", "v"), F.lit(blocks)))
    path = new_folder(spark, "top-k")
    for block in range(blocks):
        rows = numbered.where(F.col("_block") == block).select("id", "v").toArrow()
        dimensions = max(rows["v"].combine_chunks().value_lengths().to_pylist(), default=1)
        query_ids = rows["id"].to_numpy()
        matrix = _matrix(rows["v"].combine_chunks(), dimensions)
        sent = spark.sparkContext.broadcast((query_ids, matrix))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, matrix = sent.value
            found = Search(ids, matrix, k + 1)  # one more, as the query itself may be among them
            for batch in batches:
                for start in range(0, batch.num_rows, CANDIDATES_AT_ONCE):
                    part = batch.slice(start, CANDIDATES_AT_ONCE)
                    longest = max(matrix.shape[1], max(part.column(1).value_lengths().to_pylist()))
                    vectors = _matrix(part.column(1), longest)[:, : matrix.shape[1]]
                    found.add(part.column(0).to_numpy(), vectors)
            yield found.result()

        own = [(i, int(v), int(s)) for i, (v, s) in enumerate(zip(query_ids, (matrix.astype(object) ** 2).sum(axis=1)))]
        owners = spark.createDataFrame(own, "query long, query_id long, own_score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        same = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score"))
        first_own = F.row_number().over(Window.partitionBy("query", same).orderBy("vec_id"))
        (
            candidates.select("id", "v")
            .mapInArrow(search, "query long, vec_id long, score long")
            .withColumn("_place", F.row_number().over(best))
            .where(F.col("_place") <= k + 1)
            .join(F.broadcast(owners), "query")
            .withColumn("_own", same & (first_own == 1))
            .where(~F.col("_own"))
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
            .write.mode("append")
            .parquet(path)
        )
        sent.unpersist()
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding over all others."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors.where(F.col("id") % QUERY_SHARE == 0), vectors)
