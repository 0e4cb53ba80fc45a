"""Ranked word search by dense matrix products: the best documents for each of many items.

Only the words of the items matter, so documents are reduced to those words once. A document's
impact is a whole number for each of its words, and so is a word's weight; the scores of a tile
of documents for all items are products of two dense matrices. The vocabulary is cut into tiles
so narrow that every partial sum stays below 2^53. Doubles then hold it exactly, and equal scores
are equal to the last digit, so ties are settled by id alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymatch.llm.staging import new_folder, staged
from skymatch.sources.tables import read_table

TOP = 50
#: Share of a document's length in its impact, in per cent.
LENGTH_PERCENT = 50
#: Bytes of item texts that are searched for at once; their words are sent to all executors.
ITEM_BYTES = 4 << 20
#: Documents and words of a tile.
TILE_DOCUMENTS = 1024
TILE_WORDS = 2048
#: An impact stays below 1,000,000 by its formula.
_LARGEST_IMPACT = 10**6
#: Partial results are ranked in so many groups first.
_GROUPS = 64
#: ASCII characters but digits and letters separate terms; A to Z become a to z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text: runs of digits, letters and characters outside of ASCII."""
    return text.translate(_TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Scorer:
    """Scores of documents for a block of items, given by the numbers of their words."""

    def __init__(self, item_words: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int):
        self.items, self.weights = item_words, weights
        self.documents, self.all_terms = documents, all_terms
        self.tile = max(1, min(TILE_WORDS, 2**53 // (_LARGEST_IMPACT * max(1, int(weights.max(initial=1))))))

    def length_factors(self, lengths: list[int]) -> np.ndarray:
        flat = 100 - LENGTH_PERCENT
        return np.array([flat + LENGTH_PERCENT * n * self.documents // self.all_terms for n in lengths], np.int64)

    def scores(self, lengths: list[int], sizes: np.ndarray, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Score of every item (row) and document (column).

        ``words`` and ``times`` list the words of all documents, ``sizes`` how many each has.
        """
        document = np.repeat(np.arange(len(sizes)), sizes)
        times = times.astype(np.int64)
        impact = 1000000000 * times // (1000 * times + 20 * self.length_factors(lengths)[document])
        total = np.zeros((len(self.items), len(sizes)), np.int64)
        present = np.unique(words)  # words of no document of this tile take no room
        column = np.searchsorted(present, words)
        place = np.full(len(self.weights), -1)
        place[present] = np.arange(len(present))
        item = np.repeat(np.arange(len(self.items)), [len(w) for w in self.items])
        wanted = np.concatenate([np.zeros(0, np.int64), *self.items]).astype(np.int64)
        for start in range(0, len(present), self.tile):
            width = min(self.tile, len(present) - start)
            impacts, weights = np.zeros((width, len(sizes))), np.zeros((len(self.items), width))
            inside = (column >= start) & (column < start + width)
            impacts[column[inside] - start, document[inside]] = impact[inside]
            inside = (place[wanted] >= start) & (place[wanted] < start + width)
            weights[item[inside], place[wanted[inside]] - start] = self.weights[wanted[inside]]
            total += (weights @ impacts).astype(np.int64)
        return total


class Best:
    """The best documents of each item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * items

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for item, row in enumerate(scores):
            best, holders = self.found[item]
            least = best[-1] if len(best) == self.k else 1
            if len(row) > self.k:  # the last place of this tile alone, ties included
                least = max(least, np.partition(row, len(row) - self.k)[len(row) - self.k])
            near = np.flatnonzero(row >= least)
            if len(near):
                best, holders = np.concatenate([best, row[near]]), np.concatenate([holders, ids[near]])
                order = np.lexsort((holders, -best))[: self.k]
                self.found[item] = best[order], holders[order]


def document_words(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``id, n_terms, words, times`` of each document: the words of ``vocabulary`` that it holds."""
    sent = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary)})

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = sent.value
        for batch in batches:
            sizes, words, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                counts = Counter(terms(text.as_py() or b""))
                held = sorted((numbers[w], n) for w, n in counts.items() if w in numbers)
                sizes.append(counts.total())
                words.append([w for w, _ in held])
                times.append([n for _, n in held])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_terms", "words", "times"])

    return docs.mapInArrow(reduce, "id long, n_terms long, words array<int>, times array<int>")


def holding_documents(reduced: DataFrame, words: int) -> np.ndarray:
    """For each of ``words`` words, the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(words, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=words)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["word", "n"])

    totals = np.zeros(words, np.int64)
    for word, n in reduced.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        totals[word] = n
    return totals


def search(items: DataFrame, docs: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id, rank, doc_id, score``.

    Both tables have ``id`` and ``text``. Null texts have no terms. An item without terms that
    any document holds has no rows; a repeated item row is answered once per row. Documents
    without an id count in all statistics, but cannot be returned; repeated ones rank one by one.

    Items go out in blocks of bounded size, each against all documents; a block's answers are
    written to the shared checkpoint folder before the next block starts.
    """
    spark = docs.sparkSession
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    numbered = items.withColumn("_block", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, blocks))))
    path = new_folder(spark, "lexical-search")
    for block in range(blocks):
        rows = numbered.where(F.col("_block") == block).select("id", F.encode("text", "utf-8").alias("text")).collect()
        _search_block([(r["id"], set(terms(r["text"] or b""))) for r in rows], docs, k).write.mode("append").parquet(path)
    return spark.read.schema("item_id long, rank int, doc_id long, score long").parquet(path) if blocks else _no_answers(spark)


def _no_answers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def _search_block(items: list[tuple[int, set[bytes]]], docs: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*(words for _, words in items)))
    number = {w: i for i, w in enumerate(vocabulary)}
    reduced = staged(document_words(docs.select("id", "text"), vocabulary), "document-words")
    n, length = reduced.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not n or not vocabulary:
        return _no_answers(spark)
    weights = np.array([weight(n, int(held)) for held in holding_documents(reduced, len(vocabulary))], np.int64)
    item_words = [np.array(sorted(number[w] for w in words), np.int64) for _, words in items]
    sent = spark.sparkContext.broadcast(Scorer(item_words, weights, n, length))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = sent.value
        best = Best(len(scorer.items), k)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                words, times = part.column(2), part.column(3)
                sizes = words.value_lengths().to_numpy()
                flat = [c.flatten().to_numpy() for c in (words, times)]
                best.add(part.column(0).to_numpy(), scorer.scores(part.column(1).to_pylist(), sizes, *flat))
        item = np.repeat(np.arange(len(best.found)), [len(s) for s, _ in best.found])
        columns = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in best.found)]) for i in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(item), *map(pa.array, columns)], ["item", "doc_id", "score"])

    found = reduced.where("id is not null and size(words) > 0").mapInArrow(score, "item long, doc_id long, score long")
    order = (F.desc("score"), F.col("doc_id"))
    # Tasks leave k rows each for an item; ranking them in groups first keeps the last step small.
    some = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(_GROUPS))).orderBy(*order)
    found = found.withColumn("_place", F.row_number().over(some)).where(F.col("_place") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item by their words."""
    items = read_table(spark, data_dir, "benchmark").select(F.col("item_id").cast("long").alias("id"), "text")
    return search(items, read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text"))
