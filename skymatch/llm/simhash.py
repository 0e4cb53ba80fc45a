"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents whose 64-bit fingerprints differ in few bits are linked, and the linked documents
form groups. Equal fingerprints are one node from the start. Nodes that may be close share
the bits of some bands (with more bands than differing bits, two bands stay equal). Within
such a block, a table holds each node's Hamming distances to reference fingerprints: by the
triangle inequality, close nodes have close distances to every reference, which discards most
pairs; the rest are verified bit by bit. A block passes on a chain through each set of linked
nodes, not all of its pairs, and blocks of many nodes are compared piece by piece.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.llm.staging import staged
from skymatch.operators.groups import connected_components
from skymatch.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Nodes of a block that are compared at once.
BLOCK_NODES = 512
#: Reference fingerprints of the distance tables: alternating runs of 1 to 32 bits, and shifts.
PIVOTS = np.array(
    [sum(1 << b for b in range(64) if (b + shift) // run % 2) for run in (1, 2, 4, 8, 16, 32) for shift in (0, (run + 1) // 2)],
    np.uint64,
)
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased word shingles of ``text``, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest, total, ones = xxhash.xxh64_intdigest, len(words) - last, np.zeros(64, np.int64)
    for part in itertools.batched(spans, _SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed long; zero for a null text or one without words."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def band_keys(node: Column, max_bits: int) -> Column:
    """One key for every two of ``max_bits + 2`` bands: close nodes share at least one."""
    bands = max_bits + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(bands)]
    keys = []
    for i, (a, b) in enumerate(itertools.combinations(masks, 2)):
        mask = int(np.array(a | b, np.uint64).view(np.int64))
        keys.append(F.xxhash64(F.lit(i), node.bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def chains(nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join every set of nodes connected by at most ``max_bits`` differing bits."""
    table = np.bitwise_count(nodes[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort(table.T)
    nodes, table = nodes[order], table[order]
    label = np.arange(len(nodes))
    # Sorted by the last column, candidates for a node lie in one run after it.
    stop = np.searchsorted(table[:, -1], table[:, -1] + max_bits, side="right")
    for i in range(len(nodes) - 1):
        near = np.arange(i + 1, stop[i])
        near = near[np.abs(table[near] - table[i]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(nodes[near] ^ nodes[i]) <= max_bits]
        if len(near):
            joined = np.unique(label[np.append(near, i)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    by_label = np.argsort(label, kind="stable")
    same = np.flatnonzero(label[by_label][1:] == label[by_label][:-1])
    signed = nodes.view(np.int64)[by_label]
    return list(zip(signed[same].tolist(), signed[same + 1].tolist()))


def links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u, v`` that connect exactly the nodes that chains of close nodes connect.

    ``nodes`` has one distinct fingerprint a row, in column ``node``.
    """
    banded = nodes.select("node", F.explode(band_keys(F.col("node"), max_bits)).alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_NODES).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    blocks = (
        banded.join(shared, "key")
        .select("key", "node", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("key", "node", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    )

    def link(batches):
        kept_key, kept = None, []
        for batch in itertools.chain(batches, [None]):
            pairs = []
            if batch is None:
                runs = [(None, None)]
            else:
                columns = [batch.column(i).to_numpy() for i in range(3)]
                change = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
                cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows] if batch.num_rows else [0]
                node = batch.column(3).to_numpy()
                runs = [(tuple(int(c[i]) for c in columns), node[i:j]) for i, j in itertools.pairwise(cuts)]
            for key, run in runs:  # a block may go on in the next batch
                if key != kept_key:
                    if sum(map(len, kept)) > 1:
                        pairs += chains(np.concatenate(kept).view(np.uint64), max_bits)
                    kept_key, kept = key, []
                if run is not None:
                    kept.append(run)
            u, v = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    keys = ["key", "a", "b"]
    return (
        blocks.select(*keys, "node").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "u long, v long").distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id, row_key, fingerprint, group_node, component_id`` of every row.

    ``component_id`` is the smallest id of the group and ``group_node`` a fingerprint that
    names it; ``row_key`` is a hash of id and text. Texts that are null or without words share
    the fingerprint zero. Rows with a null id take part; a group of such rows alone has a null
    ``component_id``. Repeated rows are kept. Other columns of ``docs`` are not read.
    """
    text = F.col(text_col)
    rows = staged(
        docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"), simhash(text, shingle_words).alias("fingerprint")),
        "simhash",
    )
    nodes = staged(rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("least_id")), "simhash-nodes")
    groups = connected_components(nodes.select("node"), links(nodes.select("node"), max_bits), "node")
    members = staged(nodes.join(groups, "node"), "simhash-groups")
    least = members.groupBy("group_id").agg(F.min("least_id").alias("component_id"))
    labels = members.join(least, "group_id").select(F.col("node").alias("fingerprint"), F.col("group_id").alias("group_node"), "component_id")
    return rows.join(staged(labels, "simhash-labels"), "fingerprint").select("id", "row_key", "fingerprint", "group_node", "component_id")


def row_key(id_col: str, text_col: str) -> Column:
    """128 bits that tell rows of different id or text apart."""
    return F.concat_ws(":", F.hex(F.xxhash64(id_col, text_col)), F.hex(F.xxhash64(F.lit(1), text_col, id_col)))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all its columns."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = staged(found.groupBy("group_node").agg(F.min_by("row_key", F.struct(F.col("id").isNull(), "id", "row_key")).alias("kept")).select("kept"), "simhash-kept")
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # Rows that repeat in full are still there as often as they occur.
    single = keyed.join(kept, keyed["key"] == kept["kept"], "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return single.select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
