"""Exact join of documents whose sets of word shingles are alike, and the groups it forms.

Two sets are linked when their Jaccard similarity reaches a threshold. The work has two parts:

1. *Which sets can be alike at all.* The shingles of a set, in the order of their hashes, are cut
   into more parts than alike sets can differ in, so alike sets agree in some parts whole. Sets
   that hold the same part stand in one list, and lists with a set in common form a cluster. The
   parts with the fewest shingles are left out, so no list is held together by a common phrase.
2. *Which of them are alike.* A cluster is compared through lists that name, for each shingle, the
   sets that hold it, ordered by size and cut into blocks. A block whose sizes do not fit is
   skipped whole. Consecutive sets are chosen to be much alike, and a set's answers are derived
   from those of the set before it, by the few shingles in which the two differ.

Both parts lose no link. Equal sets are one node from the start, and a large cluster is compared
piece by piece, so neither copies nor near copies gather in one task.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.llm.staging import staged
from skymatch.operators.groups import connected_components
from skymatch.sources.tables import read_table

SHINGLE_WORDS = 3
#: Least similarity of linked sets, in per cent.
MIN_PERCENT = 90
#: Sets of a cluster that are compared at once, and those that share a block of the index.
PIECE_SETS = 512
BLOCK_SETS = 128
#: Words whose hashes a worker remembers.
_WORDS_KEPT = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of each number, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of ``text``, A to Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    length = min(shingle_words, len(words))
    if not length:
        return hashes
    total = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        total = _mixed(total * _ODD + hashes[k : len(words) - length + 1 + k])
    return np.unique(total)


@functools.lru_cache(maxsize=8)
def size_classes(percent: int, largest: int) -> list[int]:
    """Least size of each class; linked sets are of one class or of neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, -(-100 * edges[-1] // percent)))
    return edges


def signatures(shingles: np.ndarray, percent: int = MIN_PERCENT) -> list[tuple[int, np.ndarray]]:
    """``node, parts`` of a set among the sets up to its class, and among those up to the next.

    With sets of at most n shingles, linked ones differ in d = 2n(1-t)/(1+t) shingles at most. Of
    d + 1 + e parts they agree in e + 1 at least. The strongest part that they agree in is never
    among the e weakest of either set, so e parts can be left out.
    """
    n = len(shingles)
    edges = size_classes(percent, 1 << max(n, 1).bit_length() + 1)
    own = int(np.searchsorted(edges, n, side="right")) - 1
    found = []
    for size_class in (own, own + 1):
        differing = 2 * (100 - percent) * (edges[size_class + 1] - 1) // (100 + percent)
        if not n or not differing:  # only equal sets are linked
            continue
        spare = -(-(differing + 1) // 4)
        parts = differing + 1 + spare
        bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        cuts = np.concatenate([[0], np.searchsorted(shingles, bounds), [n]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(shingles))])
        strongest = np.argsort(np.diff(cuts), kind="stable")[spare:]
        context = np.uint64(size_class << 32) + strongest.astype(np.uint64)
        keys = _mixed(_mixed(context + _ODD) + sums[cuts[strongest + 1]] - sums[cuts[strongest]])
        node = _mixed(sums[-1:] + np.uint64(size_class))[0]
        found.append((int(node.astype(np.int64)), keys.view(np.int64)))
    return found


def described(text: Column, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> Column:
    """``n_shingles``, a 128-bit ``set_key`` and the ``lists`` that each text's set stands in."""

    @F.arrow_udf("n_shingles long, set_key binary, lists array<struct<node: long, parts: array<long>>>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, keys, nodes, parts = [], [], [], []
        for t in texts.cast(pa.binary()):
            shingles = shingle_set(t.as_py() or b"", shingle_words)
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            entries = signatures(shingles, percent)
            nodes.append([node for node, _ in entries])
            parts += [part for _, part in entries]
        ends = np.cumsum([0, *map(len, nodes)], dtype=np.int32)
        inner = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        flat = pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        entry = pa.StructArray.from_arrays(
            [pa.array(list(itertools.chain(*nodes)), pa.int64()), pa.ListArray.from_arrays(inner, flat)], ["node", "parts"]
        )
        columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(ends, entry)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "lists"])

    return describe(text)


class _Block:
    """For each shingle, the sets of one block that hold it; and the answers of the last query."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.tokens, starts = np.unique(tokens[order], return_index=True)
        self.starts = np.append(starts, len(tokens))
        self.last, self.common = np.zeros(0, np.uint64), np.zeros(len(sets), np.int64)

    def _counts(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.tokens, shingles)
        at = at[self.tokens[np.minimum(at, len(self.tokens) - 1)] == shingles]
        lengths = self.starts[at + 1] - self.starts[at]
        places = np.arange(lengths.sum()) + np.repeat(self.starts[at] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.holders[places], minlength=len(self.sizes))

    def answer(self, query: np.ndarray) -> np.ndarray:
        """Number of shingles that ``query`` shares with each set of the block."""
        gone = np.setdiff1d(self.last, query, assume_unique=True)
        if 2 * len(gone) < len(self.last):
            new = np.setdiff1d(query, self.last, assume_unique=True)
            self.common = self.common + self._counts(new) - self._counts(gone)
        else:
            self.common = self._counts(query)
        self.last = query
        return self.common


def linked(queries: list[np.ndarray], sets: list[np.ndarray], percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Pairs ``(query, set)`` that connect all that pairs of enough similarity connect."""
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    cuts = range(0, len(sets), BLOCK_SETS)
    blocks = [(by_size[a : a + BLOCK_SETS], _Block([sets[i] for i in by_size[a : a + BLOCK_SETS]])) for a in cuts]
    # Sets that share their least shingle, and so are likely alike, follow each other.
    walk = sorted(range(len(queries)), key=lambda q: (queries[q][0], len(queries[q])))
    label = np.arange(len(sets))
    pairs = []
    for q in walk:
        n, joined = len(queries[q]), []
        for members, block in blocks:
            if 100 * block.sizes[-1] < percent * n or 100 * n < percent * block.sizes[0]:
                continue
            common = block.answer(queries[q])
            joined.append(members[100 * common >= percent * (n + block.sizes - common)])
        near = np.concatenate(joined) if joined else np.zeros(0, np.int64)
        labels, first = np.unique(label[near], return_index=True)
        pairs += [(q, int(i)) for i in near[first]]
        if len(labels) > 1:
            label[np.isin(label, labels)] = labels[0]
    return pairs


def clusters(sets: DataFrame) -> DataFrame:
    """``node, group_id`` of every set that stands in a list with another set.

    ``sets`` has one distinct set a row, with its ``lists``.
    """
    entries = sets.select(F.inline("lists")).select("node", F.explode("parts").alias("part"))
    lists = entries.groupBy("part").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    # Written first, so that the entries of a long list can be dealt to several tasks.
    lists = staged(lists.select("part", "first"), "shingle-lists")
    edges = entries.join(lists, "part").where("node != first").select(F.col("node").alias("u"), F.col("first").alias("v"))
    edges = staged(edges.distinct(), "shingle-clusters")
    return connected_components(edges.select(F.explode(F.array("u", "v")).alias("node")), edges, "node")


def verified_links(members: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Links ``u, v`` of set keys that connect what alike sets of each cluster connect.

    ``members`` has ``group_id, set_key, text``, one row for each set of a cluster.
    """

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py() or b"", shingle_words).view(np.int64) for t in texts.cast(pa.binary())]
        return pa.array(sets, pa.list_(pa.int64()))

    sizes = staged(members.groupBy("group_id").agg(F.ceil(F.count("*") / PIECE_SETS).cast("int").alias("pieces")), "cluster-sizes")
    piece = F.pmod(F.xxhash64("set_key"), F.col("pieces")).cast("int")
    dealt = (
        members.join(sizes, "group_id")
        .select("group_id", "set_key", shingles("text").alias("shingles"), piece.alias("piece"), "pieces")
        .select("group_id", "set_key", "shingles", "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
        .select("group_id", F.least("piece", "other").alias("a"), F.greatest("piece", "other").alias("b"), "piece", "set_key", "shingles")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                ids = [batch.column(i).to_pylist() for i in range(5)]
                flat, ends = batch.column(5).flatten().to_numpy(zero_copy_only=False).view(np.uint64), 0
                for row, n in zip(zip(*ids), batch.column(5).value_lengths().to_pylist()):
                    yield row, flat[ends : ends + n]
                    ends += n

        for (_, a, b), run in itertools.groupby(rows(), lambda r: r[0][:3]):
            sides: dict[int, tuple[list, list]] = {a: ([], []), b: ([], [])}
            for (*_, piece, key), shingle in run:
                sides[piece][0].append(key)
                sides[piece][1].append(shingle)
            (keys, queries), (others, sets) = sides[a], sides[b]
            pairs = [(keys[q], others[s]) for q, s in linked(queries, sets, percent) if keys[q] != others[s]]
            u, v = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.binary()), pa.array(v, pa.binary())], ["u", "v"])

    keys = ["group_id", "a", "b"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "u binary, v binary").distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``id, n_shingles, component_id`` of every row.

    ``component_id`` is the smallest id that links reach, the row's own included. Null texts and
    texts without words have no shingles and no links. Rows with a null id take part; a group of
    such rows alone has a null ``component_id``. Repeated rows are kept, and other columns of
    ``docs`` are not read.
    """
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.md5(text_col).alias("text_key"))
    rows = text.select("id", "text_key", described(F.col("text"), shingle_words, percent).alias("s")).select("id", "text_key", "s.*")
    rows = staged(rows, "shingle-sets")
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("least_id"), F.min(F.struct("text_key", "id")).alias("example"), F.first("lists").alias("lists"))
    sets = staged(sets, "distinct-shingle-sets")
    members = sets.select("set_key", "example", F.inline("lists")).join(clusters(sets), "node").select("group_id", "set_key", "example")
    members = staged(members, "cluster-members")
    # One text of each set. Its id is part of the key, so copies of a text go to many tasks.
    example = F.struct("text_key", "id")
    wanted = text.select(example.alias("example"), "text").join(members.select("example").distinct(), "example", "left_semi").dropDuplicates(["example"])
    links = verified_links(members.join(wanted, "example").select("group_id", "set_key", "text"), shingle_words, percent)
    groups = staged(connected_components(sets.select("set_key"), links, "set_key").join(sets, "set_key").select("set_key", "group_id", "least_id"), "alike-sets")
    least = groups.groupBy("group_id").agg(F.min("least_id").alias("component_id"))
    labels = staged(groups.join(least, "group_id").select("set_key", "component_id"), "alike-set-labels")
    found = rows.where("n_shingles > 0").join(labels, "set_key").select("id", "n_shingles", "component_id")
    return found.unionByName(rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and group of every document, linked at nine tenths of common shingles."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
