"""Language-model scores of documents by deleted interpolation.

The probability of a token mixes its relative frequency after the token before it, its
relative frequency in the corpus, and a uniform share for unknown tokens. How much each counts
depends on how often the context occurs: contexts fall into buckets by frequency, and each
bucket's weights are learned by expectation-maximisation on documents held out for that, whose
own tokens are deleted from the counts one at a time.

Counting and looking up token pairs would shuffle one row per pair and document. Instead,
documents are joined to chunks. A chunk sends the sorted, distinct keys of its tokens and
pairs to the shards of the count table, each shard adds up its keys over all chunks, and sends
the totals back in the same order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.llm.staging import staged
from skymatch.sources.tables import read_table

FOLDS = 7
TEST_FOLD = 2
#: Part of the training documents on which the weights are learned.
WEIGHTS_FOLD = 3
CHUNK_TOKENS = 500_000
#: Tokens per shard of the count table, and the least number of shards as a power of two.
SHARD_TOKENS = 4_000_000
LEAST_SHARD_BITS = 7
#: Contexts seen 0, 1, 2-3, 4-7, ... times.
BUCKETS = 40
#: Steps per factor of two in which frequencies are sorted for learning the weights.
STEPS = 4
EM_ROUNDS = 50
#: The end of a text, which is also the context of its first word.
END = np.uint64(0)

CHUNK_TYPE = "chunk long, for_weights boolean, n_tokens long, n_train long, ids array<long>, held_out array<boolean>, sizes binary, words binary, tokens binary"
SCORE_TYPE = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers compressed with equal bytes of all numbers side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(values.dtype.str.encode() + planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(data)
    kind = np.dtype(raw[:3].decode())
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8, offset=3).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


class _Chunk:
    """Documents whose tokens are numbered together."""

    def __init__(self):
        self.words: dict[bytes | None, int] = {None: 0}
        self.tokens: list[np.ndarray] = []
        self.ids, self.held_out, self.sizes, self.n = [], [], [], 0

    def add(self, doc_id: int | None, held_out: bool, text: bytes) -> None:
        number = self.words
        split = text.lower().split()
        tokens = np.fromiter((number.setdefault(w, len(number)) for w in split), np.uint32, len(split))
        self.tokens.append(np.append(tokens, np.uint32(0)))
        self.ids.append(doc_id)
        self.held_out.append(held_out)
        self.sizes.append(len(split) + 1)
        self.n += len(split) + 1

    def row(self, chunk: int, for_weights: bool) -> dict:
        hashes = np.array([END, *(xxhash.xxh64_intdigest(w) for w in self.words if w is not None)], np.uint64)
        order = np.argsort(hashes, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        return {
            "chunk": chunk, "for_weights": for_weights, "n_tokens": self.n,
            "n_train": sum(n for n, out in zip(self.sizes, self.held_out) if not out),
            "ids": self.ids, "held_out": self.held_out, "sizes": _pack(np.array(self.sizes, np.int64)),
            "words": _pack_sorted(hashes[order]), "tokens": _pack(place[np.concatenate(self.tokens)]),
        }


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("chunk", pa.int64()), ("for_weights", pa.bool_()), ("n_tokens", pa.int64()), ("n_train", pa.int64()),
        ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.binary()), ("words", pa.binary()), ("tokens", pa.binary()),
    ])
    number = TaskContext.get().partitionId() << 32
    filling = {False: _Chunk(), True: _Chunk()}
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            doc_id = doc_id.as_py()
            fold = zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS
            chunk = filling[fold == WEIGHTS_FOLD]
            chunk.add(doc_id, fold == TEST_FOLD, text.as_py() or b"")
            if chunk.n >= CHUNK_TOKENS:
                yield pa.RecordBatch.from_pylist([chunk.row(number, fold == WEIGHTS_FOLD)], schema)
                number, filling[fold == WEIGHTS_FOLD] = number + 1, _Chunk()
    for for_weights, chunk in filling.items():
        if chunk.n:
            yield pa.RecordBatch.from_pylist([chunk.row(number, for_weights)], schema)
            number += 1


def _pair_keys(words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context of each token (its number in the chunk) and the key of the pair, below 2**56."""
    context = np.empty_like(tokens)
    context[1:] = tokens[:-1]
    context[np.cumsum(sizes) - sizes] = np.searchsorted(words, END)
    key = words[context] * np.uint64(0x9E3779B97F4A7C15) + words[tokens]
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return context, (key ^ (key >> np.uint64(32))) >> np.uint64(8)


def _requests(bits: int):
    """For each chunk and shard, the chunk's keys there with their number in training texts."""

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens, sizes = _unpack_sorted(row["words"]), _unpack(row["tokens"]), _unpack(row["sizes"])
                train = np.repeat(~np.array(row["held_out"]), sizes)
                pairs, which = np.unique(_pair_keys(words, tokens, sizes)[1], return_inverse=True)
                out = []
                for pair, width, keys, used in ((False, 64, words, tokens), (True, 56, pairs, which)):
                    counts = np.bincount(used[train], minlength=len(keys)).astype(np.uint32)
                    edges = np.searchsorted(keys >> np.uint64(width - bits), np.arange(2**bits + 1, dtype=np.uint64))
                    out += [(s, pair, row["chunk"], row["for_weights"], _pack_sorted(keys[a:b]), _pack(counts[a:b])) for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["shard", "pair", "chunk", "for_weights", "keys", "counts"])

    return requests


def _totals(requests: pa.Table) -> pa.Table:
    """Adds up the counts of each key over all chunks of one shard."""
    keys = [_unpack_sorted(k.as_py()) for k in requests["keys"]]
    found, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpack(c.as_py()) for c in requests["counts"]])
    total = np.bincount(which, weights=counts, minlength=len(found)).astype(np.int64)
    answers = np.split(total[which], np.cumsum([len(k) for k in keys])[:-1])
    distinct = [int((total > 0).sum())] + [0] * (len(keys) - 1)
    names = ["shard", "pair", "chunk", "for_weights"]
    return requests.select(names).append_column("totals", pa.array(map(_pack, answers), pa.binary())).append_column("distinct", pa.array(distinct, pa.int64()))


def _look_up(chunk: dict, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of each token, of its context, and of both together."""
    words, tokens, sizes = _unpack_sorted(chunk["words"]), _unpack(chunk["tokens"]), _unpack(chunk["sizes"])
    context, keys = _pair_keys(words, tokens, sizes)
    rows = sorted(answers.select(["pair", "shard", "totals"]).to_pylist(), key=lambda r: (r["pair"], r["shard"]))
    single, pair = (np.concatenate([_unpack(r["totals"]) for r in rows if r["pair"] == p]) for p in (False, True))
    return single[tokens], single[context], pair[np.unique(keys, return_inverse=True)[1]]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(np.float64))[1], BUCKETS - 1)


def _frequencies(single: np.ndarray, context: np.ndarray, pair: np.ndarray, n: int, v: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequency of the token in the corpus and after its context, as multiples of 1 / (v + 1)."""
    return single / max(n, 1) * (v + 1), pair / np.maximum(context, 1) * (v + 1)


def learn_weights(cells: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Weights of uniform share, corpus and context frequency for each bucket.

    ``cells`` has rows of bucket, corpus level, context level and number of held-out tokens;
    a level is the rounded logarithm of a frequency, or -1 for zero.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    for bucket in np.unique(cells[:, 0]):
        rows = cells[cells[:, 0] == bucket]
        value = np.ones((len(rows), 3))
        for k in (1, 2):
            value[:, k] = np.where(rows[:, k] == -1, 0, 2.0 ** ((rows[:, k] - 1000) / STEPS))
        for _ in range(rounds):
            share = value * weights[bucket]
            expected = (share / share.sum(axis=1, keepdims=True) * rows[:, 3:]).sum(axis=0)
            weights[bucket] = (expected + 1e-3) / (expected + 1e-3).sum()  # no weight becomes zero
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text (``doc_id, text``), and that of a one-token base model.

    Tokens are the lower-cased words (A-Z only) and one end per text. Documents of the test
    fold, by the CRC-32 of their id, are ``held_out`` and teach nothing. A null or empty text
    is its end alone; a null id counts as an empty one. Repeated rows count and are scored as
    often as they occur. Without training documents every token is unknown.
    """
    chunks = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_chunks, CHUNK_TYPE), "lm-chunks")
    total, n = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_train"), F.lit(0))).first()
    bits = max(LEAST_SHARD_BITS, math.ceil(math.log2(max(1, total / SHARD_TOKENS))))
    requests = chunks.mapInArrow(_requests(bits), "shard long, pair boolean, chunk long, for_weights boolean, keys binary, counts binary")
    answers = staged(
        requests.groupBy("shard", "pair").applyInArrow(_totals, "shard long, pair boolean, chunk long, for_weights boolean, totals binary, distinct long"),
        "lm-counts",
    )
    v = answers.where(~F.col("pair")).agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]

    def cells(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        single, context, pair = (np.maximum(c - 1, 0) for c in _look_up(chunk.to_pylist()[0], answers))
        levels = [np.where(f > 0, np.rint(STEPS * np.log2(np.maximum(f, 1e-300))) + 1000, -1) for f in _frequencies(single, context, pair, n - 1, v)]
        rows, count = np.unique(np.stack([_bucket(context), *levels]).astype(np.int64), axis=1, return_counts=True)
        return pa.Table.from_arrays([*map(pa.array, rows), pa.array(count)], ["bucket", "single", "pair", "n"])

    def together(only_weights: bool):
        left, right = (t.where("for_weights") if only_weights else t for t in (chunks, answers))
        return left.groupBy("chunk").cogroup(right.groupBy("chunk"))

    # Buckets and levels bound this table, whatever the size of the corpus.
    table = together(True).applyInArrow(cells, "bucket long, single long, pair long, n long").groupBy("bucket", "single", "pair").agg(F.sum("n").alias("n"))
    weights = learn_weights(table.toPandas().to_numpy(np.int64).reshape(-1, 4))

    def scores(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        single, context, pair = _look_up(row, answers)
        in_corpus, in_context = _frequencies(single, context, pair, n, v)
        w = weights[_bucket(context)]
        p = (w[:, 0] + w[:, 1] * in_corpus + w[:, 2] * in_context) / (v + 1)
        sizes = _unpack(row["sizes"])
        starts = np.cumsum(sizes) - sizes
        base = np.log10((single + 1) / (n + v + 1))
        columns = [
            pa.array(row["ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(sizes),
            pa.array(np.add.reduceat((single > 0).astype(np.int64), starts)), pa.array(np.full(len(sizes), n, np.int64)),
            pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(p), starts)),
        ]
        return pa.Table.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return together(False).applyInArrow(scores, SCORE_TYPE)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(read_table(spark, data_dir, "documents"))
