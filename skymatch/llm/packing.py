"""Packing of tokenised documents into sequences of fixed length.

Every document is tokenised once; only the lengths and positions of its pieces move on.
Pieces are dealt evenly over packing tasks. Each task places its pieces by the sum-of-squares
rule: among the open sequences with room, it takes the residual gap that leaves the smallest
sum of squared counts of open sequences per gap, so that no gap size piles up.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
#: Documents per packing task. Larger tasks waste less room at their end.
DOCUMENTS_PER_TASK = 50_000
#: Split pattern of the byte-level tokenizer file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, run by the faster ``tiktoken``.

    In such a file printable bytes stand for themselves and the others for the characters
    from U+0100 on, in order; ids rise with merge rank. Special tokens keep their ids.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(ids: np.ndarray, limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Pieces ``(piece, start, length, crc32)`` of at most ``limit`` ids, a shorter one first."""
    first = len(ids) % limit or limit
    edges = [0, *range(first, len(ids) + 1, limit)]
    return [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def token_pieces(text: Column, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> Column:
    """The pieces of each text's ids and closing id; a null or empty text is the closing id."""

    @F.arrow_udf(PIECES_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(tokenizer_path)
        rows = []
        for t in texts:
            ids = tokenizer.encode(t.as_py() or "", allowed_special="all")
            rows.append([dict(zip(("piece", "start", "length", "ids_crc32"), p)) for p in cut(np.array([*ids, END_ID], "<u4"), limit)])
        fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return pieces(text)


def place(lengths: np.ndarray, limit: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first."""
    count = np.zeros(limit + 1, np.int64)  # open sequences per residual gap
    open_: list[list[int]] = [[] for _ in range(limit + 1)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps = size + np.flatnonzero(count[size:limit])
        if len(gaps):
            # Moving a sequence from gap g to g - size changes the sum by 2 (n[g-size] - n[g] + 1);
            # one that becomes full leaves the sum.
            change = 2 * (count[gaps - size] - count[gaps] + 1)
            if gaps[0] == size:
                change[0] = 1 - 2 * count[size]
            gap = int(gaps[change.argmin()])
            target = open_[gap].pop()
            count[gap] -= 1
        else:
            gap, target, used = limit, used, used + 1
        sequence[i], offset[i] = target, limit - gap
        if gap > size:
            open_[gap - size].append(target)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, tasks: int, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``limit``.

    ``pieces`` are dealt round over ``tasks`` tasks, so none gets more than its share however
    the ids or lengths are distributed.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if received := list(batches):
            rows = pa.Table.from_batches(received)
            sequence, offset = place(rows["length"].to_numpy(), limit)
            sequence += TaskContext.get().partitionId() << 40
            yield from rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInArrow(packed, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in a sequence: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Documents longer than ``limit`` are cut; all others stay whole. A null or empty text has
    one id, the closing one. Repeated rows are packed as often as they occur. Only ``doc_id``
    and ``text`` are read. An empty table gives no rows.
    """
    tasks = max(1, round(docs.count() / DOCUMENTS_PER_TASK))
    pieces = docs.select("doc_id", F.explode(token_pieces(F.col("text"), tokenizer_path, limit)).alias("p")).select("doc_id", "p.*")
    return pack(pieces, tasks, limit)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), path)
