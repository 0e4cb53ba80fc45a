"""Byte-level BPE: encoding to token ids with offsets, and decoding.

Pre-tokenisation runs on arrays instead of a regular expression. Every codepoint maps to a
symbol (letter, number, white space and so on), and every symbol is a function on the states
of a small automaton. Composing such functions is associative, so the state before each
codepoint comes from a prefix scan; a boundary is then a table lookup of state and symbol.
The slices between boundaries go through pair merging, whose results are cached.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import itertools
import os
import sys
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Symbols of codepoints. SHORT and LONG are apostrophes before a contraction's one or two
# letters; PREFIX and ALONE are the last white space before other text, a blank or not.
LETTER, NUMBER, OTHER, SHORT, LONG, PREFIX, ALONE, SPACE = range(8)
# States: what the current piece is. TWO and ONE are letters a contraction still takes;
# CLOSED means that the next codepoint starts a piece whatever it is.
IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_PREFIX, IN_SPACE, TWO, ONE, CLOSED = range(8)

#: For each symbol, the states that it continues; from all others it starts a piece.
CONTINUES = {
    LETTER: {IN_LETTERS, AFTER_PREFIX, TWO, ONE},
    NUMBER: {IN_NUMBERS, AFTER_PREFIX},
    OTHER: {IN_OTHER, AFTER_PREFIX},
    SHORT: {IN_OTHER, AFTER_PREFIX},
    LONG: {IN_OTHER, AFTER_PREFIX},
    PREFIX: set(),
    ALONE: set(),
    SPACE: {IN_SPACE},
}
STARTS = np.array([[state not in CONTINUES[symbol] for state in range(8)] for symbol in range(8)])

#: Codepoints with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _next_state(symbol: int, state: int) -> int:
    if symbol == LETTER:
        return {TWO: ONE, ONE: CLOSED}.get(state, IN_LETTERS)
    if symbol in (SHORT, LONG):
        return IN_OTHER if state in CONTINUES[symbol] else {SHORT: ONE, LONG: TWO}[symbol]
    return {NUMBER: IN_NUMBERS, OTHER: IN_OTHER, PREFIX: AFTER_PREFIX, ALONE: CLOSED, SPACE: IN_SPACE}[symbol]


@functools.cache
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that the symbols compose to: ``then[f, g]`` is f after g, and the result
    of each from state CLOSED. The first eight are the symbols; the ninth resets to CLOSED."""
    known = [tuple(_next_state(symbol, state) for state in range(8)) for symbol in range(8)] + [(CLOSED,) * 8]
    index = {f: i for i, f in enumerate(known)}
    table = {}
    done = 0
    while done < len(known):
        for a, b in itertools.chain(((done, i) for i in range(done + 1)), ((i, done) for i in range(done))):
            both = tuple(known[a][s] for s in known[b])
            if both not in index:
                index[both] = len(known)
                known.append(both)
            table[a, b] = index[both]
        done += 1
    then = np.zeros((len(known), len(known)), np.uint8)
    for (a, b), c in table.items():
        then[a, b] = c
    return then, np.array([f[CLOSED] for f in known], np.uint8)


def _code_points(category: str) -> np.ndarray:
    """All code points that tiktoken takes for letters (L) or numbers (N).

    It may know a newer Unicode than Python does. Given every character, it only keeps those that
    its pattern finds.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    found = tiktoken.Encoding(category, pat_str=rf"\p{{{category}}}", mergeable_ranks=single_bytes, special_tokens={})
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))
    return np.frombuffer(bytes(found.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)


@functools.cache
def _symbols() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[_code_points("L")], table[_code_points("N")] = LETTER, NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(codepoints: np.ndarray) -> np.ndarray:
    """Positions where the pieces of a text start."""
    n = len(codepoints)
    if not n:
        return np.zeros(0, np.int64)
    symbol = _symbols()[codepoints]
    space = symbol == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:])
    symbol[last] = np.where(codepoints[last] == ord(" "), PREFIX, ALONE)
    quotes = np.flatnonzero(codepoints == ord("'"))
    if len(quotes):
        following = np.append(codepoints, [0, 0])
        one, two = following[quotes + 1], following[quotes + 2]
        symbol[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        symbol[quotes[np.logical_or.reduce(pairs)]] = LONG
    # Prefix scan by doubling. A contraction is the longest memory of the automaton, so the
    # composition over any four codepoints no longer depends on the state before them.
    then, from_closed = _compositions()
    scan = np.concatenate([np.full(4, 8, np.uint8), symbol])
    for width in (1, 2):
        scan[width:] = then[scan[width:], scan[:-width]]
    before = from_closed[scan[3:-1]]
    return np.flatnonzero(STARTS[symbol, before])


class _MergedPieces(dict):
    """Ids of the pieces seen so far, as bytes; an unknown piece is merged when it is looked up."""

    #: Pieces that are kept, about 200 MB; the store starts afresh beyond this.
    MOST = 1_000_000

    def __init__(self, merge):
        super().__init__()
        self._merge = merge

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        ids = self[piece] = array("i", self._merge(piece.encode())).tobytes()
        return ids


class ByteBpe:
    """Encoder and decoder for one table of merge ranks (base64 token and rank per line)."""

    SHORT_BYTES = 100

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        # Rank of what two tokens join to, for every way to split a token in two.
        splits = ((self.ranks.get(t[:i]), self.ranks.get(t[i:]), r) for t, r in self.ranks.items() for i in range(1, len(t)))
        self._joined = {a << 32 | b: r for a, b, r in splits if a is not None and b is not None}
        self._bytes = [self.ranks.get(bytes([b]), 0) for b in range(256)]
        self._merged = _MergedPieces(self.merge)

    def merge(self, piece: bytes) -> list[int]:
        """Join the adjacent pair of lowest rank, the leftmost first, until none is known."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        return self._merge_short(piece) if len(piece) <= self.SHORT_BYTES else self._merge_long(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        """Search all pairs for each merge: fastest for words."""
        joined, none = self._joined.get, 1 << 62
        ids = [self._bytes[b] for b in piece]
        ranks = [joined(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            ids[i] = least
            del ids[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = joined(least << 32 | ids[i + 1], none)
            if i:
                ranks[i - 1] = joined(ids[i - 1] << 32 | least, none)
        return ids

    def _merge_long(self, piece: bytes) -> list[int]:
        """Keep the pairs in a heap, so that time grows little faster than the piece."""
        rank_of, n = self.ranks.get, len(piece)
        end = list(range(1, n + 1))  # end of the part that starts at each position
        before = list(range(-1, n - 1))  # start of the part before it
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # a part of this pair has been joined to another since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank_of(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := rank_of(piece[before[i] : stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        return [self.ranks[piece[i:stop]] for i, stop in enumerate(end) if stop]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; strings that look like special tokens are ordinary text."""
        starts = piece_starts(np.frombuffer(text.encode("utf-32-le"), np.uint32)).tolist()
        pieces = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
        return np.frombuffer(b"".join(map(self._merged.__getitem__, pieces)), np.int32)

    def offsets(self, ids: Iterable[int]) -> list[int]:
        """Byte offset at which each token starts in the encoded text."""
        return [0, *itertools.accumulate(len(self.tokens[i]) for i in ids)][:-1]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def codec(ranks_path: str) -> ByteBpe:
    """The codec of a rank file, kept for the life of the Python worker."""
    with open(ranks_path, "rb") as f:
        return ByteBpe(f.read())


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids and the byte offset of each token, as a struct of two arrays.

    A null or empty text has no tokens. ``ranks_path`` must be readable by every executor.
    """

    @F.arrow_udf("ids array<int>, offsets array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        bpe = codec(ranks_path)
        ids = [bpe.encode(t.as_py() or "") for t in texts]
        fields = [pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.offsets, ids), pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(fields, ["ids", "offsets"])

    return encoded(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for; null gives no bytes."""

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        bpe = codec(ranks_path)
        return pa.array([bpe.decode(r.as_py() or []) for r in rows], pa.binary())

    return decoded(ids)


def round_trip(text: Column, ranks_path: str) -> Column:
    """Number of tokens, SHA-256 of the ids in decimal, and SHA-256 of the decoded bytes.

    Encodes and decodes each text in one pass, so that no id leaves the task.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe = codec(ranks_path)
        rows = []
        for t in texts:
            ids = bpe.encode(t.as_py() or "").tolist()
            listed = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
            rows.append((len(ids), listed, hashlib.sha256(bpe.decode(ids)).hexdigest()))
        n, listed, decoded = list(zip(*rows)) or ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return digests(text)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", round_trip(F.col("text"), ranks).alias("t")).select("doc_id", "t.*")
