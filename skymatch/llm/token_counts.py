"""Token counts per section from one encoding of the whole document.

Encoding sections one by one gives other tokens than encoding the document, and more of them.
Here each document is encoded once; the tokens' spans are then joined with the sections'
spans. A token that crosses a boundary goes to the section that holds most of its bytes, and
to the earlier one of equals, so that the counts of all sections add up to the document's.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.llm.packing import TOKENIZER_FILE, load_tokenizer
from skymatch.sources.tables import read_table

SECTIONS_TYPE = "array<struct<section: int, start: long, end: long, n_tokens: long, n_crossing: long>>"


@functools.lru_cache(maxsize=2)
def _token_bytes(tokenizer_path: str) -> np.ndarray:
    """Length of each token in bytes."""
    tokenizer = load_tokenizer(tokenizer_path)
    sizes = np.zeros(tokenizer.n_vocab, np.int64)
    for token in tokenizer.token_byte_values():
        sizes[tokenizer.encode_single_token(token)] = len(token)
    for token in tokenizer.special_tokens_set:
        sizes[tokenizer.encode_single_token(token)] = len(token.encode())
    return sizes


def paragraphs(text: str) -> list[tuple[int, int]]:
    """Spans of the lines of a text, each with its line end, so that they cover all of it."""
    edges = np.cumsum([0, *(len(line) + 1 for line in text.split("\n"))])
    edges[-1] = len(text)  # the last line has no line end
    return list(zip(edges[:-1].tolist(), edges[1:].tolist()))


def allocate(token_ends: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Section of each token and whether it crosses a boundary; -1 outside all sections.

    ``token_ends`` are ascending offsets of tokens that follow one another from 0; ``spans``
    are rows of start and end that ascend and don't overlap.
    """
    token_starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(spans[:, 1], token_starts, side="right")
    last = np.searchsorted(spans[:, 0], token_ends, side="left") - 1
    section = np.where(first <= last, first, -1)
    crossing = first < last
    for i in np.flatnonzero(crossing):
        held = spans[first[i] : last[i] + 1]
        overlap = np.minimum(held[:, 1], token_ends[i]) - np.maximum(held[:, 0], token_starts[i])
        section[i] = first[i] + int(overlap.argmax())
    return section, crossing


def section_tokens(text: Column, tokenizer_path: str, sections: Callable[[str], list[tuple[int, int]]] = paragraphs) -> Column:
    """Sections of each text with their span in characters, tokens, and crossing tokens.

    ``sections`` gives the spans of a text in order, without overlap. Tokens outside of all
    sections are not counted. A null or empty text has one empty section without tokens.
    """

    @F.arrow_udf(SECTIONS_TYPE)
    def counted(texts: pa.Array) -> pa.Array:
        tokenizer, sizes = load_tokenizer(tokenizer_path), _token_bytes(tokenizer_path)
        rows = []
        for t in texts:
            text = t.as_py() or ""
            spans = np.array(sections(text), np.int64).reshape(-1, 2)
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            byte_at = np.concatenate([[0], np.cumsum(width)])
            ends = np.cumsum(sizes[np.array(tokenizer.encode(text, allowed_special="all"), np.int64)])
            section, crossing = allocate(ends, byte_at[spans])
            inside = section >= 0
            n = np.bincount(section[inside], minlength=len(spans))
            crossed = np.bincount(section[crossing], minlength=len(spans))
            names = ("section", "start", "end", "n_tokens", "n_crossing")
            columns = (range(len(spans)), *spans.T.tolist(), n.tolist(), crossed.tolist())
            rows.append([dict(zip(names, row)) for row in zip(*columns)])
        fields = [("section", pa.int32()), *((n, pa.int64()) for n in ("start", "end", "n_tokens", "n_crossing"))]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return counted(text)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every paragraph of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", F.explode(section_tokens(F.col("text"), path)).alias("s")).select("doc_id", "s.*")
