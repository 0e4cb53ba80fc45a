"""Quality rules: word statistics and compression bands.

Text that repeats itself compresses far better than prose, and random strings compress
hardly at all. Each document is compressed with zstandard as a whole and in fixed chunks,
and its ratios (bytes before / bytes after) must lie in a band that depends on the length,
because longer input gives the compressor more to refer back to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymatch.sources.tables import read_table

#: (bytes from, lowest ratio, highest ratio). Short texts have no lower limit: there the
#: frame header alone outweighs what compression saves.
BANDS = ((0, 0.0, 2.5), (256, 1.1, 2.5), (1024, 1.3, 2.7), (4096, 1.5, 2.9), (16384, 1.6, 3.2))
CHUNK_BYTES = 4096
#: Largest share of chunks that may lie outside their band. Of the texts labelled as good, none that
#: the word rules keep has such a chunk.
BAD_CHUNK_SHARE = 0.2
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

REPORT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, bad_chunks double, kept boolean"
)
_REPORT_ARROW = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("ratio", pa.float64()), ("bad_chunks", pa.float64()), ("kept", pa.bool_())]
)


def repeated_window_words(words: list[bytes], width: int = WINDOW) -> int:
    """Number of words inside ``width``-word windows that occur at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    windows, top = codes[:n], len(known)
    for k in range(1, width):
        if top * len(known) >= 2**62:  # renumber the windows so far, so that codes stay exact
            windows = np.unique(windows, return_inverse=True)[1]
            top = n
        windows, top = windows * len(known) + codes[k : k + n], top * len(known)
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((edges.cumsum() > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Number of lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_band(size: int, ratio: float, bands) -> bool:
    _, low, high = next(b for b in reversed(bands) if size >= b[0])
    return low <= ratio <= high


def compression(text: bytes, compressor, bands=BANDS, chunk_bytes: int = CHUNK_BYTES) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks out of band, and whether the text passes."""
    if not text:
        return 0.0, 0.0, False
    ratio = len(text) / len(compressor.compress(text))
    bad = 0.0
    if len(text) > chunk_bytes:
        chunks = [text[i : i + chunk_bytes] for i in range(0, len(text), chunk_bytes)]
        bad = sum(not _in_band(len(c), len(c) / len(compressor.compress(c)), bands) for c in chunks) / len(chunks)
    return ratio, bad, _in_band(len(text), ratio, bands) and bad <= BAD_CHUNK_SHARE


def _report(text: bytes | None, compressor) -> tuple:
    text = text or b""
    words = text.split()
    chars = len(b"".join(words).decode("utf-8", "replace"))
    repeats = repeated_window_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    ratio, bad, fits = compression(text, compressor)
    symbols = sum(text.count(s) for s in SYMBOLS)
    return len(words), chars, symbols, repeated_lines(text), repeats, failed, ratio, bad, fits and not failed


def quality_report(text: Column) -> Column:
    """The word statistics, compression figures and verdict of each text, as one struct.

    Words are runs of anything but ASCII white space. ``kept`` is false for texts of fewer
    than ten words, for texts with over a fifth of their words in repeated five-word windows,
    and for texts outside their compression band. A null or empty text has no words and is
    not kept. The verdict depends on the text alone, so repeated rows get equal verdicts.
    """

    @F.arrow_udf(REPORT_TYPE)
    def report(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = [_report(t.as_py(), compressor) for t in texts.cast(pa.binary())]
        columns = list(zip(*rows)) or [[] for _ in _REPORT_ARROW]
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _REPORT_ARROW)], fields=list(_REPORT_ARROW)
        )

    return report(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, compression figures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", quality_report(F.col("text")).alias("q")).select("doc_id", "q.*")
