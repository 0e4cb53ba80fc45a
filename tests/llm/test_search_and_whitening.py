"""Word search and whitening against plain Python and numpy, on made-up rows."""

import collections
import math
import random
import re

import numpy as np
import pytest

from skymatch.llm import lexical_search, whitening

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def plain_search(items, docs, k):
    counts = [(i, collections.Counter(TERM.findall((t or "").translate(A_TO_Z)))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    held = collections.Counter(w for _, c in counts for w in c)
    found = []
    for item, text in items:
        ranked = []
        for doc, c in counts:
            m = 50 + (50 * c.total() * n) // length
            words = set(TERM.findall((text or "").translate(A_TO_Z)))
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                for w in words if w in c
            )
            if score > 0 and doc is not None:
                ranked.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:k])]
    return found


@pytest.mark.parametrize("item_bytes, tile", [(4 << 20, 2048), (300, 5)])
def test_search_equals_a_plain_search(spark, monkeypatch, item_bytes, tile):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "TILE_WORDS", tile)
    monkeypatch.setattr(lexical_search, "TILE_DOCUMENTS", 40)
    rng = random.Random(4)
    word = lambda: rng.choice(["Ümlaut", "漢字", "it's", "a-b", "X1", "\x1cq", "É"]) if rng.random() < 0.05 else f"w{int(rng.paretovariate(0.8)) % 300}"
    docs = [(i * 13 % 701, " ".join(word() for _ in range(rng.choice([1, 5, 60, 300])))) for i in range(400)]
    docs += [(900 + i, docs[3][1]) for i in range(30)] + [docs[3], docs[3], (800, None), (801, ""), (802, " .-\n"), (None, docs[5][1]), (803, "w1 " * 40_000)]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(15)] + [(20, docs[3][1]), (20, docs[3][1]), (21, None), (22, ""), (23, "unheard")]
    frame = lambda rows: spark.createDataFrame([(*r, 0) for r in rows], "id long, text string, score int")
    found = lexical_search.search(frame(items).drop("score"), frame(docs), 20)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(items, docs, 20))


def test_search_of_nothing(spark):
    some = spark.createDataFrame([(1, "one word")], "id long, text string")
    for items, docs in [(some, some.limit(0)), (some.limit(0), some), (some, some.selectExpr("id", "'' as text"))]:
        assert lexical_search.search(items, docs).count() == 0


@pytest.mark.parametrize("copies_count", [True, False])
def test_whitening_equals_a_plain_decomposition(spark, copies_count):
    rng = np.random.default_rng(7)
    vectors = [(i, (rng.normal(size=12) * np.arange(1, 13) / 4).tolist()) for i in range(300)]
    vectors += [(500 + i, vectors[0][1]) for i in range(100)] + [vectors[1], (None, vectors[2][1])]
    odd = [(900, None), (901, [1.0, None] * 6), (902, [math.nan] * 12), (903, [-math.inf] * 12)]
    frame = spark.createDataFrame([(*r, 0.5) for r in vectors + odd], "vec_id long, embedding array<double>, weight double")
    found = whitening.whiten(whitening.whole_vectors(frame, "vec_id", "embedding"), 5, copies_count).collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in vectors])
    fit = x if copies_count else np.unique(x, axis=0)
    centre = fit.sum(0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    white = (x - centre / len(fit)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    by_id = collections.defaultdict(list)
    for r in found:
        by_id[r["id"]].append(r)
    signs = {r["component"]: np.sign(r["whitened"]) for r in by_id[5]}
    assert len(found) == 5 * len(vectors) and {r["n"] for r in found} == {len(fit)}
    assert max(r["identity_error"] for r in found) < 1e-9
    for row, (i, _) in enumerate(vectors):
        for r in by_id[i]:
            c = r["component"] - 1
            assert r["deviation"] == ((len(fit) * x[row] - centre) ** 2).sum()
            assert r["whitened"] * signs[c + 1] == pytest.approx(white[row, c] * np.sign(white[5, c]), abs=1e-7)
            assert r["explained"] == pytest.approx(values[::-1][c] / values.sum(), rel=1e-9)


def test_whitening_of_few_or_equal_vectors(spark):
    frame = lambda rows: whitening.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    assert whitening.whiten(frame([])).count() == 0
    assert whitening.whiten(frame([(1, []), (2, None)])).count() == 0
    assert whitening.whiten(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    spread = whitening.whiten(frame([(1, [1.0, 2.0]), (2, [3.0]), (3, [])])).collect()
    assert {(r["id"], r["component"]) for r in spread} == {(i, c) for i in (1, 2, 3) for c in (1, 2)}
    huge = whitening.whiten(frame([(1, [1e12, 0.0]), (2, [0.0, 1.0])])).collect()
    assert {r["deviation"] for r in huge} == {None} and huge[0]["identity_error"] < 1e-4
