"""Similarity groups against all pairs compared in plain Python, on made-up documents."""

import random

import numpy as np
import pytest

from skymatch.llm import jaccard


def shingles(text, k=3):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected_groups(rows, percent=90):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(least.get(find(i), doc), doc)
    return [(doc, len(sets[i]), least.get(find(i))) for i, (doc, _) in enumerate(rows)]


def changed(words, rng, times):
    words = list(words)
    for _ in range(times):
        i = rng.randrange(len(words))
        words[i : i + rng.choice([0, 1, 1])] = [f"w{rng.randrange(10**6)}"] * rng.choice([0, 1, 1])
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda: f"v{int(rng.paretovariate(0.6)) % 5000}"
    notice = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "one", "One", "two words", "three words here", "a b c d", "word " * 3000]
    for length in (8, 11, 12, 20, 45, 150, 700):
        base = [word() for _ in range(length)]
        texts += [" ".join(changed(base, rng, k)) for k in range(9) for _ in range(3)]
        texts += [" ".join(base[:k] + base[k + 1 :]) for k in (0, length // 2)]
        texts += [" ".join([*notice, *(word() for _ in range(length))]) for _ in range(4)]
    made = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    return made + [made[20], made[40], (None, made[41][1]), (None, "alone and without id"), (made[50][0], "another text, same id")]


def test_groups_equal_all_pairs_compared(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, set_key string, part int")
    found = [tuple(r) for r in jaccard.similar_documents(docs).collect()]
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(found, key=order) == sorted(expected_groups(rows), key=order)
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_a_cluster_is_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PIECE_SETS", 7)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 3)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(changed(base, rng, rng.randrange(7)))) for i in range(90)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(expected_groups(rows))


def test_alike_sets_share_a_part_that_neither_leaves_out():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        n = int(rng.integers(2, 400))
        base = np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
        lost = int(rng.integers(0, n // 10 + 1))
        added = rng.integers(0, 2**63, int(rng.integers(0, n // 10 + 1))).astype(np.uint64) * np.uint64(2)
        other = np.unique(np.concatenate([rng.permutation(base)[lost:], added]))
        common = len(np.intersect1d(base, other))
        if 100 * common >= 90 * (len(base) + len(other) - common) and not np.array_equal(base, other):
            parts = [{int(p) for _, keys in jaccard.signatures(s) for p in keys} for s in (base, other)]
            assert parts[0] & parts[1]
